"""Batch jobs: ingest deliveries, write reports, models and recommendation tables.

Each ``run_*`` function takes its inputs as DataFrames and an output folder,
writes every table as a new committed snapshot (see
``sources.snapshots``), and returns the snapshot paths.  Intermediate
tables a later step depends on (ingested rows, the similarity table) are
written first and read back, which cuts the lineage: a lost executor only
re-runs the step it was in.

The ``(spark, folder)`` functions at the bottom run a job over the tables in
``folder`` with its default parameters, writing under the session's shared
checkpoint folder, and return the job's main output.

Command line::

    python -m shelfwise.plans.jobs sales-report --input <delivered files> --output <folder>
    python -m shelfwise.plans.jobs recommend --input <rating files> --books <parquet> \
        --readers <parquet> --output <folder> [--seed-isbn ...] [--min-similarity ...]
        [--min-pairs ...] [--age-band ...]
    python -m shelfwise.plans.jobs similarity-table --ratings <parquet> --output <folder>
    python -m shelfwise.plans.jobs recommendations-batch --similarities <folder> --books <parquet> --output <folder>
    python -m shelfwise.plans.jobs sales-model --sales <parquet> --output <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import ratings as R
from shelfwise.operators import recommend as REC
from shelfwise.operators import regression as M
from shelfwise.operators import sales as S
from shelfwise.operators import similarity as SIM
from shelfwise.plans.ratings import IMPUTED_SQL, similarities_sql
from shelfwise.plans.recommend import MIN_PAIRS, MIN_SIMILARITY, TOP_K, batch_sql, recommend, top_k_for_all_books
from shelfwise.session import scratch_path
from shelfwise.sources import feed
from shelfwise.sources.snapshots import new_run_id, read_snapshot, write_snapshot
from shelfwise.sources.tables import read_table

# Entry-point defaults of the recommender run.
DEFAULT_SEED_ISBN = "0439139597"
DEFAULT_AGE_BAND = 2
DEFAULT_MIN_RATING = 4
IMPUTE_SEED = 42


# --- ingestion ----------------------------------------------------------------


def run_sales_ingest(spark: SparkSession, lines: DataFrame, out: str, run_id: str | None = None) -> dict[str, str]:
    """Parse sales delivery lines; write ``sales`` and ``sales_quarantine`` snapshots."""
    run_id = run_id or new_run_id()
    valid, bad = feed.parse_sales_lines(lines)
    return {
        "sales": write_snapshot(valid, out, "sales", run_id),
        "sales_quarantine": write_snapshot(bad, out, "sales_quarantine", run_id),
    }


def run_ratings_ingest(spark: SparkSession, lines: DataFrame, out: str, run_id: str | None = None) -> dict[str, str]:
    """Parse rating delivery lines; write ``ratings`` and ``ratings_quarantine`` snapshots."""
    run_id = run_id or new_run_id()
    valid, bad = feed.parse_ratings_lines(lines)
    return {
        "ratings": write_snapshot(valid, out, "ratings", run_id),
        "ratings_quarantine": write_snapshot(bad, out, "ratings_quarantine", run_id),
    }


# --- sales report ---------------------------------------------------------------


def sales_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """The four report tables of the sales run over a listing DataFrame.

    Reports are written in reading order (by genre, then platform; winners
    by platform, then genre).  They are aggregates with one row per group,
    so the sort is over a small table.
    """
    gp = S.region_report(sales, ["genre", "platform"])
    return {
        "peak_year_report": S.peak_period(sales, "year").select(
            "year", "year_sales", "name", "platform", "publisher", "title_sales"
        ),
        "genre_region_report": S.region_report(sales, ["genre"]).orderBy("genre"),
        "genre_platform_region_report": gp.orderBy("genre", "platform"),
        "best_genre_per_platform": S.leaders_per_group(gp, "platform")
        .select("platform", "genre", "best_sales", "best_region")
        .orderBy("platform", "genre"),
    }


def run_sales_report(spark: SparkSession, lines: DataFrame, out: str) -> dict[str, str]:
    """Ingest sales deliveries, then write the four reports over the valid rows."""
    run_id = new_run_id()
    paths = run_sales_ingest(spark, lines, out, run_id)
    sales = spark.read.parquet(paths["sales"])
    for name, df in sales_reports(sales).items():
        paths[name] = write_snapshot(df, out, name, run_id)
    return paths


# --- sales model ------------------------------------------------------------------


def run_sales_model(spark: SparkSession, sales: DataFrame, out: str) -> dict[str, str]:
    """Fit both tree models once-encoded; write metrics and the winner's test predictions."""
    run_id = new_run_id()
    fm = M.FittedModels(M.model_rows(sales))
    try:
        metrics_path = write_snapshot(fm.comparison(), out, "model_metrics", run_id)
        metrics = spark.read.parquet(metrics_path)
        preds = fm.best_predictions(metrics).select("sale_id", "model", "prediction", M.LABEL)
        preds_path = write_snapshot(preds, out, "model_predictions", run_id)
    finally:
        fm.close()
    return {"model_metrics": metrics_path, "model_predictions": preds_path}


# --- recommender ---------------------------------------------------------------------


def run_book_recommendation(
    spark: SparkSession,
    lines: DataFrame,
    books: DataFrame,
    readers: DataFrame,
    out: str,
    seed_isbn: str | None = DEFAULT_SEED_ISBN,
    min_similarity: float = MIN_SIMILARITY,
    min_pairs: int = MIN_PAIRS,
    age_band: int | None = DEFAULT_AGE_BAND,
    min_rating: int = DEFAULT_MIN_RATING,
) -> dict[str, str]:
    """Ingest rating deliveries, then write ranked, enriched recommendations for one seed.

    With ``seed_isbn=None`` the seed is the ingested book with the most
    ratings >= ``min_rating`` (ties to the smaller isbn).  Imputation happens
    before the age filter and the rating cut.
    """
    run_id = new_run_id()
    paths = run_ratings_ingest(spark, lines, out, run_id)
    ratings = spark.read.parquet(paths["ratings"]).select("user_id", "isbn", "book_rating")
    if seed_isbn is None:
        seeds = REC.most_rated_book(ratings, min_rating)
    else:
        seeds = REC.seeds_frame(spark, [seed_isbn])
    recs = recommend(
        ratings, readers, books, seeds, min_similarity, min_pairs, age_band, min_rating, IMPUTE_SEED
    )
    paths["recommendations"] = write_snapshot(recs, out, "recommendations", run_id)
    return paths


def similarity_table(ratings: DataFrame, min_rating: int = DEFAULT_MIN_RATING, min_pairs: int = 1) -> DataFrame:
    """The recommender's full similarity table: hashed imputation, no age filter, positive cut."""
    imputed = R.impute_hashed(ratings, IMPUTE_SEED).where(F.col("book_rating").isNotNull())
    return SIM.item_similarities(imputed, min_rating, min_pairs=min_pairs)


def run_similarity_table(spark: SparkSession, ratings: DataFrame, out: str) -> str:
    """Write the full similarity table as a new snapshot."""
    return write_snapshot(similarity_table(ratings), out, "similarities")


def run_recommendations_batch(
    spark: SparkSession, similarities: DataFrame, books: DataFrame, out: str, k: int = TOP_K
) -> str:
    """Write the top-k enriched recommendations of every catalogue book."""
    return write_snapshot(top_k_for_all_books(similarities, books, k), out, "recommendations_batch")


# --- (spark, folder) entry points ------------------------------------------------------

SIMILARITY_TABLE_JOB_SQL = similarities_sql(IMPUTED_SQL)
RECOMMENDATIONS_BATCH_JOB_SQL = batch_sql(SIMILARITY_TABLE_JOB_SQL)


def sales_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed rows of the delivered sales files, after writing rows and quarantine."""
    lines = feed.delivered_lines(read_table(spark, folder, "feed_lines"), feed.SALES_PREFIX)
    out = scratch_path(spark, "sales-ingest")
    run_sales_ingest(spark, lines, out)
    return read_snapshot(spark, out, "sales")


def ratings_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed ratings of the delivered rating files, after writing rows and quarantine."""
    lines = feed.delivered_lines(read_table(spark, folder, "feed_lines"), feed.RATINGS_PREFIX)
    out = scratch_path(spark, "ratings-ingest")
    run_ratings_ingest(spark, lines, out)
    return read_snapshot(spark, out, "ratings")


def sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales run over the delivered sales files; returns the platform-winner report."""
    lines = feed.delivered_lines(read_table(spark, folder, "feed_lines"), feed.SALES_PREFIX)
    out = scratch_path(spark, "sales-report")
    run_sales_report(spark, lines, out)
    return read_snapshot(spark, out, "best_genre_per_platform")


def sales_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models on the listing; returns the winner's test predictions."""
    out = scratch_path(spark, "sales-model")
    run_sales_model(spark, read_table(spark, folder, "game_sales"), out)
    return read_snapshot(spark, out, "model_predictions")


def book_recommendation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recommender over the delivered rating files, for the most positively rated book.

    The seed is the isbn with the most ratings >= 4 among the ingested rows
    (ties to the smaller isbn).
    """
    lines = feed.delivered_lines(read_table(spark, folder, "feed_lines"), feed.RATINGS_PREFIX)
    out = scratch_path(spark, "recommend")
    run_book_recommendation(
        spark,
        lines,
        read_table(spark, folder, "books"),
        read_table(spark, folder, "readers"),
        out,
        seed_isbn=None,
    )
    return read_snapshot(spark, out, "recommendations")


def similarity_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the full similarity table over every rating."""
    out = scratch_path(spark, "similarity")
    run_similarity_table(spark, read_table(spark, folder, "book_ratings"), out)
    return read_snapshot(spark, out, "similarities")


def recommendations_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the similarity table, then the top-10 recommendations of every catalogue book from it."""
    out = scratch_path(spark, "recommendations-batch")
    run_similarity_table(spark, read_table(spark, folder, "book_ratings"), out)
    sims = read_snapshot(spark, out, "similarities")
    run_recommendations_batch(spark, sims, read_table(spark, folder, "books"), out)
    return read_snapshot(spark, out, "recommendations_batch")


# --- command line ----------------------------------------------------------------------


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("sales-report")
    p.add_argument("--input", required=True, help="delivered sales CSV files (path or glob)")
    p.add_argument("--output", required=True)
    p = sub.add_parser("recommend")
    p.add_argument("--input", required=True, help="delivered rating CSV files (path or glob)")
    p.add_argument("--books", required=True)
    p.add_argument("--readers", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("seed_isbn", nargs="?", default=DEFAULT_SEED_ISBN)
    p.add_argument("min_similarity", nargs="?", type=float, default=MIN_SIMILARITY)
    p.add_argument("min_pairs", nargs="?", type=int, default=MIN_PAIRS)
    p.add_argument("age_band", nargs="?", type=int, default=DEFAULT_AGE_BAND)
    p.add_argument("--min-rating", type=int, default=DEFAULT_MIN_RATING, help="lowest rating that counts as positive")
    p = sub.add_parser("similarity-table")
    p.add_argument("--ratings", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("recommendations-batch")
    p.add_argument("--similarities", required=True, help="output folder of similarity-table")
    p.add_argument("--books", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("sales-model")
    p.add_argument("--sales", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    if args.job == "sales-report":
        paths = run_sales_report(spark, feed.read_delivered_files(spark, args.input), args.output)
    elif args.job == "recommend":
        paths = run_book_recommendation(
            spark,
            feed.read_delivered_files(spark, args.input),
            spark.read.parquet(args.books),
            spark.read.parquet(args.readers),
            args.output,
            args.seed_isbn,
            args.min_similarity,
            args.min_pairs,
            args.age_band,
            args.min_rating,
        )
        found = spark.read.parquet(paths["recommendations"]).orderBy("rank")
        found.show(max(found.count(), 1), truncate=False)
    elif args.job == "similarity-table":
        paths = {"similarities": run_similarity_table(spark, spark.read.parquet(args.ratings), args.output)}
    elif args.job == "recommendations-batch":
        sims = read_snapshot(spark, args.similarities, "similarities")
        paths = {"recommendations_batch": run_recommendations_batch(spark, sims, spark.read.parquet(args.books), args.output)}
    else:
        paths = run_sales_model(spark, spark.read.parquet(args.sales), args.output)
    for name, path in paths.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
