"""Recommendation operators: catalogue, thresholds, ranking and enrichment.

A recommendation is a neighbour of a seed book in the similarity table that
passes two inclusive thresholds on the *rounded* similarity and the co-rater
count.  Neighbours are ranked by similarity descending, then co-rater count
descending, then isbn ascending, so the order is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import ranked_within

BOOK_FIELDS = (
    "book_title",
    "book_author",
    "year_of_publication",
    "publisher",
    "image_url_s",
    "image_url_m",
    "image_url_l",
)


def dedupe_books(books: DataFrame, fields: tuple[str, ...] = BOOK_FIELDS) -> DataFrame:
    """One catalogue row per isbn: the smallest ``fields`` tuple (nulls first), plus ``n_listings``.

    ``min`` over a struct compares field by field with nulls first and
    strings by code point; it is partial-aggregated, so a relisted isbn
    never gathers its rows in one task.
    """
    agg = books.groupBy("isbn").agg(
        F.min(F.struct(*[F.col(c) for c in fields])).alias("_row"),
        F.count(F.lit(1)).alias("n_listings"),
    )
    return agg.select("isbn", *[F.col(f"_row.{c}").alias(c) for c in fields], "n_listings")


def lookup_books(catalogue: DataFrame, ids: DataFrame, id_col: str = "isbn") -> DataFrame:
    """Catalogue rows for the ids in ``ids`` (exact match; repeated ids give one row).

    The ids are deduplicated first (partial-aggregated), so an id repeated
    across a large share of the input cannot swell one join partition.
    """
    wanted = ids.select(F.col(id_col).alias("isbn")).distinct()
    return catalogue.join(wanted, "isbn", "left_semi").select(
        "isbn", "book_title", "book_author", "year_of_publication", "publisher"
    )


def seeds_frame(spark: SparkSession, seed_isbns: list[str] | tuple[str, ...]) -> DataFrame:
    """A small DataFrame of seed ids from parameters."""
    return spark.createDataFrame([(s,) for s in seed_isbns], "seed_isbn string")


def qualifying(sims: DataFrame, min_similarity: float = 0.98, min_pairs: int = 10) -> DataFrame:
    """Rows whose rounded similarity and co-rater count reach both thresholds (null never passes)."""
    return sims.where((F.col("similarity") >= F.lit(min_similarity)) & (F.col("n_pairs") >= F.lit(min_pairs)))


def neighbours(
    sims: DataFrame, seeds: DataFrame, min_similarity: float = 0.98, min_pairs: int = 10
) -> DataFrame:
    """The other end of each qualifying pair that contains a seed.

    Returns ``seed_isbn, isbn, similarity, n_pairs``.  Each similarity row is
    seen from both ends (two rows), then restricted to seeds by a semi-join,
    so many seeds cost one pass over the table.
    """
    q = qualifying(sims, min_similarity, min_pairs)
    ends = F.explode(
        F.array(
            F.struct(F.col("item_a").alias("seed_isbn"), F.col("item_b").alias("isbn")),
            F.struct(F.col("item_b").alias("seed_isbn"), F.col("item_a").alias("isbn")),
        )
    )
    directed = q.select(ends.alias("_e"), "similarity", "n_pairs").select(
        "_e.seed_isbn", "_e.isbn", "similarity", "n_pairs"
    )
    ids = seeds.select("seed_isbn").distinct()
    return directed.join(ids, "seed_isbn", "left_semi")


def rank_neighbours(nbrs: DataFrame, k: int | None = None, groups: tuple[str, ...] = ("seed_isbn",)) -> DataFrame:
    """Add ``rank`` 1, 2, ... per seed by similarity desc, n_pairs desc, isbn asc; keep ranks <= k.

    With ``k`` set, a window ranks each seed and Spark plans the rank filter
    as a per-task group limit before the shuffle, so a seed with very many
    neighbours ships only k rows per task.  Without ``k`` the whole
    neighbour list is ranked with a distributed global sort
    (``ranking.ranked_within``), so no seed's list has to fit in one task.
    ``groups`` are the columns a ranking restarts on.
    """
    order = [F.col("similarity").desc(), F.col("n_pairs").desc(), F.col("isbn").asc()]
    if k is None:
        ranked = ranked_within(nbrs, list(groups), order)
    else:
        w = Window.partitionBy(*groups).orderBy(*order)
        ranked = nbrs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
    return ranked.select(*groups, "rank", "isbn", "similarity", "n_pairs")


def enrich(
    ranked: DataFrame,
    catalogue: DataFrame,
    neighbour_fields: tuple[str, ...] = ("book_title", "book_author", "publisher", "year_of_publication"),
    seed_fields: tuple[str, ...] = ("book_title", "book_author"),
    require_seed: bool = False,
) -> DataFrame:
    """Attach catalogue fields to each neighbour and the seed's title and author.

    Left joins keep neighbours missing from the catalogue with null
    metadata.  With ``require_seed`` a seed missing from the catalogue gives
    no rows (inner join on the seed).
    """
    nb = catalogue.select("isbn", *neighbour_fields)
    seed_cols = [F.col(c).alias(f"seed_{c.removeprefix('book_')}") for c in seed_fields]
    sd = catalogue.select(F.col("isbn").alias("seed_isbn"), *seed_cols)
    out = ranked.join(nb, "isbn", "left").join(sd, "seed_isbn", "inner" if require_seed else "left")
    return out.select(
        "seed_isbn",
        "rank",
        "isbn",
        "similarity",
        "n_pairs",
        *neighbour_fields,
        *[f"seed_{c.removeprefix('book_')}" for c in seed_fields],
    )


def most_rated_book(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """One-row ``seed_isbn``: the book with the most positive ratings (ties to the smaller isbn)."""
    counts = ratings.where(F.col("book_rating") >= F.lit(min_rating)).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counts.orderBy(F.col("_n").desc(), F.col("isbn").asc()).limit(1).select(
        F.col("isbn").alias("seed_isbn")
    )
