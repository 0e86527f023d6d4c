"""Book-recommendation queries over a folder of tables.

The single-seed queries use as seed the book with the most positive ratings
(ties to the smaller isbn), derived from the data by Spark, and the
recommender's default thresholds: similarity >= 0.98 and >= 10 co-raters.

Single-seed similarity is computed seed-first (the seed's ratings joined to
the same users' other ratings), which is exact and linear; the batch query
builds the whole similarity table once with the salted pair join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import AGE_BANDS
from shelfwise.operators import ratings as R
from shelfwise.operators import recommend as REC
from shelfwise.operators import similarity as SIM
from shelfwise.plans.ratings import (
    DEFAULT_BAND,
    DEFAULT_MIN_RATING,
    DEFAULT_SEED,
    IMPUTED_SQL,
    band_ratings_sql,
    similarities_sql,
)
from shelfwise.sources.tables import read_table

MIN_SIMILARITY = 0.98
MIN_PAIRS = 10
TOP_K = 10
# Band value meaning "no age filter" in the side-by-side comparison.
NO_BAND = 0


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_ratings")


def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return REC.dedupe_books(read_table(spark, folder, "books"))


def _seed(spark: SparkSession, folder: str) -> DataFrame:
    return REC.most_rated_book(_ratings(spark, folder), DEFAULT_MIN_RATING)


SEED_SQL = (
    f"SELECT isbn AS seed_isbn FROM book_ratings WHERE book_rating >= {DEFAULT_MIN_RATING} "
    "GROUP BY isbn ORDER BY count(*) DESC, isbn ASC LIMIT 1"
)


def _seed_similarities_sql(ratings_sql: str, seeds_sql: str = SEED_SQL) -> str:
    """Rows of the similarity table containing a seed, as seed/neighbour pairs."""
    return f"""
SELECT sd.seed_isbn, CASE WHEN s.item_a = sd.seed_isbn THEN s.item_b ELSE s.item_a END AS isbn,
       s.similarity, s.n_pairs
FROM ({similarities_sql(ratings_sql)}) s JOIN ({seeds_sql}) sd
  ON s.item_a = sd.seed_isbn OR s.item_b = sd.seed_isbn
"""


def _ranked_sql(ratings_sql: str, seeds_sql: str = SEED_SQL) -> str:
    return f"""
SELECT seed_isbn,
       CAST(row_number() OVER (PARTITION BY seed_isbn ORDER BY similarity DESC, n_pairs DESC, isbn ASC) AS INTEGER)
         AS rank,
       isbn, similarity, n_pairs
FROM ({_seed_similarities_sql(ratings_sql, seeds_sql)}) n
WHERE similarity >= {MIN_SIMILARITY} AND n_pairs >= {MIN_PAIRS}
"""


DEDUPED_BOOKS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT isbn, book_title, book_author, year_of_publication, publisher, image_url_s, image_url_m, image_url_l,
         CAST(count(*) OVER (PARTITION BY isbn) AS BIGINT) AS n_listings,
         row_number() OVER (PARTITION BY isbn ORDER BY book_title ASC NULLS FIRST, book_author ASC NULLS FIRST,
             year_of_publication ASC NULLS FIRST, publisher ASC NULLS FIRST, image_url_s ASC NULLS FIRST,
             image_url_m ASC NULLS FIRST, image_url_l ASC NULLS FIRST) AS rn
  FROM books) b WHERE rn = 1
"""


def _enriched_sql(ranked_sql: str, seed_join: str = "LEFT") -> str:
    return f"""
WITH c AS ({DEDUPED_BOOKS_SQL})
SELECT r.seed_isbn, r.rank, r.isbn, r.similarity, r.n_pairs,
       nb.book_title, nb.book_author, nb.publisher, nb.year_of_publication,
       sd.book_title AS seed_title, sd.book_author AS seed_author
FROM ({ranked_sql}) r
LEFT JOIN c nb ON nb.isbn = r.isbn
{seed_join} JOIN c sd ON sd.isbn = r.seed_isbn
"""


# --- catalogue ---------------------------------------------------------------


def dedupe_books(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue reduced to one deterministic row per isbn."""
    return _catalogue(spark, folder)


DEDUPE_BOOKS_SQL = DEDUPED_BOOKS_SQL


def lookup_books(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows for every isbn that appears in the ratings table."""
    ids = _ratings(spark, folder).select("isbn")
    return REC.lookup_books(_catalogue(spark, folder), ids)


LOOKUP_BOOKS_SQL = f"""
SELECT isbn, book_title, book_author, year_of_publication, publisher FROM ({DEDUPED_BOOKS_SQL}) c
WHERE isbn IN (SELECT isbn FROM book_ratings)
"""


# --- one seed, raw ratings ------------------------------------------------------


def _seed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    seeds = _seed(spark, folder)
    sims = SIM.seed_similarities(_ratings(spark, folder), seeds, DEFAULT_MIN_RATING)
    return REC.qualifying(sims, MIN_SIMILARITY, MIN_PAIRS)


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity rows containing the seed that pass both thresholds."""
    n = _seed_neighbours(spark, folder)
    return n.select(
        F.least("seed_isbn", "isbn").alias("item_a"),
        F.greatest("seed_isbn", "isbn").alias("item_b"),
        "similarity",
        "n_pairs",
    )


SIMILAR_PAIRS_SQL = f"""
SELECT s.* FROM ({similarities_sql('SELECT * FROM book_ratings')}) s JOIN ({SEED_SQL}) sd
  ON s.item_a = sd.seed_isbn OR s.item_b = sd.seed_isbn
WHERE s.similarity >= {MIN_SIMILARITY} AND s.n_pairs >= {MIN_PAIRS}
"""


def pair_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The other end of each qualifying pair containing the seed."""
    return _seed_neighbours(spark, folder).select("seed_isbn", "isbn", "similarity", "n_pairs")


PAIR_NEIGHBORS_SQL = f"""
SELECT * FROM ({_seed_similarities_sql('SELECT * FROM book_ratings')}) n
WHERE similarity >= {MIN_SIMILARITY} AND n_pairs >= {MIN_PAIRS}
"""


def ranked_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The seed's qualifying neighbours with their rank."""
    return REC.rank_neighbours(_seed_neighbours(spark, folder))


RANKED_RECOMMENDATIONS_SQL = _ranked_sql("SELECT * FROM book_ratings")


def enrich_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked neighbours with catalogue metadata and the seed's title and author."""
    ranked = REC.rank_neighbours(_seed_neighbours(spark, folder))
    books = _books_of(read_table(spark, folder, "books"), ranked, _seed(spark, folder))
    return REC.enrich(ranked, REC.dedupe_books(books))


ENRICH_RECOMMENDATIONS_SQL = _enriched_sql(RANKED_RECOMMENDATIONS_SQL)


# --- the recommender pipeline ----------------------------------------------------------


def _books_of(books: DataFrame, ranked: DataFrame, seeds: DataFrame) -> DataFrame:
    """Listings of the recommended books and the seeds only, so the rest of the catalogue is not reduced."""
    wanted = ranked.select("isbn").unionAll(seeds.select("seed_isbn")).distinct()
    return books.join(wanted, "isbn", "left_semi")


def recommend(
    ratings: DataFrame,
    readers: DataFrame,
    books: DataFrame,
    seeds: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_pairs: int = MIN_PAIRS,
    age_band: int | None = DEFAULT_BAND,
    min_rating: int = DEFAULT_MIN_RATING,
    seed: int = DEFAULT_SEED,
    constant: int | None = None,
) -> DataFrame:
    """Ranked, enriched recommendations for the seeds in ``seeds`` (column ``seed_isbn``).

    Steps, in order: impute zeros, keep raters in the age band, keep
    ratings >= ``min_rating``, co-rater cosine against each seed, both
    thresholds, rank, catalogue join.  Seeds missing from the catalogue give
    no rows; neighbours missing from it keep null metadata.
    """
    imputed = R.impute(SIM.ratings_of_co_raters(ratings, seeds), seed, constant)
    banded = R.ratings_in_band(imputed, readers, age_band)
    sims = SIM.seed_similarities(banded, seeds, min_rating)
    ranked = REC.rank_neighbours(REC.qualifying(sims, min_similarity, min_pairs))
    return REC.enrich(ranked, REC.dedupe_books(_books_of(books, ranked, seeds)), require_seed=True)


def recommend_books(spark: SparkSession, folder: str) -> DataFrame:
    """The recommender for the seed: hashed imputation, age band 2, cut 4, 0.98 and 10."""
    return recommend(
        _ratings(spark, folder),
        read_table(spark, folder, "readers"),
        read_table(spark, folder, "books"),
        _seed(spark, folder),
    )


_BAND2_IMPUTED = band_ratings_sql(IMPUTED_SQL, DEFAULT_BAND)
RECOMMEND_BOOKS_SQL = _enriched_sql(_ranked_sql(_BAND2_IMPUTED), seed_join="INNER")


def recommend_books_all_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The seed's recommendations under bands 1, 2, 3 and with no band (0), in one pass.

    Each rating is tagged with every band its rater is in plus band 0, and
    the seed-first similarity runs per (band, user).
    """
    seeds = _seed(spark, folder)
    ratings = R.impute_hashed(SIM.ratings_of_co_raters(_ratings(spark, folder), seeds), DEFAULT_SEED)
    tagged = R.with_age_bands(ratings, read_table(spark, folder, "readers"), unfiltered_band=NO_BAND)
    sims = SIM.seed_similarities(tagged, seeds, DEFAULT_MIN_RATING, keys=["age_band"])
    q = REC.qualifying(sims, MIN_SIMILARITY, MIN_PAIRS)
    ranked = REC.rank_neighbours(q, groups=("age_band", "seed_isbn"))
    cat = _catalogue(spark, folder)
    seed_known = cat.select(F.col("isbn").alias("seed_isbn"))
    out = ranked.join(seed_known, "seed_isbn", "left_semi").join(
        cat.select("isbn", "book_title", "book_author"), "isbn", "left"
    )
    return out.select(
        F.col("age_band").cast("int"), "rank", "isbn", "similarity", "n_pairs", "book_title", "book_author"
    )


RECOMMEND_BOOKS_ALL_BANDS_SQL = "\nUNION ALL\n".join(
    f"SELECT {b} AS age_band, rank, isbn, similarity, n_pairs, book_title, book_author "
    f"FROM ({_enriched_sql(_ranked_sql(src), seed_join='INNER')}) e{b}"
    for b, src in [(b, band_ratings_sql(IMPUTED_SQL, b)) for b, _, _ in AGE_BANDS] + [(NO_BAND, IMPUTED_SQL)]
)


def top_k_for_all_books(sims: DataFrame, books: DataFrame, k: int = TOP_K,
                        min_similarity: float = MIN_SIMILARITY, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Top-k enriched neighbours for every catalogue isbn from a similarity table."""
    seeds = books.select(F.col("isbn").alias("seed_isbn"))
    ranked = REC.rank_neighbours(REC.neighbours(sims, seeds, min_similarity, min_pairs), k)
    cat = REC.dedupe_books(books, ("book_title", "book_author", "year_of_publication", "publisher"))
    return ranked.join(cat.select("isbn", "book_title", "book_author"), "isbn", "left").select(
        "seed_isbn", "rank", "isbn", "similarity", "n_pairs", "book_title", "book_author"
    )


def recommend_books_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 recommendations for every catalogue book from one similarity table.

    Similarities are computed once over the imputed, band-2, positive
    ratings with the salted pair join; each book's neighbours are read from
    both ends of the table and ranked with a per-seed group limit.
    """
    ratings = R.impute_hashed(_ratings(spark, folder), DEFAULT_SEED)
    banded = R.ratings_in_band(ratings, read_table(spark, folder, "readers"), DEFAULT_BAND)
    sims = SIM.item_similarities(banded, DEFAULT_MIN_RATING, min_pairs=MIN_PAIRS)
    return top_k_for_all_books(sims, read_table(spark, folder, "books"))


def batch_sql(similarity_sql: str, k: int = TOP_K) -> str:
    return f"""
WITH s AS ({similarity_sql}),
     d AS (SELECT item_a AS seed_isbn, item_b AS isbn, similarity, n_pairs FROM s
           UNION ALL SELECT item_b, item_a, similarity, n_pairs FROM s),
     q AS (SELECT * FROM d WHERE similarity >= {MIN_SIMILARITY} AND n_pairs >= {MIN_PAIRS}
             AND seed_isbn IN (SELECT isbn FROM books)),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY seed_isbn
                 ORDER BY similarity DESC, n_pairs DESC, isbn ASC) AS INTEGER) AS rank FROM q),
     c AS ({DEDUPED_BOOKS_SQL})
SELECT r.seed_isbn, r.rank, r.isbn, r.similarity, r.n_pairs, c.book_title, c.book_author
FROM r LEFT JOIN c ON c.isbn = r.isbn WHERE r.rank <= {k}
"""


RECOMMEND_BOOKS_BATCH_SQL = batch_sql(similarities_sql(_BAND2_IMPUTED))



def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per age band (0 = no filter): catalogue books with at least one qualifying neighbour, and their share.

    One pass: ratings are imputed and tagged with every band of their rater
    plus band 0, similarities are computed per band with the salted pair
    join, and qualifying pairs are read from both ends.
    """
    ratings = R.impute_hashed(_ratings(spark, folder), DEFAULT_SEED)
    tagged = R.with_age_bands(ratings, read_table(spark, folder, "readers"), unfiltered_band=NO_BAND)
    sims = REC.qualifying(SIM.item_similarities(tagged, DEFAULT_MIN_RATING, keys=["age_band"], min_pairs=MIN_PAIRS), MIN_SIMILARITY, MIN_PAIRS)
    ends = sims.select("age_band", F.explode(F.array("item_a", "item_b")).alias("isbn")).distinct()
    catalogue = read_table(spark, folder, "books").select("isbn").distinct()
    covered = ends.join(catalogue, "isbn", "left_semi").groupBy("age_band").agg(F.count(F.lit(1)).alias("n_books"))
    n_catalogue = catalogue.agg(F.count(F.lit(1))).scalar()
    bands = spark.createDataFrame([(b,) for b in (NO_BAND, *[b for b, _, _ in AGE_BANDS])], "age_band int")
    out = bands.join(covered, "age_band", "left").select(
        F.col("age_band").cast("int"), F.coalesce("n_books", F.lit(0)).cast("bigint").alias("n_books"),
        n_catalogue.alias("n_catalogue"),
    )
    return out.withColumn("share", F.try_divide(F.col("n_books"), F.nullif(F.col("n_catalogue"), F.lit(0))))


def _coverage_sql() -> str:
    blocks = [(NO_BAND, IMPUTED_SQL)] + [(b, band_ratings_sql(IMPUTED_SQL, b)) for b, _, _ in AGE_BANDS]
    sims = "\nUNION ALL\n".join(
        f"SELECT {b} AS age_band, item_a, item_b FROM ({similarities_sql(src)}) s{b} "
        f"WHERE similarity >= {MIN_SIMILARITY} AND n_pairs >= {MIN_PAIRS}"
        for b, src in blocks
    )
    values = ", ".join(f"({b})" for b, _ in blocks)
    return f"""
WITH q AS ({sims}),
     e AS (SELECT DISTINCT age_band, isbn FROM (SELECT age_band, item_a AS isbn FROM q UNION ALL
                                                 SELECT age_band, item_b FROM q) x
           WHERE isbn IN (SELECT isbn FROM books)),
     c AS (SELECT count(DISTINCT isbn) AS n FROM books),
     b AS (SELECT * FROM (VALUES {values}) v(age_band))
SELECT CAST(b.age_band AS INTEGER) AS age_band, CAST(count(e.isbn) AS BIGINT) AS n_books,
       CAST(any_value(c.n) AS BIGINT) AS n_catalogue, count(e.isbn) / nullif(CAST(any_value(c.n) AS DOUBLE), 0) AS share
FROM b CROSS JOIN c LEFT JOIN e ON e.age_band = b.age_band GROUP BY b.age_band
"""


RECOMMENDATION_COVERAGE_SQL = _coverage_sql()


# How many of the most positively rated books get recommendations in one run.
TOP_SEEDS = 10


def recommend_top_books(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked, enriched recommendations for each of the ten most positively rated books.

    Same pipeline as ``recommend_books`` (hashed fill, age band 2, cut 4,
    0.98 and 10 co-raters) for a table of seeds at once: the seeds' ratings
    are joined to their raters' other ratings, so the work grows with the
    seeds' raters rather than with all rating pairs, and each seed's list is
    ranked on its own.
    """
    ratings = _ratings(spark, folder)
    counts = ratings.where(F.col("book_rating") >= F.lit(DEFAULT_MIN_RATING)).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("_n")
    )
    seeds = counts.orderBy(F.col("_n").desc(), F.col("isbn").asc()).limit(TOP_SEEDS).select(
        F.col("isbn").alias("seed_isbn")
    )
    return recommend(ratings, read_table(spark, folder, "readers"), read_table(spark, folder, "books"), seeds)


TOP_SEEDS_SQL = (
    f"SELECT isbn AS seed_isbn FROM book_ratings WHERE book_rating >= {DEFAULT_MIN_RATING} "
    f"GROUP BY isbn ORDER BY count(*) DESC, isbn ASC LIMIT {TOP_SEEDS}"
)
RECOMMEND_TOP_BOOKS_SQL = _enriched_sql(_ranked_sql(_BAND2_IMPUTED, TOP_SEEDS_SQL), seed_join="INNER")


def seed_recommendations_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked, enriched recommendations for every book in the table ``seed_books``, as ``recommend_books`` gives them."""
    seeds = read_table(spark, folder, "seed_books").select(F.col("isbn").alias("seed_isbn")).distinct()
    return recommend(_ratings(spark, folder), read_table(spark, folder, "readers"), read_table(spark, folder, "books"), seeds)


SEED_RECOMMENDATIONS_TABLE_SQL = _enriched_sql(
    _ranked_sql(_BAND2_IMPUTED, "SELECT DISTINCT isbn AS seed_isbn FROM seed_books"), seed_join="INNER"
)
