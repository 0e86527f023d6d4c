"""Rating-table queries: imputation, filters, profiles and the similarity table.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame
over the ``book_ratings``, ``readers`` and ``books`` tables in the folder.
Parameters keep their documented defaults.  ``*_SQL`` constants state the
same results in plain SQL over views of those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import AGE_BANDS
from shelfwise.operators import ratings as R
from shelfwise.operators import similarity as SIM
from shelfwise.operators.sketches import heavy_hitters
from shelfwise.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_BAND = 2
DEFAULT_MIN_RATING = 4
# A single run of the original fill: every implicit zero becomes this score.
DEFAULT_CONSTANT = 7


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_ratings")


def _readers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readers")


# --- SQL fragments shared with the recommendation queries -------------------


def hashed_fill_sql(seed: int = DEFAULT_SEED) -> str:
    h = f"CAST('0x' || substr(md5('{seed}|' || CAST(user_id AS VARCHAR) || '|' || isbn), 1, 8) AS BIGINT)"
    return f"CASE WHEN book_rating = 0 THEN CAST(1 + {h} % 10 AS INTEGER) ELSE book_rating END"


IMPUTED_SQL = f"SELECT user_id, isbn, {hashed_fill_sql()} AS book_rating FROM book_ratings"

_TRIMMED_AGE = r"regexp_replace(age, '^\s+|\s+$', '', 'g')"
_AGE_YEARS = (
    f"floor(CAST(CASE WHEN regexp_full_match({_TRIMMED_AGE}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    f"THEN {_TRIMMED_AGE} END AS DECIMAL(38,10)))"
)


def band_condition_sql(band: int) -> str:
    lo, hi = {b: (lo, hi) for b, lo, hi in AGE_BANDS}[band]
    return f"coalesce(age = 'NULL' OR ({_AGE_YEARS} > {lo} AND {_AGE_YEARS} <= {hi}), false)"


def band_ratings_sql(ratings_sql: str, band: int) -> str:
    return (
        f"SELECT * FROM ({ratings_sql}) br WHERE br.user_id IN "
        f"(SELECT user_id FROM readers WHERE {band_condition_sql(band)})"
    )


def cosine_sql(xy: str, xx: str, yy: str) -> str:
    raw = f"{xy} / sqrt(CAST({xx} AS DOUBLE) * CAST({yy} AS DOUBLE))"
    return f"CAST(round(CAST(CAST({raw} AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE)"


def pairs_sql(ratings_sql: str, min_rating: int = DEFAULT_MIN_RATING) -> str:
    return f"""
SELECT a.user_id, a.isbn AS item_a, b.isbn AS item_b, a.book_rating AS rating_a, b.book_rating AS rating_b
FROM (SELECT * FROM ({ratings_sql}) r1 WHERE book_rating >= {min_rating}) a
JOIN (SELECT * FROM ({ratings_sql}) r2 WHERE book_rating >= {min_rating}) b
  ON a.user_id = b.user_id AND a.isbn < b.isbn
"""


def moments_sql(ratings_sql: str, min_rating: int = DEFAULT_MIN_RATING) -> str:
    return f"""
SELECT item_a, item_b,
       CAST(sum(CAST(rating_a AS BIGINT) * rating_b) AS BIGINT) AS sum_xy,
       CAST(sum(CAST(rating_a AS BIGINT) * rating_a) AS BIGINT) AS sum_xx,
       CAST(sum(CAST(rating_b AS BIGINT) * rating_b) AS BIGINT) AS sum_yy,
       CAST(count(*) AS BIGINT) AS n_pairs
FROM ({pairs_sql(ratings_sql, min_rating)}) p GROUP BY item_a, item_b
"""


def similarities_sql(ratings_sql: str, min_rating: int = DEFAULT_MIN_RATING) -> str:
    return f"""
SELECT item_a, item_b, {cosine_sql('sum_xy', 'sum_xx', 'sum_yy')} AS similarity, n_pairs
FROM ({moments_sql(ratings_sql, min_rating)}) m
"""


# --- imputation and filters -----------------------------------------------------


def impute_ratings_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with implicit zeros replaced by md5-seeded scores 1..10 (seed 42)."""
    return R.impute_hashed(_ratings(spark, folder), DEFAULT_SEED)


IMPUTE_RATINGS_HASHED_SQL = IMPUTED_SQL


def impute_ratings_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with implicit zeros replaced by one constant (7)."""
    return R.impute_constant(_ratings(spark, folder), DEFAULT_CONSTANT)


IMPUTE_RATINGS_CONSTANT_SQL = (
    f"SELECT user_id, isbn, CASE WHEN book_rating = 0 THEN {DEFAULT_CONSTANT} ELSE book_rating END AS book_rating "
    "FROM book_ratings"
)


def positive_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings at or above 4, as stored."""
    return R.positive(_ratings(spark, folder), DEFAULT_MIN_RATING)


POSITIVE_RATINGS_SQL = f"SELECT * FROM book_ratings WHERE book_rating >= {DEFAULT_MIN_RATING}"


def readers_in_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Readers in age band 2 (20 < age <= 40, or the unknown-age token)."""
    return R.readers_in_band(_readers(spark, folder), DEFAULT_BAND).select("user_id", "age")


READERS_IN_AGE_BAND_SQL = f"SELECT user_id, age FROM readers WHERE {band_condition_sql(DEFAULT_BAND)}"


def ratings_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings whose rater is in age band 2."""
    return R.ratings_in_band(_ratings(spark, folder), _readers(spark, folder), DEFAULT_BAND)


RATINGS_BY_AGE_BAND_SQL = band_ratings_sql("SELECT * FROM book_ratings", DEFAULT_BAND)


# --- pairs and similarity ----------------------------------------------------------


def co_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of one user's positive ratings on two different books."""
    kept = R.positive(_ratings(spark, folder), DEFAULT_MIN_RATING)
    return SIM.co_rating_pairs(kept)


CO_RATING_PAIRS_SQL = pairs_sql("SELECT * FROM book_ratings")


def pair_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per book pair: co-rater sums of x*y, x*x, y*y and the pair count."""
    kept = R.positive(_ratings(spark, folder), DEFAULT_MIN_RATING)
    return SIM.pair_moments(SIM.co_rating_pairs(kept))


PAIR_MOMENTS_SQL = moments_sql("SELECT * FROM book_ratings")


def item_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """The full item-item cosine table over raw positive ratings."""
    return SIM.item_similarities(_ratings(spark, folder), DEFAULT_MIN_RATING)


ITEM_SIMILARITIES_SQL = similarities_sql("SELECT * FROM book_ratings")


def item_neighbor_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity table as a symmetric directed edge list."""
    return SIM.neighbor_edges(SIM.item_similarities(_ratings(spark, folder), DEFAULT_MIN_RATING))


ITEM_NEIGHBOR_EDGES_SQL = f"""
WITH s AS ({ITEM_SIMILARITIES_SQL})
SELECT item_a AS isbn, item_b AS neighbor, similarity, n_pairs FROM s
UNION ALL
SELECT item_b AS isbn, item_a AS neighbor, similarity, n_pairs FROM s
"""


def similarities_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The recommender's similarity table for bands 1, 2 and 3 in one pass.

    Ratings are imputed, tagged with each band their rater is in, and the
    pair join runs per (band, user).
    """
    imputed = R.impute_hashed(_ratings(spark, folder), DEFAULT_SEED)
    tagged = R.with_age_bands(imputed, _readers(spark, folder))
    return SIM.item_similarities(tagged, DEFAULT_MIN_RATING, keys=["age_band"])


SIMILARITIES_BY_AGE_BAND_SQL = "\nUNION ALL\n".join(
    f"SELECT {b} AS age_band, * FROM ({similarities_sql(band_ratings_sql(IMPUTED_SQL, b))}) s{b}"
    for b, _, _ in AGE_BANDS
)


# --- profiles -----------------------------------------------------------------------


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per rating value."""
    return R.rating_distribution(_ratings(spark, folder))


RATING_DISTRIBUTION_SQL = """
SELECT book_rating, CAST(count(*) AS BIGINT) AS n_ratings,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM book_ratings) AS share
FROM book_ratings GROUP BY book_rating
"""


def book_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: ratings, zeros, positives, distinct raters, mean explicit score."""
    return R.book_rating_counts(_ratings(spark, folder), DEFAULT_MIN_RATING)


BOOK_RATING_COUNTS_SQL = f"""
SELECT isbn, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(*) FILTER (WHERE book_rating = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE book_rating >= {DEFAULT_MIN_RATING}) AS BIGINT) AS n_positive,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_raters,
       avg(book_rating) FILTER (WHERE book_rating BETWEEN 1 AND 10) AS mean_explicit
FROM book_ratings GROUP BY isbn
"""


def user_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater: kept positive rows and co-rating pairs contributed."""
    return R.user_pair_counts(_ratings(spark, folder), DEFAULT_MIN_RATING)


USER_PAIR_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM book_ratings WHERE book_rating >= {DEFAULT_MIN_RATING}),
     n AS (SELECT user_id, count(*) AS n_kept FROM k GROUP BY user_id),
     p AS (SELECT a.user_id, count(*) AS n_pairs FROM k a JOIN k b ON a.user_id = b.user_id AND a.isbn < b.isbn
           GROUP BY a.user_id)
SELECT n.user_id, CAST(n.n_kept AS BIGINT) AS n_kept, CAST(coalesce(p.n_pairs, 0) AS BIGINT) AS n_pairs
FROM n LEFT JOIN p ON n.user_id = p.user_id
"""


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings pointing at a missing book or a missing reader."""
    return R.orphan_ratings(_ratings(spark, folder), read_table(spark, folder, "books"), _readers(spark, folder))


ORPHAN_RATINGS_SQL = """
SELECT user_id, isbn, book_rating,
       isbn NOT IN (SELECT isbn FROM books) AS missing_book,
       user_id NOT IN (SELECT user_id FROM readers) AS missing_reader
FROM book_ratings
WHERE isbn NOT IN (SELECT isbn FROM books) OR user_id NOT IN (SELECT user_id FROM readers)
"""


def repeated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """(user, isbn) keys rated more than once, and whether the repeats disagree."""
    return R.repeated_ratings(_ratings(spark, folder))


REPEATED_RATINGS_SQL = """
SELECT user_id, isbn, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT book_rating) AS BIGINT) AS n_values,
       min(book_rating) AS min_rating, max(book_rating) AS max_rating,
       count(DISTINCT book_rating) > 1 AS conflicting
FROM book_ratings GROUP BY user_id, isbn HAVING count(*) > 1
"""


def readers_age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readers, unknown-age readers and ratings per age band."""
    return R.age_band_counts(_readers(spark, folder), _ratings(spark, folder))


READERS_AGE_BAND_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT {b} AS age_band,
       (SELECT CAST(count(*) AS BIGINT) FROM readers WHERE {band_condition_sql(b)}) AS n_readers,
       (SELECT CAST(count(*) AS BIGINT) FROM readers WHERE {band_condition_sql(b)} AND age = 'NULL') AS n_unknown,
       (SELECT CAST(count(*) AS BIGINT) FROM book_ratings WHERE user_id IN
           (SELECT user_id FROM readers WHERE {band_condition_sql(b)})) AS n_ratings"""
    for b, _, _ in AGE_BANDS
)


# --- approximate ----------------------------------------------------------------------


def approx_distinct_raters_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, a HyperLogLog estimate of distinct raters and the exact row count."""
    return R.approx_distinct_raters(_ratings(spark, folder))


def approx_top_rated_books(spark: SparkSession, folder: str) -> DataFrame:
    """About the 100 books with the most positive ratings, from a one-pass mergeable sketch."""
    kept = R.positive(_ratings(spark, folder), DEFAULT_MIN_RATING)
    return heavy_hitters(kept, "isbn", capacity=10_000, limit=100).select(
        "isbn", F.col("est").alias("est_positive")
    )


def reader_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per reader country (last part of the location): readers, ratings, positive ratings and share."""
    return R.country_report(_readers(spark, folder), _ratings(spark, folder), DEFAULT_MIN_RATING)


READER_COUNTRY_REPORT_SQL = f"""
WITH l AS (SELECT user_id, nullif(lower(trim(string_split(location, ',')[-1])), '') AS country FROM readers),
     u AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE book_rating >= {DEFAULT_MIN_RATING}) AS p
           FROM book_ratings GROUP BY user_id)
SELECT country, CAST(count(*) AS BIGINT) AS n_readers, CAST(coalesce(sum(u.n), 0) AS BIGINT) AS n_ratings,
       CAST(coalesce(sum(u.p), 0) AS BIGINT) AS n_positive,
       coalesce(sum(u.p), 0) / nullif(CAST(coalesce(sum(u.n), 0) AS DOUBLE), 0) AS positive_share
FROM l LEFT JOIN u ON l.user_id = u.user_id GROUP BY country
"""
