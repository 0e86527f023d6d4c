"""Jobs about single readers: what to recommend to them, how they score and what was known of them.

Each ``run_*`` function writes its tables as new snapshots and returns their
paths; the functions of ``(spark, folder)`` run a job over the tables in
``folder`` and return its main output.  ``*_SQL`` states a result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import history as H
from shelfwise.operators import personal as P
from shelfwise.operators import recommend as REC
from shelfwise.operators import scores as SC
from shelfwise.plans.jobs import similarity_table
from shelfwise.plans.ratings import hashed_fill_sql, similarities_sql
from shelfwise.plans.recommend import DEDUPED_BOOKS_SQL, MIN_PAIRS, MIN_SIMILARITY, TOP_K
from shelfwise.plans.streams import _DEDUPED
from shelfwise.session import pinned, scratch_path
from shelfwise.sources.snapshots import new_run_id, read_snapshot, write_snapshot
from shelfwise.sources.tables import read_table
from shelfwise.streaming.events import dedupe_events


# --- recommendations for every reader ----------------------------------------------


def run_reader_recommendations(spark: SparkSession, ratings: DataFrame, books: DataFrame, out: str) -> dict[str, str]:
    """Write the similarity table and, from it, ten new books for every reader."""
    run_id = new_run_id()
    similar = write_snapshot(REC.qualifying(similarity_table(ratings, min_pairs=MIN_PAIRS), MIN_SIMILARITY, MIN_PAIRS), out, "similar_books", run_id)
    rated = pinned(P.rated_books_of_readers(ratings), "rated-books")
    found = P.recommend_to_readers(rated, spark.read.parquet(similar), TOP_K, MIN_SIMILARITY, MIN_PAIRS)
    titles = REC.dedupe_books(books).select("isbn", "book_title", "book_author")
    found = found.join(titles, "isbn", "left").select("user_id", "rank", "isbn", "similarity", "n_pairs", "liked_isbn", "book_title", "book_author")
    return {"similar_books": similar, "reader_recommendations": write_snapshot(found, out, "reader_recommendations", run_id)}


def reader_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every reader, the ten unrated books most similar to those they liked."""
    out = scratch_path(spark, "reader-recommendations")
    run_reader_recommendations(spark, read_table(spark, folder, "book_ratings"), read_table(spark, folder, "books"), out)
    return read_snapshot(spark, out, "reader_recommendations")


def reader_recommendations_sql(ratings_sql: str) -> str:
    """Recommendations for readers, without titles, from raw ratings."""
    imputed = f"SELECT user_id, isbn, {hashed_fill_sql()} AS book_rating FROM ({ratings_sql}) raw"
    return f"""
WITH i AS ({imputed}), s AS (SELECT * FROM ({similarities_sql('SELECT * FROM i')}) t
                             WHERE similarity >= {MIN_SIMILARITY} AND n_pairs >= {MIN_PAIRS}),
     e AS (SELECT item_a AS liked_isbn, item_b AS isbn, similarity, n_pairs FROM s
           UNION ALL SELECT item_b, item_a, similarity, n_pairs FROM s),
     l AS (SELECT DISTINCT user_id, isbn AS liked_isbn FROM i WHERE book_rating >= 4),
     c AS (SELECT l.user_id, e.* FROM l JOIN e USING (liked_isbn)
           WHERE NOT EXISTS (SELECT 1 FROM ({ratings_sql}) r WHERE r.user_id = l.user_id AND r.isbn = e.isbn)
           QUALIFY row_number() OVER (PARTITION BY l.user_id, e.isbn ORDER BY similarity DESC, n_pairs DESC, liked_isbn) = 1)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, n_pairs DESC, isbn) AS INTEGER) AS rank,
       isbn, similarity, n_pairs, liked_isbn
FROM c QUALIFY rank <= {TOP_K}
"""


READER_RECOMMENDATIONS_JOB_SQL = f"""
SELECT r.*, b.book_title, b.book_author
FROM ({reader_recommendations_sql('SELECT * FROM book_ratings')}) r LEFT JOIN ({DEDUPED_BOOKS_SQL}) b ON b.isbn = r.isbn
"""


# --- how good are they? --------------------------------------------------------------


def recommender_holdout(ratings: DataFrame) -> DataFrame:
    """``method, n_hidden, n_hits, hit_rate`` of recommendations for readers and of bestsellers.

    A fifth of the liked books is hidden, the recommender sees the rest, and a
    hit is a hidden book among its reader's ten.
    """
    spark = ratings.sparkSession
    training, hidden = (pinned(df, name) for df, name in zip(P.hide_ratings(ratings), ("training-ratings", "hidden-ratings")))
    similar = pinned(REC.qualifying(similarity_table(training, min_pairs=MIN_PAIRS), MIN_SIMILARITY, MIN_PAIRS), "similar-books")
    found = P.recommend_to_readers(pinned(P.rated_books_of_readers(training), "rated-books"), similar, TOP_K, MIN_SIMILARITY, MIN_PAIRS)
    hits = {"similar": hidden.join(found, ["user_id", "isbn"], "left_semi"), "popular": P.bestseller_hits(training, hidden, TOP_K)}
    n_hidden = hidden.agg(F.count(F.lit(1))).scalar()
    counted = [h.agg(F.lit(method).alias("method"), F.count(F.lit(1)).alias("n_hits")) for method, h in hits.items()]
    both = counted[0].unionAll(counted[1])
    return both.select("method", n_hidden.alias("n_hidden"), "n_hits", F.try_divide("n_hits", n_hidden).alias("hit_rate"))


def recommender_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of hidden liked books that return among ten recommendations, against bestsellers."""
    out = scratch_path(spark, "recommender-holdout")
    write_snapshot(recommender_holdout(read_table(spark, folder, "book_ratings")), out, "recommender_holdout")
    return read_snapshot(spark, out, "recommender_holdout")


_DRAWN = "CAST('0x' || substr(md5('42|' || CAST(user_id AS VARCHAR) || '|' || isbn), 1, 8) AS BIGINT) % 100 >= 80"
_HIDDEN = f"SELECT DISTINCT user_id, isbn FROM (SELECT user_id, isbn, {hashed_fill_sql()} AS r FROM book_ratings WHERE {_DRAWN}) d WHERE r >= 4"
_TRAINING = f"SELECT * FROM book_ratings b WHERE NOT EXISTS (SELECT 1 FROM ({_HIDDEN}) h WHERE h.user_id = b.user_id AND h.isbn = b.isbn)"
RECOMMENDER_HOLDOUT_JOB_SQL = f"""
WITH h AS ({_HIDDEN}), tr AS ({_TRAINING}),
     p AS (SELECT isbn, row_number() OVER (ORDER BY count(*) DESC, isbn) AS place
           FROM (SELECT isbn, {hashed_fill_sql()} AS r FROM tr) t WHERE r >= 4 GROUP BY isbn),
     k AS (SELECT DISTINCT tr.user_id, p.place FROM tr JOIN p USING (isbn)),
     hits AS (
       SELECT 'similar' AS method, count(*) AS n FROM h JOIN ({reader_recommendations_sql(_TRAINING)}) r
         ON r.user_id = h.user_id AND r.isbn = h.isbn
       UNION ALL
       SELECT 'popular', count(*) FROM h JOIN p USING (isbn)
       WHERE p.place - (SELECT count(*) FROM k WHERE k.user_id = h.user_id AND k.place < p.place) <= {TOP_K})
SELECT method, (SELECT count(*) FROM h) AS n_hidden, n AS n_hits, n / nullif((SELECT count(*) FROM h), 0) AS hit_rate FROM hits
"""


# --- predicted scores ------------------------------------------------------------------


def run_rating_prediction(spark: SparkSession, ratings: DataFrame, out: str) -> dict[str, str]:
    """Learn from four fifths of the scores, predict the others, and write the error beside that of the mean score."""
    run_id = new_run_id()
    scores = SC.explicit_scores(ratings).select("user_id", "isbn", "book_rating")
    model = SC.ScoreModel(scores.where(~SC.is_test()))
    path = write_snapshot(model.predict(scores.where(SC.is_test())), out, "rating_predictions", run_id)
    error = lambda p: F.sqrt(F.avg((p - F.col("book_rating")) ** 2))
    errors = spark.read.parquet(path).agg(error(F.col("prediction")).alias("rmse"), error(model.middle).alias("rmse_of_mean"), F.count(F.lit(1)).alias("n_scores"))
    return {"rating_predictions": path, "rating_prediction_errors": write_snapshot(errors, out, "rating_prediction_errors", run_id)}


def rating_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The expected score of every hidden score, from readers' and books' other scores."""
    out = scratch_path(spark, "rating-prediction")
    run_rating_prediction(spark, read_table(spark, folder, "book_ratings"), out)
    return read_snapshot(spark, out, "rating_predictions")


# --- what was known when -----------------------------------------------------------------


def rating_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every known rating with the period in which it was the known one."""
    out = scratch_path(spark, "rating-history")
    write_snapshot(H.rating_history(dedupe_events(read_table(spark, folder, "rating_events"))), out, "rating_history")
    return read_snapshot(spark, out, "rating_history")


_KNOWN = f"""
SELECT * FROM ({_DEDUPED}) d
QUALIFY row(event_time, event_id) = max(row(event_time, event_id)) OVER (PARTITION BY user_id, isbn ORDER BY arrival_time)
"""
_PERIODS = f"SELECT *, arrival_time AS known_from, lead(arrival_time) OVER (PARTITION BY user_id, isbn ORDER BY arrival_time) AS known_to FROM ({_KNOWN}) k"
RATING_HISTORY_JOB_SQL = f"SELECT user_id, isbn, book_rating, event_id, event_time, known_from, known_to FROM ({_PERIODS}) p WHERE book_rating IS NOT NULL"


def rating_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every new score with what was known of its reader and its book just before it arrived."""
    out = scratch_path(spark, "rating-features")
    events = pinned(dedupe_events(read_table(spark, folder, "rating_events")), "events")
    found = H.score_features(read_table(spark, folder, "book_ratings"), events)
    write_snapshot(found, out, "rating_features")
    return read_snapshot(spark, out, "rating_features")


def _known_scores_sql(key: str, name: str) -> str:
    """Number and mean of the scores known before each event for its ``key``, by looking each of them up."""
    return f"""
SELECT n.event_id, CAST(count(s.r) AS BIGINT) AS {name}_scores, avg(s.r) AS {name}_mean
FROM new n LEFT JOIN scores s ON s.{key} = n.{key} AND s.known_from < n.arrival_time
  AND (s.known_to IS NULL OR s.known_to >= n.arrival_time)
GROUP BY n.event_id
"""


RATING_FEATURES_JOB_SQL = f"""
WITH d AS ({_DEDUPED}), new AS (SELECT * FROM d WHERE book_rating BETWEEN 1 AND 10),
     f AS (SELECT user_id, isbn, min(arrival_time) AS first FROM d GROUP BY user_id, isbn),
     scores AS (
       SELECT user_id, isbn, book_rating AS r, known_from, known_to FROM ({_PERIODS}) p WHERE book_rating BETWEEN 1 AND 10
       UNION ALL
       SELECT b.user_id, b.isbn, b.book_rating, TIMESTAMP '0001-01-01 00:00:00', f.first
       FROM book_ratings b LEFT JOIN f ON f.user_id = b.user_id AND f.isbn = b.isbn WHERE b.book_rating BETWEEN 1 AND 10)
SELECT n.event_id, n.user_id, n.isbn, n.book_rating, r.reader_scores, r.reader_mean, b.book_scores, b.book_mean
FROM new n JOIN ({_known_scores_sql('user_id', 'reader')}) r USING (event_id) JOIN ({_known_scores_sql('isbn', 'book')}) b USING (event_id)
"""
