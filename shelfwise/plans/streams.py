"""Rating-feed queries: streaming jobs run to the end of the feed, and batch reports.

Each streaming function reads ``rating_events`` under the folder as a
stream, runs it with ``availableNow`` into fresh output and checkpoint
folders under the session's shared checkpoint folder, and returns the final
table.  The ``*_SQL`` constants state that final table in plain SQL over the
whole feed; the stream must equal it whatever its micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.ratings import hashed_fill_sql, similarities_sql
from shelfwise.session import scratch_path
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming import events as EV
from shelfwise.streaming import sessions as SE

# The moment ``ratings_as_of`` reconstructs by default.
AS_OF = "2026-02-15T00:00:00Z"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return EV.event_stream(spark, table_path(folder, "rating_events"))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_events")


# The feed with one row per event id; times as plain UTC timestamps.
_DEDUPED = (
    "SELECT event_id, user_id, isbn, book_rating, timezone('UTC', event_time) AS event_time, "
    "timezone('UTC', arrival_time) AS arrival_time FROM rating_events "
    "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1"
)
_LATENESS_US = "(epoch_us(arrival_time) - epoch_us(event_time))"


def rating_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The feed streamed once into an append-only table, one row per event id."""
    out, ckpt = scratch_path(spark, "events-dedup"), scratch_path(spark, "events-dedup-ckpt")
    EV.run_append(EV.deduplicated(_stream(spark, folder)), out, ckpt)
    return spark.read.parquet(out)


RATING_EVENTS_DEDUP_SQL = _DEDUPED


def late_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    """Audit table of events that arrived more than a day after they happened."""
    out, ckpt = scratch_path(spark, "late-events"), scratch_path(spark, "late-events-ckpt")
    EV.run_append(EV.late_events(_stream(spark, folder)), out, ckpt)
    return spark.read.parquet(out)


LATE_RATING_EVENTS_SQL = f"""
SELECT *, CAST(floor({_LATENESS_US} / 1000000) AS BIGINT) AS lateness_seconds
FROM ({_DEDUPED}) e WHERE {_LATENESS_US} > CAST({EV.ON_TIME_SECONDS} AS BIGINT) * 1000000
"""


def rating_events_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-book event counts of on-time events, emitted as windows close.

    At the end of the (finite) feed the windows still open are closed from
    the batch feed, so the result holds every window.
    """
    base = scratch_path(spark, "event-windows")
    emitted, closed = f"{base}/emitted", f"{base}/closed_at_end"
    EV.run_append(EV.windowed_counts(_stream(spark, folder)), emitted, f"{base}/checkpoint")
    EV.close_open_windows(spark, _events(spark, folder), emitted, closed)
    return spark.read.parquet(emitted).unionByName(spark.read.parquet(closed))


RATING_EVENTS_WINDOWED_COUNTS_SQL = f"""
SELECT isbn, time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE book_rating IS NULL) AS BIGINT) AS n_removals,
       CAST(count(*) FILTER (WHERE book_rating >= 4) AS BIGINT) AS n_positive
FROM ({_DEDUPED}) e WHERE {_LATENESS_US} <= CAST({EV.ON_TIME_SECONDS} AS BIGINT) * 1000000
GROUP BY 1, 2
"""


def _merge(spark: SparkSession, folder: str) -> EV.RatingsMerge:
    return EV.RatingsMerge(spark, read_table(spark, folder, "book_ratings"), scratch_path(spark, "ratings-merge"))


def rating_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table after streaming every change into it."""
    merge = _merge(spark, folder)
    merge.run(_stream(spark, folder), f"{merge.base}/checkpoint")
    return merge.table()


_WINNERS = f"""
SELECT * FROM ({_DEDUPED}) d
QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY event_time DESC, event_id DESC) = 1
"""
RATING_EVENTS_MERGE_SQL = f"""
WITH w AS ({_WINNERS})
SELECT r.user_id, r.isbn, r.book_rating, 'snapshot' AS source, CAST(NULL AS BIGINT) AS event_id,
       CAST(NULL AS TIMESTAMP) AS event_time
FROM book_ratings r WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = r.user_id AND w.isbn = r.isbn)
UNION ALL
SELECT user_id, isbn, book_rating, 'event' AS source, event_id, event_time FROM w WHERE book_rating IS NOT NULL
"""


def stream_book_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, current ratings, positive ratings and positive readers, kept up to date from the stream."""
    merge = _merge(spark, folder)
    counts = EV.PositiveCounts(merge)
    counts.initialise()
    merge.run(_stream(spark, folder), f"{merge.base}/checkpoint")
    return counts.table()


STREAM_BOOK_POSITIVE_COUNTS_SQL = f"""
SELECT isbn, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(*) FILTER (WHERE book_rating >= 4) AS BIGINT) AS n_positive,
       CAST(count(DISTINCT user_id) FILTER (WHERE book_rating >= 4) AS BIGINT) AS n_readers_positive
FROM ({RATING_EVENTS_MERGE_SQL}) m GROUP BY isbn
"""


def similarity_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The recommender's similarity table kept current while the changes stream in."""
    merge = _merge(spark, folder)
    sims = EV.SimilarityRefresh(merge)
    sims.initialise()
    merge.run(_stream(spark, folder), f"{merge.base}/checkpoint")
    return sims.table()


SIMILARITY_STREAM_REFRESH_SQL = similarities_sql(
    f"SELECT user_id, isbn, {hashed_fill_sql()} AS book_rating FROM ({RATING_EVENTS_MERGE_SQL}) m"
)


def ratings_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each reader's rating of each book as known at 2026-02-15T00:00:00Z, from the feed alone."""
    return EV.ratings_as_of(_events(spark, folder), AS_OF)


RATINGS_AS_OF_SQL = f"""
SELECT user_id, isbn, book_rating, event_id, event_time FROM (
  SELECT * FROM ({_DEDUPED}) d WHERE arrival_time <= TIMESTAMP '2026-02-15 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY event_time DESC, event_id DESC) = 1
) w WHERE book_rating IS NOT NULL
"""


def rating_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per lateness bucket with share and largest lateness."""
    return EV.lateness_report(_events(spark, folder))


def _lateness_sql() -> str:
    whens = " ".join(
        f"WHEN {_LATENESS_US} <= CAST({upper} AS BIGINT) * 1000000 THEN '{label}'"
        for label, upper in EV.LATENESS_BUCKETS
        if upper is not None
    )
    last = EV.LATENESS_BUCKETS[-1][0]
    values = ", ".join(f"('{label}')" for label, _ in EV.LATENESS_BUCKETS)
    return f"""
WITH e AS (SELECT CASE {whens} ELSE '{last}' END AS bucket,
                  CAST(floor({_LATENESS_US} / 1000000) AS BIGINT) AS secs FROM ({_DEDUPED}) d),
     b AS (SELECT * FROM (VALUES {values}) v(bucket))
SELECT b.bucket, CAST(count(e.bucket) AS BIGINT) AS n_events,
       count(e.bucket) / (SELECT CAST(count(*) AS DOUBLE) FROM e) AS share,
       max(e.secs) AS max_lateness_seconds
FROM b LEFT JOIN e ON e.bucket = b.bucket GROUP BY b.bucket
"""


RATING_LATENESS_REPORT_SQL = _lateness_sql()


def rating_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings in which readers rated books, appended as they close; those open at the end of the feed are closed then."""
    base = scratch_path(spark, "rating-sessions")
    emitted, closed = f"{base}/emitted", f"{base}/closed_at_end"
    EV.run_append(SE.rating_sessions(_stream(spark, folder)), emitted, f"{base}/checkpoint")
    SE.close_open_sessions(spark, _events(spark, folder), emitted, closed)
    return spark.read.parquet(emitted).unionByName(spark.read.parquet(closed))


RATING_SESSIONS_STREAM_SQL = f"""
WITH e AS (SELECT * FROM ({_DEDUPED}) d WHERE {_LATENESS_US} <= CAST({EV.ON_TIME_SECONDS} AS BIGINT) * 1000000),
     g AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL {SE.GAP_MINUTES} MINUTE THEN 0 ELSE 1 END AS new
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT isbn) AS BIGINT) AS n_books
FROM s GROUP BY user_id, session
"""
