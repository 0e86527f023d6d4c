"""Sittings in which a reader rates books, found from the feed of rating changes.

A session is a longest run of one reader's changes in which each happened at most
``GAP_MINUTES`` after the one before.  A change that arrives late can join two
sessions, so the stream appends a session only when no change that still counts can
reach it: changes count if they arrive within a day, which is the watermark's delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.streaming.events import ON_TIME, dedupe_events, on_time

GAP_MINUTES = 30


def rating_sessions(events: DataFrame) -> DataFrame:
    """``user_id, session_start, session_end, n_events, n_books`` of the changes that arrived in time (streaming or batch)."""
    if events.isStreaming:
        counted = on_time(events.withWatermark("event_time", ON_TIME)).dropDuplicatesWithinWatermark(["event_id"])
    else:
        counted = on_time(dedupe_events(events))
    # Windows that only touch are joined, so a change exactly one gap later is still in.
    found = counted.groupBy("user_id", F.session_window("event_time", f"{GAP_MINUTES} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.size(F.collect_set("isbn")).cast("bigint").alias("n_books")
    )
    end = F.col("w.end") - F.expr(f"INTERVAL {GAP_MINUTES} MINUTES")
    return found.select("user_id", F.col("w.start").alias("session_start"), end.alias("session_end"), "n_events", "n_books")


def close_open_sessions(spark: SparkSession, events: DataFrame, emitted: str, closed: str) -> None:
    """At the end of a finite feed, write to ``closed`` the sessions that the stream has not appended to ``emitted``."""
    done = spark.read.parquet(emitted).select("user_id", "session_start", F.lit(True).alias("done"))
    every = rating_sessions(events)
    # An anti join would be moved ahead of the grouping, where sessions are not joined yet.
    rest = every.join(done, ["user_id", "session_start"], "left").where("done is null").select(*every.columns)
    rest.write.mode("errorifexists").parquet(closed)
