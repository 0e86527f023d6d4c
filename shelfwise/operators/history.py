"""What was known when: periods of ratings, and figures of readers and books at the moment of an event.

The feed tells each change with the moment it happened and the moment it arrived.
At any time the known rating of a reader's book is the latest change among those
that have arrived, so a change that arrives after a later one never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["user_id", "isbn"]
#: Running sums are kept within stretches of this length, and over the sums of whole stretches.
STRETCH = "hour"
#: Stands before every event.
START = "0001-01-01 00:00:00"


def known_periods(events: DataFrame) -> DataFrame:
    """``events`` (one row per event) that were the known one for some time, with ``known_from`` and ``known_to``.

    Removals are included: they end a period and have one themselves.
    ``known_to`` is null while nothing has taken an event's place.  Of events
    that arrive together only the latest can become known.
    """
    event = F.struct("event_time", "event_id")
    so_far = Window.partitionBy(*KEY).orderBy("arrival_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("_latest", F.max(event).over(so_far)).where(event == F.col("_latest")).drop("_latest")
    following = F.lead("arrival_time").over(Window.partitionBy(*KEY).orderBy("arrival_time"))
    return known.withColumns({"known_from": F.col("arrival_time"), "known_to": following})


def rating_history(events: DataFrame) -> DataFrame:
    """Every known rating with its period."""
    known = known_periods(events).where("book_rating is not null")
    return known.select(*KEY, "book_rating", "event_id", "event_time", "known_from", "known_to")


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The rows of ``rating_history`` that were known at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def score_changes(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id, isbn, at, n, total``: how the number and the sum of known scores change, and when.

    ``snapshot`` holds the ratings known before the feed; the first event of a
    reader's book takes the place of all its rows.  Only ratings from 1 to 10
    are scores.
    """
    score = F.col("book_rating").between(1, 10)
    before = snapshot.where(score).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("book_rating").alias("total"))
    replaced = before.join(events.groupBy(*KEY).agg(F.min("arrival_time").alias("at")), KEY)
    known = known_periods(events).where(score)
    one = lambda sign: (F.lit(sign).cast("bigint").alias("n"), (F.col("book_rating") * sign).cast("bigint").alias("total"))
    return (
        before.select(*KEY, F.lit(START).cast("timestamp").alias("at"), "n", "total")
        .unionAll(replaced.select(*KEY, "at", -F.col("n"), -F.col("total")))
        .unionAll(known.select(*KEY, "known_from", *one(1)))
        .unionAll(known.where("known_to is not null").select(*KEY, "known_to", *one(-1)))
    )


def known_before(changes: DataFrame, events: DataFrame, key: str, name: str) -> DataFrame:
    """``event_id, <name>_scores, <name>_mean``: what ``changes`` before each event's arrival add up to for its ``key``.

    A key can have a tenth of all rows, so its sums run within one stretch of
    time, and once more over one row for each stretch.
    """
    stretch = F.date_trunc(STRETCH, "at").alias("stretch")
    asked = events.select(F.col(key).alias("key"), F.col("arrival_time").alias("at"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("total"), "event_id")
    told = changes.groupBy(F.col(key).alias("key"), "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("event_id", F.lit(None).cast("bigint"))
    rows = asked.unionAll(told.select("key", "at", "n", "total", "event_id")).select("*", stretch)
    whole = told.groupBy("key", stretch).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    asked_in = asked.select("key", stretch, F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("total")).distinct()
    whole = whole.unionAll(asked_in).groupBy("key", "stretch").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("key", "stretch", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("total_before"))
    # At one moment events come before changes, as those that arrive together do not see each other.
    inside = Window.partitionBy("key", "stretch").orderBy("at", F.col("event_id").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumns({"n": F.sum("n").over(inside), "total": F.sum("total").over(inside)}).where("event_id is not null")
    found = summed.join(whole, ["key", "stretch"])
    n, total = (F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in ("n", "total"))
    return found.select("event_id", n.cast("bigint").alias(f"{name}_scores"), F.try_divide(total.cast("double"), n).alias(f"{name}_mean"))


def score_features(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Every new score in ``events`` (one row per event) with the known scores of its reader and its book before it arrived."""
    scores = events.where(F.col("book_rating").between(1, 10)).select("event_id", "user_id", "isbn", "book_rating", "arrival_time")
    changes = score_changes(snapshot, events)
    told = scores.drop("arrival_time")
    for key, name in (("user_id", "reader"), ("isbn", "book")):
        told = told.join(known_before(changes, scores, key, name), "event_id")
    return told
