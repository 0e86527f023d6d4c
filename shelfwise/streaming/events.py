"""Structured Streaming over the rating-change feed.

The feed holds one row per rating change ``(event_id, user_id, isbn,
book_rating, event_time, arrival_time)``; a null rating removes the rating.
Rows arrive in ``arrival_time`` order, may be redelivered unchanged (same
event_id) and may arrive long after they happened.

Every job here reads the feed as a stream, keeps its progress in a
checkpoint folder, and writes to output folders whose commit protocol makes
a restarted query neither lose nor repeat a micro-batch:

* append-only outputs use Spark's file sink (its metadata log records which
  batch wrote which files);
* outputs that change existing rows (the merged ratings, per-book counts,
  the similarity table) are *merge-on-read logs*: each micro-batch writes one
  folder ``batch=<id>`` (skipped when a replay finds it already committed),
  and readers resolve the log to the current table.  Resolution is an
  aggregate -- latest event per key, or the sum of additive deltas -- so it
  is independent of micro-batch boundaries, and ``compact`` can fold any
  prefix of batches into one ``compacted=<id>`` folder that readers then
  start from.

Redelivered events are dropped with ``dropDuplicatesWithinWatermark`` on an
``arrival_time`` watermark: copies share their arrival time, so the state
holds only ids seen within the delay.  The watermark never drops a first
delivery, since the feed arrives in arrival-time order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import ratings as R
from shelfwise.operators import similarity as SIM
from shelfwise.sources.tables import RATING_EVENTS

KEY = ["user_id", "isbn"]
# How long a redelivered copy may trail its first delivery.
REDELIVERY_DELAY = "1 day"
# Events arriving later than this after they happened are left out of the
# windowed counts and written to the late-event audit table instead.
ON_TIME = "24 hours"
ON_TIME_SECONDS = 24 * 3600
WINDOW = "1 hour"


# --- sources and runners ----------------------------------------------------------


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating-change feed at ``path`` (a folder of part files, or one file) as a streaming DataFrame."""
    reader = spark.readStream.schema(RATING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    if found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(found).isFile():
        # A stream reads folders only: read the file's own folder, and there just this file.
        return reader.option("pathGlobFilter", found.getName()).parquet(found.getParent().toString())
    return reader.parquet(path)


def dedupe_events(events: DataFrame, delay: str = REDELIVERY_DELAY) -> DataFrame:
    """Drop redelivered copies of an event id (streaming or batch)."""
    if events.isStreaming:
        return events.withWatermark("arrival_time", delay).dropDuplicatesWithinWatermark(["event_id"])
    return events.dropDuplicates(["event_id"])


def lateness_seconds() -> Column:
    """Whole seconds between an event happening and arriving, rounded down."""
    micros = F.unix_micros(F.col("arrival_time")) - F.unix_micros(F.col("event_time"))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def run_append(stream: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Run ``stream`` to the end of its available input, appending to a parquet file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(out).awaitTermination()


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` to the end of its available input, handing each micro-batch to ``handle``."""
    (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, log: str, prefix: str) -> dict[int, str]:
    """Id -> one committed folder named ``<prefix>=<id>_<attempt>`` in ``log``."""
    root, fs = _fs(spark, log)
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(prefix + "=")):
            continue
        path = st.getPath().toString()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
            out.setdefault(int(name[len(prefix) + 1:].split("_")[0]), path)
    return out


def _committed_batches(spark: SparkSession, log: str) -> dict[int, str]:
    """Batch id -> one committed folder of that batch in ``log``."""
    return _committed(spark, log, "batch")


def _live(spark: SparkSession, log: str) -> tuple[int | None, list[str]]:
    """The folders that make up a log now: its newest compaction, then later batches.

    Returns ``(compacted_through, paths)``.
    """
    compactions = _committed(spark, log, "compacted")
    through = max(compactions) if compactions else None
    paths = [compactions[through]] if through is not None else []
    for batch_id, path in sorted(_committed_batches(spark, log).items()):
        if through is None or batch_id > through:
            paths.append(path)
    return through, paths


def write_batch(df: DataFrame, log: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``log`` once.

    Each attempt writes a new folder ``batch=<id>_<attempt>``; a replayed
    batch whose earlier attempt committed (or that a compaction already
    folded in) is skipped, and an attempt that failed before committing is
    never read.  Nothing is deleted.
    """
    spark = df.sparkSession
    through, _ = _live(spark, log)
    if batch_id in _committed_batches(spark, log) or (through is not None and batch_id <= through):
        return
    if partition_by:
        # Rows of a folder come together, so that not every task writes a file into each; large folders are split.
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{log.rstrip('/')}/batch={batch_id}_{uuid.uuid4().hex[:12]}")


def read_log(spark: SparkSession, log: str, schema) -> DataFrame:
    """The current rows of a merge-on-read log (empty when nothing is committed yet)."""
    _, paths = _live(spark, log)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_log_buckets(spark: SparkSession, log: str, schema, buckets: list[int] | None = None) -> DataFrame:
    """The current rows of a log written partitioned by ``_bucket``, limited to ``buckets``.

    The bucket folders are chosen by listing, so only the wanted buckets are
    opened; the result has the log's columns without ``_bucket``.
    """
    wanted = None if buckets is None else {f"_bucket={b}" for b in buckets}
    dirs = []
    for path in _live(spark, log)[1]:
        root, fs = _fs(spark, path)
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("_bucket=") and (wanted is None or name in wanted):
                dirs.append(st.getPath().toString())
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def compact_log(
    current: DataFrame, log: str, partition_by: list[str] | None = None
) -> None:
    """Fold a log's current rows (already reduced by the caller) into one ``compacted`` folder.

    ``current`` must be the log's resolved rows -- the same aggregate the
    readers apply -- so readers see the same table afterwards.  The folder
    is named after the newest batch it covers; older folders stay in place
    and are no longer read.
    """
    spark = current.sparkSession
    through, paths = _live(spark, log)
    batches = _committed_batches(spark, log)
    newest = max(batches) if batches else None
    if newest is None or (through is not None and newest <= through):
        return
    writer = current.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{log.rstrip('/')}/compacted={newest}_{uuid.uuid4().hex[:12]}")


# --- append-only outputs ----------------------------------------------------------------


def deduplicated(events: DataFrame) -> DataFrame:
    """The feed with one row per event id; nothing is dropped for lateness."""
    return dedupe_events(events).select(*RATING_EVENTS.fieldNames())


def late_events(events: DataFrame, limit_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Events that arrived more than ``limit_seconds`` after they happened, with their lateness."""
    over = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) > F.lit(limit_seconds * 1_000_000)
    # Filtered first, so that only the ids of late events are remembered.
    late = dedupe_events(events.where(over)).withColumn("lateness_seconds", lateness_seconds())
    return late.select(*RATING_EVENTS.fieldNames(), "lateness_seconds")


def on_time(events: DataFrame, limit_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    ok = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) <= F.lit(limit_seconds * 1_000_000)
    return events.where(ok)


def _window_counts(events: DataFrame) -> DataFrame:
    r = F.col("book_rating")
    return events.groupBy("isbn", F.window("event_time", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(r.isNull()).alias("n_removals"),
        F.count_if(r >= 4).alias("n_positive"),
    ).select("isbn", F.col("w.start").alias("window_start"), "n_events", "n_removals", "n_positive")


def windowed_counts(events: DataFrame) -> DataFrame:
    """Per isbn and hour of event time: events, removals and positive ratings, on-time events only.

    Streaming input gets one ``event_time`` watermark equal to the on-time
    limit, ahead of both stateful steps (redelivery dedupe and the window
    aggregate), so a window is emitted (append mode) exactly when no event
    that can still count in it may arrive.  An on-time event is never behind
    the watermark: the feed arrives in arrival order and no event happens
    after it arrives.
    """
    if events.isStreaming:
        counted = on_time(events.withWatermark("event_time", ON_TIME)).dropDuplicatesWithinWatermark(["event_id"])
    else:
        counted = on_time(dedupe_events(events))
    return _window_counts(counted)


def close_open_windows(spark: SparkSession, events: DataFrame, emitted: str, closed: str) -> None:
    """At the end of a finite feed, write the windows the watermark has not closed yet.

    Windows in ``emitted`` (the stream's output) are final; the rest are
    computed from the batch feed and written to ``closed``, so the two
    folders together hold every window.
    """
    done = spark.read.parquet(emitted).select("isbn", "window_start")
    rest = windowed_counts(events).join(done, ["isbn", "window_start"], "left_anti")
    rest.write.mode("errorifexists").parquet(closed)


# --- merge-on-read: ratings table -----------------------------------------------------------


def _latest(events: DataFrame) -> DataFrame:
    """Per (user_id, isbn), the winning event: largest event_time, then largest event_id."""
    best = F.max(F.struct("event_time", "event_id", "book_rating")).alias("w")
    return events.groupBy(*KEY).agg(best).select(
        *KEY, F.col("w.book_rating").alias("book_rating"), F.col("w.event_id").alias("event_id"),
        F.col("w.event_time").alias("event_time"),
    )


CHANGE_SCHEMA = "user_id bigint, isbn string, book_rating int, event_id bigint, event_time timestamp"
# Rows of the merge's own snapshot copy and change log carry a user bucket, the
# folder partition that lets a micro-batch read only the users it touches.  Their
# number follows from the size of the starting table, within these bounds.
BUCKET_ROWS = 2_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 8, 4096
# Logs that do not say their number of buckets were written with this one.
UNSTORED_BUCKETS = 32
SNAPSHOT_SCHEMA = "user_id bigint, isbn string, book_rating int"


def user_bucket(n: int) -> Column:
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(n)).cast("int")


def merged_ratings(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The ratings table after applying change events to a snapshot.

    Keys with events get their winning event's rating as one row (or no
    row when it is a removal); other keys keep their snapshot rows, repeats
    included.  ``source`` tells which.
    """
    latest = _latest(changes)
    kept = snapshot.select(*KEY, "book_rating").join(latest.select(*KEY), KEY, "left_anti")
    snap = kept.select(
        *KEY, "book_rating", F.lit("snapshot").alias("source"),
        F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("timestamp").alias("event_time"),
    )
    ev = latest.where(F.col("book_rating").isNotNull()).select(
        *KEY, "book_rating", F.lit("event").alias("source"), "event_id", "event_time"
    )
    return snap.unionByName(ev)


def ratings_as_of(events: DataFrame, as_of: str) -> DataFrame:
    """Each (user, isbn)'s rating as known at ``as_of`` (events that had arrived by then)."""
    # Redelivered copies need no extra step: the latest event is the same with or without them.
    seen = events.where(F.col("arrival_time") <= F.to_timestamp(F.lit(as_of)))
    latest = _latest(seen)
    return latest.where(F.col("book_rating").isNotNull()).select(*KEY, "book_rating", "event_id", "event_time")


class RatingsMerge:
    """Stream rating changes into a merge-on-read ratings table under ``base``.

    ``base/snapshot`` is a one-time copy of the starting table and
    ``base/changes`` holds, per micro-batch, each touched key's winning event
    within the batch; both are partitioned by a hash bucket of ``user_id``.
    ``table()`` resolves snapshot + changes.  Optional followers keep derived
    tables current per batch; they open only the bucket folders of the users
    a micro-batch touches, so a small micro-batch reads a few buckets rather
    than the whole snapshot.
    """

    def __init__(self, spark: SparkSession, snapshot: DataFrame, base: str):
        self.spark = spark
        self.source = snapshot.select(*KEY, "book_rating")
        self.base = base.rstrip("/")
        self.snapshot_log = f"{self.base}/snapshot"
        self.changes_log = f"{self.base}/changes"
        self.followers: list[Callable[[DataFrame, int], None]] = []

    @cached_property
    def buckets(self) -> int:
        """Number of user buckets, chosen once and stored beside the logs that it divides."""
        log = f"{self.base}/buckets"
        if not _committed_batches(self.spark, log):
            if _live(self.spark, self.snapshot_log)[1] or _live(self.spark, self.changes_log)[1]:
                n = UNSTORED_BUCKETS
            else:
                n = min(max(self.source.count() // BUCKET_ROWS, FEWEST_BUCKETS), MOST_BUCKETS)
            write_batch(self.spark.range(1).select(F.lit(n).alias("n")), log, -1)
        return read_log(self.spark, log, "n int").head()["n"]

    def initialise(self) -> None:
        """Copy the starting table, bucketed by user (once; a rerun finds it committed)."""
        bucketed = self.source.withColumn("_bucket", user_bucket(self.buckets))
        write_batch(bucketed, self.snapshot_log, -1, ["_bucket"])

    @property
    def snapshot(self) -> DataFrame:
        """The starting table (the bucketed copy once ``initialise`` has run)."""
        if not _committed_batches(self.spark, self.snapshot_log):
            return self.source
        return read_log_buckets(self.spark, self.snapshot_log, SNAPSHOT_SCHEMA)

    def changes(self) -> DataFrame:
        return read_log_buckets(self.spark, self.changes_log, CHANGE_SCHEMA)

    def table(self) -> DataFrame:
        return merged_ratings(self.snapshot, self.changes())

    def before_after(self, scope: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Current rows of the keys (or users) in ``scope`` before and after applying ``touched``.

        ``scope`` has the key columns or just ``user_id``; only the bucket
        folders of the users in scope are read from the snapshot copy and
        the change log.
        """
        self.initialise()
        on = scope.columns
        # At most ``buckets`` distinct values: a bounded list of folders to open.
        hit = [r[0] for r in scope.select(user_bucket(self.buckets)).distinct().collect()]
        snap = read_log_buckets(self.spark, self.snapshot_log, SNAPSHOT_SCHEMA, hit).join(scope, on, "left_semi")
        prior = read_log_buckets(self.spark, self.changes_log, CHANGE_SCHEMA, hit).join(scope, on, "left_semi")
        before = merged_ratings(snap, prior).select(*KEY, "book_rating")
        after = merged_ratings(snap, prior.unionByName(touched.select(*prior.columns))).select(*KEY, "book_rating")
        return before, after

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        touched = _latest(batch.select(*KEY, "book_rating", "event_id", "event_time"))
        if self.followers:
            touched = touched.persist()  # each of them reads it several times
        # Followers see the table before this batch's changes are committed.
        for follow in self.followers:
            follow(touched, batch_id)
        write_batch(touched.withColumn("_bucket", user_bucket(self.buckets)), self.changes_log, batch_id, ["_bucket"])
        touched.unpersist()

    def compact(self) -> None:
        """Fold the change log into one folder: each key's winning event so far."""
        current = _latest(self.changes()).withColumn("_bucket", user_bucket(self.buckets))
        compact_log(current, self.changes_log, ["_bucket"])

    def run(self, events: DataFrame, checkpoint: str) -> None:
        if self.followers:
            # Followers read touched users by bucket; the plain merge only
            # needs the starting table when the final table is resolved.
            self.initialise()
        run_batches(dedupe_events(events), checkpoint, self.handle)


# --- followers: derived tables kept current per batch --------------------------------------------


def _contribution(rows: DataFrame) -> DataFrame:
    """Per (isbn, user): current rows, positive rows -- the unit a change replaces."""
    r = F.col("book_rating")
    return rows.groupBy("isbn", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(r >= 4).alias("p")
    )


COUNT_DELTA_SCHEMA = "isbn string, d_ratings bigint, d_positive bigint, d_readers bigint"


class PositiveCounts:
    """Per-isbn counts of current ratings, positive ratings and positive readers.

    Each batch writes signed deltas: for every touched (user, isbn), minus
    its contribution before the batch and plus its contribution after.  The
    counts are the sums of all deltas, so a changed or removed rating
    retracts what it added.  The log starts with the snapshot's counts.
    """

    def __init__(self, merge: RatingsMerge):
        self.merge = merge
        self.log = f"{merge.base}/positive_counts"
        merge.followers.append(self.handle)

    def _deltas(self, rows: DataFrame, sign: int) -> DataFrame:
        c = _contribution(rows)
        return c.select(
            "isbn",
            (F.col("n") * sign).alias("d_ratings"),
            (F.col("p") * sign).alias("d_positive"),
            (F.when(F.col("p") > 0, 1).otherwise(0) * sign).cast("bigint").alias("d_readers"),
        )

    def initialise(self) -> None:
        write_batch(self._deltas(self.merge.snapshot, 1), self.log, -1)

    def handle(self, touched: DataFrame, batch_id: int) -> None:
        before, after = self.merge.before_after(touched.select(*KEY), touched)
        delta = self._deltas(before, -1).unionByName(self._deltas(after, 1))
        summed = delta.groupBy("isbn").agg(*[F.sum(c).alias(c) for c in ("d_ratings", "d_positive", "d_readers")])
        write_batch(summed, self.log, batch_id)

    def compact(self) -> None:
        """Fold the delta log into one folder of per-isbn sums."""
        d = read_log(self.merge.spark, self.log, COUNT_DELTA_SCHEMA)
        compact_log(d.groupBy("isbn").agg(*[F.sum(c).alias(c) for c in ("d_ratings", "d_positive", "d_readers")]), self.log)

    def table(self) -> DataFrame:
        d = read_log(self.merge.spark, self.log, COUNT_DELTA_SCHEMA)
        s = d.groupBy("isbn").agg(
            F.sum("d_ratings").alias("n_ratings"),
            F.sum("d_positive").alias("n_positive"),
            F.sum("d_readers").alias("n_readers_positive"),
        )
        return s.where(F.col("n_ratings") > 0)


MOMENT_DELTA_SCHEMA = "item_a string, item_b string, sum_xy bigint, sum_xx bigint, sum_yy bigint, n_pairs bigint"


class SimilarityRefresh:
    """The recommender's similarity table kept current from the change stream.

    Pair moments are sums over co-rating pairs, so a changed rating replaces
    exactly its pairs with its reader's other ratings: each batch writes the
    moments of those pairs after the batch minus those before it.  The table is the
    sum of all deltas (starting with the snapshot's moments), with pairs
    whose count returns to 0 gone -- equal to a batch recompute.
    """

    def __init__(self, merge: RatingsMerge, impute_seed: int = 42, min_rating: int = 4):
        self.merge = merge
        self.impute_seed = impute_seed
        self.min_rating = min_rating
        self.log = f"{merge.base}/pair_moments"
        merge.followers.append(self.handle)

    def _kept(self, ratings: DataFrame) -> DataFrame:
        return R.impute_hashed(ratings, self.impute_seed).where(F.col("book_rating") >= F.lit(self.min_rating))

    def initialise(self) -> None:
        write_batch(SIM.pair_moments(SIM.co_rating_pairs(self._kept(self.merge.snapshot))), self.log, -1)

    def handle(self, touched: DataFrame, batch_id: int) -> None:
        before, after = self.merge.before_after(touched.select("user_id").distinct(), touched)
        keys = touched.select(*KEY)
        gone = before.join(keys, KEY, "left_semi").withColumn("sign", F.lit(-1))
        come = after.join(keys, KEY, "left_semi").withColumn("sign", F.lit(1))
        # Both sides of the pairs are read several times.
        same = self._kept(before.join(keys, KEY, "left_anti")).persist()
        changed = self._kept(gone.unionByName(come)).persist()
        pairs = SIM.changed_pairs(same, changed, ["sign"])
        sums = ("sum_xy", "sum_xx", "sum_yy", "n_pairs")
        delta = SIM.pair_moments(pairs, ["sign"]).groupBy("item_a", "item_b").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in sums])
        # An event can repeat the rating that it replaces.
        write_batch(delta.where(reduce(or_, [F.col(c) != 0 for c in sums])), self.log, batch_id)
        same.unpersist()
        changed.unpersist()

    def compact(self) -> None:
        """Fold the delta log into one folder of per-pair sums; pairs with no co-rater left drop out."""
        d = read_log(self.merge.spark, self.log, MOMENT_DELTA_SCHEMA)
        sums = d.groupBy("item_a", "item_b").agg(*[F.sum(c).alias(c) for c in ("sum_xy", "sum_xx", "sum_yy", "n_pairs")])
        compact_log(sums.where(F.col("n_pairs") != 0), self.log)

    def table(self) -> DataFrame:
        d = read_log(self.merge.spark, self.log, MOMENT_DELTA_SCHEMA)
        m = d.groupBy("item_a", "item_b").agg(
            *[F.sum(c).alias(c) for c in ("sum_xy", "sum_xx", "sum_yy", "n_pairs")]
        ).where(F.col("n_pairs") > 0)
        return SIM.similarities_from_moments(m)


# --- batch reports over the feed ------------------------------------------------------------------

# Lateness buckets as (label, upper bound in seconds, inclusive); the last is open-ended.
LATENESS_BUCKETS: tuple[tuple[str, int | None], ...] = (
    ("<=2m", 120),
    ("<=1h", 3600),
    ("<=24h", 86400),
    ("<=7d", 604800),
    (">7d", None),
)


def lateness_report(events: DataFrame) -> DataFrame:
    """Events per lateness bucket, share of all events and the largest lateness in whole seconds."""
    micros = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    bucket = None
    for label, upper in LATENESS_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            cond = micros <= F.lit(upper * 1_000_000)
            bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    ev = dedupe_events(events).select(bucket.alias("bucket"), lateness_seconds().alias("secs"))
    per = ev.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_events"), F.max("secs").alias("max_lateness_seconds"))
    spark = events.sparkSession
    all_buckets = spark.createDataFrame([(b, i) for i, (b, _) in enumerate(LATENESS_BUCKETS)], "bucket string, _o int")
    joined = all_buckets.join(per, "bucket", "left").select(
        "bucket", "_o", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"), "max_lateness_seconds"
    )
    # Five rows: the total is a window over a constant-size table.
    total = F.sum("n_events").over(Window.partitionBy())
    return joined.select(
        "bucket", "n_events", F.try_divide(F.col("n_events"), total).alias("share"), "max_lateness_seconds"
    )
