"""Dense row numbers within groups, without gathering a group in one task.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts each group inside
one task.  When a group may be as large as a whole table (one seed book's
neighbours, say), ``ranked_within`` instead:

1. range-partitions the rows by ``(g, order...)`` and sorts each partition,
   so partitions hold consecutive, ordered slices of the global order;
2. stamps each row with its partition id and position
   (``monotonically_increasing_id`` keeps the position in its low 33 bits)
   and pins that by writing the stamped rows to the shared scratch folder and
   reading them back, so every later read sees the same numbering even if an
   executor is lost;
3. turns per-partition row counts -- one row per partition -- into start
   offsets, giving every row its global position;
4. subtracts the first global position of its group.

Every step is distributed; only the per-partition counts (as many rows as
partitions) and the per-group first positions are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import scratch_path

_LOW_BITS = 33


def ranked_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... inside each combination of ``groups``, in ``order``.

    ``order`` must make the order total (end with a unique column) for the
    numbering to be repeatable.  The stamped rows are written once under the
    session's shared scratch folder (``session.checkpoint_root``).
    """
    key = F.struct(*[F.col(g) for g in groups])
    keys = [F.col("_g").asc_nulls_first(), *order]
    staged = (
        df.withColumn("_g", key)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    spark = df.sparkSession
    pinned = scratch_path(spark, "ranking")
    staged.write.parquet(pinned)
    staged = spark.read.parquet(pinned)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOW_BITS)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running sum is over a constant-size table.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    indexed = staged.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_start") + local)
    first = indexed.groupBy("_g").agg(F.min("_pos").alias("_first")).withColumnRenamed("_g", "_g2")
    ranked = indexed.join(first, indexed["_g"].eqNullSafe(first["_g2"]))
    ranked = ranked.withColumn(out, (F.col("_pos") - F.col("_first") + 1).cast("int"))
    return ranked.drop("_g", "_g2", "_pid", "_mid", "_start", "_pos", "_first")
