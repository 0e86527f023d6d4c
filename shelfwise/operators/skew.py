"""Joins on keys of which a few are very common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A join task gets at most about one row in this many of the large side for one key.
SHARES = 1000


def spread_join(many: DataFrame, few: DataFrame, keys: Sequence[str], by: Sequence[str], how: str = "inner", shares: int = SHARES, counts: DataFrame | None = None) -> DataFrame:
    """``many`` joined with ``few`` on ``keys``, with the rows of very common keys spread over several tasks.

    Keys that hold more than one row in ``shares`` of ``many`` are split into
    parts by a hash of the columns ``by``, and their rows in ``few`` are
    repeated for every part.  There are fewer than ``shares`` such keys at any
    size of the table, so their list can be broadcast.  ``counts``, the keys
    with their number of rows ``n``, saves counting them; rare keys can be
    missing there.
    """
    counts = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if counts is None else counts.withColumnRenamed("n", "_n")
    total = counts.agg(F.sum("_n")).scalar()
    common = counts.where(F.col("_n") * shares > total).select(*keys, F.ceil(F.col("_n") * shares / total).alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    left = many.join(F.broadcast(common), [*keys], "left").withColumn("_part", F.pmod(F.xxhash64(*by), parts)).drop("_parts")
    right = few.join(F.broadcast(common), [*keys], "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"], how).drop("_part")
