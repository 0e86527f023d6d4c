"""One-pass approximate summaries that stay small at any input size.

``heavy_hitters`` is a mergeable Misra-Gries summary (Agarwal et al.,
"Mergeable Summaries", PODS 2012).  Each task folds its rows into at most
``capacity`` counters with vectorised pandas over Arrow batches; the
per-task summaries (at most ``capacity`` rows each) are merged with an
ordinary Spark aggregate and a bounded top-k.  No exact count of
every key is ever materialised.

Guarantee: with summed per-task decrements ``delta`` (at most
N / (capacity + 1)), each reported key's estimate satisfies
``c <= est <= c + delta``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarise_partition(key: str, capacity: int):
    def run(batches):
        acc = pd.Series(dtype="int64")
        dec = 0
        for pdf in batches:
            vc = pdf[key].value_counts()
            acc = acc.add(vc, fill_value=0).astype("int64")
            if len(acc) > capacity:
                d = int(acc.nlargest(capacity + 1).iloc[-1])
                acc = acc[acc > d] - d
                dec += d
        out = pd.DataFrame({key: acc.index.astype(object), "count": acc.values.astype("int64")})
        out["is_meta"] = False
        meta = pd.DataFrame({key: [None], "count": [int(dec)], "is_meta": [True]})
        yield pd.concat([out, meta], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, key: str, capacity: int = 10_000, limit: int = 100) -> DataFrame:
    """Up to ``limit`` most frequent values of ``key`` with over-estimates ``est``.

    ``est`` never under-counts and over-counts by at most
    ``N / (capacity + 1)`` where N is the row count.
    """
    key_type = df.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("count", T.LongType()),
            T.StructField("is_meta", T.BooleanType()),
        ]
    )
    parts = df.select(key).mapInPandas(_summarise_partition(key, capacity), schema)
    # One aggregate over summaries and decrement rows (the decrement rows
    # form the single group is_meta = true).  The bounded top-(limit + 1)
    # keeps that group first, so the whole query is one pass over the input.
    agg = parts.groupBy("is_meta", key).agg(F.sum("count").alias("count"))
    top = agg.orderBy(F.col("is_meta").desc(), F.col("count").desc(), F.col(key).asc()).limit(limit + 1)
    # A key loses at most its task's decrement in each task, so adding the
    # summed decrements turns the merged under-count into an over-count.
    # The window spans at most limit + 1 rows.
    delta = F.max(F.when(F.col("is_meta"), F.col("count"))).over(Window.partitionBy())
    est = top.select(key, "is_meta", (F.col("count") + F.coalesce(delta, F.lit(0))).cast("bigint").alias("est"))
    return est.where(~F.col("is_meta")).select(key, "est")
