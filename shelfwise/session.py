"""Helpers that read settings from the caller's SparkSession.

The library never creates a session and never picks a machine-local scratch
folder: durable intermediate data (stream checkpoints, written tables) goes
under the shared folder named by ``spark.checkpoint.dir``, or, when the
session names none, under the session's warehouse folder, which a cluster
keeps on shared storage for its managed tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"
WAREHOUSE_SCRATCH = "_shelfwise_scratch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` from the session conf, else the folder set with
    ``SparkContext.setCheckpointDir``, else a scratch folder inside the
    session's warehouse folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        root = f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/{WAREHOUSE_SCRATCH}"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def pinned(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once to the session's shared scratch folder and read back.

    Later reads see the same rows whichever executors are lost meanwhile, and
    the work that made them is not repeated.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
