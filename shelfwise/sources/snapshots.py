"""Versioned table snapshots: replace a table without deleting anything.

A job writes each run of a table to a new folder ``<base>/<table>/run=<id>``
where ``<id>`` sorts by time.  Spark's commit protocol writes ``_SUCCESS``
only when the whole run is committed, so readers take the newest run folder
holding that marker: a rerun replaces the table as soon as it commits, and a
run that failed half-way is never read.  Old runs stay until an operator's
retention policy removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, base: str, table: str, run_id: str | None = None) -> str:
    """Write ``df`` as a new run of ``table`` under ``base``; returns the run folder."""
    path = f"{base.rstrip('/')}/{table}/run={run_id or new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, base: str, table: str) -> str:
    """Folder of the newest committed run of ``table`` under ``base``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{table}")
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        raise FileNotFoundError(f"no snapshot of {table!r} under {base!r}")
    runs = sorted(
        (st.getPath().getName(), st.getPath().toString())
        for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("run=")
    )
    for _, path in reversed(runs):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
            return path
    raise FileNotFoundError(f"no committed snapshot of {table!r} under {base!r}")


def read_snapshot(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The newest committed run of ``table`` under ``base``."""
    return spark.read.parquet(latest_snapshot(spark, base, table))
