"""Structured Streaming over a folder where delivery files land.

The lines of each new file are numbered and parsed with the same rules as in
the batch ingest, a large file by many tasks; valid rows and quarantined
lines are appended per micro-batch to merge-on-read logs (see
``streaming.events.write_batch``), so a replayed micro-batch adds nothing.
Spark's file source records every file it has handed out in the checkpoint:
a restart does not reread finished files, and a file that shows up again
under the same name is not read twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import feed
from shelfwise.streaming.events import read_log, run_batches, write_batch

RATINGS_SCHEMA = "file_name string, line_no bigint, user_id bigint, isbn string, book_rating int"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def incoming_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of the files landing anywhere under ``folder`` as a stream (see ``feed.text_lines``)."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("maxFilesPerTrigger", int(max_files_per_trigger))
    return feed.text_lines(reader, folder)


def name_after(segment: str) -> Callable[[Column], Column]:
    """Names a file by its path from ``segment`` on."""
    return lambda path: F.regexp_extract(path, f"({re.escape(segment)}.*)$", 1)


class RatingFilesIngest:
    """Append valid ratings and quarantined lines of each arriving rating file.

    ``name`` gives a file's reported name from its path.  By default it starts
    at ``incoming/`` (as in ``incoming/ratings/...``), so names do not depend on
    where the landing folder is mounted.
    """

    def __init__(self, spark: SparkSession, out: str, name: Callable[[Column], Column] = name_after("incoming/")):
        self.spark = spark
        self.out = out.rstrip("/")
        self.name = name

    def handle(self, lines: DataFrame, batch_id: int) -> None:
        numbered = feed.number_lines(lines)
        valid, bad = feed.parse_ratings_lines(numbered.withColumn("file_name", self.name(F.col("file_name"))))
        write_batch(valid, f"{self.out}/ratings", batch_id)
        write_batch(bad, f"{self.out}/quarantine", batch_id)

    def run(self, folder: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
        run_batches(incoming_lines(self.spark, folder, max_files_per_trigger), checkpoint, self.handle)

    def ratings(self) -> DataFrame:
        return read_log(self.spark, f"{self.out}/ratings", RATINGS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_log(self.spark, f"{self.out}/quarantine", QUARANTINE_SCHEMA)
