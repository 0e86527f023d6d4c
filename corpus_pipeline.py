"""A corpus on its way to training data: four stages, each working on what the one before kept.

1. ``language``: documents whose language cannot be told are dropped.
2. ``lines``: lines that many sources share go, except where they stand first.
3. ``near_copies``: one document of each group of near copies stays.
4. ``packing``: the token ids of what is left are cut into windows.

Every stage takes ``(spark, docs, folder)`` and returns a table; all but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language, lines, near_copies, packing, tokens
from shelfwise.llm.queries import END_ID, read
from shelfwise.llm.tables import pinned

#: A document stays if its likeliest language has at least this probability.
SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with text in a language that the labelled documents teach; null texts and those without letters go."""
    model = language.fit(docs)
    return docs.where(language.predict(F.col("text"), model)["score"] >= SURE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; those that consist of nothing else go."""
    cleaned = lines.remove_boilerplate(docs).where((F.col("removed_lines") == 0) | (F.btrim("text", F.lit(lines.SPACE + "\n")) != ""))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    kept = near_copies.near_copies(docs).where("id = class_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Windows of 2048 token ids, a row for each piece of a document."""
    return packing.pack(docs.select(F.col("doc_id").alias("id"), "text"), tokens.Encoder(end_id=END_ID))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, folder), name)
    return docs
