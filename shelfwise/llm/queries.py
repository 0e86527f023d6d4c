"""The corpus operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe,
    chat,
    exact_copies,
    infill,
    language,
    language_model,
    lines,
    near_copies,
    packing,
    token_files,
    tokens,
    vector_codes,
    vectors,
)
from shelfwise.session import scratch_path
from shelfwise.sources.tables import table_path

#: The id that ends a document in packed windows and token files.
END_ID = 1


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and confidence of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in windows of 2048 token ids."""
    documents = read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return packing.pack(documents, tokens.Encoder(end_id=END_ID)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset", "continues"
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and describe what is read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_ids(read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), tokens.Encoder(end_id=END_ID), path)
    return token_files.read_ids(spark, path).select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair encode every document and decode it again; checksums of both."""
    found = read(spark, folder, "documents").select("doc_id", bpe.there_and_back(F.col("text")).alias("found")).select("doc_id", "found.ids", "found.text")
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles in legal order, rendered turn by turn."""
    return chat.repair(read(spark, folder, "conversations")).withColumnRenamed("conversation", "conv_id")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and whether it is the one to keep."""
    found = near_copies.near_copies(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good, against the whole corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("id"), F.lit(True).alias("target")).distinct()
    corpora = documents.select(F.col("doc_id").alias("id"), F.lit(True).alias("background")).join(good, "id", "left")
    scored = language_model.score(documents, corpora)
    return scored.select(F.col("id").alias("doc_id"), F.col("difference").alias("score"), "target_loss", "background_loss", F.col("tokens").alias("n_tokens"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label: links, component and which vector to keep."""
    found = vectors.near_vectors(read(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    return lines.remove_boilerplate(read(spark, folder, "documents")).select("row.doc_id", "text", "removed_lines")


def encoded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of the embeddings, their squared errors and the sum of those errors for each label."""
    found, books = vector_codes.vector_codes(read(spark, folder, "embeddings"))
    errors = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    told = found.join(errors, F.col("label").eqNullSafe(F.col("of")))
    books_sha256 = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return told.select(F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books_sha256).alias("codebooks_sha256"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with equal text."""
    found = exact_copies.exact_copies(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document as a fill-in-the-middle text and of the document put together from it again."""
    found = read(spark, folder, "documents").select("doc_id", infill.fill_in_middle(F.col("text"), infill.draws(F.col("doc_id"))).alias("found"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id",
        F.col("found.tokens").alias("n"),
        "found.form",
        "found.prefix_chars",
        "found.middle_chars",
        digest(F.col("found.text")).alias("output_sha256"),
        digest(infill.restore(F.col("found.text"), F.col("found.form"))).alias("restored_sha256"),
    )
