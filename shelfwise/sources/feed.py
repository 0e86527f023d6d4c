"""Parsing of delivered CSV files, one row per text line.

Input rows are ``(file_name, line_no, line)``.  Each line is cleaned (one
leading byte-order mark and one trailing carriage return dropped),
classified as blank, header or data, and split into fields with a CSV
grammar expressed as a Java regular expression: a field is either quoted
(``"..."`` with ``""`` standing for one quote) or free of quotes and
separators.  Lines that do not fit the grammar have unbalanced quotes.

Everything is built-in column expressions (``regexp_extract_all``,
``transform``), so parsing runs inside whole-stage code generation and
scales with the number of lines.  Valid lines become typed rows; every other
non-blank, non-header line goes to a quarantine with a reason.

``read_delivered_files`` turns real files into the same line rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# The Unicode byte-order mark some exporters put before the first line.
BOM = "\ufeff"

# Column order of a sales delivery, as named in its header line.
SALES_HEADER = (
    "Rank",
    "Name",
    "Platform",
    "Year",
    "Genre",
    "Publisher",
    "NA_Sales",
    "EU_Sales",
    "JP_Sales",
    "Other_Sales",
)
# Sales header names mapped to the listing's columns.
SALES_COLUMNS = {
    "rank": "sale_id",
    "name": "name",
    "platform": "platform",
    "year": "year",
    "genre": "genre",
    "publisher": "publisher",
    "na_sales": "na_sales",
    "eu_sales": "eu_sales",
    "jp_sales": "jp_sales",
    "other_sales": "other_sales",
}
SALES_FIGURES = ("na_sales", "eu_sales", "jp_sales", "other_sales")

# Column order of a ratings delivery, as named in its header line.
RATINGS_HEADER = ("User-ID", "ISBN", "Book-Rating")

SALES_PREFIX = "incoming/sales/"
RATINGS_PREFIX = "incoming/ratings/"

_DIGITS = r"^[0-9]+\z"
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def _field_pattern(sep: str) -> str:
    # Possessive repeats: a field of any length is matched without a stack of choices to go back to.
    return rf'"(?:[^"]++|"")*+"|[^{re.escape(sep)}"]*+'


def tokenize(lines: DataFrame, sep: str) -> DataFrame:
    """Add ``text`` (cleaned line), ``blank``, ``well_formed`` and ``fields`` (unquoted) columns."""
    field = _field_pattern(sep)
    s = re.escape(sep)
    grammar = rf"^(?:{field})(?:{s}(?:{field}))*+\z"
    no_bom = F.when(F.col("line").startswith(BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    staged = lines.withColumn("_nobom", no_bom)
    text = F.when(F.col("_nobom").endswith("\r"), F.expr("substring(_nobom, 1, length(_nobom) - 1)")).otherwise(
        F.col("_nobom")
    )
    staged = staged.withColumn("text", text).drop("_nobom")
    raw = F.regexp_extract_all(F.concat(F.lit(sep), F.col("text")), F.lit(rf"{s}({field})"), 1)
    unquote = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )
    return staged.select(
        "*",
        (F.trim(F.col("text")) == "").alias("blank"),
        F.col("text").rlike(grammar).alias("well_formed"),
        unquote.alias("fields"),
    )


def _header_match(fields: Column, names: Sequence[str]) -> Column:
    """True when the unquoted fields are the header names in some order, ignoring case."""
    lowered = F.array_sort(F.transform(fields, lambda f: F.lower(f)))
    expected = F.array(*[F.lit(n.lower()) for n in sorted(n.lower() for n in names)])
    return lowered == expected


def _quarantine(rows: DataFrame, reason: Column) -> DataFrame:
    return rows.where(reason.isNotNull()).select(
        "file_name", "line_no", F.col("line").alias("line"), reason.alias("reason")
    )


def parse_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales rows and quarantined lines from sales delivery lines.

    Headers bind fields to columns by name (ignoring case).  The nearest
    header above a line decides its column order, the file's first header
    that of lines above it; a file without one uses the standard order.  A data line is valid with exactly 10 fields, balanced
    quotes, a Rank of decimal digits and figures that are empty or plain
    decimals.  Empty fields are null; text is kept as delivered.
    """
    tok = tokenize(lines, ",")
    is_header = F.col("well_formed") & _header_match(F.col("fields"), SALES_HEADER)
    tok = tok.withColumn("is_header", is_header)
    # Of a file's headers, only those that change the order matter.
    above = F.lag("names").over(Window.partitionBy("file_name").orderBy("line_no"))
    headers = tok.where("is_header").select("file_name", "line_no", F.transform("fields", lambda f: F.lower(f)).alias("names"))
    headers = headers.withColumn("above", above).where(~F.col("names").eqNullSafe(F.col("above")))
    headers = headers.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("line_no", "names"))).alias("_headers"))
    standard = F.array(*[F.lit(n.lower()) for n in SALES_HEADER])
    data = tok.where(~F.col("blank") & ~F.col("is_header")).join(headers, "file_name", "left")
    nearest = F.get(F.filter("_headers", lambda h: h["line_no"] < F.col("line_no")), F.size(F.filter("_headers", lambda h: h["line_no"] < F.col("line_no"))) - 1)
    data = data.withColumn("_header", F.coalesce(nearest["names"], F.get("_headers", F.lit(0))["names"], standard))
    hdr = F.col("_header")

    def field(name: str) -> Column:
        pos = F.array_position(hdr, F.lit(name))
        value = F.element_at(F.col("fields"), pos.cast("int"))
        return F.when(pos > 0, F.when(value != "", value))

    values = {SALES_COLUMNS[n.lower()]: field(n.lower()) for n in SALES_HEADER}
    rank_ok = values["sale_id"].rlike(_DIGITS) & values["sale_id"].try_cast("bigint").isNotNull()
    figures_ok = F.lit(True)
    for c in SALES_FIGURES:
        figures_ok = figures_ok & (values[c].isNull() | values[c].rlike(_PLAIN_DECIMAL))
    reason = (
        F.when(~F.col("well_formed"), F.lit("unbalanced quotes"))
        .when(F.size("fields") != len(SALES_HEADER), F.lit("wrong field count"))
        .when(~F.coalesce(rank_ok, F.lit(False)), F.lit("rank is not an integer"))
        .when(~figures_ok, F.lit("regional figure is not a decimal"))
    )
    checked = data.withColumn("_reason", reason)
    valid = checked.where(F.col("_reason").isNull()).select(
        "file_name",
        "line_no",
        values["sale_id"].cast("bigint").alias("sale_id"),
        *[values[c].alias(c) for c in ("name", "platform", "year", "genre", "publisher")],
        *[values[c].cast("double").alias(c) for c in SALES_FIGURES],
    )
    return valid, _quarantine(checked, F.col("_reason"))


def parse_ratings_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ratings and quarantined lines from semicolon-separated rating lines.

    A data line is valid with exactly 3 fields, balanced quotes, a User-ID of
    decimal digits, a non-empty ISBN (kept exactly) and a Book-Rating that is
    an integer 0..10 written in digits.  Nothing is deduplicated.
    """
    tok = tokenize(lines, ";")
    header_text = ";".join(n.lower() for n in RATINGS_HEADER)
    is_header = F.lower(F.regexp_replace(F.col("text"), '"', "")) == F.lit(header_text)
    data = tok.where(~F.col("blank") & ~is_header)
    uid, isbn, score = (F.element_at("fields", i) for i in (1, 2, 3))
    uid_ok = uid.rlike(_DIGITS) & uid.try_cast("bigint").isNotNull()
    score_int = score.try_cast("int")
    score_ok = score.rlike(_DIGITS) & (score_int >= 0) & (score_int <= 10)
    reason = (
        F.when(~F.col("well_formed"), F.lit("unbalanced quotes"))
        .when(F.size("fields") != len(RATINGS_HEADER), F.lit("wrong field count"))
        .when(~F.coalesce(uid_ok, F.lit(False)), F.lit("user id is not an integer"))
        .when(isbn == "", F.lit("empty isbn"))
        .when(~F.coalesce(score_ok, F.lit(False)), F.lit("rating is not an integer from 0 to 10"))
    )
    checked = data.withColumn("_reason", reason)
    valid = checked.where(F.col("_reason").isNull()).select(
        "file_name",
        "line_no",
        uid.cast("bigint").alias("user_id"),
        isbn.alias("isbn"),
        score_int.alias("book_rating"),
    )
    return valid, _quarantine(checked, F.col("_reason"))


def delivered_lines(feed: DataFrame, prefix: str) -> DataFrame:
    """Feed rows of the files under ``prefix``."""
    return feed.where(F.col("file_name").startswith(prefix))


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """``(path, block, line)``: the lines of text files, and the offset of the block that each was read from."""
    # Only line feeds part lines; a carriage return before one is for the parser to judge.
    lines = reader.format("text").option("lineSep", "\n").load(path)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from ``text_lines``, counting from 1 in every file.

    Large files are read in blocks by many tasks.  A block's lines have
    consecutive ids, so its first id and the lines of the blocks before it
    give every line its number; only one row per block is grouped and summed.
    """
    stamped = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = stamped.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return stamped.join(blocks, ["path", "block"]).select(
        F.col("path").alias("file_name"), (F.col("at") + F.col("shift")).alias("line_no"), "line"
    )


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` as ``(file_name, line_no, line)`` rows."""
    return number_lines(text_lines(spark.read, path))
