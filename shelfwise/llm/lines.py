"""Removal of boilerplate lines: lines that stand on many different sites.

How many sites a line is on is estimated with one HyperLogLog sketch per line,
which partial aggregation merges, so a line on every page of every site costs
no more than any other.  Where the estimate is close to the threshold, the
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned
from shelfwise.operators.skew import spread_join

#: Estimates this close to the threshold, as a share of it, are followed by an exact count.
NEAR = 0.25
SPACE = " \t\r\f\v\u00a0"


def repeated_lines(documents: DataFrame, min_sites: int) -> DataFrame:
    """``(line, id, place, site)`` of lines with text that occur often enough to be on ``min_sites`` sites."""
    each = documents.select("id", "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    each = each.withColumn("line", F.btrim("line", F.lit(SPACE))).where("line <> ''").select(F.xxhash64("line").alias("line"), "id", "place", "site")
    often = pinned(each.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites), "line-counts")
    return pinned(spread_join(each, often.select("line"), ["line"], by=["id", "place"], how="left_semi", counts=often), "repeated-lines")


def boilerplate(repeated: DataFrame, min_sites: int) -> DataFrame:
    """``(line, sites, first)``: the lines on at least ``min_sites`` sites and the first place of each."""
    sketched = repeated.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"), F.min(F.struct("id", "place")).alias("first"))
    sketched = pinned(sketched, "line-sketches")
    close = F.abs(F.col("sites") - min_sites) <= NEAR * min_sites
    sites = spread_join(repeated, sketched.where(close).select("line"), ["line"], by=["id", "place"], how="left_semi").where("site is not null").select("line", "site").distinct()
    exact = sites.groupBy("line").agg(F.count("*").alias("sites")).join(sketched.select("line", "first"), "line")
    return sketched.where(~close).unionByName(exact).where(F.col("sites") >= min_sites)


def remove_boilerplate(documents: DataFrame, id_col: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = 10) -> DataFrame:
    """``(row, text, removed_lines)``: every document without the lines that ``min_sites`` sites share.

    ``row`` holds the document's columns as they were.  Every line that is
    not blank counts, however short, without the white space around it.  Its
    first occurrence, by document id and place, stays, so no text is lost from
    the corpus as a whole.  A null text stays null; a null site counts as none;
    rows that share an id are treated alike.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    repeated = repeated_lines(documents.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(site).alias("site")), min_sites)
    shared = boilerplate(repeated, min_sites).select("line", "first")
    gone = spread_join(repeated, shared, ["line"], by=["id", "place"]).where(F.struct("id", "place") != F.col("first"))
    gone = gone.groupBy("id").agg(F.collect_set("place").alias("gone"))
    marked = rows.join(gone, "id", "left").withColumn("lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda place: F.get("lines", place)), "\n")
    return marked.select("row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
