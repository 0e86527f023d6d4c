"""Sales-listing operators: worldwide totals, regional totals and leaders.

Figures are doubles holding values with two decimals.  Every sum is taken in
exact decimal arithmetic (``functions.exprs.FIGURE_DECIMAL``) and rounded half
up to two places only at the end, so results do not depend on how Spark
splits and merges partial sums across tasks.

Grouped results use plain ``groupBy`` aggregates, which Spark computes with a
map-side partial aggregation before the shuffle: a genre or year holding a
third of all rows still shuffles only one partial row per task.  "Best row of
a group" questions use ``max(struct(...))`` for the same reason instead of a
window that would pull a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.functions.exprs import (
    REGIONS,
    as_decimal,
    exact_sum,
    region_leader,
    round_half_up,
)

REGION_COLUMNS: tuple[str, ...] = tuple(c for _, c in REGIONS)


def row_total(cols: Sequence[str] = REGION_COLUMNS) -> Column:
    """A row's worldwide total as an exact decimal rounded to 2 places (null if any figure is null)."""
    return F.round(exact_sum(cols), 2)


def with_global_sales(df: DataFrame, out: str = "global_sales") -> DataFrame:
    """Add (or replace) the rounded worldwide total of the four regional figures."""
    return df.withColumn(out, row_total().cast("double"))


def with_best_region(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``best_sales`` and ``best_region``: the largest regional figure and its region.

    Ties go to the first region in the fixed priority order; an all-null row
    has a null ``best_sales`` and the last region's label.
    """
    best, label = region_leader(prefix)
    return df.withColumn("best_sales", best).withColumn("best_region", label)


def region_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rounded regional totals per group; null groups are groups of their own."""
    aggs = [round_half_up(F.sum(as_decimal(c)), 2).alias(c) for c in REGION_COLUMNS]
    return df.groupBy(*keys).agg(*aggs)


def region_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regional totals per group plus the best region and its total."""
    return with_best_region(region_totals(df, keys))


def period_totals(df: DataFrame, period: str | Sequence[str] = "year", out: str = "global_sales") -> DataFrame:
    """Per period (or any grouping), the exact sum of the rows' rounded worldwide totals, rounded to 2 places."""
    keys = [period] if isinstance(period, str) else list(period)
    return df.groupBy(*keys).agg(round_half_up(F.sum(row_total()), 2).alias(out))


def _title_struct() -> Column:
    # Ordering key for "best-selling row": larger total first, then smaller sale_id.
    total = row_total()
    return F.when(
        total.isNotNull(),
        F.struct(
            total.alias("total"),
            (-F.col("sale_id")).alias("neg_id"),
            F.col("sale_id").alias("sale_id"),
            F.col("name").alias("name"),
            F.col("platform").alias("platform"),
            F.col("publisher").alias("publisher"),
        ),
    )


def top_title_per_period(df: DataFrame, period: str = "year") -> DataFrame:
    """Per non-null period, its best-selling row and the period's total.

    One aggregate pass: the period total and the best row (largest rounded
    total, ties to the smallest sale_id) are both partial-aggregated before
    the shuffle.
    """
    agg = (
        df.where(F.col(period).isNotNull())
        .groupBy(period)
        .agg(
            F.max(_title_struct()).alias("top"),
            round_half_up(F.sum(row_total()), 2).alias("year_sales"),
        )
        .where(F.col("top").isNotNull())
    )
    return agg.select(
        F.col(period),
        F.col("top.sale_id").alias("sale_id"),
        F.col("top.name").alias("name"),
        F.col("top.platform").alias("platform"),
        F.col("top.publisher").alias("publisher"),
        F.col("top.total").cast("double").alias("title_sales"),
        F.col("year_sales"),
    )


def peak_period(df: DataFrame, period: str = "year") -> DataFrame:
    """The single period with the largest total, with its best-selling row.

    Ties between periods go to the smaller period string.  The final pick is
    a top-1 over the (small) per-period table, planned as
    ``TakeOrderedAndProject`` rather than a full sort.
    """
    per = top_title_per_period(df, period).where(F.col("year_sales").isNotNull())
    return per.orderBy(F.col("year_sales").desc(), F.col(period).asc()).limit(1)


def best_period(df: DataFrame, period: str = "year", out: str = "global_sales") -> DataFrame:
    """The period with the largest total (ties to the smaller period); null periods and totals excluded."""
    totals = period_totals(df, period, out)
    eligible = totals.where(F.col(period).isNotNull() & F.col(out).isNotNull())
    return eligible.orderBy(F.col(out).desc(), F.col(period).asc()).limit(1)


def top_title_of_best_period(df: DataFrame, period: str = "year") -> DataFrame:
    """The best period's best-selling row.

    The best period is chosen on the full per-period total (rows with a null
    total excluded from the sum); the title must have a non-null total.
    """
    best = best_period(df, period).select(period)
    # The best period is one row: broadcasting it is safe at any scale.
    rows = df.join(F.broadcast(best), period, "left_semi")
    top = rows.groupBy(period).agg(F.max(_title_struct()).alias("top")).where(F.col("top").isNotNull())
    return top.select(
        F.col(period),
        F.col("top.sale_id").alias("sale_id"),
        F.col("top.name").alias("name"),
        F.col("top.platform").alias("platform"),
        F.col("top.publisher").alias("publisher"),
        F.col("top.total").cast("double").alias("global_sales"),
    )


def group_peak(report: DataFrame, group: str, value: str = "best_sales") -> DataFrame:
    """Per group, the largest ``value`` across the report's rows (null if all are null)."""
    return report.groupBy(group).agg(F.max(value).alias(value))


def leaders_per_group(report: DataFrame, group: str, value: str = "best_sales") -> DataFrame:
    """Rows of ``report`` whose ``value`` equals the maximum within their group; ties all kept.

    Null groups and null values are excluded.  The report is already
    aggregated (one row per sub-group), so each window partition holds only
    the sub-groups of one group.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return (
        report.where(F.col(group).isNotNull() & F.col(value).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedupe_by_key(df: DataFrame, key: str, count_col: str = "n_copies") -> DataFrame:
    """One row per key, keeping the smallest full row, plus the number of copies.

    A deterministic choice that is exact when copies are identical.
    """
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in others])).alias("_row"),
        F.count(F.lit(1)).alias(count_col),
    )
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in others], count_col)
