"""Sales-listing queries over a folder of tables.

Each public function takes ``(spark, folder)``, reads ``game_sales`` from the
folder and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over a ``game_sales`` view; the tests run them in DuckDB
as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import sales as S
from shelfwise.sources.tables import read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_sales")


# --- shared SQL fragments -------------------------------------------------

_DEC = "DECIMAL(24,8)"
_ROW_TOTAL = (
    f"round(CAST(na_sales AS {_DEC}) + CAST(eu_sales AS {_DEC}) + "
    f"CAST(jp_sales AS {_DEC}) + CAST(other_sales AS {_DEC}), 2)"
)


def _region_sums_sql(keys: str) -> str:
    sums = ",\n       ".join(
        f"CAST(round(sum(CAST({c} AS {_DEC})), 2) AS DOUBLE) AS {c}"
        for c in ("na_sales", "eu_sales", "jp_sales", "other_sales")
    )
    return f"SELECT {keys},\n       {sums}\nFROM game_sales GROUP BY {keys}"


_BEST = "greatest(na_sales, eu_sales, jp_sales, other_sales)"
_LEADER = (
    f"{_BEST} AS best_sales,\n"
    f"       CASE WHEN na_sales = {_BEST} THEN 'Na' WHEN eu_sales = {_BEST} THEN 'EU'\n"
    f"            WHEN jp_sales = {_BEST} THEN 'JP' ELSE 'Other' END AS best_region"
)


# --- per-row ----------------------------------------------------------------


def global_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row with its worldwide total (exact sum, rounded half up to 2 places)."""
    return S.with_global_sales(_sales(spark, folder))


GLOBAL_SALES_SQL = f"SELECT *, CAST({_ROW_TOTAL} AS DOUBLE) AS global_sales FROM game_sales"


def best_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing row, the largest raw regional figure and its region."""
    return S.with_best_region(_sales(spark, folder)).select("sale_id", "best_sales", "best_region")


BEST_REGION_SQL = f"SELECT sale_id, {_LEADER} FROM game_sales"


# --- grouped totals ---------------------------------------------------------


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide units per release year, summing rounded row totals."""
    return S.period_totals(_sales(spark, folder), "year")


SALES_BY_YEAR_SQL = (
    f"SELECT year, CAST(round(sum({_ROW_TOTAL}), 2) AS DOUBLE) AS global_sales FROM game_sales GROUP BY year"
)


def region_totals_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded units per region for each genre."""
    return S.region_totals(_sales(spark, folder), ["genre"])


REGION_TOTALS_BY_GENRE_SQL = _region_sums_sql("genre")


def region_totals_by_genre_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded units per region for each genre and platform pair."""
    return S.region_totals(_sales(spark, folder), ["genre", "platform"])


REGION_TOTALS_BY_GENRE_PLATFORM_SQL = _region_sums_sql("genre, platform")


def genre_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: the four regional totals, the best region and its total."""
    return S.region_report(_sales(spark, folder), ["genre"])


GENRE_REGION_REPORT_SQL = f"SELECT *, {_LEADER} FROM ({_region_sums_sql('genre')}) t"


def genre_platform_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and platform: the four regional totals, the best region and its total."""
    return S.region_report(_sales(spark, folder), ["genre", "platform"])


GENRE_PLATFORM_REGION_REPORT_SQL = f"SELECT *, {_LEADER} FROM ({_region_sums_sql('genre, platform')}) t"


def publisher_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher (exact string): the four regional totals and the leading region."""
    return S.region_report(_sales(spark, folder), ["publisher"])


PUBLISHER_REGION_REPORT_SQL = f"SELECT *, {_LEADER} FROM ({_region_sums_sql('publisher')}) t"


def year_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year: regional totals, worldwide total and the leading region."""
    df = _sales(spark, folder)
    aggs = [S.round_half_up(F.sum(S.as_decimal(c)), 2).alias(c) for c in S.REGION_COLUMNS]
    aggs.append(S.round_half_up(F.sum(S.row_total()), 2).alias("global_sales"))
    return S.with_best_region(df.groupBy("year").agg(*aggs))


YEAR_REGION_REPORT_SQL = f"""
SELECT t.*, {_LEADER} FROM (
  SELECT year,
         CAST(round(sum(CAST(na_sales AS {_DEC})), 2) AS DOUBLE) AS na_sales,
         CAST(round(sum(CAST(eu_sales AS {_DEC})), 2) AS DOUBLE) AS eu_sales,
         CAST(round(sum(CAST(jp_sales AS {_DEC})), 2) AS DOUBLE) AS jp_sales,
         CAST(round(sum(CAST(other_sales AS {_DEC})), 2) AS DOUBLE) AS other_sales,
         CAST(round(sum({_ROW_TOTAL}), 2) AS DOUBLE) AS global_sales
  FROM game_sales GROUP BY year) t
"""


def platform_peak_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, the largest single genre-by-region total among its genres."""
    report = S.region_report(_sales(spark, folder), ["genre", "platform"])
    return S.group_peak(report, "platform")


PLATFORM_PEAK_SALES_SQL = f"""
SELECT platform, max(best_sales) AS best_sales FROM (
  SELECT platform, {_BEST} AS best_sales FROM ({_region_sums_sql('genre, platform')}) t
) u GROUP BY platform
"""


def genre_platform_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct (genre, platform) groups, nulls counted as values."""
    groups = _sales(spark, folder).select("genre", "platform").distinct()
    return groups.agg(F.count(F.lit(1)).alias("n_groups"))


GENRE_PLATFORM_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_groups FROM (SELECT DISTINCT genre, platform FROM game_sales) t"
)


def best_genre_per_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, every genre reaching the platform's peak genre-region total, with its region."""
    report = S.region_report(_sales(spark, folder), ["genre", "platform"])
    return S.leaders_per_group(report, "platform").select("platform", "genre", "best_sales", "best_region")


BEST_GENRE_PER_PLATFORM_SQL = f"""
WITH r AS (SELECT *, {_LEADER} FROM ({_region_sums_sql('genre, platform')}) t)
SELECT platform, genre, best_sales, best_region FROM r
WHERE platform IS NOT NULL AND best_sales IS NOT NULL
  AND best_sales = (SELECT max(best_sales) FROM r r2 WHERE r2.platform = r.platform)
"""


# --- peak year ----------------------------------------------------------------


def best_year(spark: SparkSession, folder: str) -> DataFrame:
    """The release year with the largest worldwide units (ties to the smaller year)."""
    return S.best_period(_sales(spark, folder), "year")


_YEAR_TOTALS = f"SELECT year, CAST(round(sum({_ROW_TOTAL}), 2) AS DOUBLE) AS global_sales FROM game_sales GROUP BY year"
BEST_YEAR_SQL = f"""
SELECT year, global_sales FROM ({_YEAR_TOTALS}) t
WHERE year IS NOT NULL AND global_sales IS NOT NULL
ORDER BY global_sales DESC, year ASC LIMIT 1
"""


def top_title_of_best_year(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling listing row of the best year."""
    return S.top_title_of_best_period(_sales(spark, folder), "year")


TOP_TITLE_OF_BEST_YEAR_SQL = f"""
WITH b AS ({BEST_YEAR_SQL})
SELECT g.year, g.sale_id, g.name, g.platform, g.publisher, CAST({_ROW_TOTAL} AS DOUBLE) AS global_sales
FROM game_sales g JOIN b ON g.year = b.year
WHERE {_ROW_TOTAL} IS NOT NULL
ORDER BY {_ROW_TOTAL} DESC, g.sale_id ASC LIMIT 1
"""


def peak_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the best year, its total, and its best-selling title, platform and publisher."""
    top = S.peak_period(_sales(spark, folder), "year")
    return top.select("year", "year_sales", "name", "platform", "publisher", "title_sales")


PEAK_YEAR_REPORT_SQL = f"""
WITH b AS ({BEST_YEAR_SQL}), t AS ({TOP_TITLE_OF_BEST_YEAR_SQL})
SELECT b.year, b.global_sales AS year_sales, t.name, t.platform, t.publisher, t.global_sales AS title_sales
FROM b JOIN t ON b.year = t.year
"""


def top_title_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """For every non-null year, its best-selling row and the year's total."""
    return S.top_title_per_period(_sales(spark, folder), "year")


TOP_TITLE_PER_YEAR_SQL = f"""
WITH r AS (SELECT *, {_ROW_TOTAL} AS total FROM game_sales WHERE year IS NOT NULL),
     y AS (SELECT year, CAST(round(sum(total), 2) AS DOUBLE) AS year_sales FROM r GROUP BY year),
     k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, sale_id ASC) AS rn
           FROM r WHERE total IS NOT NULL)
SELECT k.year, k.sale_id, k.name, k.platform, k.publisher, CAST(k.total AS DOUBLE) AS title_sales, y.year_sales
FROM k JOIN y ON k.year = y.year WHERE k.rn = 1
"""


# --- listing hygiene ------------------------------------------------------------


def dedupe_game_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sale_id with the number of exported copies."""
    return S.dedupe_by_key(_sales(spark, folder), "sale_id", "n_copies")


DEDUPE_GAME_SALES_SQL = """
SELECT sale_id, any_value(name) AS name, any_value(platform) AS platform, any_value(year) AS year,
       any_value(genre) AS genre, any_value(publisher) AS publisher, any_value(na_sales) AS na_sales,
       any_value(eu_sales) AS eu_sales, any_value(jp_sales) AS jp_sales, any_value(other_sales) AS other_sales,
       CAST(count(*) AS BIGINT) AS n_copies
FROM game_sales GROUP BY sale_id
"""

# Text values a listing uses as placeholders for unknown string fields.
PLACEHOLDERS = ("N/A", "Unknown")
_STRING_COLUMNS = ("name", "platform", "year", "genre", "publisher")


def sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing column: nulls, placeholders, padded text, and repeated export rows.

    One aggregate pass computes every count; a second, per-sale_id aggregate
    (a scalar subquery) gives the number of repeated rows.  The unpivot runs
    on the single result row.
    """
    df = _sales(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in _STRING_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col.isin(*PLACEHOLDERS)).alias(f"{c}__ph"),
            F.count_if(col.rlike(r"^\s|\s$")).alias(f"{c}__pad"),
        ]
    for c in S.REGION_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == 0).alias(f"{c}__ph"),
            F.lit(0).cast("bigint").alias(f"{c}__pad"),
        ]
    repeats = (
        df.groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint"))
        .scalar()
    )
    both = df.agg(*aggs).withColumn("n_repeated_rows", repeats)
    cols = list(_STRING_COLUMNS) + list(S.REGION_COLUMNS)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__ph`, `{c}__pad`" for c in cols)
    return both.selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, n_null, n_placeholder, n_padded)",
        "n_rows",
        "n_repeated_rows",
    ).select(
        "column_name",
        "n_rows",
        F.col("n_null").cast("bigint"),
        F.col("n_placeholder").cast("bigint"),
        F.col("n_padded").cast("bigint"),
        "n_repeated_rows",
    )


def _quality_sql() -> str:
    parts = []
    for c in _STRING_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} IN ('N/A', 'Unknown')) AS n_placeholder, "
            f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s|\\s$')) AS n_padded FROM game_sales"
        )
    for c in S.REGION_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} = 0) AS n_placeholder, 0 AS n_padded FROM game_sales"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_placeholder AS BIGINT) AS n_placeholder, CAST(n_padded AS BIGINT) AS n_padded,
       (SELECT CAST(count(*) - count(DISTINCT sale_id) AS BIGINT) FROM game_sales) AS n_repeated_rows
FROM ({body}) q
"""


SALES_QUALITY_REPORT_SQL = _quality_sql()


# --- approximate summaries -------------------------------------------------------


def approx_median_sales_by_genre(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per genre, approximate median and 90th percentile of row totals (rank error ~1/accuracy)."""
    df = S.with_global_sales(_sales(spark, folder)).where(F.col("global_sales").isNotNull())
    return df.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("global_sales", 0.5, accuracy).alias("p50"),
        F.percentile_approx("global_sales", 0.9, accuracy).alias("p90"),
    )


def approx_distinct_titles_by_platform(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per platform, a HyperLogLog estimate of distinct titles and the exact row count."""
    return _sales(spark, folder).groupBy("platform").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("n_titles"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# --- trends ------------------------------------------------------------------------


def platform_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform and release year: worldwide units and the platform's share of that year.

    Units are exact sums of rounded row totals, rounded to 2 places; the
    share divides them by the exact sum of that year's units over all
    platforms (null when it is null or 0).  The year total is a window over
    the already aggregated (platform, year) rows, so each window partition
    holds one year's platforms.
    """
    per = _sales(spark, folder).groupBy("platform", "year").agg(F.round(F.sum(S.row_total()), 2).alias("_units"))
    year_total = F.sum("_units").over(Window.partitionBy("year"))
    return per.select(
        "platform",
        "year",
        F.col("_units").cast("double").alias("units"),
        F.try_divide(F.col("_units").cast("double"), F.nullif(year_total.cast("double"), F.lit(0.0))).alias("share"),
    )


PLATFORM_YEAR_TREND_SQL = f"""
WITH p AS (SELECT platform, year, round(sum({_ROW_TOTAL}), 2) AS u FROM game_sales GROUP BY platform, year)
SELECT platform, year, CAST(u AS DOUBLE) AS units,
       CAST(u AS DOUBLE) / nullif(CAST(sum(u) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
FROM p
"""


def publisher_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher spellings that differ only by letter case or surrounding white space.

    One row per spelling whose normalised form (trimmed, lower-case) has two
    or more spellings, with its row count and the number of spellings of
    that form: the publishers the per-publisher report keeps apart.  The
    spellings per form are counted with a window over the already
    aggregated (form, spelling) rows.
    """
    df = _sales(spark, folder).where(F.col("publisher").isNotNull())
    form = F.lower(F.regexp_replace(F.col("publisher"), r"^\s+|\s+$", ""))
    per = df.groupBy(form.alias("normalized"), F.col("publisher")).agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    out = per.withColumn("n_spellings", spellings).where(F.col("n_spellings") > 1)
    return out.select("normalized", "publisher", "n_rows", "n_spellings")


PUBLISHER_NAME_VARIANTS_SQL = r"""
WITH p AS (SELECT lower(regexp_replace(publisher, '^\s+|\s+$', '', 'g')) AS normalized, publisher,
                  CAST(count(*) AS BIGINT) AS n_rows
           FROM game_sales WHERE publisher IS NOT NULL GROUP BY 1, 2)
SELECT normalized, publisher, n_rows, CAST(count(*) OVER (PARTITION BY normalized) AS BIGINT) AS n_spellings
FROM p QUALIFY count(*) OVER (PARTITION BY normalized) > 1
"""
