import pytest

from shelfwise.operators import sales as S
from shelfwise.plans import sales as P
from tests._oracle import assert_same, duck

EXACT = [
    (P.global_sales, P.GLOBAL_SALES_SQL),
    (P.best_region, P.BEST_REGION_SQL),
    (P.sales_by_year, P.SALES_BY_YEAR_SQL),
    (P.region_totals_by_genre, P.REGION_TOTALS_BY_GENRE_SQL),
    (P.region_totals_by_genre_platform, P.REGION_TOTALS_BY_GENRE_PLATFORM_SQL),
    (P.genre_region_report, P.GENRE_REGION_REPORT_SQL),
    (P.genre_platform_region_report, P.GENRE_PLATFORM_REGION_REPORT_SQL),
    (P.publisher_region_report, P.PUBLISHER_REGION_REPORT_SQL),
    (P.year_region_report, P.YEAR_REGION_REPORT_SQL),
    (P.platform_peak_sales, P.PLATFORM_PEAK_SALES_SQL),
    (P.genre_platform_count, P.GENRE_PLATFORM_COUNT_SQL),
    (P.best_genre_per_platform, P.BEST_GENRE_PER_PLATFORM_SQL),
    (P.best_year, P.BEST_YEAR_SQL),
    (P.top_title_of_best_year, P.TOP_TITLE_OF_BEST_YEAR_SQL),
    (P.peak_year_report, P.PEAK_YEAR_REPORT_SQL),
    (P.top_title_per_year, P.TOP_TITLE_PER_YEAR_SQL),
    (P.dedupe_game_sales, P.DEDUPE_GAME_SALES_SQL),
    (P.sales_quality_report, P.SALES_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sales_query_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(fn(spark, folder), folder, sql)
    assert n > 0


def _golden(spark):
    # Hand-made listing: a tie between regions, a null figure, a placeholder year.
    rows = [
        (1, "Alpha", "Wii", "2006", "Sports", "PubA", 4.00, 3.00, 1.00, 0.50),
        (2, "Beta, The", "DS", "2008", "Puzzle", "PubA", 1.00, 1.00, 3.00, 0.25),
        (3, "Gamma", "DS", "2008", "Racing", "PubB", 0.50, 3.00, 0.50, 0.25),
        (4, "Delta", "PS2", "N/A", "Shooter", "PubB", 1.00, 1.00, 0.00, 0.10),
        (5, "Epsilon", "PS2", "2006", "Sports", "N/A", 0.10, 0.10, 0.00, 0.60),
        (6, "Zeta", "Wii", "2007", "Puzzle", "PubC", 0.20, None, 0.10, 0.00),
    ]
    schema = ("sale_id long, name string, platform string, year string, genre string, publisher string, "
              "na_sales double, eu_sales double, jp_sales double, other_sales double")
    return spark.createDataFrame(rows, schema)


def test_golden_listing(spark):
    df = _golden(spark)
    totals = [r.global_sales for r in S.with_global_sales(df).orderBy("sale_id").collect()]
    assert totals == [8.5, 5.25, 4.25, 2.1, 0.8, None]
    years = {r.year: r.global_sales for r in S.period_totals(df).collect()}
    assert years == {"2008": 9.5, "2006": 9.3, "N/A": 2.1, "2007": None}
    peak = S.peak_period(df).collect()
    assert [(r.year, r.year_sales, r.name, r.platform, r.publisher) for r in peak] == [
        ("2008", 9.5, "Beta, The", "DS", "PubA")
    ]
    genre = {r.genre: (r.best_sales, r.best_region) for r in S.region_report(df, ["genre"]).collect()}
    assert genre == {"Puzzle": (3.1, "JP"), "Racing": (3.0, "EU"), "Shooter": (1.0, "Na"), "Sports": (4.1, "Na")}
    report = S.region_report(df, ["genre", "platform"])
    leaders = {(r.platform, r.genre): (r.best_sales, r.best_region)
               for r in S.leaders_per_group(report, "platform").collect()}
    assert leaders == {
        ("DS", "Puzzle"): (3.0, "JP"),
        ("DS", "Racing"): (3.0, "EU"),
        ("PS2", "Shooter"): (1.0, "Na"),
        ("Wii", "Sports"): (4.0, "Na"),
    }


def test_all_null_row_falls_to_last_region(spark):
    df = spark.createDataFrame([(1, None, None, None, None)],
                               "sale_id long, na_sales double, eu_sales double, jp_sales double, other_sales double")
    r = S.with_best_region(df).collect()[0]
    assert r.best_sales is None and r.best_region == "Other"


def test_approx_median_within_rank_error(spark, sf001):
    got = {r.genre: r for r in P.approx_median_sales_by_genre(spark, sf001).collect()}
    con = duck(sf001)
    tot = f"CAST({P._ROW_TOTAL} AS DOUBLE)"
    rows = con.execute(f"SELECT genre, list({tot} ORDER BY {tot}) FROM game_sales WHERE {tot} IS NOT NULL GROUP BY genre").fetchall()
    assert len(rows) == len(got)
    import math
    for genre, values in rows:
        r = got[genre]
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (genre, q, v)
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (genre, q)


def test_approx_distinct_titles_within_error(spark, sf001):
    got = {r.platform: r for r in P.approx_distinct_titles_by_platform(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT platform, count(DISTINCT name), count(*) FROM game_sales GROUP BY platform").fetchall()
    assert len(exact) == len(got)
    for platform, n_titles, n_rows in exact:
        r = got[platform]
        assert r.n_rows == n_rows
        assert abs(r.n_titles - n_titles) <= max(1, 0.05 * n_titles)
