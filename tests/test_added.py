import pytest

from shelfwise.plans import ratings as RQ
from shelfwise.plans import recommend as RP
from shelfwise.plans import sales as SQ
from tests._oracle import assert_same

EXACT = [
    (SQ.platform_year_trend, SQ.PLATFORM_YEAR_TREND_SQL),
    (RQ.reader_country_report, RQ.READER_COUNTRY_REPORT_SQL),
    (RP.recommendation_coverage, RP.RECOMMENDATION_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_added_query_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(fn(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_publisher_name_variants_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    n = assert_same(SQ.publisher_name_variants(spark, folder), folder, SQ.PUBLISHER_NAME_VARIANTS_SQL)
    assert n >= 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_recommend_top_books_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(RP.recommend_top_books(spark, folder), folder, RP.RECOMMEND_TOP_BOOKS_SQL) > 0
