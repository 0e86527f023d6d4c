import pytest

from shelfwise.operators.sketches import heavy_hitters
from shelfwise.plans import ratings as P
from tests._oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_rated_books_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.isbn: r.est_positive for r in P.approx_top_rated_books(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT isbn, count(*) FROM book_ratings WHERE book_rating >= 4 GROUP BY isbn").fetchall())
    n = sum(exact.values())
    assert 0 < len(got) <= 100
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    for isbn, est in got.items():
        assert exact[isbn] <= est <= exact[isbn] + n / 1000
        assert exact[isbn] >= hundredth - n / 1000
    for isbn, c in exact.items():
        if c > n / 100:
            assert isbn in got


def test_heavy_hitters_bound_holds_with_tiny_capacity(spark):
    # Many distinct keys per task force the summary to shed counters.
    df = spark.range(50000).selectExpr("CAST(CASE WHEN id % 3 = 0 THEN 'hot' ELSE CAST(id % 5000 AS STRING) END AS STRING) AS k")
    df = df.repartition(7)
    got = {r.k: r.est for r in heavy_hitters(df, "k", capacity=50, limit=5).collect()}
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    n = 50000
    assert "hot" in got
    for k, est in got.items():
        assert exact[k] <= est <= exact[k] + 7 * n / 51


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_raters_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.isbn: r for r in P.approx_distinct_raters_by_book(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT isbn, count(DISTINCT user_id), count(*) FROM book_ratings GROUP BY isbn").fetchall()
    assert len(exact) == len(got)
    for isbn, raters, rows in exact:
        assert got[isbn].n_ratings == rows
        assert abs(got[isbn].n_raters - raters) <= max(2, 0.05 * raters)
