import pytest

from shelfwise.plans import streams as P
from tests._oracle import assert_same

EXACT = [
    (P.rating_events_dedup, P.RATING_EVENTS_DEDUP_SQL),
    (P.late_rating_events, P.LATE_RATING_EVENTS_SQL),
    (P.rating_events_windowed_counts, P.RATING_EVENTS_WINDOWED_COUNTS_SQL),
    (P.rating_events_merge, P.RATING_EVENTS_MERGE_SQL),
    (P.stream_book_positive_counts, P.STREAM_BOOK_POSITIVE_COUNTS_SQL),
    (P.similarity_stream_refresh, P.SIMILARITY_STREAM_REFRESH_SQL),
    (P.ratings_as_of, P.RATINGS_AS_OF_SQL),
    (P.rating_lateness_report, P.RATING_LATENESS_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stream_query_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(fn(spark, folder), folder, sql) > 0


def test_lateness_report_on_an_empty_feed(spark):
    from shelfwise.sources.tables import RATING_EVENTS
    from shelfwise.streaming import events as EV

    rows = EV.lateness_report(spark.createDataFrame([], RATING_EVENTS)).collect()
    got = {r.bucket: (r.n_events, r.share, r.max_lateness_seconds) for r in rows}
    assert got == {b: (0, None, None) for b in ("<=2m", "<=1h", "<=24h", "<=7d", ">7d")}
