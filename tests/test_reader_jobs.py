"""Jobs about readers and their ratings against the same question in SQL."""

import pytest

from shelfwise.plans import readers, recommend, streams
from tests._oracle import assert_same

EXACT = [
    (recommend.seed_recommendations_table, recommend.SEED_RECOMMENDATIONS_TABLE_SQL),
    (readers.reader_recommendations_job, readers.READER_RECOMMENDATIONS_JOB_SQL),
    (readers.recommender_holdout_job, readers.RECOMMENDER_HOLDOUT_JOB_SQL),
    (readers.rating_history_job, readers.RATING_HISTORY_JOB_SQL),
    (readers.rating_features_job, readers.RATING_FEATURES_JOB_SQL),
    (streams.rating_sessions_stream, streams.RATING_SESSIONS_STREAM_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(fn(spark, folder), folder, sql) > 0
