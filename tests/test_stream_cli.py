import shutil

from shelfwise.plans import streams as P
from shelfwise.streaming import jobs
from tests._oracle import assert_same


def test_windows_command_line_closes_windows_at_the_end(spark, sf0001, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    shutil.copy(f"{sf0001}/rating_events.parquet", feed / "events-000.parquet")
    out = tmp_path / "windows"
    jobs.main(["windows", "--events", str(feed), "--state", str(tmp_path / "state"), "--output", str(out), "--close"])
    got = spark.read.parquet(str(out / "emitted")).unionByName(spark.read.parquet(str(out / "closed_at_end")))
    assert assert_same(got, sf0001, P.RATING_EVENTS_WINDOWED_COUNTS_SQL) > 0


def test_merge_command_line_resumes_and_compacts(spark, sf0001, tmp_path):
    from shelfwise.sources.tables import read_table
    from shelfwise.streaming import events as EV

    feed = tmp_path / "feed"
    feed.mkdir()
    shutil.copy(f"{sf0001}/rating_events.parquet", feed / "events-000.parquet")
    state = tmp_path / "state"
    args = ["merge", "--events", str(feed), "--ratings", f"{sf0001}/book_ratings.parquet", "--state", str(state),
            "--positive-counts", "--compact"]
    jobs.main(args)
    jobs.main(args)  # nothing new arrived: the second run adds nothing
    merge = EV.RatingsMerge(spark, read_table(spark, sf0001, "book_ratings"), str(state))
    assert assert_same(merge.table(), sf0001, P.RATING_EVENTS_MERGE_SQL) > 0
    assert assert_same(EV.PositiveCounts(merge).table(), sf0001, P.STREAM_BOOK_POSITIVE_COUNTS_SQL) > 0
