"""Streaming jobs give the same final tables whatever the micro-batch boundaries,
and after a stop and restart from their checkpoints."""

import os
import time

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import streams as P
from shelfwise.sources.tables import read_table
from shelfwise.streaming import events as EV
from tests._oracle import assert_same

N_FILES = 4


def _stage(src_folder, feed_dir, parts):
    """Copy the feed into arrival-ordered files, one per future micro-batch."""
    table = pq.read_table(os.path.join(src_folder, "rating_events.parquet")).sort_by("arrival_time")
    n = table.num_rows
    bounds = [round(i * n / N_FILES) for i in range(N_FILES + 1)]
    now = time.time() - 1000
    for i in parts:
        path = os.path.join(feed_dir, f"events-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (now + i, now + i))


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_streams_survive_restart_and_batching(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    base = str(tmp_path / "out")

    snapshot = read_table(spark, folder, "book_ratings")
    merge = EV.RatingsMerge(spark, snapshot, f"{base}/merge")
    counts = EV.PositiveCounts(merge)
    sims = EV.SimilarityRefresh(merge)

    def run_all():
        stream = lambda: EV.event_stream(spark, str(feed_dir), max_files_per_trigger=1)
        counts.initialise()
        sims.initialise()
        merge.run(stream(), f"{base}/merge-ckpt")
        EV.run_append(EV.deduplicated(stream()), f"{base}/dedup", f"{base}/dedup-ckpt")
        EV.run_append(EV.late_events(stream()), f"{base}/late", f"{base}/late-ckpt")
        EV.run_append(EV.windowed_counts(stream()), f"{base}/windows", f"{base}/windows-ckpt")

    _stage(folder, str(feed_dir), range(0, 2))
    run_all()
    # Fold the logs written so far; later batches and readers build on that.
    merge.compact()
    counts.compact()
    sims.compact()
    _stage(folder, str(feed_dir), range(2, N_FILES))
    run_all()

    events = read_table(spark, folder, "rating_events")
    EV.close_open_windows(spark, events, f"{base}/windows", f"{base}/windows-closed")
    windows = spark.read.parquet(f"{base}/windows").unionByName(spark.read.parquet(f"{base}/windows-closed"))

    assert assert_same(merge.table(), folder, P.RATING_EVENTS_MERGE_SQL) > 0
    assert assert_same(counts.table(), folder, P.STREAM_BOOK_POSITIVE_COUNTS_SQL) > 0
    assert assert_same(sims.table(), folder, P.SIMILARITY_STREAM_REFRESH_SQL) > 0
    assert assert_same(spark.read.parquet(f"{base}/dedup"), folder, P.RATING_EVENTS_DEDUP_SQL) > 0
    assert assert_same(spark.read.parquet(f"{base}/late"), folder, P.LATE_RATING_EVENTS_SQL) > 0
    assert assert_same(windows, folder, P.RATING_EVENTS_WINDOWED_COUNTS_SQL) > 0
    # More than one micro-batch really ran, and a compaction is being read.
    assert len(EV._committed_batches(spark, f"{base}/merge/changes")) >= N_FILES
    assert EV._live(spark, f"{base}/merge/changes")[0] is not None


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 5, 10, None)],
                               "user_id bigint, isbn string, book_rating int, event_id bigint, event_time timestamp")
    log = str(tmp_path / "log")
    EV.write_batch(df, log, 0)
    EV.write_batch(df, log, 0)
    assert EV.read_log(spark, log, EV.CHANGE_SCHEMA).count() == 1
    EV.write_batch(df, log, 1)
    EV.compact_log(EV.read_log(spark, log, EV.CHANGE_SCHEMA).limit(1), log)
    # A replay of a batch the compaction covers adds nothing.
    EV.write_batch(df, log, 1)
    assert EV.read_log(spark, log, EV.CHANGE_SCHEMA).count() == 1
