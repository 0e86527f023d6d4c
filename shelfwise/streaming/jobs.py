"""Command line for the streaming jobs.

Each run processes what has arrived (``availableNow``) and stops; running it
again with the same ``--state`` folder resumes from the checkpoints there.
Scheduling runs (or switching to a continuous trigger) is left to the
operator.

    python -m shelfwise.streaming.jobs dedup --events <feed folder> --state <folder> --output <folder>
    python -m shelfwise.streaming.jobs late --events <feed folder> --state <folder> --output <folder>
    python -m shelfwise.streaming.jobs windows --events <feed folder> --state <folder> --output <folder> [--close]
    python -m shelfwise.streaming.jobs merge --events <feed folder> --ratings <parquet> --state <folder> \
        [--positive-counts] [--similarities] [--compact]
    python -m shelfwise.streaming.jobs rating-files --incoming <landing folder> --state <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfwise.streaming import events as EV
from shelfwise.streaming.files import RatingFilesIngest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise.streaming.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("dedup", "late", "windows"):
        p = sub.add_parser(name)
        p.add_argument("--events", required=True, help="folder the rating-change files land in")
        p.add_argument("--state", required=True, help="checkpoint folder (shared storage)")
        p.add_argument("--output", required=True)
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        if name == "windows":
            p.add_argument("--close", action="store_true", help="the feed is finished: close the open windows")
    p = sub.add_parser("merge")
    p.add_argument("--events", required=True)
    p.add_argument("--ratings", required=True, help="the ratings table the changes apply to")
    p.add_argument("--state", required=True, help="folder for the merged table, its logs and checkpoint")
    p.add_argument("--positive-counts", action="store_true")
    p.add_argument("--similarities", action="store_true")
    p.add_argument("--compact", action="store_true", help="fold the logs after this run")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p = sub.add_parser("rating-files")
    p.add_argument("--incoming", required=True)
    p.add_argument("--state", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfwise-stream-{args.job}").getOrCreate()
    if args.job == "rating-files":
        RatingFilesIngest(spark, args.state).run(args.incoming, f"{args.state}/checkpoint")
        return
    stream = EV.event_stream(spark, args.events, max_files_per_trigger=args.max_files_per_trigger)
    if args.job == "dedup":
        EV.run_append(EV.deduplicated(stream), args.output, f"{args.state}/checkpoint")
    elif args.job == "late":
        EV.run_append(EV.late_events(stream), args.output, f"{args.state}/checkpoint")
    elif args.job == "windows":
        emitted = f"{args.output}/emitted"
        EV.run_append(EV.windowed_counts(stream), emitted, f"{args.state}/checkpoint")
        if args.close:
            batch = spark.read.schema(EV.RATING_EVENTS).parquet(args.events)
            EV.close_open_windows(spark, batch, emitted, f"{args.output}/closed_at_end")
    else:
        merge = EV.RatingsMerge(spark, spark.read.parquet(args.ratings), args.state)
        followers = []
        if args.positive_counts:
            followers.append(EV.PositiveCounts(merge))
        if args.similarities:
            followers.append(EV.SimilarityRefresh(merge))
        for f in followers:
            f.initialise()
        merge.run(stream, f"{args.state}/checkpoint")
        if args.compact:
            merge.compact()
            for f in followers:
                f.compact()


if __name__ == "__main__":
    main()
