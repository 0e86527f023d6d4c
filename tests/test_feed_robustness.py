"""Delivered lines and feeds of unusual shape.  All lines here are made up for the tests."""

import pytest

from shelfwise.plans import streams
from shelfwise.sources import feed

SALES = "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales"


def parsed(spark, parse, texts):
    rows = [("f.csv", i + 1, x) for i, x in enumerate(texts)]
    valid, bad = parse(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    return valid.orderBy("line_no").collect(), {r["line_no"]: r["reason"] for r in bad.collect()}


def test_fields_of_a_million_characters(spark):
    long = "a" * 1_000_000
    valid, bad = parsed(spark, feed.parse_sales_lines, [SALES, f'1,"{long}",P,2001,G,B,1,2,3,4', f'2,"{long}', '3,"' + '""' * 200_000 + '",P,2001,G,B,1,2,3,4'])
    assert [(r["sale_id"], len(r["name"])) for r in valid] == [(1, 1_000_000), (3, 200_000)]
    assert bad == {3: "unbalanced quotes"}


def test_only_one_carriage_return_is_dropped(spark):
    valid, bad = parsed(spark, feed.parse_ratings_lines, ["1;A;7\r", "1;A;7\r\r"])
    assert [r["line_no"] for r in valid] == [1] and list(bad) == [2]


def test_lines_follow_the_nearest_header_above(spark):
    swapped = SALES.replace("Rank,Name", "Name,Rank")
    valid, bad = parsed(spark, feed.parse_sales_lines, [SALES, "4,33,P,2001,G,B,1,2,3,4", swapped, "33,4,P,2001,G,B,1,2,3,4", SALES, "5,x,P,2001,G,B,1,2,3,4"])
    assert [(r["sale_id"], r["name"]) for r in valid] == [(4, "33"), (4, "33"), (5, "x")] and not bad


@pytest.mark.parametrize("query", [streams.rating_events_dedup, streams.late_rating_events, streams.rating_events_merge])
def test_a_feed_of_part_files_is_read_whole(spark, sf0001, tmp_path, query):
    for name in ("rating_events", "book_ratings"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(5, table.columns[0]).write.parquet(f"{tmp_path}/{name}.parquet")
    one, parts = query(spark, sf0001), query(spark, str(tmp_path))
    assert one.count() == parts.count() > 0 and one.exceptAll(parts).isEmpty()


def test_lines_of_a_file_read_in_many_blocks_are_numbered_in_order(spark, tmp_path):
    # Made-up lines of different lengths, some empty or ending in a carriage return.
    files = {f"{n}.csv": [f"{n}-{i}" + "x" * (i % 50) + "\r" * (i % 3 == 0) if i % 7 else "" for i in range(n)] for n in (1, 500, 4000)}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = feed.read_delivered_files(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 1
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i): x for name, lines in files.items() for i, x in enumerate(lines, 1)}
