"""Physical-plan checks: relational queries stay JVM-side and shuffle by keys."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import similarity as SIM
from shelfwise.plans import ratings, recommend, sales
FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "RoundRobinPartitioning", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf001):
    df = ratings.positive_ratings(spark, sf001).select("isbn")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(book_rating), GreaterThanOrEqual(book_rating,4)]" in text
    assert "ReadSchema: struct<isbn:string,book_rating:int>" in text


def test_top_k_batch_limits_each_group_before_the_shuffle(spark, sf001):
    df = recommend.recommend_books_batch(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_heavy_rater_pairs_are_spread_over_blocks(spark):
    # One made-up reader with 3000 positive ratings plus light readers.
    heavy = spark.range(3000).select(F.lit(1).cast("bigint").alias("user_id"),
                                     F.format_string("b%05d", "id").alias("isbn"),
                                     (F.col("id") % 7 + 4).cast("int").alias("book_rating"))
    light = spark.range(2, 400).select(F.col("id").alias("user_id"),
                                       F.format_string("b%05d", F.col("id") % 50).alias("isbn"),
                                       F.lit(6).alias("book_rating"))
    df = heavy.unionByName(light)
    salted = SIM.item_similarities(df, 4, block_rows=256)
    plain = SIM.item_similarities(df, 4, block_rows=None)
    assert salted.count() == 3000 * 2999 // 2
    assert salted.exceptAll(plain).count() == 0
    # The heavy reader's rows land in ceil(3000/256) = 12 blocks, i.e. 144 join cells.
    base = df.select("user_id", F.col("isbn").alias("_item"), F.col("book_rating").alias("_r"))
    cells = SIM._blocked(base, "_item", 256, ["user_id"]).where("user_id = 1").select("_nb").distinct().collect()
    assert [r._nb for r in cells] == [12]
