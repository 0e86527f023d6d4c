from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import ranked_within


def test_global_ranking_equals_window_row_number(spark):
    # One group holds most rows, as a bestseller's neighbour list would.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
        (F.col("id") % 97).alias("score"),
        F.col("id").cast("string").alias("key"),
    ).repartition(11)
    order = [F.col("score").desc(), F.col("key").asc()]
    got = ranked_within(df, ["g"], order).select("g", "key", "rank")
    w = Window.partitionBy("g").orderBy(*order)
    exp = df.withColumn("rank", F.row_number().over(w).cast("int")).select("g", "key", "rank")
    assert got.count() == 20000
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_null_group_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = {(r.g, r.v): r.rank for r in ranked_within(df, ["g"], [F.col("v").desc()]).collect()}
    assert got == {(None, 2): 1, (None, 1): 2, ("a", 3): 1}
