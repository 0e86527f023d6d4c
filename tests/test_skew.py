"""Joins that spread very common keys give the rows of plain joins."""

import pytest

from shelfwise.operators.skew import spread_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("counted", [False, True])
def test_spread_join_equals_join(spark, how, counted):
    many = spark.createDataFrame([("hot", i) for i in range(200)] + [(f"k{i % 7}", i) for i in range(30)] + [(None, 1), ("alone", 2)], "key string, n_row int")
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), (None, 5)], "key string, value int")
    counts = many.groupBy("key").count().withColumnRenamed("count", "n").where("n > 5") if counted else None
    found = spread_join(many, few, ["key"], by=["n_row"], how=how, shares=10, counts=counts)
    want = many.join(few, "key", how)
    assert found.columns == want.columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
