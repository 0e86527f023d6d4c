"""Learned models: predicted scores, sales forecasts and what drives them.  Small cases are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import scores
from shelfwise.plans import readers
from shelfwise.session import scratch_path
from shelfwise.sources.snapshots import read_snapshot
from shelfwise.sources.tables import read_table


def test_score_prediction_beats_the_mean_score(spark, sf001):
    out = scratch_path(spark, "prediction-test")
    ratings = read_table(spark, sf001, "book_ratings")
    readers.run_rating_prediction(spark, ratings, out)
    errors = read_snapshot(spark, out, "rating_prediction_errors").first()
    found = read_snapshot(spark, out, "rating_predictions")
    assert errors["rmse"] < 0.97 * errors["rmse_of_mean"]
    assert found.where("prediction is null or prediction < 1 or prediction > 10").isEmpty()
    assert found.groupBy("user_id", "isbn").agg(F.count_distinct("prediction").alias("n")).where("n > 1").isEmpty()
    assert errors["n_scores"] == found.count() == scores.explicit_scores(ratings).where(scores.is_test()).count()


def test_test_scores_do_not_matter(spark):
    rows = [(u, f"b{b}", 1 + (u * 7 + b * 3) % 10) for u in range(12) for b in range(9)]
    ratings = spark.createDataFrame(rows + [(99, "new", 5), (1, "b1", 0), (2, "b2", None)], "user_id long, isbn string, book_rating int")
    other = ratings.withColumn("book_rating", F.when(scores.is_test() & F.col("book_rating").between(1, 10), 10).otherwise(F.col("book_rating")))
    told = []
    for table in (ratings, other):
        out = scratch_path(spark, "prediction-test")
        readers.run_rating_prediction(spark, table, out)
        told.append(sorted((r["user_id"], r["isbn"], r["prediction"]) for r in read_snapshot(spark, out, "rating_predictions").collect()))
    assert told[0] == told[1] and told[0]


def test_leanings_of_a_small_case(spark):
    rows = [(1, "a", 10), (1, "b", 6), (2, "a", 8)]
    model = scores.ScoreModel(spark.createDataFrame(rows, "user_id long, isbn string, book_rating int"), rounds=1)
    of_a = (2 + 0) / 4  # two scores, 2 and 0 above the mean of 8
    of_b = -2 / 3
    of_1 = (10 - 8 - of_a + 6 - 8 - of_b) / 4
    found = {(r["user_id"], r["isbn"]): r["prediction"] for r in model.predict(spark.createDataFrame([(1, "a"), (3, "a"), (3, "z"), (1, "z")], "user_id long, isbn string")).collect()}
    assert found == pytest.approx({(1, "a"): 8 + of_a + of_1, (3, "a"): 8 + of_a, (3, "z"): 8.0, (1, "z"): 8 + of_1}, abs=1e-5)
