"""Predicted scores: how far readers and books lie above or below the mean.

The model is the mean score plus a leaning of the book and one of the reader.
Each leaning is the mean of what the rest of the model leaves open, held back
where there are few scores; both are learned in turns.  Readers or books without
scores have none, so every pair gets a prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import seeded_hash32
from shelfwise.operators.skew import spread_join
from shelfwise.session import pinned

LOWEST, HIGHEST = 1, 10
#: Turns of learning, and the number of imagined scores at the mean that hold a leaning back.
ROUNDS, HELD_BACK = 2, 2


def explicit_scores(ratings: DataFrame) -> DataFrame:
    """Ratings that are scores; 0 (no score given) and null are left out."""
    return ratings.where(F.col("book_rating").between(LOWEST, HIGHEST))


def is_test(seed: int = 42, percent: int = 20) -> Column:
    """Whether a reader's scores of a book are set aside for the test."""
    return F.pmod(seeded_hash32(F.lit(str(seed)), F.col("user_id"), F.col("isbn")), F.lit(100)) >= 100 - percent


def _leanings(open_scores: DataFrame, key: str, name: str) -> DataFrame:
    """Rounded to a millionth, so that they do not depend on the order of addition."""
    open_sum = F.sum(F.col("open").cast("decimal(18,9)")).cast("double")
    return open_scores.groupBy(key).agg(F.round(open_sum / (F.count(F.lit(1)) + HELD_BACK), 6).alias(name))


class ScoreModel:
    """``mean``, and the tables ``books(isbn, of_book)`` and ``readers(user_id, of_reader)``."""

    def __init__(self, scores: DataFrame, rounds: int = ROUNDS):
        # One row per reader and book: repeated scores count as often as they occur.
        scores = scores.select("user_id", "isbn", F.col("book_rating").alias("score"))
        self.mean = scores.agg(F.avg("score")).head()[0]
        middle = F.lit((LOWEST + HIGHEST) / 2 if self.mean is None else self.mean)
        self.middle = middle
        self.readers = scores.select("user_id", F.lit(0.0).alias("of_reader")).limit(0)
        for _ in range(rounds):
            known = scores.join(self.readers, "user_id", "left").withColumn("open", F.col("score") - middle - F.coalesce("of_reader", F.lit(0.0)))
            self.books = pinned(_leanings(known, "isbn", "of_book"), "book-leanings")
            known = spread_join(scores, self.books, ["isbn"], by=["user_id"], how="left").withColumn("open", F.col("score") - middle - F.coalesce("of_book", F.lit(0.0)))
            self.readers = pinned(_leanings(known, "user_id", "of_reader"), "reader-leanings")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``prediction``, between the lowest and the highest score."""
        told = spread_join(pairs, self.books, ["isbn"], by=["user_id"], how="left").join(self.readers, "user_id", "left")
        found = self.middle + F.coalesce("of_book", F.lit(0.0)) + F.coalesce("of_reader", F.lit(0.0))
        return told.select(*pairs.columns, F.least(F.greatest(found, F.lit(float(LOWEST))), F.lit(float(HIGHEST))).alias("prediction"))
