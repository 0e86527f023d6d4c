"""One spelling for every isbn: the ten characters of ISBN-10, where the number is valid."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import spread_join


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _weighted(digits: Column, weights: list[int]) -> Column:
    """Sum of the first digits, each times its weight; null where one is no digit."""
    return reduce(add, [F.substring(digits, i, 1).try_cast("int") * w for i, w in enumerate(weights, 1)])


def isbn10_check(nine: Column) -> Column:
    """The check digit of nine digits, ``X`` for ten."""
    return _let(F.pmod(-_weighted(nine, list(range(10, 1, -1))), F.lit(11)), lambda left: F.when(left == 10, F.lit("X")).otherwise(left.cast("string")))


def _as_isbn10(bare: Column) -> Column:
    """A valid 13-digit number that starts with 978 as the ISBN-10 of the same book; anything else as it is."""
    valid = bare.rlike("^978[0-9]{10}$") & (F.pmod(_weighted(bare, [1, 3] * 6 + [1]), F.lit(10)) == 0)
    return F.when(valid, _let(F.substring(bare, 4, 9), lambda nine: F.concat(nine, isbn10_check(nine)))).otherwise(bare)


def canonical_isbn(isbn: Column) -> Column:
    """The ISBN-10 that ``isbn`` names, whatever its case and separators; an invalid one stays as it is."""
    bare = F.upper(F.regexp_replace(isbn, "[^A-Za-z0-9]", ""))
    valid = lambda ten: ten.rlike("^[0-9]{9}[0-9X]$") & (F.substring(ten, 10, 1) == isbn10_check(ten))
    return _let(_let(bare, _as_isbn10), lambda ten: F.when(valid(ten), ten).otherwise(isbn))


def with_canonical_isbn(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """``ratings`` with ``canonical_isbn`` and ``in_catalogue``: whether a listing has the same canonical isbn."""
    listed = books.select(canonical_isbn(F.col("isbn")).alias("canonical_isbn")).distinct().withColumn("_listed", F.lit(True))
    told = spread_join(ratings.withColumn("canonical_isbn", canonical_isbn(F.col("isbn"))), listed, ["canonical_isbn"], by=["user_id", "isbn"], how="left")
    return told.select("user_id", "isbn", "canonical_isbn", "book_rating", F.col("_listed").isNotNull().alias("in_catalogue"))
