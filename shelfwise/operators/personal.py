"""Recommendations for readers, from the books they liked to similar ones they do not know.

A reader can have rated thousands of books and a bestseller can be liked by most
readers, so candidates are cut before they are made: of the books similar to a
liked one, a reader with ``n`` rated books needs the first ``n + k`` at most, as
``k`` of those are new to them and none of the rest can outrank these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import seeded_hash32
from shelfwise.operators.ranking import ranked_within
from shelfwise.operators.ratings import impute_hashed
from shelfwise.operators.recommend import qualifying
from shelfwise.operators.similarity import neighbor_edges
from shelfwise.operators.skew import spread_join


def _reach(place: Column) -> Column:
    """Places 1, 2-3, 4-7, ... of a list, numbered from 0."""
    return F.floor(F.log2(place + F.lit(0.5))).cast("int")


def rated_books_of_readers(ratings: DataFrame, min_rating: int = 4, seed: int = 42) -> DataFrame:
    """``user_id, isbn, liked`` for every rated book; liked when one rating, zeros imputed, reaches ``min_rating``."""
    rated = impute_hashed(ratings, seed).groupBy("user_id", "isbn").agg(F.max("book_rating").alias("_best"))
    return rated.select("user_id", "isbn", F.coalesce(F.col("_best") >= min_rating, F.lit(False)).alias("liked"))


def recommend_to_readers(rated: DataFrame, similarities: DataFrame, k: int = 10, min_similarity: float = 0.98, min_pairs: int = 10) -> DataFrame:
    """``user_id, rank, isbn, similarity, n_pairs, liked_isbn``: up to ``k`` new books for every reader.

    ``rated`` is that of ``rated_books_of_readers``.  A candidate counts with
    its best pair (most similar, then most co-ratings, then the smallest liked
    isbn); candidates rank by similarity and co-ratings, then by isbn.
    """
    edges = neighbor_edges(qualifying(similarities, min_similarity, min_pairs))
    edges = ranked_within(edges, ["isbn"], [F.col("similarity").desc(), F.col("n_pairs").desc(), F.col("neighbor").asc()], "_place")
    edges = edges.select(F.col("isbn").alias("liked_isbn"), _reach(F.col("_place")).alias("_reach"), F.col("neighbor").alias("isbn"), "similarity", "n_pairs", "_place")

    known = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_known"))
    likes = rated.where("liked").join(known, "user_id").select("user_id", F.col("isbn").alias("liked_isbn"), (F.col("_known") + k).alias("_most"))
    # Lists are looked up in stretches of doubling length, so that no reader goes through a whole long one.
    likes = likes.withColumn("_reach", F.explode(F.sequence(F.lit(0), _reach(F.col("_most")))))
    found = spread_join(likes, edges, ["liked_isbn", "_reach"], by=["user_id"]).where(F.col("_place") <= F.col("_most"))
    new = found.join(rated.select("user_id", "isbn"), ["user_id", "isbn"], "left_anti")

    order = [-F.col("similarity"), -F.col("n_pairs"), F.col("liked_isbn")]
    best = new.groupBy("user_id", "isbn").agg(F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)])).alias("_pair"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("_pair._0", "_pair._1", "isbn"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "user_id", "rank", "isbn", (-F.col("_pair._0")).alias("similarity"), (-F.col("_pair._1")).alias("n_pairs"), F.col("_pair._2").alias("liked_isbn")
    )


def hide_ratings(ratings: DataFrame, percent: int = 20, min_rating: int = 4, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(training, hidden)``: the ratings without, and the ``(user_id, isbn)`` of, a repeatable share of liked books."""
    drawn = F.pmod(seeded_hash32(F.lit(str(seed)), F.col("user_id"), F.col("isbn")), F.lit(100)) >= 100 - percent
    hidden = impute_hashed(ratings.where(drawn), seed).where(F.col("book_rating") >= min_rating).select("user_id", "isbn").distinct()
    rest = ratings.where(drawn).join(hidden, ["user_id", "isbn"], "left_anti").select(*ratings.columns)
    return ratings.where(~drawn).unionAll(rest), hidden


def bestseller_hits(training: DataFrame, hidden: DataFrame, k: int = 10, min_rating: int = 4, seed: int = 42) -> DataFrame:
    """Hidden ``user_id, isbn`` among the ``k`` most liked books that the reader has no training rating for.

    A hidden book is among them if fewer than ``k`` more popular ones are
    unknown to its reader, which a running count over the reader's own books
    tells; nobody's list of bestsellers is written out.
    """
    counts = impute_hashed(training, seed).where(F.col("book_rating") >= min_rating).groupBy("isbn").agg(F.count(F.lit(1)).alias("_n"))
    places = ranked_within(counts.withColumn("_all", F.lit(0)), ["_all"], [F.col("_n").desc(), F.col("isbn").asc()], "_place").select("isbn", "_place")
    own = training.select("user_id", "isbn").distinct().withColumn("_hidden", F.lit(0)).unionAll(hidden.select("user_id", "isbn", F.lit(1)))
    placed = spread_join(own, places, ["isbn"], by=["user_id"])
    before = F.sum(1 - F.col("_hidden")).over(Window.partitionBy("user_id").orderBy("_place"))
    return placed.withColumn("_before", before).where((F.col("_hidden") == 1) & (F.col("_place") - F.col("_before") <= k)).select("user_id", "isbn")
