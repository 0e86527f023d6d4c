"""Item-item cosine similarity over co-raters.

For two books A and B, the co-raters are the users who rated both.  Over
their pairs of ratings (x on A, y on B)::

    similarity = sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))

rounded half up to 4 places, null when the denominator is 0.  Norms use the
co-raters only and there is no mean-centring, so one co-rater always gives
1.0.  Repeated (user, isbn) rows each pair again.

Scale notes
-----------
The pair set is quadratic in each user's number of ratings: a reader with k
kept ratings yields k*(k-1)/2 pairs.  A plain self-join on ``user_id`` would
put all of a heavy reader's pairs into one task.  ``co_rating_pairs``
therefore splits each user's ratings into ``ceil(k / block_rows)`` blocks by a
hash of the isbn and joins on ``(user_id, block_a, block_b)``: each join task
handles at most ``block_rows ** 2`` candidate pairs, whatever the user's size.
Light users (the vast majority) have one block, so their rows are not
replicated at all.  The per-user row count comes from a partial-aggregated
``groupBy``; Spark's adaptive execution broadcasts it when it is small and
splits skewed partitions of the join back otherwise.

Similarities pair books, not ratings: ``rated_books`` first reduces a user's
repeated ratings of one book to a count and two sums, from which the sums over
all pairs follow.  The per-pair sums are integers (exact), partial-aggregated
before the shuffle on ``(item_a, item_b)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import spread_join

# Rows per user block in the salted self-join; each join cell then handles at
# most BLOCK_ROWS**2 / 2 pairs.
BLOCK_ROWS = 512


def _blocked(ratings: DataFrame, item: str, block_rows: int, users: list[str]) -> DataFrame:
    per_user = ratings.groupBy(*users).agg(F.count(F.lit(1)).alias("_k"))
    with_k = ratings.join(per_user, users)
    n_blocks = F.ceil(F.col("_k") / F.lit(block_rows)).cast("int")
    return with_k.select(
        "*",
        n_blocks.alias("_nb"),
        F.pmod(F.xxhash64(F.col(item)), n_blocks).cast("int").alias("_blk"),
    )


def _pairs_of_users(rows: DataFrame, users: list[str], values: list[str], block_rows: int | None) -> DataFrame:
    """Every pair of one user's rows with ``item_a < item_b``, with both rows' ``values`` (suffixes ``_a`` and ``_b``)."""

    def side(suffix: str) -> list[Column]:
        return [F.col(c).alias(f"{c}_{suffix}") for c in ("item", *values)]

    if block_rows is None:
        joined = rows.select(*users, *side("a")).join(rows.select(*users, *side("b")), users)
    else:
        blk = _blocked(rows, "item", block_rows, users)
        every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
        # Left rows go to every (own block, any block) cell, right rows to every
        # (any block, own block) cell; each cell pairs one block with another.
        a = blk.select(*users, F.col("_blk").alias("_ba"), every_block.alias("_bb"), *side("a"))
        b = blk.select(*users, every_block.alias("_ba"), F.col("_blk").alias("_bb"), *side("b"))
        joined = a.join(b, [*users, "_ba", "_bb"])
    both = [f"{c}_{suffix}" for c in values for suffix in "ab"]
    return joined.where(F.col("item_a") < F.col("item_b")).select(*users, "item_a", "item_b", *both)


def co_rating_pairs(
    ratings: DataFrame,
    item: str = "isbn",
    rating: str = "book_rating",
    block_rows: int | None = BLOCK_ROWS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Every pair of one user's ratings on two books with ``item_a < item_b`` (code-point order).

    Returns ``*keys, user_id, item_a, item_b, rating_a, rating_b``.  ``keys``
    are extra columns (such as an age band) that, with ``user_id``, identify
    one rater's ratings.  Callers filter the ratings first (e.g. to positive
    ones).  ``block_rows=None`` uses a plain self-join.
    """
    users = [*keys, "user_id"]
    base = ratings.select(*users, F.col(item).alias("item"), F.col(rating).alias("rating"))
    return _pairs_of_users(base, users, ["rating"], block_rows)


def changed_pairs(kept: DataFrame, changed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The pairs of ``co_rating_pairs`` that have at least one rating of ``changed``.

    ``kept`` has the same users' other ratings, of other books; every
    combination of the ``keys`` of ``changed`` pairs with all of them.  One
    changed rating brings one pair for each other book of its user, not all
    pairs of that user.
    """
    rest = kept.select("user_id", F.col("isbn").alias("_item"), F.col("book_rating").alias("_rating"))
    one = changed.select(*keys, "user_id", "isbn", "book_rating")
    first = F.col("isbn") < F.col("_item")
    across = spread_join(rest, one, ["user_id"], ["_item"]).select(
        *keys,
        "user_id",
        F.least("isbn", "_item").alias("item_a"),
        F.greatest("isbn", "_item").alias("item_b"),
        F.when(first, F.col("book_rating")).otherwise(F.col("_rating")).alias("rating_a"),
        F.when(first, F.col("_rating")).otherwise(F.col("book_rating")).alias("rating_b"),
    )
    return across.unionByName(co_rating_pairs(changed, keys=keys))


def pair_moments(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (*keys, item_a, item_b): sum_xy, sum_xx, sum_yy (exact BIGINT) and n_pairs."""
    x = F.col("rating_a").cast("bigint")
    y = F.col("rating_b").cast("bigint")
    return pairs.groupBy(*keys, "item_a", "item_b").agg(
        F.sum(x * y).alias("sum_xy"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Rounded co-rater cosine from the three sums; null when a norm is 0.

    The denominator is computed as one square root of the product of the two
    integer sums, which is exact whenever that product is a perfect square,
    so rational similarities round exactly at a half.
    """
    denom = F.sqrt(sum_xx.cast("double") * sum_yy.cast("double"))
    return F.round(F.try_divide(sum_xy.cast("double"), denom), 4)


def similarities_from_moments(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return moments.select(
        *keys,
        "item_a",
        "item_b",
        cosine(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy")).alias("similarity"),
        "n_pairs",
    )


def rated_books(ratings: DataFrame, users: list[str], item: str = "isbn", rating: str = "book_rating") -> DataFrame:
    """One row per user and book: how often it was rated (``n``), the sum of the ratings and of their squares.

    Repeated ratings pair again, and the sums over all those pairs follow from
    these three figures, so many copies of one rating cost no more than one.
    """
    r = F.col(rating).cast("bigint")
    return ratings.groupBy(*users, F.col(item).alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("sum"), F.sum(r * r).alias("squares")
    )


def _moments(n_a: str, sum_a: str, squares_a: str, n_b: str, sum_b: str, squares_b: str) -> list[Column]:
    """The aggregates of ``pair_moments`` from the ``rated_books`` figures of both books."""
    return [
        F.sum(F.col(sum_a) * F.col(sum_b)).alias("sum_xy"),
        F.sum(F.col(squares_a) * F.col(n_b)).alias("sum_xx"),
        F.sum(F.col(n_a) * F.col(squares_b)).alias("sum_yy"),
        F.sum(F.col(n_a) * F.col(n_b)).alias("n_pairs"),
    ]


def with_enough_pairs(rated: DataFrame, users: list[str], min_pairs: int, keys: Sequence[str] = ()) -> DataFrame:
    """``rated`` without the books that cannot have ``min_pairs`` co-ratings with any other book.

    With another book, a rater adds at most their ratings of this one times
    their ratings of the book they rated most often.
    """
    most = rated.groupBy(*users).agg(F.max("n").alias("_most"))
    bound = rated.join(most, users).groupBy(*keys, "item").agg(F.sum(F.col("n") * F.col("_most")).alias("_bound"))
    return rated.join(bound.where(F.col("_bound") >= F.lit(min_pairs)).drop("_bound"), [*keys, "item"], "left_semi")


def item_similarities(
    ratings: DataFrame,
    min_rating: int = 4,
    item: str = "isbn",
    rating: str = "book_rating",
    block_rows: int | None = BLOCK_ROWS,
    keys: Sequence[str] = (),
    min_pairs: int = 1,
) -> DataFrame:
    """The similarity table ``*keys, item_a, item_b, similarity, n_pairs`` over positive ratings.

    With ``keys`` (e.g. an age band) one pass computes a separate table per
    key value.  Only pairs of books with at least ``min_pairs`` co-ratings are
    returned; books that cannot reach it are left out before pairing.
    """
    users = [*keys, "user_id"]
    rated = rated_books(ratings.where(F.col(rating) >= F.lit(min_rating)), users, item, rating)
    if min_pairs > 1:
        rated = with_enough_pairs(rated, users, min_pairs, keys)
    pairs = _pairs_of_users(rated, users, ["n", "sum", "squares"], block_rows)
    moments = pairs.groupBy(*keys, "item_a", "item_b").agg(*_moments("n_a", "sum_a", "squares_a", "n_b", "sum_b", "squares_b"))
    return similarities_from_moments(moments.where(F.col("n_pairs") >= F.lit(min_pairs)), keys)


def ratings_of_co_raters(ratings: DataFrame, seeds: DataFrame, item: str = "isbn") -> DataFrame:
    """All ratings of the users who rated a seed book; nobody else's matter for the seeds' similarities."""
    wanted = seeds.select(F.col("seed_isbn").alias(item)).distinct()
    raters = ratings.join(wanted, item, "left_semi").select("user_id").distinct()
    return ratings.join(raters, "user_id", "left_semi")


def seed_similarities(
    ratings: DataFrame,
    seeds: DataFrame,
    min_rating: int = 4,
    item: str = "isbn",
    rating: str = "book_rating",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Similarities between each seed book and every book co-rated with it.

    Exact for the seeds' rows of ``item_similarities`` because norms use
    co-raters only: the seeds' ratings are joined to the same users' other
    ratings, which is linear (not quadratic) in each user's ratings.
    Returns ``*keys, seed_isbn, isbn, similarity, n_pairs``; ``seeds`` has
    a ``seed_isbn`` column.  ``keys`` are extra rater keys as in
    ``co_rating_pairs``.
    """
    users = [*keys, "user_id"]
    rated = rated_books(ratings.where(F.col(rating) >= F.lit(min_rating)), users, item, rating)
    seed_ids = seeds.select(F.col("seed_isbn").alias("item")).distinct()
    seed_rows = rated.join(seed_ids, "item", "left_semi").select(
        *users, F.col("item").alias("seed_isbn"), *[F.col(c).alias(f"seed_{c}") for c in ("n", "sum", "squares")]
    )
    pairs = seed_rows.join(rated.withColumnRenamed("item", "isbn"), users).where(F.col("isbn") != F.col("seed_isbn"))
    moments = pairs.groupBy(*keys, "seed_isbn", "isbn").agg(
        *_moments("seed_n", "seed_sum", "seed_squares", "n", "sum", "squares")
    )
    return moments.select(
        *keys,
        "seed_isbn",
        "isbn",
        cosine(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy")).alias("similarity"),
        "n_pairs",
    )


def neighbor_edges(similarities: DataFrame) -> DataFrame:
    """Each similarity row in both directions: ``isbn, neighbor, similarity, n_pairs``."""
    both = F.explode(
        F.array(
            F.struct(F.col("item_a").alias("isbn"), F.col("item_b").alias("neighbor")),
            F.struct(F.col("item_b").alias("isbn"), F.col("item_a").alias("neighbor")),
        )
    )
    return similarities.select(both.alias("_e"), "similarity", "n_pairs").select(
        "_e.isbn", "_e.neighbor", "similarity", "n_pairs"
    )
