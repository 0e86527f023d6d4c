"""Hand-made ratings covering the age-band and similarity edge cases."""

import pytest

from shelfwise.operators import ratings as R
from shelfwise.operators import recommend as REC
from shelfwise.operators import similarity as SIM
from shelfwise.plans.recommend import recommend

# user: (age text, {book: rating}); user 8 has no readers row, user 7's age is SQL null.
USERS = {
    1: ("25", {"A": 8, "B": 6, "C": 3}),
    2: ("40", {"A": 6, "B": 8, "C": 10}),
    3: ("NULL", {"A": 10, "B": 0, "D": 5}),
    4: ("20", {"A": 4, "B": 10}),
    5: ("0", {"A": 5, "B": 5}),
    6: ("244", {"B": 9, "C": 9}),
    7: (None, {"A": 7, "C": 7}),
    8: ("absent", {"A": 9, "D": 4}),
}


@pytest.fixture(scope="module")
def tables(spark):
    ratings = spark.createDataFrame(
        [(u, b, r) for u, (_, rs) in USERS.items() for b, r in rs.items()],
        "user_id bigint, isbn string, book_rating int",
    )
    readers = spark.createDataFrame(
        [(u, "somewhere", age) for u, (age, _) in USERS.items() if age != "absent"],
        "user_id bigint, location string, age string",
    )
    books = spark.createDataFrame(
        [(b, f"Title {b}", f"Author {b}", 2000, "Pub", None, None, None) for b in "ABC"],
        "isbn string, book_title string, book_author string, year_of_publication int, publisher string, "
        "image_url_s string, image_url_m string, image_url_l string",
    )
    return ratings, readers, books


def _sims(df):
    return {(r.item_a, r.item_b): (r.similarity, r.n_pairs) for r in df.collect()}


def test_age_bands(spark, tables):
    ratings, readers, _ = tables
    got = {b: sorted(r.user_id for r in R.readers_in_band(readers, b).collect()) for b in (1, 2, 3)}
    assert got == {1: [3, 4], 2: [1, 2, 3], 3: [3]}
    assert R.ratings_in_band(ratings, readers, None).count() == ratings.count()
    assert R.ratings_in_band(ratings, readers, 7).count() == ratings.count()


@pytest.mark.parametrize("block_rows", [None, 1, 2, 512])
def test_band2_constant7_similarities(spark, tables, block_rows):
    ratings, readers, _ = tables
    banded = R.ratings_in_band(R.impute_constant(ratings, 7), readers, 2)
    got = _sims(SIM.item_similarities(banded, 4, block_rows=block_rows))
    assert got == {("A", "B"): (0.9616, 3), ("A", "C"): (1.0, 1), ("A", "D"): (1.0, 1),
                   ("B", "C"): (1.0, 1), ("B", "D"): (1.0, 1)}


def test_band2_constant2_drops_imputed_zero(spark, tables):
    ratings, readers, _ = tables
    banded = R.ratings_in_band(R.impute_constant(ratings, 2), readers, 2)
    got = _sims(SIM.item_similarities(banded, 4))
    assert got == {("A", "B"): (0.96, 2), ("A", "C"): (1.0, 1), ("A", "D"): (1.0, 1), ("B", "C"): (1.0, 1)}


def test_no_band_constant7_similarities(spark, tables):
    ratings, _, _ = tables
    got = _sims(SIM.item_similarities(R.impute_constant(ratings, 7), 4, block_rows=2))
    assert got == {("A", "B"): (0.8989, 5), ("A", "C"): (0.9686, 2), ("A", "D"): (0.9983, 2),
                   ("B", "C"): (0.9938, 2), ("B", "D"): (1.0, 1)}


def test_seed_first_equals_full_table(spark, tables):
    ratings, _, _ = tables
    imputed = R.impute_constant(ratings, 7)
    full = _sims(SIM.item_similarities(imputed, 4))
    seeds = REC.seeds_frame(spark, ["A", "B", "C", "D"])
    seeded = {}
    for r in SIM.seed_similarities(imputed, seeds, 4).collect():
        key = tuple(sorted((r.seed_isbn, r.isbn)))
        seeded[key] = (r.similarity, r.n_pairs)
    assert seeded == full


def test_rounding_happens_before_inclusive_thresholds(spark, tables):
    ratings, readers, books = tables
    seeds = REC.seeds_frame(spark, ["A"])
    rows = recommend(ratings, readers, books, seeds, 0.9686, 2, age_band=None, constant=7).orderBy("rank").collect()
    assert [(r.rank, r.isbn, r.book_title) for r in rows] == [(1, "D", None), (2, "C", "Title C")]
    assert {r.seed_title for r in rows} == {"Title A"}


def test_unknown_seed_gives_no_rows(spark, tables):
    ratings, readers, books = tables
    seeds = REC.seeds_frame(spark, ["D"])
    assert recommend(ratings, readers, books, seeds, 0.0, 1, age_band=None, constant=7).count() == 0


def test_hashed_fill_is_repeatable_and_in_range(spark, tables):
    ratings, _, _ = tables
    a = sorted(R.impute_hashed(ratings).collect())
    b = sorted(R.impute_hashed(ratings.repartition(3)).collect())
    assert a == b
    assert all(1 <= r.book_rating <= 10 for r in a)


def test_pair_counts_match_pairs(spark, tables):
    ratings, _, _ = tables
    dup = ratings.unionByName(ratings.where("user_id = 1 AND isbn = 'A'"))
    pairs = SIM.co_rating_pairs(R.positive(dup, 4), block_rows=1).count()
    total = sum(r.n_pairs for r in R.user_pair_counts(dup, 4).collect())
    assert pairs == total
