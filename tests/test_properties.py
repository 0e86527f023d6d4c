"""Property checks on small generated rating tables against brute-force Python."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import recommend as REC
from shelfwise.operators import similarity as SIM
from shelfwise.plans.recommend import top_k_for_all_books

ratings_st = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "c", "d", "B", "a "]), st.integers(0, 10)),
    min_size=1,
    max_size=40,
)


def brute_similarities(rows, min_rating=4):
    by_user = defaultdict(list)
    for u, i, r in rows:
        if r >= min_rating:
            by_user[u].append((i, r))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for items in by_user.values():
        for i, x in items:
            for j, y in items:
                if i < j:
                    s = sums[(i, j)]
                    s[0] += x * y
                    s[1] += x * x
                    s[2] += y * y
                    s[3] += 1
    out = {}
    for key, (xy, xx, yy, n) in sums.items():
        sim = xy / math.sqrt(float(xx) * float(yy))
        out[key] = (float(Decimal(repr(sim)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)), n)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings_st, block=st.sampled_from([None, 1, 3]), parts=st.integers(1, 4))
def test_similarities_match_brute_force(spark, rows, block, parts):
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, book_rating int").repartition(parts)
    got = {(r.item_a, r.item_b): (r.similarity, r.n_pairs) for r in SIM.item_similarities(df, 4, block_rows=block).collect()}
    assert got == brute_similarities(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings_st)
def test_seed_first_and_batch_agree_with_full_table(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, book_rating int")
    full = brute_similarities(rows)
    seeds = REC.seeds_frame(spark, ["a", "b"])
    for r in SIM.seed_similarities(df, seeds, 4).collect():
        key = tuple(sorted((r.seed_isbn, r.isbn)))
        assert full[key] == (r.similarity, r.n_pairs)
    books = spark.createDataFrame([(i, f"T {i}", "A", 2000, "P", None, None, None) for i in "abcd"],
                                  "isbn string, book_title string, book_author string, year_of_publication int, "
                                  "publisher string, image_url_s string, image_url_m string, image_url_l string")
    sims = SIM.item_similarities(df, 4)
    batch = {(r.seed_isbn, r.rank): r.isbn for r in top_k_for_all_books(sims, books, k=2, min_similarity=0.0, min_pairs=1).collect()}
    for seed in "ab":
        single = REC.rank_neighbours(REC.qualifying(SIM.seed_similarities(df, REC.seeds_frame(spark, [seed]), 4), 0.0, 1))
        expected = {(seed, r.rank): r.isbn for r in single.collect() if r.rank <= 2}
        assert {k: v for k, v in batch.items() if k[0] == seed} == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings_st, least=st.integers(2, 6))
def test_leaving_out_rare_books_keeps_every_pair_with_enough_raters(spark, rows, least):
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, book_rating int")
    got = {(r.item_a, r.item_b): (r.similarity, r.n_pairs) for r in SIM.item_similarities(df, 4, min_pairs=least).collect()}
    assert got == {k: v for k, v in brute_similarities(rows).items() if v[1] >= least}


def test_many_copies_of_one_rating_are_counted_without_pairing_each(spark):
    # Made-up ratings: one reader's 100,000 copies on each of two books would make ten billion pairs.
    copies = spark.range(100_000).selectExpr("1L AS user_id", "explode(array('a', 'b')) AS isbn", "5 AS book_rating")
    assert [tuple(r) for r in SIM.item_similarities(copies, 4).collect()] == [("a", "b", 1.0, 10**10)]
    assert [tuple(r) for r in SIM.seed_similarities(copies, REC.seeds_frame(spark, ["a"]), 4).collect()] == [("a", "b", 1.0, 10**10)]
