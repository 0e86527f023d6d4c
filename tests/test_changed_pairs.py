"""Pairs that a change of ratings adds or takes away."""

from shelfwise.operators.similarity import changed_pairs, co_rating_pairs

SCHEMA = "user_id long, isbn string, book_rating int"


def rows(df):
    return sorted(tuple(r) for r in df.select("user_id", "item_a", "item_b", "rating_a", "rating_b").collect())


def test_changed_pairs_are_all_pairs_less_those_of_the_rest(spark):
    kept = [(1, f"b{i:03d}", i % 7 + 4) for i in range(40)] + [(2, "b001", 5), (2, "b001", 6), (3, "b002", 9)]
    changed = [(1, "a", 4), (1, "b0205", 8), (2, "c", 7), (2, "c", 9), (4, "a", 5), (4, "b", 6)]
    kept, changed = spark.createDataFrame(kept, SCHEMA), spark.createDataFrame(changed, SCHEMA)
    found = rows(changed_pairs(kept, changed))
    assert sorted(found + rows(co_rating_pairs(kept))) == rows(co_rating_pairs(kept.unionAll(changed)))


def test_one_change_brings_one_pair_for_each_other_book(spark):
    kept = spark.range(3000).selectExpr("1L AS user_id", "concat('b', id) AS isbn", "5 AS book_rating")
    changed = spark.createDataFrame([(1, "b9", 5, -1), (1, "b9", 8, 1)], SCHEMA + ", sign int")
    pairs = changed_pairs(kept.where("isbn <> 'b9'"), changed, ["sign"])
    assert {r["sign"]: r["count"] for r in pairs.groupBy("sign").count().collect()} == {-1: 2999, 1: 2999}
