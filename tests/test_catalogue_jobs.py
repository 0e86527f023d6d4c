"""Isbn spelling and editions against plain computations.  The books in the small cases are made up for the tests."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import editions, isbn
from shelfwise.operators.recommend import dedupe_books
from shelfwise.plans import catalogue
from shelfwise.sources.tables import read_table

LISTED = "isbn string, book_title string, book_author string"


def plain_isbn(x):
    check = lambda nine: "0123456789X"[-sum(int(d) * (10 - i) for i, d in enumerate(nine)) % 11]
    bare = re.sub("[^A-Za-z0-9]", "", x).upper()
    if re.fullmatch("978[0-9]{10}", bare) and sum(int(d) * (3 if i % 2 else 1) for i, d in enumerate(bare)) % 10 == 0:
        bare = bare[3:12] + check(bare[3:12])
    return bare if re.fullmatch("[0-9]{9}[0-9X]", bare) and bare[9] == check(bare[:9]) else x


def test_canonical_isbn_cases(spark):
    cases = {
        "080442957X": "080442957X", "0-8044-2957-x ": "080442957X", "978-0-8044-2957-3": "080442957X", "9780804429573": "080442957X",
        "9780804429574": "9780804429574", "0804429571": "0804429571", " 0804429571": " 0804429571", "0306406152": "0306406152", "9790306406156": "9790306406156",
        "X804429570": "X804429570", "": "", "none": "none", "٠306406152": "٠306406152",
    }
    rows = spark.createDataFrame([(x,) for x in cases], "x string").select("x", isbn.canonical_isbn(F.col("x")), isbn.canonical_isbn(isbn.canonical_isbn(F.col("x")))).collect()
    assert {r[0]: r[1] for r in rows} == cases == {x: plain_isbn(x) for x in cases} and all(r[1] == r[2] for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_canonical_isbn_job(spark, request, which):
    folder = request.getfixturevalue(which)
    books = {plain_isbn(r[0]) for r in read_table(spark, folder, "books").select("isbn").collect()}
    want = [(r["user_id"], r["isbn"], plain_isbn(r["isbn"]), r["book_rating"], plain_isbn(r["isbn"]) in books) for r in read_table(spark, folder, "book_ratings").collect()]
    found = [tuple(r) for r in catalogue.canonical_isbn_job(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr) and len({r[4] for r in found}) == 2


def forms(title, author):
    lower = lambda x: (x or "").lower().replace("&amp;", "&")
    spaced = lambda x: " ".join("".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in x).split())
    numbers = "".join(c for c in lower(title) if unicodedata.category(c)[0] == "N")
    return numbers, spaced(re.sub(r"\([^)]*\)", " ", lower(title))), " ".join(sorted(spaced(lower(author)).split()))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def all_pairs(rows):
    """Works by measuring every pair of listings."""
    near = lambda a, b: distance(a, b) <= max(len(a), len(b)) // 20
    work = {i: i for i, _, _ in rows}
    told = [(i, *forms(t, a)) for i, t, a in rows]
    for i, n, t, a in told:
        for j, m, u, b in told:
            if i < j and n == m and t and a and u and b and work[i] != work[j] and near(t, u) and near(a, b):
                old, new = max(work[i], work[j]), min(work[i], work[j])
                work = {k: new if w == old else w for k, w in work.items()}
    return {i: (w, list(work.values()).count(w)) for i, w in work.items()}


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = rng.choice([text[:at] + text[at + 1 :], text[:at] + rng.choice("abé") + text[at:], text[:at] + rng.choice("xyz") + text[at + 1 :]])
    return text


def test_editions_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(40):
        title, author = ("".join(rng.choices("abcdefgh ij", k=rng.choice(sizes))) for sizes in ((8, 19, 21, 39, 45, 70, 130), (6, 19, 20, 24, 41)))
        rows += [(f"{len(rows) + i:05d}", edited(rng, title, rng.randint(0, len(title) // 20 + 1)), edited(rng, author, rng.randint(0, len(author) // 20 + (i == 3)))) for i in range(4)]
    rows += [("b1", "The Sea (Book 1)", "Ann Lee"), ("b2", "the  SEA! (Book 2)", "Lee, Ann"), ("b3", "The Sea [Book 1]", "Ann Lee"), ("b4", "THE sea (1)", "LEE ANN"), ("b5", None, "Ann Lee"), ("b6", "!?", "Ann Lee"), ("b7", "&amp; Sons", "A"), ("b8", "Sons", "a")]
    found = {r["isbn"]: (r["work_isbn"], r["n_isbns"]) for r in editions.works(spark.createDataFrame(rows, LISTED)).collect()}
    want = all_pairs(rows)
    assert found == want and found["b4"] == ("b1", 2) and len({w for w, _ in want.values()}) < 140


def test_pieces_are_not_broadcast(spark):
    forms = spark.range(9).selectExpr("string(id) AS id", "'' AS numbers", "concat('the sea ', id) AS title", "'ann lee' AS author")
    plan = editions.linked_forms(forms)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_editions_of_a_catalogue(spark, sf0001):
    rows = [tuple(r) for r in dedupe_books(read_table(spark, sf0001, "books")).select("isbn", "book_title", "book_author").collect()][:1500]
    found = {r["isbn"]: (r["work_isbn"], r["n_isbns"]) for r in editions.works(spark.createDataFrame(rows, LISTED)).collect()}
    same = {}
    for i, t, a in rows:
        same.setdefault(forms(t, a), []).append(i)
    for key, isbns in same.items():
        if key[1] and key[2]:
            assert len({found[i] for i in isbns}) == 1
    assert catalogue.book_editions_job(spark, sf0001).count() == dedupe_books(read_table(spark, sf0001, "books")).count()
