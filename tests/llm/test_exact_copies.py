"""Groups of equal texts against plain grouping.  All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfwise.llm import exact_copies


def plain_groups(rows):
    groups = {}
    for i, text in rows:
        text = text or ""
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        groups.setdefault(bare, []).append((-len(text), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(bare.encode()).digest()) for bare, g in groups.items() for _, i in g}


@pytest.mark.parametrize(("run", "bits"), [(1 << 18, 4), (8, 1), (3, 2)])
def test_groups_equal_plain_grouping(spark, run, bits):
    rng = random.Random(run)
    # A third of all rows are copies of one text, with other white space.
    rows = [(i, "hot\ttext" + " " * (i % 5) if i % 3 == 0 else " ".join(rng.choices("abc é", k=rng.randint(0, 4)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " \n\v\f\r"), (303, "long " * 40_000), (304, "long" * 40_000), (-5, "\x1c")]
    rng.shuffle(rows)
    documents = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, id long, digest string").repartition(7)
    found = exact_copies.exact_copies(documents, run=run, bits=bits).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["keep_id"], r["group_size"], bytes(r["digest"])) for r in found} == plain_groups(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "ab"), (4, "ab"), (None, "c"), (None, "c"), (7, "d"), (7, "d")]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, (r[:3] for r in found)), key=repr) == sorted([(None, 4, 2), (4, 4, 2), (None, None, 2), (None, None, 2), (7, 7, 2), (7, 7, 2)], key=repr)
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_different_texts_under_one_digest_are_reported():
    runs = np.zeros(2, exact_copies.RECORD)
    runs["check"] = [1, 2]
    with pytest.raises(ValueError, match="same SHA-256"):
        exact_copies.merge(runs)
