"""Fill-in-the-middle texts against slicing of strings, and back.  All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import infill


def plain(i, text, moved=90, suffix_first=20):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    one, two, form, order = (int(name[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or form % 100 >= moved:
        return text, "plain", len(tokens), None, None
    a, b = sorted(x % (len(tokens) + 1) for x in (one, two))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    first = order % 100 < suffix_first
    return f"<S>{suffix}<P>{prefix}<M>{middle}" if first else f"<P>{prefix}<S>{suffix}<M>{middle}", "spm" if first else "psm", len(tokens), len(prefix), len(middle)


@pytest.mark.parametrize(("at_once", "moved", "suffix_first"), [(2_000_000, 90, 20), (50, 100, 50)])
def test_texts_are_cut_as_strings_would_be(spark, monkeypatch, at_once, moved, suffix_first):
    monkeypatch.setattr(infill, "AT_ONCE", at_once)
    rng = random.Random(1)
    odd = [None, "", "a", "é", "\n", "a<P>b", "<M", "<", ">", "<<S", "P>", "S>x<", "word " * 50_000, "日本語 text 🙂🙂", "\x00ab"]
    texts = odd * 8 + ["".join(rng.choices(["ab", "Z", " ", "é", "🙂", "<", ">", "P", "S>", "\n", "<M"], k=rng.randint(0, 30))) for _ in range(400)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string").repartition(3)
    found = documents.select("doc_id", infill.fill_in_middle(F.col("text"), infill.draws(F.col("doc_id")), moved, suffix_first).alias("f"))
    rows = {r["doc_id"]: r for r in found.select("doc_id", "f", infill.restore(F.col("f.text"), F.col("f.form")).alias("back")).collect()}
    assert {i: tuple(r["f"]) for i, r in rows.items()} == {i: plain(i, t, moved, suffix_first) for i, t in enumerate(texts)}
    assert [rows[i]["back"] for i in range(len(texts))] == [t or "" for t in texts]


def test_empty_table_and_missing_id(spark):
    cut = infill.fill_in_middle(F.col("text"), infill.draws(F.col("doc_id"))).alias("f")
    assert spark.createDataFrame([], "doc_id long, text string").select(cut).isEmpty()
    assert spark.createDataFrame([(None, "ab cd")], "doc_id long, text string").select(cut).head()["f"]["tokens"] == 3
