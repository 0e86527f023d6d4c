"""The corpus operators against plain computations on small rows.  All texts here are made up for the tests."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import bpe, chat, fingerprints, language, language_model, lines, near_copies, packing, token_files, tokens, vectors
from shelfwise.session import scratch_path

LETTERS = ["".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(3000)]
ODD = [None, "", " \n", "!!", "A.", "ΟΔΟΣ İx don't <|endoftext|>", "a\x1cb\x85c", "word " * 30_000]


def text(seed, n=80):
    return " ".join(random.Random(seed).choices(LETTERS, k=n))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def ids_of(tokenizer, x):
    return np.array(tokenizer.encode(x or "", add_special_tokens=False).ids, "<u4")


def test_byte_pairs_match_the_library(spark, tokenizer):
    texts = [*ODD, text(1)]
    encoded = table(spark, texts).select("doc_id", "text", bpe.encode("text").alias("ids"))
    found = {r[0]: r for r in encoded.select("doc_id", "ids", bpe.decode("ids").alias("back"), bpe.there_and_back("text").alias("both")).collect()}
    for i, x in enumerate(texts):
        ids = ids_of(tokenizer, x)
        assert bytes(found[i]["ids"]) == ids.tobytes()
        assert found[i]["back"] == tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        assert tuple(found[i]["both"]) == (found[i]["ids"], found[i]["back"])


def test_every_code_point_is_encoded_as_by_the_library(tokenizer):
    pairs = bpe.byte_pairs(tokens.tokenizer_json(None))
    points = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000]
    encoded = tokenizer.encode_batch([f"a{x}b" for x in points], add_special_tokens=False)
    assert [hex(ord(x)) for x, e in zip(points, encoded) if pairs.words.of_text(f"a{x}b") != np.array(e.ids, "<u4").tobytes()] == []


def test_packing_loses_no_id(spark, tokenizer):
    texts = [*ODD, *(text(i) for i in range(20))]
    pieces = packing.pack(table(spark, texts).withColumnRenamed("doc_id", "id"), tokens.Encoder(end_id=1), 64).orderBy("sequence_id", "offset").collect()
    filled = {}
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert sorted(filled) == list(range(len(filled))) and all(n == 64 for s, n in filled.items() if s < len(filled) - 1)
    for i, x in enumerate(texts):
        own = sorted((p for p in pieces if p["id"] == i), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == ids_of(tokenizer, x).tobytes() + b"\1\0\0\0"
    assert packing.pack(table(spark, []).withColumnRenamed("doc_id", "id"), tokens.Encoder()).isEmpty()


def test_token_files_round_trip(spark, tokenizer):
    texts = [*ODD, *(text(i) for i in range(20))]
    path = scratch_path(spark, "round-trip")
    token_files.write_ids(table(spark, texts).withColumnRenamed("doc_id", "id").repartition(4), tokens.Encoder(end_id=1), path)
    found, start = token_files.read_ids(spark, path).orderBy("id").collect(), 0
    for r, x in zip(found, texts, strict=True):
        want = np.append(ids_of(tokenizer, x), 1).astype("<u4")
        assert (r["start"], bytes(r["ids"])) == (start, want.tobytes())
        start += len(want)


def test_token_files_are_in_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 200)
    documents = table(spark, [text(i, 5 + i % 90) for i in range(400)]).withColumnRenamed("doc_id", "id").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_ids(documents, tokens.Encoder(end_id=1), f"{tmp_path}/files")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "files/blocks").glob("part-*.parquet"))
    assert len(files) > 1
    assert [i for f in files for ids in pq.read_table(f, columns=["ids"])["ids"].to_pylist() for i in ids] == list(range(400))


def test_code_lengths_are_limited_and_complete():
    for longest in (7, 20):
        counts = np.array([1 << min(i, 40) for i in range(100)])
        lengths = token_files.code_lengths(counts, longest)
        assert lengths.max() <= longest and sum(2.0**-lengths) == 1
    assert token_files.code_lengths(np.array([5])).tolist() == [1]


def test_language_of_held_out_texts(spark):
    vocabularies = {"aa": LETTERS[:400], "bb": [x.upper().translate(str.maketrans("ABCDEFGHIJ", "klmnopqrst")) for x in LETTERS[:400]]}
    make = lambda g, i: " ".join(random.Random(i).choices(vocabularies[g], k=30))
    rows = [(i, make(g, i), g) for i, g in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "x", None)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held = [make("aa", 999), make("bb", 998), None, "12 !"]
    found = [r[0] for r in table(spark, held).orderBy("doc_id").select(language.predict("text", model)).collect()]
    assert [r["lang"] for r in found] == ["aa", "bb", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.fit(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_the_language_sample_stays_small_in_memory(spark, monkeypatch):
    features, held = 1 << 16, []
    make = lambda i: "".join(map(chr, np.random.default_rng(i).integers(0x4E00, 0x9FFF, 4000)))
    documents = spark.createDataFrame([(i, make(i), "ab"[i % 2]) for i in range(300)], "doc_id long, text string, lang string")
    ngrams = sum(len(language.counts(make(i), 3, features)[0]) for i in range(300))

    def learned(rows, labels, classes, *_):
        held.append(tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before)
        return np.zeros((features + 1, classes))

    monkeypatch.setattr(language, "follow_the_leader", learned)
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        language.fit(documents, features=features)
    finally:
        tracemalloc.stop()
    assert held[0] < 10 * ngrams


def edited(words, at):
    return " ".join("changed" if i in at else w for i, w in enumerate(words.split()))


def common_share(a, b):
    """Longest common subsequence of the words of two texts, as a share of all, cell by cell."""
    a, b = a.lower().split(), b.lower().split()
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1] / (len(a) + len(b) - row[-1])


def test_alignment_equals_the_full_table():
    rng = random.Random(3)
    for i in range(150):
        a = " ".join(rng.choices(LETTERS[: rng.choice([3, 3000])], k=rng.randint(8, 90)))
        b = edited(a, {rng.randrange(90) for _ in range(rng.randint(0, 16))})
        aligner = near_copies.Aligner(near_copies.word_hashes(a).tolist(), 0.8)
        assert aligner.alike(near_copies.word_hashes(b).tolist()) == (common_share(a, b) >= 0.8 - 1e-9)
        least = near_copies.in_place(near_copies.word_hashes(a), near_copies.word_hashes(b))
        assert least / (len(a.split()) + len(b.split()) - least) <= common_share(a, b)


def test_words_in_place_follow_one_shift():
    a = near_copies.word_hashes("a b c d e f g h")
    assert near_copies.in_place(a, near_copies.word_hashes("a b x d new e f g h")) == 7
    assert near_copies.in_place(a, a) == 8 and near_copies.in_place(a[:0], a) == 0


def test_near_copies(spark):
    base = text(5, 200)
    texts = [text(1), base, text(2), edited(base, {40}), edited(base, {90}), base, text(1), None, None, "", "one two", "one  two", " ".join(base.split()[::-1])]
    found = near_copies.near_copies(table(spark, texts)).orderBy("id").collect()
    assert [r["class_id"] for r in found] == [0, 1, 2, 1, 1, 1, 0, 7, 8, 9, 10, 10, 12]
    assert near_copies.near_copies(table(spark, [])).isEmpty()


def test_a_copy_with_a_passage_doubled_is_a_near_copy(spark):
    words = text(6, 200).split()
    texts = [" ".join(words), " ".join(words[:60] + words[45:]), text(7, 200)]
    assert [r["class_id"] for r in near_copies.near_copies(table(spark, texts)).orderBy("id").collect()] == [0, 0, 2]


def test_a_changed_word_in_every_25_leaves_a_near_copy(spark):
    texts = [text(8, 200), edited(text(8, 200), set(range(3, 200, 25))), edited(text(8, 200), set(range(0, 200, 4)))]
    assert [r["class_id"] for r in near_copies.near_copies(table(spark, texts)).orderBy("id").collect()] == [0, 0, 2]


def test_groups_of_several_parts_lose_no_link(spark, monkeypatch):
    """Two sets of copies share a long passage, so they meet in one group, and are not alike."""
    passage, ends = text(9, 150), [text(10, 75), text(11, 75)]
    texts = [edited(f"{passage} {ends[i % 2]}", {i * 3, i * 3 + 90}) for i in range(40)]
    monkeypatch.setattr(near_copies, "PART_CHARS", 4_000)
    assert [r["class_id"] for r in near_copies.near_copies(table(spark, texts)).orderBy("id").collect()] == [0, 1] * 20


def test_near_copies_of_a_corpus_are_found(spark, sf0001):
    """At least nine in ten of the pairs that a comparison of all texts finds are in one class."""
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").where("text is not null").select("doc_id", "text")
    rows = [tuple(r) for r in documents.collect()]
    rng = random.Random(4)
    for i, x in rows[:60]:  # made-up near copies: up to one word in ten is replaced
        words = x.split(" ")
        rows.append((i + 1_000_000, edited(x, {p for p in range(len(words)) if rng.random() < i % 10 / 100})))
    found = {r["id"]: r["class_id"] for r in near_copies.near_copies(spark.createDataFrame(rows, documents.schema)).collect()}
    pairs = []
    bags = [(i, x, Counter(x.lower().split())) for i, x in rows]
    for n, (i, x, bag) in enumerate(bags):
        for j, y, other in bags[:n]:
            if (bag & other).total() >= 0.8 * (bag | other).total() and near_copies.Aligner(x.lower().split(), 0.8).alike(y.lower().split()):
                pairs.append((i, j))
    assert len(pairs) > 50
    assert sum(found[i] == found[j] for i, j in pairs) >= 0.9 * len(pairs)


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_PIVOT", 20)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    x = (centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 8)) * 0.22).astype(np.float32)
    x[10], labels = x[11], rng.integers(0, 2, 150)
    labels[10] = labels[11]
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, labels))]
    rows += [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, x[0].tolist(), None), (204, [None] * 8, 1), (205, [], 1)]
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    least = np.arange(150)
    for _ in range(150):
        least = np.where(linked, least, 999).min(1)
    assert found == {**{i: (int(linked[i].sum()) - 1, int(least[i])) for i in range(150)}, **{i: (0, i) for i in range(200, 206)}}


def test_shared_lines_stay_where_they_stand_first(spark):
    notice, own = "all rights are reserved here", "a line of its own number"
    rows = [(i, f"{own} {i}\n{notice}\nyes {i}", f"s{i % 4}", 1) for i in range(8)] + [(8, None, "s0", 1), (9, "", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, line int")
    found = {r["row"]["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.remove_boilerplate(documents, min_sites=4).collect()}
    assert found == {0: (f"{own} 0\n{notice}\nyes 0", 0), **{i: (f"{own} {i}\nyes {i}", 1) for i in range(1, 8)}, 8: (None, 0), 9: ("", 0)}
    assert all(r["removed_lines"] == 0 for r in lines.remove_boilerplate(documents, min_sites=5).collect())


def test_short_shared_lines_go_and_blank_lines_stay(spark):
    rows = [(i, f"text {i}\n\n \r\nMenu\r\n All rights reserved.", f"s{i}") for i in range(4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["row"]["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.remove_boilerplate(documents, min_sites=4).collect()}
    assert found == {0: (rows[0][1], 0), **{i: (f"text {i}\n\n \r", 2) for i in range(1, 4)}}


def test_fingerprints_follow_anchors(spark):
    texts = ["The old house on the green hill was sold.", "the OLD house, on the green hill was sold", "The old house on the blue hill was sold.", None, "", "of the", "123 456"]
    signed = table(spark, texts).withColumn("s", fingerprints.signatures(F.col("text")))
    rows = {r["doc_id"]: r["s"] for r in signed.collect()}
    assert rows[0] == rows[1] != rows[2] and set(rows[0]) & set(rows[2])
    assert rows[3] == rows[4] and all(rows.values())


def test_fingerprints_cover_texts_without_common_words(spark):
    listed = text(3, 100)
    other = " ".join([*listed.split()[:3], *text(4, 97).split()])
    shortened = " ".join(listed.split()[:75])
    prose = "the house of " + listed
    signed = [set(r["s"]) for r in table(spark, [listed, other, shortened, prose]).orderBy("doc_id").select(fingerprints.signatures(F.col("text")).alias("s")).collect()]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(signed[0], signed[1]) < 0.1 and alike(signed[0], signed[2]) > 0.7 and alike(signed[0], signed[3]) > 0.8


@pytest.mark.parametrize("at_least", [0.3, 0.5, 0.8])
def test_matches_equal_all_pairs(spark, at_least):
    rng = random.Random(2)
    sets = [{1}, {1, 2}, {1, 2, 3, 4}, set(range(8)), set(range(16))] + [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(60)]
    rows = [(i, sorted(s)) for i, s in enumerate([*sets, sets[7], sets[7]])]
    found = fingerprints.matches(spark.createDataFrame(rows, "doc_id long, signatures array<long>"), at_least=at_least).collect()
    first = {}
    for i, s in rows:
        first.setdefault(tuple(s), i)
    want = {(first[tuple(s)], i): 1.0 for i, s in rows if first[tuple(s)] < i}
    for x, i in first.items():
        for y, j in first.items():
            alike = len({*x} & {*y}) / len({*x} | {*y})
            if i < j and alike >= at_least:
                want[i, j] = alike
    assert len(found) == len(want) and {(r["a"], r["b"]): r["likeness"] for r in found} == pytest.approx(want)


def corpora_of(documents):
    return documents.select(F.col("doc_id").alias("id"), "target", F.col("other").alias("background"))


def test_scores_prefer_the_target(spark):
    rows = [(text(1), False, False), ("QRS TUV", False, False), (None, False, None), ("é", None, False)]
    rows += [(text(1), True, False)] * 3 + [(text(1), False, True), ("QRS TUV WXYZ " * 50, False, True)]
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, target boolean, other boolean")
    found = language_model.score(documents, corpora_of(documents)).orderBy("id").collect()
    assert [r["id"] for r in found] == list(range(9)) and found[0]["difference"] < 0 < found[1]["difference"]
    assert found[2]["difference"] is None and found[2]["tokens"] == 0 and found[3]["tokens"] == 1


def test_scores_tell_the_order_of_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET", 100)
    monkeypatch.setattr(language_model, "CHUNK", 100)
    words = LETTERS[:40]
    rows = [(i, " ".join(words[:: 1 if i % 2 else -1]), i in (1, 3, 5), i in (2, 4, 6)) for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, target boolean, other boolean")
    found = language_model.score(documents, corpora_of(documents)).orderBy("id").collect()
    assert found[7]["difference"] < -0.1 and found[0]["difference"] > 0.1

    def loss(of, corpus, vocabulary=41):
        seen = [["", *rows[i][1].split(), ""] for i in corpus]
        pairs, own = [p for x in seen for p in zip(x, x[1:])], ["", *rows[of][1].split(), ""]
        heads, a = [h for h, _ in pairs], language_model.UNSEEN
        single = [-np.log((heads.count(w) + a) / (len(heads) + a * vocabulary)) for w in own[1:]]
        paired = [-np.log((pairs.count(p) + a) / (heads.count(p[0]) + a * vocabulary)) for p in zip(own, own[1:])]
        return (np.mean(single) + np.mean(paired)) / 2

    assert [found[i]["target_loss"] for i in (0, 1, 7)] == pytest.approx([loss(0, [1, 3, 5]), loss(1, [3, 5]), loss(7, [1, 3, 5])], rel=1e-3)


def test_words_are_split_at_blanks():
    texts = ["a  b\tc\x0b\n", None, "", " ", "b a\x85c b\x1cd b", "ü"]
    rows = pa.table({"chunk": [3] * 6, "id": range(6), "corpora": [0] * 6, "text": texts})
    found = language_model.hashed(rows).sort_by("id")["words"].to_pylist()
    a, b = found[0][1:3]
    assert [x and len(x) for x in found] == [4, None, 1, 1, 5, 2] and {x[0] for x in found if x} == {language_model.EDGE}
    assert found[4][1] == found[4][4] == b != a and len({w for x in found if x for w in x}) == 7
    batch = pa.record_batch([pa.array([x or "" for x in texts])], ["text"])
    (counts,) = language_model.word_counts([batch])
    assert dict(zip(*counts.to_pydict().values())) == {"a": 1, "b": 3, "c": 1, "a\x85c": 1, "b\x1cd": 1, "ü": 1, None: 6}


def test_documents_are_read_without_lists_of_words_in_spark(spark):
    documents = spark.range(3).selectExpr("id AS doc_id", "concat('a b ', id) AS text", "id = 1 AS target", "true AS other")
    plan = language_model.score(documents, corpora_of(documents))._jdf.queryExecution().optimizedPlan().toString()
    assert "lower(" in plan and "transform(" not in plan


def test_many_short_texts_of_a_chunk_keep_their_words():
    texts = pa.table({"chunk": [0] * 70_000, "id": range(70_000), "corpora": [2] * 70_000, "text": [f"a a {i % 7}" for i in range(70_000)]})
    many, few = (language_model.Chunk(language_model.hashed(texts.slice(0, n))) for n in (70_000, 7_000))
    assert (many.keys == few.keys).all() and (np.bincount(many.key, many.times) == 10 * np.bincount(few.key, few.times)).all()
    assert (np.bincount(many.text, many.times) == 8).all() and (np.bincount(few.text, few.times) == 8).all()


def test_a_chunk_sends_a_common_word_once():
    texts = pa.table({"chunk": [3] * 500, "id": range(500), "corpora": [0] * 500, "words": [[0, 7, 7, i + 10] for i in range(500)]})
    named = pa.table({"chunk": [3, 3], "id": [4, 9], "corpora": [1, 3], "words": pa.array([None, None], pa.list_(pa.int64()))})
    found = language_model.counted(pa.concat_tables([texts, named]), 1)
    target = language_model.numbers(found["target"][0].as_py(), 4).view(np.uint32).ravel()
    # Words: the edge, 7 and 500 others; pairs: edge and 7, 7 and 7, 7 and another, another and the edge.
    assert found.num_rows == 1 and len(target) == 502 + 2 + 1000
    assert sorted(target.tolist())[-1] == 4 and target.sum() == 16


def test_roles_are_repaired(spark):
    rows = [(1, 0, "assistant", "a"), (1, 1, "user", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (2, 0, "system", "s"), (2, 1, None, "u"), (2, 1, None, "u"), (3, None, "user", None)]
    found = chat.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conversation", "place").collect()
    assert [(r["conversation"], r["role"], r["action"]) for r in found] == [
        (1, "user", "insert"), (1, "assistant", "keep"), (1, "user", "keep"), (1, "user", "merge"), (1, "assistant", "keep"), (2, "system", "keep"), (2, "user", "relabel"), (3, "user", "keep")
    ]
    assert "".join(r["rendered"] for r in found if r["conversation"] == 2) == "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu<|im_end|>\n"


def test_slices_of_a_conversation_join_at_the_lowest_cost():
    rng = random.Random(1)
    for _ in range(200):
        roles = rng.choices([None, "system", "user", "assistant"], k=12)
        whole = min(chat.cheapest(roles, 0)[0])
        parts = [roles[:5], roles[5:6], roles[6:]]
        states = chat.between([[c for enter in range(4) for c in chat.cheapest(p, enter)[0]] for p in parts])
        assert sum(chat.cheapest(p, a)[0][b] for p, a, b in zip(parts, states, states[1:])) == whole


def test_slices_do_not_change_the_repair(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice([None, "system", "user", "assistant"]), f"text {c} {t}") for c in range(6) for t in range(rng.choice([1, 4, 40]))]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    told = []
    for slice_turns in (5000, 7, 1):
        found = chat.repair(conversations, slice_turns=slice_turns).orderBy("conversation", "place").collect()
        told.append([(r["conversation"], r["rendered"]) for r in found])
        whole = {c: "".join(x for d, x in told[-1] if d == c) for c in range(6)}
        assert all(f"text {c} {t}" in whole[c] for c, t, *_ in rows)
        costs = {"keep": 0, "merge": chat.MERGE, "insert": chat.INSERT, "relabel": chat.RELABEL}
        assert all(r["action"] in costs for r in found)
    joined = [sorted((c, "".join(x for d, x in t if d == c)) for c in range(6)) for t in told]
    assert [len(x) for x in joined] == [6, 6, 6]


def test_lines_equal_plain_counting(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice(["hot line", " b", "c ", "", f"d{rng.randint(0, 9)}"]) for _ in range(rng.randint(1, 6))) for _ in range(300)]
    rows = [(i, t, f"s{rng.randint(0, 11)}") for i, t in enumerate(texts)]
    sites, first = {}, {}
    for i, t, site in rows:
        for place, line in enumerate(x.strip() for x in t.split("\n")):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, (i, place))
    gone = lambda i, place, line: line and len(sites[line]) >= 10 and first[line] != (i, place)
    want = {i: "\n".join(x for place, x in enumerate(t.split("\n")) if not gone(i, place, x.strip())) for i, t, _ in rows}
    found = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["row"]["doc_id"]: r["text"] for r in found} == want


def test_documents_of_boilerplate_alone_go(spark):
    rows = [(i, "All rights reserved.\n \t\n", f"s{i}", 0) for i in range(12)] + [(12, "own text\nAll rights reserved.", "s1", 0), (13, None, "s1", 0), (14, " \n", "s1", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_shared_lines(spark, documents, "").collect()}
    assert found == {0: rows[0][1], 12: "own text", 13: None, 14: " \n"}
