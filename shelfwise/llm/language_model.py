"""Cross-entropy difference: how much a text reads like a target corpus.

The target and the background corpus each have two models over one shared
vocabulary of words: one predicts a word by itself, the other from the word
before it.  A text's loss under a corpus is the mean of both, so words count
even where their order is new.  Its score is the loss under the target minus
that under the background; the lower, the more it resembles the target.

Texts are dealt into chunks of about a million words by a hash of their id.  A
chunk sends each word and pair once, with its counts, to the place where the
counts of all chunks meet, and gets the totals back in the same order.  So
neither the counts nor the vocabulary must fit on one machine, and even a word
of every text brings no more than one entry for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands before every text and after it.
EDGE = 0
#: Added to every count, so that what a corpus lacks is unlikely but possible.
UNSEEN = 0.05
#: Words of a chunk, and words and pairs of all chunks that one task totals at once.
CHUNK, BUCKET = 1_000_000, 3_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Set in the keys of pairs.
PAIR = np.uint64(1 << 16)
COUNTED = "bucket long, chunk long, keys binary, target binary, background binary"
TOTALLED = "bucket long, chunk long, target binary, background binary"
SCORES = "id long, difference double, target_loss double, background_loss double, tokens long"


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in their order, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(parts)
    told = pc.greater(pc.binary_length(words), 0)
    return words.filter(told), np.bincount(pc.list_parent_indices(parts).filter(told).to_numpy(), minlength=len(texts))


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a batch once, with how often it occurs; the edges of texts are null."""
    for batch in batches:
        words, _ = split(batch.column(0))
        words, times = words.value_counts().flatten()
        yield pa.record_batch([pa.concat_arrays([words, pa.nulls(1, words.type)]), pa.concat_arrays([times, pa.array([len(batch)], times.type)])], ["word", "times"])


def lengths_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each text, its edge included."""
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array(split(batch.column(1))[1] + 1, pa.int64())], ["id", "n"])


def hashed(rows: pa.Table) -> pa.Table:
    """The rows of a chunk with hashes of their words in place of the text, the edge first."""
    is_text = rows["text"].is_valid()
    texts, named = rows.filter(is_text), rows.filter(pc.invert(is_text)).drop_columns("text")
    words, lengths = split(texts["text"].combine_chunks())
    words = words.dictionary_encode()
    hashes = pd.util.hash_array(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False)
    starts = np.append(0, np.cumsum(lengths + 1))
    is_word = np.ones(starts[-1], bool)
    is_word[starts[:-1]] = False
    out = np.full(starts[-1], EDGE, np.uint64)
    out[is_word] = hashes[words.indices.to_numpy()]
    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(out.view(np.int64)))
    return pa.concat_tables([texts.drop_columns("text").append_column("words", lists), named.append_column("words", pa.nulls(len(named), lists.type))])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def table(rows: list[tuple], names: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    fields = [x.split() for x in names.split(", ")]
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def planes(x: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress well where the numbers are in order."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()


def numbers(row: bytes, size: int) -> np.ndarray:
    """What ``planes`` was given, as rows of ``size`` bytes."""
    return np.ascontiguousarray(np.frombuffer(row, np.uint8).reshape(size, -1).T)


class Chunk:
    """The texts of a chunk, and its words and pairs in the order of their keys.

    Rows without words say which corpora (1 target, 2 background, 3 both) the
    text with their id belongs to.  A key has 48 bits, one of which tells pairs
    from words.  Each entry is a key in one text, with the number of ``times``
    it occurs there.
    """

    def __init__(self, rows: pa.Table) -> None:
        is_text = rows["words"].is_valid()
        named = rows.filter(pc.invert(is_text))
        corpora = dict(zip(named["id"].to_pylist(), named["corpora"].to_pylist()))
        rows = rows.filter(is_text)
        self.ids = rows["id"].to_pylist()
        self.corpora = np.array([corpora.get(i, 0) for i in self.ids], np.int64)
        self.lengths = pc.list_value_length(rows["words"]).to_numpy().astype(np.int64)
        words = pc.list_flatten(rows["words"]).to_numpy().view(np.uint64)
        single = mixed(words)
        keys = np.concatenate([single & ~PAIR, mixed(single + np.roll(words, -1)) | PAIR]) >> np.uint64(16)
        text = np.tile(np.repeat(np.arange(len(self.ids)), self.lengths), 2)
        if len(self.ids) <= 1 << 16:  # keys leave room for the text, and plain numbers are sorted much faster than their places
            both = np.sort(keys << np.uint64(16) | text.astype(np.uint64))
            keys, text = both >> np.uint64(16), (both & np.uint64(0xFFFF)).astype(np.int64)
        else:
            order = np.argsort(keys, kind="stable")  # occurrences in one text stay together
            keys, text = keys[order], text[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        first = np.flatnonzero(new | np.append(True, text[1:] != text[:-1])[: len(keys)])
        self.keys, self.key, self.text = keys[new], (np.cumsum(new) - 1)[first], text[first]
        self.times = np.diff(np.append(first, len(keys)))

    def own(self, corpus: int) -> np.ndarray:
        """What each entry adds to the counts of a corpus."""
        return self.times * (self.corpora >> corpus & 1)[self.text]


def counted(rows: pa.Table, buckets: int) -> pa.Table:
    """How often each word and pair of a chunk occurs in both corpora, a row for each bucket of keys."""
    chunk = Chunk(rows)
    bare = chunk.keys.view(np.uint8).reshape(-1, 8)[:, :6]
    counts = [np.bincount(chunk.key, chunk.own(i), len(bare)).astype(np.uint32) for i in range(2)]
    bucket = (chunk.keys >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]).tolist()
    number = rows["chunk"][0].as_py()
    out = [
        (int(bucket[i]), number, planes(np.ascontiguousarray(bare[i:j])), planes(counts[0][i:j]), planes(counts[1][i:j]))
        for i, j in zip(starts, [*starts[1:], len(bare)])
    ]
    return table(out, COUNTED)


def totalled(rows: pa.Table) -> pa.Table:
    """The counts of all chunks for the keys of each chunk."""
    bare = [numbers(x.as_py(), 6) for x in rows["keys"]]
    ends = np.cumsum([len(x) for x in bare])
    keys = np.zeros((ends[-1], 8), np.uint8)
    keys[:, :6] = np.concatenate(bare)
    _, key = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    parts = []
    for name in ("target", "background"):
        counts = np.concatenate([numbers(x.as_py(), 4).view(np.uint32).ravel() for x in rows[name]])
        totals = np.bincount(key, counts).astype(np.int64)[key]
        parts.append([planes(x) for x in np.split(totals, ends[:-1])])
    return table(list(zip(rows["bucket"].to_pylist(), rows["chunk"].to_pylist(), *parts)), TOTALLED)


def scored(rows: pa.Table, totals: pa.Table, sizes: list[int], vocabulary: int) -> pa.Table:
    """Scores of a chunk's texts, each by the counts of all texts but itself."""
    chunk, totals = Chunk(rows), totals.sort_by("bucket")
    pair = (chunk.keys & (PAIR >> np.uint64(16)) != 0)[chunk.key]
    losses = []
    for i, name in enumerate(("target", "background")):
        counts = np.concatenate([np.zeros(0, np.int64), *(numbers(x.as_py(), 8).view(np.int64).ravel() for x in totals[name])])
        count = counts[chunk.key] - chunk.own(i)
        loss = np.where(pair, 0, np.log(count + UNSEEN * vocabulary)) - np.log(count + UNSEEN)
        rest = sizes[i] - chunk.lengths * (chunk.corpora >> i & 1)
        total = np.bincount(chunk.text, chunk.times * loss, len(chunk.ids))
        losses.append(((total / chunk.lengths + np.log(rest + UNSEEN * vocabulary)) / 2).tolist())
    out = [(i, a - b, a, b, n - 1) if n > 1 else (i, None, None, None, 0) for i, n, a, b in zip(chunk.ids, chunk.lengths.tolist(), *losses)]
    return table(out, SCORES)


def score(documents: DataFrame, corpora: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, difference, target_loss, background_loss, tokens)`` of every row.

    ``corpora(id, target, background)`` says which documents belong to which
    corpus; a document can be in both or in none, and has one row at most.  A
    text is scored by the other texts of a corpus, so those of the target have
    no advantage.  Losses are in nats per word, the end of the text counting
    as one; a text without words has none (null) and 0 tokens.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).cast("long")
    corpora = corpora.select(F.col("id").cast("long").alias("id"), (flag("target") + 2 * flag("background")).alias("corpora"))
    lower = F.lower("text").alias("text")
    words = documents.select(lower).mapInArrow(word_counts, "word string, times long")
    word = F.when(F.col("word").isNull(), F.lit(EDGE).cast("long")).otherwise(F.xxhash64("word"))
    total, vocabulary = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.approx_count_distinct(word, 0.01)).head()
    # Only the lengths of texts meet the corpora here, not the texts.
    lengths = documents.select("id", "text").mapInArrow(lengths_of, "id long, n long").join(corpora, "id")
    sizes = [n or 0 for n in lengths.agg(*[F.sum(F.when(F.col("corpora").bitwiseAND(bit) > 0, F.col("n"))) for bit in (1, 2)]).head()]
    chunks, buckets = total // CHUNK + 1, 2 * total // BUCKET + 1
    chunk = lambda key: F.pmod(F.xxhash64(key), F.lit(chunks)).alias("chunk")
    # Texts and the corpora they belong to meet in their chunk, so texts are shuffled once.
    texts = documents.select(chunk(F.coalesce("id", F.xxhash64("text"))), "id", F.lit(0).cast("long").alias("corpora"), "text")
    named = corpora.where("id is not null").select(chunk(F.col("id")), "id", "corpora", F.lit(None).cast("string").alias("text"))
    rows = texts.unionAll(named).repartition("chunk").select("chunk", "id", "corpora", lower)
    totals = rows.groupBy("chunk").applyInArrow(lambda x: counted(hashed(x), buckets), COUNTED).groupBy("bucket").applyInArrow(totalled, TOTALLED)
    return rows.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(lambda x, y: scored(hashed(x), y, sizes, vocabulary), SCORES)
