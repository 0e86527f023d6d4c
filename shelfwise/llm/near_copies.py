"""Near-duplicate documents by order-sensitive MinHash.

A text is a sequence of five-word shingles, each labelled with how often it has
occurred before.  Every sketch takes the few labelled shingles with the smallest
hashes and keeps them in the order of the text, so texts share a sketch only if
they have the same passages in the same order.  Texts that share a sketch are
compared in full: their words are aligned within the band that the similarity
allows, and the aligned share decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import components, pinned

WORDS, SKETCHES, IN_ORDER = 5, 16, 3
#: Characters of the texts in one part of a group; larger groups are dealt out to several parts.
PART_CHARS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """A word's hash, remembered for the commonest part of the vocabulary."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 400_000:
            self.clear()
        self[word] = hashed = xxhash.xxh3_64_intdigest(word)
        return hashed


HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words, which any white space parts."""
    words = text.lower().split()
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def shingles(text: str) -> np.ndarray:
    """Hashes of every run of five words; a shorter text is one shingle, one without words has none."""
    hashes = word_hashes(text)
    size = min(WORDS, len(hashes))
    out = np.zeros(max(len(hashes) - size + 1, 0) if size else 0, np.uint64)
    for k in range(size):
        out = mixed(out + hashes[k : k + len(out)])
    return out


def labelled(shingled: np.ndarray) -> np.ndarray:
    """The same hashes, told apart by how often each has occurred before; first occurrences keep their hash in every text."""
    order = np.argsort(shingled, kind="stable")
    ordered = shingled[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    if new.all():
        return shingled
    place = np.arange(len(ordered))
    out = np.empty_like(shingled)
    again = mixed(ordered + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * MIX)
    out[order] = np.where(new, ordered, again)
    return out


def sketch(text: str, sketches: int = SKETCHES, in_order: int = IN_ORDER) -> np.ndarray:
    """One hash for each sketch: its smallest labelled shingles in the order of the text."""
    shingled = shingles(text)
    if not len(shingled):
        return np.zeros(0, np.int64)
    names, take = labelled(shingled), min(in_order, len(shingled))
    out = np.arange(sketches, dtype=np.uint64)
    for i in range(sketches):
        smallest = np.argpartition(names * MULTIPLIERS[i], take - 1)[:take]
        for shingle in shingled[np.sort(smallest)]:
            out[i : i + 1] = mixed(out[i : i + 1] + shingle)
    return out.view(np.int64)


def bits(places: list[int]) -> int:
    """A number with a one at each of the ascending places."""
    out = np.zeros(places[-1] + 1, np.uint8)
    out[places] = 1
    return int.from_bytes(np.packbits(out, bitorder="little").tobytes(), "little")


class Aligner:
    """Aligns other sequences with one sequence of words."""

    def __init__(self, sequence: list[int], similarity: float) -> None:
        self.length, self.similarity = len(sequence), similarity
        places: dict[int, list[int]] = {}
        for place, word in enumerate(sequence):
            places.setdefault(word, []).append(place)
        # A word that occurs very often is kept as one number with a bit for each place.
        self.places = {w: p if len(p) <= 32 else bits(p) for w, p in places.items()}

    def alike(self, other: list[int]) -> bool:
        """Whether the longest common subsequence is at least ``similarity`` of all words of both.

        At that similarity at most ``band`` words have no partner, so only
        places that close to the diagonal matter.  A row of the alignment is
        the bits of one number: a zero stands where the common subsequence
        grows by one.
        """
        both = self.length + len(other)
        band = int(both * (1 - self.similarity) / (1 + self.similarity) + 1e-9)
        if abs(self.length - len(other)) > band:
            return False
        width = 2 * band + 1
        full, top = (1 << width) - 1, 1 << (width - 1)
        row, common = full, 0
        for low, word in enumerate(other, -band):
            found = self.places.get(word)
            if found is not None:
                if isinstance(found, int):
                    hits = (found >> low if low >= 0 else found << -low) & full
                else:
                    hits = sum(1 << (p - low) for p in found if low <= p < low + width)
                row = ((row + (row & hits)) | (row & ~hits)) & full
            if not row & 1:
                common += 1
            row = row >> 1 | top
        common += width - row.bit_count()
        return common >= self.similarity * (both - common) - 1e-9


def in_place(a: np.ndarray, b: np.ndarray) -> int:
    """Words in common as far from the start up to some place, and as far from the end after it.

    They stand in the same order in both, so an alignment has at least as many.
    """
    if len(a) > len(b):
        a, b = b, a
    before, after = np.cumsum(a == b[: len(a)]), np.cumsum(a == b[len(b) - len(a) :])
    return int(after[-1] + max((before - after).max(), 0)) if len(a) else 0


def links(ids: list[int], texts: list[str], similarity: float, classes: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that join the same texts as all similar pairs of the group would.

    Texts that have one class in ``classes`` are known to be joined.

    The text that has most in common with the rest is compared with all others
    first.  Texts that it does not reach are then compared with all of them, so
    every similar pair outside its component is seen.
    """
    sequences = [word_hashes(t) for t in texts]
    names = [np.sort(labelled(s)) for s in sequences]
    sizes = np.array([len(s) for s in sequences])
    _, codes = np.unique(np.concatenate(names), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    starts = np.cumsum(sizes) - sizes
    shared = np.bincount(codes)
    hub = int(np.argmax(np.bincount(owner, shared[codes], len(ids)) / np.maximum(sizes, 1)))
    group, out = np.unique(ids if classes is None else classes, return_inverse=True)[1], []

    for one in [hub, *(i for i in range(len(ids)) if i != hub)]:
        if one != hub and group[one] == group[hub]:
            continue
        has = np.zeros(len(shared), bool)
        has[codes[starts[one] : starts[one] + sizes[one]]] = True
        common = np.bincount(owner, has[codes], len(ids))
        bound = common / (sizes + sizes[one] - common)
        aligner = None
        for other in np.argsort(-bound, kind="stable"):
            if bound[other] < similarity - 1e-9:
                break
            if group[other] != group[one]:
                least = in_place(sequences[one], sequences[other])
                alike = least >= similarity * (sizes[one] + sizes[other] - least)
                if not alike:
                    aligner = aligner or Aligner(sequences[one].tolist(), similarity)
                    alike = aligner.alike(sequences[other].tolist())
                if alike:
                    out.append((ids[one], ids[other]))
                    group[group == group[other]] = group[one]
    return out


def sketches(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def sketched(texts: pa.Array) -> pa.Array:
        return pa.array([None if x.as_py() is None else sketch(x.as_py()) for x in texts], pa.list_(pa.int64()))

    return sketched(text)


def parts_of(n: str, chars: str) -> Column:
    return F.least(n, F.greatest(F.ceil(F.col(chars) / PART_CHARS), F.lit(1)))


def numbers(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def compared(documents: DataFrame, dealt: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` among the texts that ``dealt(id, class, bucket, a, b)`` brings together."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        found = links(group["id"].tolist(), group["text"].tolist(), similarity, group["class"].tolist())
        return pd.DataFrame(found, columns=["a", "b"])

    return documents.join(dealt, "id").groupBy("bucket", "a", "b").applyInPandas(compare, "a long, b long")


def unjoined(members: DataFrame, found: DataFrame) -> DataFrame:
    """What is left to compare in groups of several parts: texts not joined with the first one, with all texts.

    Near copies of one text are joined by now, so a group of them costs in
    proportion to its size.
    """
    classes = components(found).select(F.col("node").alias("id"), "component")
    placed = members.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    main = placed.where("id = first").select("bucket", F.col("class").alias("main"))
    placed = pinned(placed.join(main, "bucket"), "members")
    left = placed.where("class <> main").groupBy("bucket").agg(F.count("*").alias("n"), F.sum("chars").alias("total"))
    placed = placed.join(left.select("bucket", parts_of("n", "total").alias("others")), "bucket")
    every = placed.select("id", "class", "bucket", F.col("part").alias("a"), F.explode(numbers("others")).alias("b"))
    other = placed.where("class <> main").withColumn("b", F.pmod(F.xxhash64("id", F.lit(1)), "others"))
    return every.unionAll(other.select("id", "class", "bucket", F.explode(numbers("parts")).alias("a"), "b"))


def near_copies(documents: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``(id, class_id)``: the smallest id among the documents that a document is linked with.

    Documents are linked if their texts are equal or at least ``similarity``
    alike: the words that both have in the same order, as a share of all words
    of both.  Equal texts are compared once for all of them.  A null text is in
    a class of its own; texts under five words are alike only if they have the
    same words; rows with one id are one document.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    sketched = pinned(documents.select("id", F.md5(F.col("text").cast("binary")).alias("copy"), F.char_length("text").cast("long").alias("chars"), sketches(F.col("text")).alias("sketches")), "sketches")
    texts = sketched.where("copy is not null").groupBy("copy").agg(F.min("id").alias("id"), F.max("chars").alias("chars"), F.first("sketches").alias("sketches"))
    texts = pinned(texts, "texts")

    # Groups with the very same texts, as most sketches of a copied text have, are compared once.
    each = texts.select("id", "chars", F.posexplode("sketches").alias("i", "sketch")).select("id", "chars", F.xxhash64("i", "sketch").alias("bucket"))
    same = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    buckets = each.groupBy("bucket").agg(*same, F.min("id").alias("first"), F.sum("chars").alias("total")).where("n > 1")
    buckets = buckets.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.min("first").alias("first"), F.max("total").alias("total"))
    members = each.join(buckets.select("bucket", "first", parts_of("n", "total").alias("parts")), "bucket")
    members = pinned(members.withColumn("part", F.pmod(F.xxhash64("id"), "parts")), "members")

    # The first text of a group goes to all its parts, so copies in different parts are joined through it.
    everywhere = F.when(F.col("id") == F.col("first"), numbers("parts")).otherwise(F.array("part"))
    dealt = members.select("id", F.col("id").alias("class"), "bucket", F.explode(everywhere).alias("a"), F.lit(0).cast("long").alias("b"))
    found = pinned(compared(documents, dealt, similarity), "links")
    further = pinned(compared(documents, unjoined(members.where("parts > 1"), found), similarity), "links")
    found = found.unionAll(further)
    classes = components(found).select(F.col("node").alias("id"), "component")
    classes = texts.select("id", "copy").join(classes, "id", "left").select("copy", F.coalesce("component", "id").alias("class_id"))
    return sketched.select("id", "copy").join(classes, "copy", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
