"""Compressed files of token ids with a canonical Huffman code.

Ids are written in document order as a Parquet table of independent blocks.
A block holds whole documents of about ``BLOCK_IDS`` ids in all: their ids and
lengths, the packed codes, and the bit offset of every ``STRIDE``-th id.  The
code comes from the counts of all ids; its table of code lengths, from which
the codes follow, is stored beside the blocks.  A reader decodes all stretches
between two offsets side by side with one table lookup per id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned

BLOCK_IDS, STRIDE, LONGEST = 1 << 18, 256, 20
#: Blocks before and after compression.
PLAIN = pa.schema([(k, pa.int64()) for k in ("part", "block", "before")] + [(k, pa.list_(pa.int64())) for k in ("ids", "tokens")] + [("plain", pa.binary())])
BLOCKS = "part long, block long, before long, ids array<long>, tokens array<long>, offsets array<long>, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol in the best prefix code with no code over ``longest`` bits (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes of more than {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, merged = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        merged.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(merged):
        leaf = int(is_leaf[:take].sum())
        lengths[:leaf] += 1
        take = 2 * (take - leaf)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of ``symbols`` (ascending) with the given lengths."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((symbols, lengths))
        self.symbols, self.lengths = symbols[order], lengths[order]
        self.width = int(self.lengths[-1]) if len(order) else 1
        # In canonical order the codes, filled up to the full width, follow each other without a gap.
        shares = 1 << (self.width - self.lengths)
        self.codes = (np.cumsum(shares) - shares) >> (self.width - self.lengths)
        self.shares = shares
        self.place = np.zeros(int(self.symbols.max(initial=0)) + 1, np.int64)
        self.place[self.symbols] = np.arange(len(self.symbols))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed bits, and the bit offset of every ``STRIDE``-th id."""
        at = self.place[ids]
        codes, lengths = self.codes[at], self.lengths[at]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # A code touches one or two 32-bit words; as bits never overlap, sums put them together.
        word, shifted = starts >> 5, codes << (64 - lengths - (starts & 31))
        size = int(ends[-1] >> 5) + 2
        high = np.bincount(word, (shifted >> 32) & 0xFFFFFFFF, size)
        low = np.bincount(word + 1, shifted & 0xFFFFFFFF, size)
        return (high + low[:size]).astype(">u4").tobytes(), starts[::STRIDE]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and length for every value of the next ``width`` bits."""
        spare = (1 << self.width) - int(self.shares.sum())
        return (np.append(np.repeat(self.symbols, self.shares), np.zeros(spare, np.int64)).astype(np.uint32), np.append(np.repeat(self.lengths, self.shares), np.ones(spare, np.int64)))


def decode(bits: bytes, offsets: np.ndarray, count: int, width: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block; every stretch between two offsets advances by one id a step."""
    symbols, lengths = table
    raw = np.frombuffer(bits + bytes(4), np.uint8).astype(np.int64)
    words = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    at, out = offsets.copy(), np.empty((len(offsets), STRIDE), np.uint32)
    mask, last = (1 << width) - 1, len(words) - 1
    for step in range(min(STRIDE, count)):
        ahead = (words[np.minimum(at >> 3, last)] >> (32 - width - (at & 7))) & mask
        out[:, step] = symbols[ahead]
        at += lengths[ahead]
    return out.reshape(-1)[:count]


def write_ids(documents: DataFrame, encode: Callable[[str | None], bytes], path: str) -> None:
    """Write the ids of every row of ``documents(id, text)`` to ``path``, in ascending order of ``id``.

    ``encode`` gives a text's ids, four bytes each (see ``tokens.Encoder``), and
    runs once per text: the blocks are first written plain, then counted and
    compressed.  Read by name, the files give ascending ids.  ``path`` must not
    exist yet.
    """
    spark = documents.sparkSession

    def plain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[bytes] = []
        names: list[int] = []

        def written() -> pa.RecordBatch:
            every = np.frombuffer(b"".join(held), "<u4")
            # As few bytes for each id as the largest needs.
            plain = every.astype(np.min_scalar_type(every.max(initial=0))).tobytes()
            row = {"part": part, "block": block, "before": before, "ids": names, "tokens": [len(x) // 4 for x in held], "plain": plain}
            return pa.RecordBatch.from_pylist([row], schema=PLAIN)

        for batch in batches:
            for name, x in zip(batch["id"].to_pylist(), batch["text"]):
                names.append(name)
                held.append(encode(x.as_py()))
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield written()
                    block, before, size, held, names = block + 1, before + size, 0, [], []
        if names:
            yield written()

    ordered = documents.select(F.col("id").cast("long").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id")
    blocks = pinned(ordered.mapInArrow(plain_blocks, "part long, block long, before long, ids array<long>, tokens array<long>, plain binary"), "plain-blocks")

    def ids_of(plain: pa.Scalar, tokens: pa.Scalar) -> np.ndarray:
        raw, n = plain.as_py(), int(tokens.values.to_numpy().sum())
        return np.frombuffer(raw, f"<u{len(raw) // max(n, 1) or 1}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for plain, tokens in zip(batch["plain"], batch["tokens"]):
                found = np.bincount(ids_of(plain, tokens))
                total, found = (total, found) if len(total) >= len(found) else (found, total)
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["symbol", "n"])

    counted = blocks.select("plain", "tokens").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    found = counted.toArrow().sort_by("symbol")  # one row per id of the vocabulary
    symbols, lengths = found["symbol"].to_numpy(), code_lengths(found["n"].to_numpy())
    spark.createDataFrame(pa.table({"symbol": pa.array(symbols, pa.int64()), "bits": pa.array(lengths, pa.int64())})).coalesce(1).write.parquet(f"{path}/code")
    code = Code(symbols, lengths)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                every = ids_of(batch["plain"][row], batch["tokens"][row])
                bits, offsets = code.encode(every) if len(every) else (b"", np.zeros(0, np.int64))
                same = [batch[k].slice(row, 1) for k in ("part", "block", "before", "ids", "tokens")]
                yield pa.RecordBatch.from_arrays([*same, pa.array([offsets], pa.list_(pa.int64())), pa.array([bits], pa.binary())], [*PLAIN.names[:5], "offsets", "bits"])

    # Spark packs written files into tasks by size, so the order is made anew.
    in_order = blocks.repartitionByRange("part", "block").sortWithinPartitions("part", "block")
    in_order.mapInArrow(compressed, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)`` of every document in the files: its ids and the number of ids before it."""
    found = spark.read.parquet(f"{path}/code").toArrow().sort_by("symbol")
    code = Code(found["symbol"].to_numpy(), found["bits"].to_numpy())
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per written partition.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    first = totals.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = code.table()
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, ids, tokens, offsets, bits = (batch[k][row] for k in ("part", "before", "ids", "tokens", "offsets", "bits"))
                lengths = tokens.values.to_numpy()
                ends = np.cumsum(lengths)
                every = decode(bits.as_py(), offsets.values.to_numpy(), int(ends[-1]), code.width, table).tobytes() if ends[-1] else b""
                own = [every[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.full(len(own), part.as_py())), pa.array(before.as_py() + ends - lengths), pa.array(own, pa.binary())], ["id", "part", "start", "ids"]
                )

    documents = blocks.mapInArrow(decoded, "id long, part long, start long, ids binary")
    return documents.join(F.broadcast(first), "part").select("id", (F.col("start") + F.col("first")).alias("start"), "ids")
