"""Documents with equal text, found by merging sorted runs of digests in a tree.

A document is known by the SHA-256 of its text without white space.  Every
partition reduces its documents to a sorted run with one record per digest, so a
text that a third of all documents share is one record of each run.  The runs
then meet in rounds, as in a butterfly network: in each round a node cuts its run
into pieces by the next bits of the digest, sends one piece to each node whose
address differs from its own in just those bits, and merges what it gets.  After
the last round every node holds one range of digests from all documents, and no
node has ever held more than about its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned

#: What does not count in a text: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\v\f\r"
#: Records that a node holds, and the bits of the digest that one round looks at (16 runs meet at a time).
RUN, BITS = 1 << 18, 4
#: ``check`` is a second hash of the text; ``id`` and ``chars`` are those of the document to keep.
RECORD = np.dtype([("digest", "S32"), ("check", "<i8"), ("id", "<i8"), ("chars", "<i8"), ("n", "<i8")])
#: Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1


def bare(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE, "")


def merge(runs: np.ndarray) -> np.ndarray:
    """One record for each digest of the sorted ``runs`` that follow each other in the array, in order.

    The longest document stays, of equally long ones that with the smallest id.
    Whole digests are compared, and texts of one digest must agree in the
    second hash too.
    """
    if not len(runs):
        return runs
    runs = runs[np.argsort(runs["digest"], kind="stable")]  # finds the runs and merges them
    first = np.flatnonzero(np.append(True, runs["digest"][1:] != runs["digest"][:-1]))
    size = np.diff(np.append(first, len(runs)))
    out = runs[first]
    if (np.repeat(out["check"], size) != runs["check"]).any():
        raise ValueError("different texts have the same SHA-256 digest")
    out["n"] = np.add.reduceat(runs["n"], first)
    out["chars"] = np.maximum.reduceat(runs["chars"], first)
    longest = runs["chars"] == np.repeat(out["chars"], size)
    out["id"] = np.minimum.reduceat(np.where(longest, runs["id"], NO_ID), first)
    return out


def deal(run: np.ndarray, node: int, turn: int, turns: int, bits: int) -> Iterator[tuple[int, bytes]]:
    """The pieces of a sorted run with the nodes they go to in round ``turn``."""
    head = np.ascontiguousarray(run["digest"]).view(">u8")[::4].astype(np.uint64)
    digit = (head >> np.uint64(64 - bits * (turn + 1))).astype(np.int64) & ((1 << bits) - 1)
    at = bits * (turns - 1 - turn)
    ends = np.cumsum(np.bincount(digit, minlength=1 << bits))
    for i, (start, end) in enumerate(zip([0, *ends], ends)):
        if start < end:
            yield node & ~(((1 << bits) - 1) << at) | i << at, run[start:end].tobytes()


def pieces(found: Iterator[tuple[int, bytes]]) -> pa.Table:
    rows = list(found)
    return pa.table({"node": pa.array([n for n, _ in rows], pa.int64()), "run": pa.array([r for _, r in rows], pa.binary())})


def members(documents: DataFrame) -> DataFrame:
    """``documents(id, chars, digest, check)`` with one row for each digest of a partition, and the ids behind it."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            digest = np.array(table["digest"].to_pylist(), "S32")
            ids, chars = table["id"].to_numpy(), table["chars"].to_numpy()
            order = np.lexsort((ids, -chars, digest))
            first = np.flatnonzero(np.append(True, digest[order][1:] != digest[order][:-1]))
            best = table.take(pa.array(order[first]))
            each = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(ids[order]))
            return pa.RecordBatch.from_arrays([*(best[c].combine_chunks() for c in ("digest", "check", "id", "chars")), each], ["digest", "check", "id", "chars", "ids"])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= RUN:
                yield run(held)
                held, size = [], 0
        if size:
            yield run(held)

    return documents.mapInArrow(gathered, "digest binary, check long, id long, chars long, ids array<long>")


def shared_digests(runs: DataFrame, run: int = RUN, bits: int = BITS) -> DataFrame:
    """``(digest, keep_id, group_size)`` of every digest that more than one document of ``members`` has."""
    turns, nodes = 1, runs.count() / run
    while 1 << bits * turns < nodes:
        turns += 1

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() * 1_000_003  # spreads the first runs over all nodes
        for node, batch in enumerate(batches, start):
            own = np.empty(batch.num_rows, RECORD)
            own["digest"] = np.array(batch["digest"].to_pylist(), "S32")
            for name in ("check", "id", "chars", "n"):
                own[name] = batch[name].to_numpy()
            yield from pieces(deal(merge(own), node % (1 << bits * turns), 0, turns, bits)).to_batches()

    def step(turn: int):
        def met(key: tuple, rows: pa.Table) -> pa.Table:
            run = merge(np.frombuffer(b"".join(rows["run"].to_pylist()), RECORD))
            if turn < turns:
                return pieces(deal(run, key[0].as_py(), turn, turns, bits))
            run = run[run["n"] > 1]
            digests = np.ascontiguousarray(run["digest"]).tobytes()
            return pa.table({"digest": pa.array([digests[i : i + 32] for i in range(0, len(digests), 32)], pa.binary()), "keep_id": run["id"].copy(), "group_size": run["n"].copy()})

        return met

    found = runs.select("digest", "check", "id", "chars", F.size("ids").cast("long").alias("n")).mapInArrow(first, "node long, run binary")
    for turn in range(1, turns):
        found = found.groupBy("node").applyInArrow(step(turn), "node long, run binary")
    return found.groupBy("node").applyInArrow(step(turns), "digest binary, keep_id long, group_size long")


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text: str = "text", run: int = RUN, bits: int = BITS) -> DataFrame:
    """``(id, keep_id, group_size, digest)`` of every row, the dropped ones included.

    Texts are equal if they differ in white space only.  Of equal texts the
    longest original stays, then the smallest id.  Null and empty texts are
    equal.  Rows that share an id count one by one and stay or go together; a
    missing id comes after all others.  ``digest`` is
    the SHA-256 of the text without white space.  A node of the tree holds
    about ``run`` records and ``2 ** bits`` runs meet at a time.
    """
    plain = bare(F.col(text))
    known = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("chars"),
        F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"),
        F.xxhash64(plain).alias("check"),
    )
    runs = pinned(members(known), "digest-runs")
    # A digest is one row of each run here, however many documents have it.
    told = runs.join(shared_digests(runs, run, bits), "digest", "left")
    each = told.select("digest", F.explode("ids").alias("id"), F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
    return each.select(F.nullif("id", F.lit(NO_ID)).alias("id"), F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size", "digest")
