"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks are learned by Lloyd's rounds over whole numbers, so results do not
depend on how the vectors are spread over tasks.  A part remembers its exact
distance to its entry.  Where that entry did not move in the last round, only
entries that did can have come closer, so only those are compared; the other parts
look at the whole codebook again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned

#: Parts of a vector, entries of each part's codebook, rounds of learning and steps between two whole numbers.
PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger components would not leave squared distances exact.
LARGEST = 1 << 22
STATE = "id long, label {label}, vector binary, codes binary, distances binary, error long"


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each value to each entry, all of whole numbers."""
    return (values**2).sum(1)[:, None] - 2 * values @ entries.T + (entries**2).sum(1)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each value, the first one of equally near ones, and its distance."""
    found = distances(values, entries)
    code = found.argmin(1)
    return code, np.take_along_axis(found, code[:, None], 1)[:, 0]


def reassign(values: np.ndarray, codes: np.ndarray, known: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest``, given the codes and distances before the ``moved`` entries took their present place."""
    codes, known = codes.copy(), known.copy()
    again = moved[codes]
    codes[again], known[again] = nearest(values[again], entries)
    rest, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(rest) and len(active):
        code, distance = nearest(values[rest], entries[active])
        code = active[code]
        closer = (distance < known[rest]) | (distance == known[rest]) & (code < codes[rest])
        codes[rest[closer]], known[rest[closer]] = code[closer], distance[closer]
    return codes, known


def whole(vectors: pa.Array, width: int) -> np.ndarray:
    """The components in steps of ``1 / SCALE``, rounded down."""
    if (pc.list_value_length(vectors).to_numpy() != width).any():
        raise ValueError(f"all vectors must have {width} components")
    found = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE).reshape(-1, width)
    if np.abs(found).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} cannot be encoded exactly")
    return found


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(id, label, codes, error)`` of the vectors, and the codebooks (part, entry, component).

    Each part's codebook starts from the vectors with the smallest ids and goes
    through ``rounds`` of learning; an entry that no part uses stays as it is.
    ``codes`` has one byte for each part and ``error`` is the squared distance
    between vector and code in steps of ``1 / SCALE``.  Null vectors and those
    with a null or non-finite component are left out; rows that share an id are
    encoded one by one.  All vectors must have the same length, a multiple of
    ``parts``.
    """
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(F.col("vector").isNotNull() & fine)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    width = len(first[0]) if len(first) else parts
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    cut = lambda x: x.reshape(-1, parts, width // parts)
    books = np.ascontiguousarray(cut(whole(first, width)).transpose(1, 0, 2))
    schema = STATE.format(label=dict(rows.dtypes)["label"])

    def state(batch: pa.RecordBatch, values: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        raw = lambda x, kind: pa.array([row.tobytes() for row in x.astype(kind)], pa.binary())
        codes, known = (np.column_stack([f[i] for f in found]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([batch["id"], batch["label"], raw(values.reshape(len(values), -1), "<i4"), raw(codes, "u1"), raw(known, "<i8"), pa.array(known.sum(1).astype(np.int64))], ["id", "label", "vector", "codes", "distances", "error"])

    def read(column: pa.Array, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    def assign(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = cut(whole(batch["vector"], width))
                    yield state(batch, values, [nearest(values[:, p], books[p]) for p in range(parts)])

        return assigned

    def follow(books: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = cut(read(batch["vector"], "<i4").astype(np.float64))
                    codes, known = read(batch["codes"], "u1").reshape(-1, parts).astype(np.int64), read(batch["distances"], "<i8").reshape(-1, parts).astype(np.float64)
                    yield state(batch, values, [reassign(values[:, p], codes[:, p], known[:, p], books[p], moved[p]) for p in range(parts)])

        return followed

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and sum of the parts at each entry, in one row per task."""
        total = np.zeros((parts * books.shape[1], 1 + width // parts), np.int64)
        for batch in batches:
            if batch.num_rows:
                values, codes = cut(read(batch["vector"], "<i4")).astype(np.int64), read(batch["codes"], "u1").reshape(-1, parts)
                at = (codes + np.arange(parts) * books.shape[1]).ravel()
                np.add.at(total, at, np.concatenate([np.ones((len(at), 1), np.int64), values.reshape(len(at), -1)], 1))
        used = np.flatnonzero(total[:, 0])
        place = (used[:, None] * total.shape[1] + np.arange(total.shape[1])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[used].ravel())], ["place", "total"])

    held = pinned(rows.mapInArrow(assign(books), schema), "vector-codes")
    for _ in range(rounds):
        added = held.select("vector", "codes").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((parts * books.shape[1], 1 + width // parts), np.int64)
        total.ravel()[added["place"].to_numpy()] = added["total"].to_numpy()
        used = total[:, 0] > 0
        new = books.reshape(len(total), width // parts).copy()
        new[used] = total[used, 1:] // total[used, :1]
        moved, books = (new.reshape(books.shape) != books).any(2), new.reshape(books.shape)
        held = pinned(held.mapInArrow(follow(books, moved), schema), "vector-codes")

    return held.select("id", "label", "codes", "error"), books.astype(np.int64)
