"""Near-duplicate vectors: an exact range join in a metric space.

For vectors of length one, a cosine of at least c means a distance of at most
``sqrt(2 - 2c)``.  Pivots drawn from the data divide the vectors into cells,
each vector at home in the cell of its nearest pivot.  By the triangle
inequality a vector can only be near one of another cell if that cell's pivot is
not farther away than its own by more than twice the distance; it visits those
cells too.  Every cell then finds all links of its own vectors by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import components, pinned

#: Vectors for each pivot, pivots in all, and the most vectors of either side that one task compares.
PER_PIVOT, MOST_PIVOTS, BLOCK = 4096, 4096, 2048


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def draw_pivots(distinct: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots of each large kind (label and dimension), at most ``MOST_PIVOTS`` in all."""
    sizes = distinct.groupBy("kind").agg(F.count("*").alias("n")).where(F.col("n") > PER_PIVOT)
    total = distinct.count()
    share = min(1 / PER_PIVOT, MOST_PIVOTS / max(total, 1) / 2)
    drawn = distinct.join(sizes.select("kind"), "kind", "left_semi").where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    pivots: dict[tuple[int, int], list] = {}
    for row in drawn.select("kind", "vector").orderBy("kind", "vector").limit(MOST_PIVOTS).toLocalIterator():
        pivots.setdefault(tuple(row["kind"]), []).append(row["vector"])
    return {kind: _unit(found) for kind, found in pivots.items()}


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93) -> DataFrame:
    """``(id, n_links, component_id)`` for every vector.

    Vectors of the same label and dimension are linked if their cosine, in
    double precision, is at least ``cosine``.  ``n_links`` counts the vectors
    linked with it and ``component_id`` is the smallest id that links lead to.
    Null, empty and zero vectors, those with null or non-finite components and
    those without a label have no links.  Equal vectors are compared once.
    """
    rows = pinned(vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"), F.col(label).cast("long").alias("label")), "vectors")
    usable = rows.where(_usable(F.col("vector")) & F.col("label").isNotNull())
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = pinned(distinct.select("id", "n", "vector", "label", F.struct("label", F.size("vector").cast("long").alias("dimension")).alias("kind")), "distinct-vectors")
    pivots, reach = draw_pivots(distinct), 2 * np.sqrt(2 - 2 * cosine) + 1e-9

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds = [(k["label"], k["dimension"]) for k in batch["kind"]]
            for kind in set(kinds):
                own = batch[[k == kind for k in kinds]]
                if kind not in pivots:
                    yield own.assign(cell=0, home=True)
                    continue
                distance = np.sqrt(np.maximum(2 - 2 * _unit(own["vector"].tolist()) @ pivots[kind].T, 0))
                row, cell = np.nonzero(distance <= distance.min(1, keepdims=True) + reach)
                yield own.iloc[row].assign(cell=cell, home=cell == distance.argmin(1)[row])

    dealt = distinct.select("id", "n", "vector", "kind")
    schema = f"id long, n long, vector {dict(dealt.dtypes)['vector']}, kind struct<label: long, dimension: long>"
    dealt = pinned(dealt.mapInPandas(cells, f"{schema}, cell long, home boolean"), "cells")

    # A cell of any size is compared in blocks: each part of its own vectors with each part of all that are there.
    sizes = dealt.groupBy("kind", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.greatest(F.ceil(F.count_if("home") / BLOCK), F.lit(1)).alias("home_parts"))
    dealt = dealt.join(sizes, ["kind", "cell"]).withColumn("part", F.xxhash64("id"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    base = ["kind", "cell", "id", "n", "vector"]
    homes = dealt.where("home").select(*base, F.pmod("part", "home_parts").alias("a"), every(F.col("parts")).alias("b"), F.lit(True).alias("home"))
    present = dealt.select(*base, every(F.col("home_parts")).alias("a"), F.pmod("part", "parts").alias("b"), F.lit(False).alias("home"))

    def compare(block: pa.Table) -> pa.Table:
        own, there = block.filter(block["home"]), block.filter(pa.compute.invert(block["home"]))
        none = pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        if not own.num_rows or not there.num_rows:
            return none
        a, b = own["id"].to_numpy(), there["id"].to_numpy()
        unit = lambda t: _unit(t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
        row, column = np.nonzero(unit(own) @ unit(there).T >= cosine)
        row, column = row[a[row] != b[column]], column[a[row] != b[column]]
        if not len(row):
            return none
        links = np.bincount(row, there["n"].to_numpy()[column], len(a)).astype(np.int64)
        # Each vector is tied to the smallest id that links inside this block lead to.
        nodes, at = np.unique(np.concatenate([a[row], b[column]]), return_inverse=True)
        i, j, least = at[: len(row)], at[len(row) :], np.arange(len(nodes))
        while True:
            new = least.copy()
            np.minimum.at(new, i, least[j])
            np.minimum.at(new, j, least[i])
            new = new[new]
            if (new == least).all():
                break
            least = new
        ids = np.concatenate([a, nodes])
        return pa.table({"id": ids, "links": np.concatenate([links, np.zeros(len(nodes), np.int64)]), "to": np.concatenate([a, nodes[least]])})

    found = pinned(homes.unionByName(present).groupBy("kind", "cell", "a", "b").applyInArrow(compare, "id long, links long, to long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    tied = components(found.select(F.col("id").alias("a"), F.col("to").alias("b"))).select(F.col("node").alias("id"), "component")
    whole = distinct.join(links, "id", "left").join(tied, "id", "left")
    whole = whole.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(whole, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~_usable(F.col("vector")) | F.col("label").isNull()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionAll(alone)
