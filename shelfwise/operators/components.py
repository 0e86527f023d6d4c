"""Connected components of a graph that does not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import pinned


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges(a, b)``.

    Returns ``(node, component)`` for every node of an edge, where
    ``component`` is the smallest node of its component.  Each round hooks
    every node to its smallest neighbour, follows those hooks to their ends and
    replaces the edges by edges between the ends, so the edge table shrinks
    until none is left.  Nodes, edges and labels stay distributed; the driver
    only counts the edges that remain.
    """
    edges = pinned(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("end"))
        hooks = pinned(hooks.select(F.col("a").alias("node"), "end"), "hooks")
        while True:
            ends = hooks.select(F.col("node").alias("end"), F.col("end").alias("further"))
            jumped = pinned(hooks.join(ends, "end").select("node", "end", "further"), "hooks")
            moved = jumped.where("further <> end").isEmpty()
            hooks = jumped.select("node", F.col("further").alias("end"))
            if moved:
                break
        new = hooks.select(F.col("node").alias("component"), "end")
        labels = pinned(labels.join(new, "component", "left").select("node", F.coalesce("end", "component").alias("component")), "labels")
        a, b = hooks.select(F.col("node").alias("a"), F.col("end").alias("x")), hooks.select(F.col("node").alias("b"), F.col("end").alias("y"))
        joined = edges.join(a, "a").join(b, "b").where("x <> y")
        edges = pinned(joined.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return labels
