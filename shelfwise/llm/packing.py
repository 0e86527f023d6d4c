"""Packing of token ids into fixed windows: concatenate and cut.

The first pass writes each document's ids with the running total inside its
partition.  One total per partition, summed in order, then places every
partition in one long stream of ids, and with it every document, wherever its
rows are processed.  The second pass cuts the stream every ``window`` ids; each
piece records where it lies in its document and in its window, so windows and
documents can both be put together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned


#: Documents encoded at a time.
AT_ONCE = 500


def pack(documents: DataFrame, encode: Callable[[str | None], bytes], window: int = 2048) -> DataFrame:
    """Cut the ids of ``documents(id, text)`` into windows of ``window`` ids.

    ``encode`` gives a text's ids, four bytes each (see ``tokens.Encoder``).

    Returns one row per piece: ``id``, ``start`` (ids of its document before
    it), ``length``, ``ids``, ``tokens`` (of the whole document),
    ``sequence_id``, ``offset`` (place in that window) and ``continues``
    (whether the document goes on in the next window).  Every id lies in one
    piece and only the last window can be short.  Documents without
    ids have no piece; repeated ids of documents are packed as often as they
    occur.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            for begin in range(0, batch.num_rows, AT_ONCE):
                some = batch.slice(begin, AT_ONCE)
                ids = [encode(x.as_py()) for x in some["text"]]
                length = np.array([len(x) // 4 for x in ids], np.int64)
                before = total + np.cumsum(length) - length
                total += int(length.sum())
                yield pa.RecordBatch.from_arrays(
                    [some["id"], pa.array(ids, pa.binary()), pa.array(length), pa.array(before), pa.array(np.full(len(ids), part))], ["id", "ids", "tokens", "before", "part"]
                )

    id_type = documents.schema["id"].dataType.simpleString()
    staged = documents.select("id", "text").mapInArrow(encoded, f"id {id_type}, ids binary, tokens long, before long, part long")
    staged = pinned(staged, "packing")
    # One row per partition: small enough for one ordered sum and for a broadcast.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged.groupBy("part").agg(F.sum("tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))
    placed = staged.where("tokens > 0").join(F.broadcast(parts), "part").withColumn("at", F.col("first") + F.col("before"))
    cuts = F.sequence(F.expr(f"at div {window}"), F.expr(f"(at + tokens - 1) div {window}"))
    pieces = placed.withColumn("sequence_id", F.explode(cuts))
    begin = F.greatest("at", F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("tokens"), (F.col("sequence_id") + 1) * window)
    pieces = pieces.withColumns({"start": begin - F.col("at"), "length": end - begin, "offset": begin - F.col("sequence_id") * window})
    return pieces.select(
        "id",
        "start",
        "length",
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        "tokens",
        "sequence_id",
        "offset",
        (F.col("start") + F.col("length") < F.col("tokens")).alias("continues"),
    )
