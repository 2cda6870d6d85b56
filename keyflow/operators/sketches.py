"""Approximate heavy hitters with a bounded shuffle.

Each task counts its own items exactly (Arrow ``value_counts``) and keeps
only items whose local count exceeds ``error`` times the task's item total.
An item loses at most ``error * N_task`` per task, so at most ``error * N``
overall; at most ``1 / error`` items survive per task, which bounds what is
shuffled no matter how large the vocabulary grows. The survivors are summed
per item with a normal aggregate.

Guarantees, with ``N`` the total item count and ``c`` an item's true count:
the estimate lies in ``[c - error*N, c]``; every item with
``c >= threshold + error*N`` is reported; none with ``c < threshold`` is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import ship_code

# Merge the per-batch counts of a task once this many rows have piled up.
_MERGE_ROWS = 200_000


def _local_heavy(error: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        pending_rows = 0
        n_total = 0
        merged = None
        for batch in batches:
            col = batch.column(0)
            n_total += len(col) - col.null_count
            vc = pc.value_counts(col.drop_null() if col.null_count else col)
            t = pa.table({"item": vc.field("values"), "n": pc.cast(vc.field("counts"), pa.int64())})
            pending.append(t)
            pending_rows += t.num_rows
            if pending_rows >= _MERGE_ROWS:
                merged = _merge(([merged] if merged is not None else []) + pending)
                pending, pending_rows = [], 0
        if pending:
            merged = _merge(([merged] if merged is not None else []) + pending)
        if merged is None or merged.num_rows == 0:
            return
        kept = merged.filter(pc.greater(merged.column("n"), error * n_total))
        for b in kept.to_batches():
            yield b
    return run


def _merge(tables: list[pa.Table]) -> pa.Table:
    t = pa.concat_tables(tables)
    g = t.group_by("item").aggregate([("n", "sum")])
    return g.rename_columns(["item", "n"]).select(["item", "n"])


def heavy_hitters(items: DataFrame, item: str, threshold: int, error: float,
                  name: str = "item", estimate: str = "n_est") -> DataFrame:
    """Items whose estimated count reaches ``threshold``, with that estimate."""
    ship_code(items.sparkSession)
    schema = T.StructType([T.StructField("item", items.schema[item].dataType),
                           T.StructField("n", T.LongType())])
    survivors = items.select(item).mapInArrow(_local_heavy(error), schema)
    return (survivors.groupBy("item").agg(F.sum("n").alias(estimate))
                     .where(F.col(estimate) >= threshold)
                     .withColumnRenamed("item", name))
