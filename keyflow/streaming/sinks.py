"""Exactly-once table sinks for ``foreachBatch``, without deleting anything.

Each micro-batch is written to a new folder ``batch=<id>/attempt=<uuid>``, and
once that is complete, the attempt is listed in the table's ``-finished``
folder. A batch that is replayed after a failure gets another attempt; readers
take one finished attempt per batch, so half-written ones never count.

* an append table is the union of all batches (each row emitted once);
* an upsert table keeps, per key, the row of the latest batch. After a number of
  batches it starts a new volume with all latest rows, and readers look no
  further back than that.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.paths import folder_names


class BatchTable:
    """A ``foreachBatch`` writer; ``keep`` filters the rows written (e.g. to drop helper rows)."""

    def __init__(self, path: str, keep: Column | None = None, drop: Sequence[str] = ()):
        self.path, self.keep, self.drop = path.rstrip("/"), keep, list(drop)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = batch.where(self.keep) if self.keep is not None else batch
        if self.drop:
            out = out.drop(*self.drop)
        attempt = uuid.uuid4().hex
        out.write.mode("error").parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")
        finished = batch.sparkSession.range(0, 1, 1, 1).select(F.lit(attempt).alias("attempt"))
        finished.write.mode("append").parquet(f"{self.path}-finished/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The rows of one finished attempt per batch, with the id of their ``batch``; of one batch only if it is named."""
    def read(folder: str, columns: str) -> DataFrame:
        one = "" if batch_id is None else f"/batch={batch_id}"
        return spark.read.schema(f"{columns}, batch bigint, attempt string").option("basePath", folder).parquet(folder + one)

    chosen = read(f"{path}-finished", "listed int").groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return read(path, schema).join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")


def read_append_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an append table, one attempt per batch."""
    return read_batches(spark, path, schema).drop("batch")


def read_upsert_table(spark: SparkSession, path: str, schema: str, key_cols: Sequence[str]) -> DataFrame:
    """The latest row per key of all batches in a table (a null key is a key)."""
    rows = read_batches(spark, path, schema)
    value_cols = [c for c in rows.columns if c not in (*key_cols, "batch")]
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v"))
    return latest.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


class UpsertTable:
    """A ``foreachBatch`` writer that keeps the latest row per key.

    A volume is a ``BatchTable`` of ``batches`` micro-batches. Each but the first
    begins with the latest rows of the volume before it, as batch -1, and counts
    only once these are complete. A replayed batch writes to its own volume again.
    """

    def __init__(self, path: str, schema: str, key_cols: Sequence[str], batches: int = 20):
        self.path, self.schema, self.key_cols, self.batches = path.rstrip("/"), schema, list(key_cols), batches

    def volume(self, number: int) -> str:
        return f"{self.path}/volume-{number}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = batch_id // self.batches
        table = BatchTable(self.volume(number))
        if number and batch_id % self.batches == 0:
            table(read_upsert_table(batch.sparkSession, self.volume(number - 1), self.schema, self.key_cols), -1)
        table(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest row per key; reads one volume."""
        begun = [int(name.removeprefix("volume-").removesuffix("-finished")) for name in folder_names(spark, self.path) if name.endswith("-finished")]
        newest = max(begun)
        if newest and "batch=-1" not in folder_names(spark, f"{self.volume(newest)}-finished"):
            newest -= 1
        return read_upsert_table(spark, self.volume(newest), self.schema, self.key_cols)
