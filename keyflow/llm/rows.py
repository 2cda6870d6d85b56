"""Helpers that keep a caller's columns apart, and gapless row numbers for groups of any size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024


def number_rows(rows: DataFrame, group: str, key: str, name: str = "place", buckets: int = BUCKETS) -> DataFrame:
    """Number each group's rows from 0 without gaps, in an order shuffled by ``key``.

    A group is dealt over ``buckets`` by a hash of ``key``; rows are numbered
    within their bucket and moved on by the sizes of the buckets before it, so
    no task sorts a whole group. A null group is a group of its own. ``key``
    should be unique: rows that share one are numbered in any order.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("order"), F.col(key)), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(F.col(group).alias("_group"), F.col("_bucket")).agg(F.count("*").alias("_n"))
               .select("_group", F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inner = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(key), key)
    numbered = rows.withColumn("_inner", F.row_number().over(inner) - 1)
    joined = numbered.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")), "left")
    return joined.withColumn(name, F.col("_before") + F.col("_inner")).drop("_bucket", "_inner", "_group", "_b", "_before")


def unpacked(rows: DataFrame, *new: str) -> list[Column]:
    """The columns of ``rows`` out of a struct column named row, without those that ``new`` ones replace.

    Packing a caller's columns into one struct keeps their names apart from an
    operator's own.
    """
    replaced = {name.lower() for name in new}
    return [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in replaced]


def pack_row(rows: DataFrame, *columns: Column, without: tuple[str, ...] = ()) -> DataFrame:
    """All columns of ``rows`` as one struct column named row, and ``columns``."""
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in without]
    return rows.select(F.struct(*kept).alias("row"), *columns)


def packed_schema(packed: DataFrame, new: str) -> T.StructType:
    """The schema of a packed row followed by the columns that ``new`` declares."""
    return T.StructType([packed.schema["row"], *T.StructType.fromDDL(new)])


def field(rows: pa.Array, name: str) -> pa.Array:
    """A column out of the packed rows that a task got, so that long texts are not sent twice."""
    return rows.field([f.name.lower() for f in rows.type].index(name.lower()))
