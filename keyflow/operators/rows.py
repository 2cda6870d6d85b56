"""Row-wise operators: projections, keys and values, filters and routing.

Each is a plain column expression; none leaves the JVM or adds a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def flat_map(df: DataFrame, array_expr: Column, name: str, keep: Sequence[str] = (),
             position: str | None = None) -> DataFrame:
    """One row in, zero or more out: one row per element of ``array_expr``.

    ``position`` names an optional 0-based element-position column.
    """
    if position:
        return df.select(*keep, F.posexplode(array_expr).alias(position, name))
    return df.select(*keep, F.explode(array_expr).alias(name))


def with_keys(df: DataFrame, key: Column, key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Derive a key; the whole record stays as the value struct."""
    return df.select(key.alias(key_name), F.struct(*[F.col(c) for c in df.columns]).alias(value_name))


def keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """The key columns only; duplicates stay."""
    return df.select(*key_cols)


def values(df: DataFrame, *value_cols: str) -> DataFrame:
    """The value columns only; duplicates stay."""
    return df.select(*value_cols)


def swap_key_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exchange the roles of key and value: the value column comes first, as the key."""
    return df.select(value, key)


def route_index(index: Column, n: int) -> Column:
    """``index`` checked to lie in ``[0, n)``; an index out of range fails the job."""
    ok = index.isNotNull() & (index >= 0) & (index < n)
    return F.when(ok, index).otherwise(
        F.raise_error(F.concat(F.lit("route index out of range: "), index.cast("string"))).cast("int"))


def route(df: DataFrame, index: Column, n: int, name: str = "branch") -> list[DataFrame]:
    """Send each row to exactly one of ``n`` outputs, numbered from 0.

    Returns ``n`` DataFrames. Each is a filter over the same input, so a
    caller that writes them all should prefer :func:`write_routes`, which
    writes every branch in one pass.
    """
    tagged = df.withColumn(name, route_index(index, n))
    return [tagged.where(F.col(name) == i) for i in range(n)]


def write_routes(df: DataFrame, index: Column, n: int, path: str, name: str = "branch",
                 fmt: str = "parquet") -> None:
    """Write each branch as its own output folder ``path/name=i`` in one pass."""
    (df.withColumn(name, route_index(index, n))
       .write.mode("error").partitionBy(name).format(fmt).save(path))


def threshold_keys(df: DataFrame, value: str, threshold: int, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``value`` is at least ``threshold``; nulls are not emitted."""
    return df.where(F.col(value) >= threshold).select(*cols)


def threshold_rejects(df: DataFrame, value: str, threshold: int, cols: Sequence[str]) -> DataFrame:
    """The complement of :func:`threshold_keys`: below the threshold or null."""
    v = F.col(value)
    return df.where(v.isNull() | (v < threshold)).select(*cols)


def threshold_records(df: DataFrame, value: str, threshold: int, keep: Sequence[str],
                      record_fields: Sequence[str], name: str = "record") -> DataFrame:
    """Rows at or above ``threshold`` as a typed record struct."""
    return (df.where(F.col(value) >= threshold)
              .select(*keep, F.struct(*record_fields).alias(name)))


def embed_key(df: DataFrame, record: str, field_name: str, key: Column) -> DataFrame:
    """Write the group key back into an aggregated record struct."""
    return df.withColumn(record, F.col(record).withField(field_name, key))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union of DataFrames with the same columns (matched by name)."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
