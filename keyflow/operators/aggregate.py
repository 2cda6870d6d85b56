"""Per-key aggregation.

All of these are built-in aggregates, so Spark plans them as a partial
aggregate before the shuffle and a final one after it: a hot key sends one
partial row per map task, never its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sorted_values(value: Column, dtype: T.DataType) -> Column:
    """Aggregate: every value of the group, repeats kept, ascending, nulls last.

    ``collect_list`` drops nulls, so they are counted and appended.
    """
    nulls = (F.count(F.lit(1)) - F.count(value)).cast("int")
    return F.concat(F.array_sort(F.collect_list(value)),
                    F.array_repeat(F.lit(None).cast(dtype), nulls))


def total(value: Column) -> Column:
    """Aggregate: 64-bit sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(value.cast("bigint")), F.lit(0).cast("bigint"))


def group_values(df: DataFrame, key_cols: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """All values of each key, duplicates and nulls included, sorted."""
    dtype = df.schema[value].dataType
    return df.groupBy(*key_cols).agg(sorted_values(F.col(value), dtype).alias(name))


def count_per_element(df: DataFrame, name: str = "n") -> DataFrame:
    """Occurrences of each distinct row."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def count_per_key(df: DataFrame, key_cols: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(name))


def distinct(df: DataFrame) -> DataFrame:
    """Rows with exact repeats removed; nulls equal nulls."""
    return df.distinct()


def sum_and_union(df: DataFrame, key: str, amount: str, item: str,
                  total_name: str = "total", set_name: str = "items") -> DataFrame:
    """Per key, the sum of ``amount`` and the sorted set of ``item``."""
    return df.groupBy(key).agg(
        total(F.col(amount)).alias(total_name),
        F.array_sort(F.collect_set(item)).alias(set_name))


def keys_with_min_distinct(df: DataFrame, key: str, value: str, minimum: int,
                           name: str = "n_distinct") -> DataFrame:
    """Keys with at least ``minimum`` distinct non-null values, counted exactly.

    The pairs are deduplicated by the first aggregate, so repeats of a pair
    count once and the shuffle carries distinct pairs only.
    """
    pairs = df.select(key, value).where(F.col(value).isNotNull()).distinct()
    return (pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))
                 .where(F.col(name) >= minimum))
