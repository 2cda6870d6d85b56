"""Count-triggered panes over batch windows.

A trigger fires a pane each time ``n`` new rows have reached a key and
window; closing the window fires one last pane. The schedule is fixed so
batch and streaming agree:

* rows of a key and window are ordered by a caller-supplied total order;
* rows ``1..n`` form pane 0, ``n+1..2n`` pane 1, and so on, all ``EARLY``;
* one closing ``ON_TIME`` pane (``is_last``) holds the remaining rows; it is
  empty (``n_new`` 0, total 0) when the count divides evenly.

Discarding panes total only their new rows; accumulating panes total all
rows so far, so the closing pane always equals the window's full sum.

Ranking rows inside a group is the costly step. With a ``bucket`` column
(non-decreasing in the order, e.g. the second of the event time) a group is
split into buckets: rows are ranked inside their bucket, and each bucket's
offset is the row count of the earlier buckets of its group, taken from a
small aggregate. No task then has to sort a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_group"


def rank_in_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   bucket: Column | None = None, value: Column | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Adds ``_rn`` (1-based rank by ``order_cols`` within the group) and ``_cnt`` (group size).

    Also adds ``_group``, a struct of the group columns (a null key is a key),
    and ``_so_far``, the sum of ``value`` up to the row. With buckets,
    ``seen(_group, _c, _v)`` may give the number of rows and their sum that came
    before all of these; they count in all three.
    """
    g = df.withColumn(GROUP, F.struct(*group_cols)).withColumn("_v", F.lit(None).cast("bigint") if value is None else value.cast("bigint"))
    up_to = (Window.unboundedPreceding, Window.currentRow)
    if bucket is None:
        ordered = Window.partitionBy(GROUP).orderBy(*order_cols)
        return (g.withColumn("_rn", F.row_number().over(ordered))
                 .withColumn("_so_far", F.coalesce(F.sum("_v").over(ordered.rowsBetween(*up_to)), F.lit(0)))
                 .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(GROUP))).drop("_v"))
    b = g.withColumn("_bucket", bucket)
    counts = b.groupBy(GROUP, "_bucket").agg(F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_v"))
    if seen is not None:  # the null bucket comes first
        counts = counts.unionByName(seen.select(GROUP, F.lit(None).cast("bigint").alias("_bucket"), "_c", "_v"))
    earlier = Window.partitionBy(GROUP).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(GROUP, "_bucket",
                            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
                            F.coalesce(F.sum("_v").over(earlier), F.lit(0)).alias("_sum_before"),
                            F.sum("_c").over(Window.partitionBy(GROUP)).alias("_cnt"))
    inside = Window.partitionBy(GROUP, "_bucket").orderBy(*order_cols)
    ranked = b.withColumn("_r", F.row_number().over(inside)).withColumn("_s", F.coalesce(F.sum("_v").over(inside.rowsBetween(*up_to)), F.lit(0)))
    return (ranked.join(offsets, [GROUP, "_bucket"])
                  .withColumn("_rn", F.col("_r") + F.col("_before")).withColumn("_so_far", F.col("_s") + F.col("_sum_before"))
                  .drop("_r", "_s", "_v", "_before", "_sum_before", "_bucket"))


def count_trigger_panes(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                        value: str, n: int, accumulating: bool = False,
                        bucket: Column | None = None) -> DataFrame:
    """One row per group and pane: ``pane_index``, ``timing``, ``is_last``, ``n_new``, ``total``."""
    group_cols = list(group_cols)
    ranked = rank_in_groups(df, group_cols, order_cols, bucket, F.col(value) if accumulating else None)
    full = (F.col("_cnt") / n).cast("bigint") * n
    last_pane = (F.col("_cnt") / n).cast("bigint")
    pane = F.when(F.col("_rn") <= full, ((F.col("_rn") - 1) / n).cast("bigint")).otherwise(last_pane)
    # The last row of a group whose count divides evenly also opens the empty closing pane.
    place = (F.col("_rn").alias("r"), F.col("_so_far").alias("s"))
    entry = F.struct(pane.alias("p"), F.col(value).cast("bigint").alias("v"), F.lit(1).alias("c"), *place)
    closing = F.struct(last_pane.alias("p"), F.lit(None).cast("bigint").alias("v"), F.lit(0).alias("c"), *place)
    sums = F.max_by("e.s", "e.r") if accumulating else F.coalesce(F.sum("e.v"), F.lit(0).cast("bigint"))
    entries = F.when((F.col("_rn") == F.col("_cnt")) & (F.col("_cnt") % n == 0),
                     F.array(entry, closing)).otherwise(F.array(entry))
    exploded = ranked.select(GROUP, "_cnt", F.explode(entries).alias("e"))
    panes = (exploded.groupBy(GROUP, F.col("e.p").alias("pane_index"))
                     .agg(F.sum("e.c").cast("bigint").alias("n_new"),
                          sums.alias("total"),
                          F.max("_cnt").alias("_cnt")))
    is_last = F.col("pane_index") == (F.col("_cnt") / n).cast("bigint")
    panes = panes.withColumns({
        "pane_index": F.col("pane_index").cast("int"),
        "timing": F.when(is_last, F.lit("ON_TIME")).otherwise(F.lit("EARLY")),
        "is_last": is_last,
    })
    return panes.select(*[F.col(f"{GROUP}.{c}").alias(c) for c in group_cols],
                        "pane_index", "timing", "is_last", "n_new", "total")


def _pane_columns(size: Column, n: int) -> list[Column]:
    last = F.col("pane") == F.floor(size / n)
    return [F.col("pane").cast("int").alias("pane_index"), F.when(last, "ON_TIME").otherwise("EARLY").alias("timing"), last.alias("is_last")]


def list_panes(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, n: int,
               bucket: Column | None = None) -> DataFrame:
    """Discarding panes as lists: each pane's values in order, nulls kept, and the others joined by commas."""
    ranked = rank_in_groups(df, group_cols, order_cols, bucket)
    own = F.struct(F.floor((F.col("_rn") - 1) / n).alias("pane"), F.struct("_rn", F.col(value).alias("v")).alias("row"))
    closing = F.struct(F.floor(F.col("_cnt") / n).alias("pane"), F.lit(None).alias("row"))
    rows = ranked.select(GROUP, "_cnt", F.inline(F.when(F.col("_rn") == F.col("_cnt"), F.array(own, closing)).otherwise(F.array(own))))
    vals = F.transform(F.array_sort(F.collect_list("row")), lambda row: row["v"])
    panes = rows.groupBy(GROUP, "_cnt", "pane").agg(vals.alias("vals"))
    return panes.select(*[F.col(f"{GROUP}.{c}").alias(c) for c in group_cols], *_pane_columns(F.col("_cnt"), n),
                        F.size("vals").cast("long").alias("n_new"), "vals",
                        F.concat_ws(",", F.transform("vals", lambda v: v.cast("string"))).alias("text"))


def list_panes_so_far(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, n: int) -> DataFrame:
    """Accumulating panes as lists. The last pane lists its whole group, so a group has to fit in a row."""
    rows = F.array_sort(F.collect_list(F.struct(*order_cols, F.col(value).alias("v"))))
    groups = df.groupBy(*group_cols).agg(F.transform(rows, lambda row: row["v"]).alias("all"))
    size = F.size("all")
    panes = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(size / n))).alias("pane"))
    new = F.when(F.col("pane") == F.floor(size / n), size % n).otherwise(n).cast("long")
    return panes.select(*group_cols, *_pane_columns(size, n), new.alias("n_new"),
                        F.slice("all", F.lit(1), F.least((F.col("pane") + 1) * n, size).cast("int")).alias("vals"))
