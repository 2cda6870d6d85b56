"""Running totals over all rows, found without ordering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize

#: Sizes in milliseconds of the stretches of time that are swept apart, smallest first.
STRETCHES = (60_000, 86_400_000)


def most_at_once(intervals: DataFrame, keys: Sequence[str], start: str = "start_ms", end: str = "end_ms") -> DataFrame:
    """Per key: ``peak``, the most intervals open at the same time, and ``peak_from``, when that is first so.

    An interval is open from ``start`` up to, but not including, ``end``, both
    in epoch milliseconds; without an end it stays open. Each interval opens and
    closes once, which is added up per instant. The sums run within each minute,
    then over the minutes of each day and last over the days: a stretch passes
    on only its total and its own peak.
    """
    keys = list(keys)
    change = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    rows = (intervals.select(*keys, F.inline(change)).where(F.col("at").isNotNull())
            .groupBy(*keys, "at").agg(F.sum("change").alias("total")))
    peak = F.struct(F.col("total").alias("n"), (-F.col("at")).alias("earliest"))  # of an instant: not shuffled, as it follows from the others
    for stretch in (*STRETCHES, None):
        group = keys
        if stretch:
            rows, group = rows.withColumn("stretch", F.floor(F.col("at") / stretch)), [*keys, "stretch"]
        before = F.sum("total").over(Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
        open_now = F.struct((F.coalesce(before, F.lit(0)) + peak["n"]).alias("n"), peak["earliest"].alias("earliest"))
        rows = (rows.withColumn("peak", open_now).groupBy(*group)
                .agg(F.min("at").alias("at"), F.sum("total").alias("total"), F.max("peak").alias("peak")).drop("stretch"))
        peak = F.col("peak")
    return rows.select(*keys, F.col("peak.n").alias("peak"), (-F.col("peak.earliest")).alias("peak_from"))


def sum_of_larger(rows: DataFrame, value: str, name: str) -> DataFrame:
    """(value, name) for each distinct whole number: the sum of all larger ones, repeats included, or 0.

    Equal values are added up first. The rest is split into ranges, and a range
    gets only the total of those above it.
    """
    ranges = materialize(rows.groupBy(value).agg(F.sum(value).alias("_sum")).repartitionByRange(value)
                         .withColumn("_range", F.spark_partition_id()))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    above = (ranges.groupBy("_range").agg(F.sum("_sum").alias("_total"))
             .select("_range", F.sum("_total").over(before().orderBy(F.desc("_range"))).alias("_above")))
    inside = F.sum("_sum").over(before("_range").orderBy(F.desc(value)))
    return ranges.join(above, "_range").select(value, (F.coalesce("_above", F.lit(0)) + F.coalesce(inside, F.lit(0))).alias(name))
