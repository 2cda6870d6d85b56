"""Which rows arrive after their window has closed, judged by the data alone.

The clock at an arrival is the largest event time among all earlier arrivals.
A row is late when its window ends at or before the clock. This does not
depend on how the rows are cut into files or micro-batches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.sweeps import most_at_once
from keyflow.session import materialize

MINUTE_MS, DAY_MS = 60_000, 86_400_000


def event_clock(events: DataFrame) -> DataFrame:
    """(arrival_ms, first_ms, high, clock): each arrival time's earliest and latest event time, and the clock at it.

    ``clock`` is null where no stamped row arrived earlier. The running maximum
    is taken within each minute of arrival, then over the minutes of each day,
    then over the days, so that no task orders more than a day's minutes.
    """
    marks = (events.where(F.col("event_ms").isNotNull()).groupBy("arrival_ms")
             .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("high"))
             .withColumn("minute", F.floor(F.col("arrival_ms") / MINUTE_MS))
             .withColumn("day", F.floor(F.col("arrival_ms") / DAY_MS)))
    minutes = marks.groupBy("day", "minute").agg(F.max("high").alias("high"))
    days = minutes.groupBy("day").agg(F.max("high").alias("high"))

    def earlier(order: str, *within: str):
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.max("high").over(window)

    return (marks.withColumn("in_minute", earlier("arrival_ms", "minute"))
            .join(minutes.select("minute", earlier("minute", "day").alias("in_day")), "minute")
            .join(days.select("day", earlier("day").alias("in_days")), "day")
            .select("arrival_ms", "first_ms", "high", F.greatest("in_minute", "in_day", "in_days").alias("clock")))


def largest_delay_ms(events: DataFrame) -> int:
    """How far behind the clock a row's event time falls at most; 0 if none does."""
    return events.transform(event_clock).agg(F.max(F.col("clock") - F.col("first_ms"))).first()[0] or 0


class Clock(NamedTuple):
    """Where the clock stands after some rows, for rows that go on from there.

    ``last_ms`` is the last arrival time so far, ``before`` the largest event
    time that arrived before it, and ``high`` the largest of all.
    """

    last_ms: int | None = None
    before: int | None = None
    high: int | None = None

    def at(self, arrival: Column) -> Column:
        """What earlier rows have set the clock to at an arrival time."""
        return F.when(arrival > F.lit(self.last_ms).cast("long"), F.lit(self.high).cast("long")).otherwise(F.lit(self.before).cast("long"))

    def after(self, events: DataFrame) -> Clock:
        """The clock after more rows, none of which arrived before the last ones."""
        last = events.agg(F.max("arrival_ms")).first()[0]
        if last is None:
            return self
        before, high = events.agg(F.max(F.when(F.col("arrival_ms") < last, F.col("event_ms"))), F.max("event_ms")).first()
        largest = lambda *times: max((t for t in times if t is not None), default=None)
        return Clock(last, largest(before, self.before if last == self.last_ms else self.high), largest(high, self.high))


def window_lateness(events: DataFrame, size_ms: int, earlier: Clock = Clock()) -> DataFrame:
    """Per key and tumbling window: ``n_rows``, how many of them are late, and the total of the others.

    ``earlier`` is the clock after the rows that came before all of ``events``.
    Rows are added up per arrival time before they meet the clock.
    """
    start = F.col("event_ms") - F.pmod("event_ms", F.lit(size_ms))
    rows = (events.where(F.col("event_ms").isNotNull()).groupBy("key", start.alias("start"), "arrival_ms")
            .agg(F.count("*").alias("n"), F.sum(F.col("value").cast("long")).alias("total")))
    clock = F.greatest("clock", earlier.at(F.col("arrival_ms")))
    late = F.coalesce(F.col("start") + size_ms <= clock, F.lit(False))
    return (rows.join(event_clock(events), "arrival_ms").groupBy("key", "start")
            .agg(F.sum("n").alias("n_rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"),
                 F.coalesce(F.sum(F.when(~late, F.col("total"))), F.lit(0)).alias("total"))
            .select("key", F.timestamp_millis("start").alias("window_start"),
                    F.timestamp_millis(F.col("start") + size_ms).alias("window_end"), "n_rows", "n_late", "total"))


def clock_passes(rows: DataFrame, clock: DataFrame, limit: Column, name: str) -> DataFrame:
    """Adds the arrival time that first lifts the clock above ``limit``; null if none does.

    Limits and clock readings are lined up by their value, within each minute,
    then over the minutes of each day and over the days.
    """
    steps = clock.where(F.col("clock").isNull() | (F.col("high") > F.col("clock")))
    kind = rows.select(F.struct(*rows.columns).alias("row")).schema["row"].dataType
    points = (rows.select(F.struct(*rows.columns).alias("row"), limit.alias("x"), F.lit(None).cast("long").alias("at"))
              .unionByName(steps.select(F.lit(None).cast(kind).alias("row"), F.col("high").alias("x"), F.col("arrival_ms").alias("at")))
              .withColumn("minute", F.floor(F.col("x") / MINUTE_MS)))
    day = F.floor(F.col("x") / DAY_MS).alias("day")
    minutes = points.groupBy(day, "minute").agg(F.min("at").alias("at"))
    days = minutes.groupBy("day").agg(F.min("at").alias("at"))

    def above(order: str, *within: str) -> Column:
        return F.min("at").over(Window.partitionBy(*within).orderBy(F.desc(order)).rangeBetween(Window.unboundedPreceding, -1))

    return (points.withColumn("in_minute", above("x", "minute")).where("row is not null").select("*", day)
            .join(minutes.select("minute", above("minute", "day").alias("in_day")), "minute")
            .join(days.select("day", above("day").alias("in_days")), "day")
            .select("row.*", F.least("in_minute", "in_day", "in_days").alias(name)))


def watermark_needs(events: DataFrame) -> DataFrame:
    """Per key: ``delay_ms``, the smallest watermark delay that drops none of its rows, and
    ``max_rows_held``, the most rows that a stream with this delay holds for the key at one time.

    A row is held from its arrival until the clock is more than the delay past
    its event time. All keys share the clock.
    """
    stamped = events.where(F.col("event_ms").isNotNull()).select("key", "event_ms", "arrival_ms")
    clock = materialize(event_clock(stamped))
    behind = F.coalesce(F.col("clock") - F.col("first_ms"), F.lit(0))
    delays = (stamped.groupBy("key", "arrival_ms").agg(F.min("event_ms").alias("first_ms"))
              .join(clock.select("arrival_ms", "clock"), "arrival_ms")
              .groupBy("key").agg(F.greatest(F.max(behind), F.lit(0)).alias("delay_ms"))
              .select(F.col("key").alias("own"), "delay_ms"))
    rows = stamped.join(delays, F.col("key").eqNullSafe(F.col("own"))).drop("own")
    held = clock_passes(rows, clock, F.col("event_ms") + F.col("delay_ms"), "passed_ms").withColumn("end_ms", F.col("passed_ms") + 1)
    return most_at_once(held, ["key", "delay_ms"], "arrival_ms").select("key", "delay_ms", F.col("peak").alias("max_rows_held"))
