"""Event-time windows over batch tables: fixed, sliding and session.

Windows are ``[start, end)``, aligned to the epoch, and exposed as the
columns ``window_start`` and ``window_end``. Rows without an event time
belong to no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import from_epoch_ms, minus_ms
from keyflow.session import ship_code


def with_event_time(df: DataFrame, ms: str, name: str = "ts") -> DataFrame:
    """Rows with an event time, stamped with ``name`` from epoch milliseconds."""
    return df.where(F.col(ms).isNotNull()).withColumn(name, from_epoch_ms(F.col(ms)))


def _flatten(df: DataFrame, key_cols: Sequence[str], win: str = "window") -> DataFrame:
    rest = [c for c in df.columns if c not in (*key_cols, win)]
    return df.select(*key_cols, F.col(f"{win}.start").alias("window_start"),
                     F.col(f"{win}.end").alias("window_end"), *rest)


def fixed_window_agg(df: DataFrame, key_cols: Sequence[str], ts: str, size: str,
                     *aggs: Column) -> DataFrame:
    """Tumbling windows of ``size`` (e.g. '5 minutes') per key."""
    g = df.groupBy(*key_cols, F.window(ts, size).alias("window")).agg(*aggs)
    return _flatten(g, key_cols)


def sliding_window_agg(df: DataFrame, key_cols: Sequence[str], ts: str, size: str, slide: str,
                       *aggs: Column) -> DataFrame:
    """Windows of ``size`` starting every ``slide``; a row joins every window that holds it."""
    g = df.groupBy(*key_cols, F.window(ts, size, slide).alias("window")).agg(*aggs)
    return _flatten(g, key_cols)


def session_window_agg(df: DataFrame, key_cols: Sequence[str], ts: str, gap_ms: int,
                       *aggs: Column) -> DataFrame:
    """Per-key sessions: a new session starts ``gap_ms`` or more after the previous row.

    Spark merges session windows that merely touch, so rows exactly one gap
    apart would join one session. The gap given to Spark is one microsecond
    shorter, which splits them, and one microsecond is added back to the
    end: ``window_end`` is the last row's time plus the gap.
    """
    gap = f"{gap_ms * 1000 - 1} microseconds"
    g = df.groupBy(*key_cols, F.session_window(ts, gap).alias("window")).agg(*aggs)
    out = _flatten(g, key_cols)
    return out.withColumn("window_end", F.col("window_end") + F.expr("INTERVAL 1 MICROSECOND"))


def result_timestamp(window_end: Column) -> Column:
    """The timestamp of a window's result: the window's last millisecond."""
    return minus_ms(window_end, 1)


def window_metadata(df: DataFrame) -> DataFrame:
    """Add the result timestamp and the single pane of the default trigger."""
    return df.withColumns({
        "result_ts": result_timestamp(F.col("window_end")),
        "pane_index": F.lit(0),
        "timing": F.lit("ON_TIME"),
        "is_first": F.lit(True),
        "is_last": F.lit(True),
    })


def _fragments(keys: list[str], ms: str, value: str, gap_ms: int):
    """Per Arrow batch of rows sorted by (keys, ms): local sessions as (keys, first, last, total, n)."""
    import numpy as np
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            t = np.asarray(batch.column(ms).to_numpy(zero_copy_only=False), dtype=np.int64)
            vals = batch.column(value)
            v = np.asarray(vals.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            new = np.zeros(len(t), dtype=bool)
            new[0] = True
            new[1:] = (t[1:] - t[:-1]) >= gap_ms
            for k in keys:
                col = batch.column(k)
                isnull = np.asarray(col.is_null().to_numpy(zero_copy_only=False))
                filled = np.asarray(col.fill_null("" if pa.types.is_string(col.type) else 0)
                                    .to_numpy(zero_copy_only=False))
                new[1:] |= (filled[1:] != filled[:-1]) | (isnull[1:] != isnull[:-1])
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(t)) - 1
            out = {k: batch.column(k).take(pa.array(starts)) for k in keys}
            out["first_ms"] = pa.array(t[starts], pa.int64())
            out["last_ms"] = pa.array(t[ends], pa.int64())
            out["total"] = pa.array(np.add.reduceat(v, starts), pa.int64())
            out["n"] = pa.array(np.diff(np.append(starts, len(t))), pa.int64())
            yield pa.RecordBatch.from_pydict(out)
    return run


def session_totals(df: DataFrame, key_cols: Sequence[str], ms: str, value: str, gap_ms: int) -> DataFrame:
    """Per key and session: ``window_start``, ``window_end`` (last time + gap), ``total``, ``n``,
    ``first_ms`` and ``last_ms``; rows exactly one gap apart start a new session.

    Each task first sorts its own rows and merges them into local session
    fragments (vectorized over Arrow batches), so the shuffle by key carries
    fragments, not rows: a key holding a large share of the rows no longer
    sends all of them to one task. Fragments are then merged across tasks
    with Spark's session windows, each fragment spanning
    ``[first, last + gap)``.
    """
    from pyspark.sql import types as T

    ship_code(df.sparkSession)
    key_cols = list(key_cols)
    stamped = df.where(F.col(ms).isNotNull()).select(*key_cols, ms, value)
    frag_schema = T.StructType([stamped.schema[k] for k in key_cols] + [
        T.StructField("first_ms", T.LongType()), T.StructField("last_ms", T.LongType()),
        T.StructField("total", T.LongType()), T.StructField("n", T.LongType())])
    frags = (stamped.sortWithinPartitions(*key_cols, ms)
             .mapInArrow(_fragments(key_cols, ms, value, gap_ms), frag_schema))
    span_us = (F.col("last_ms") - F.col("first_ms")) * 1000 + (gap_ms * 1000 - 1)
    zero = F.lit(0)
    gap = F.make_interval(zero, zero, zero, zero, zero, zero, (span_us / F.lit(1_000_000)).cast("decimal(18,6)"))
    merged = (frags.withColumn("start_ts", F.timestamp_millis("first_ms"))
              .groupBy(*key_cols, F.session_window("start_ts", gap).alias("w"))
              .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                   F.sum("total").alias("total"), F.sum("n").alias("n")))
    return merged.select(*key_cols, F.timestamp_millis("first_ms").alias("window_start"),
                         F.timestamp_millis(F.col("last_ms") + gap_ms).alias("window_end"),
                         "total", "n", "first_ms", "last_ms")
