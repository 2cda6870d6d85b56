"""Count-triggered panes on a stream, with column expressions only.

Each micro-batch is one batch job: its rows are ranked behind those that their
window has seen before, and the open windows are written beside the panes. The
next batch starts from there. Rows of a hot key are ranked within a second of
event time, so they are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.panes import GROUP, rank_in_groups
from keyflow.session import materialize
from keyflow.streaming.events import MARKER, Source, StreamRun, event_stream, run_until_caught_up
from keyflow.streaming.sinks import BatchTable, read_append_table, read_batches

PANES_SCHEMA = ("key string, window_start timestamp, pane_index int, timing string, is_last boolean, "
                "n_new bigint, total bigint, total_so_far bigint")
#: Per open window: rows seen, their total, and the part of it that is in the unfinished pane.
OPEN_SCHEMA = "key string, start_ms bigint, seen bigint, total bigint, pending bigint"
BUCKET_MS = 1000


def add_rows(rows: DataFrame, opened: DataFrame, n: int) -> DataFrame:
    """The panes of open windows that are new or unfinished after more rows.

    Returns (_group, pane, n_new, total, total_so_far, seen); panes before the
    last of a window are full.
    """
    windows = opened.select(F.struct("key", "start_ms").alias(GROUP), "seen", "total", "pending")
    ranked = rank_in_groups(rows, ["key", "start_ms"], ["event_ms", "event_id"], F.floor(F.col("event_ms") / BUCKET_MS), F.col("value"),
                            seen=windows.select(GROUP, F.col("seen").alias("_c"), F.col("total").alias("_v")))
    new = ranked.select(GROUP, F.floor((F.col("_rn") - 1) / n).alias("pane"), F.lit(1).alias("n"), F.col("value").cast("long").alias("v"),
                        F.col("_rn").alias("rank"), F.col("_so_far").alias("so_far"), F.col("_cnt").alias("seen"))
    held = windows.select(GROUP, F.floor(F.col("seen") / n).alias("pane"), (F.col("seen") % n).alias("n"), F.col("pending").alias("v"),
                          F.col("seen").alias("rank"), F.col("total").alias("so_far"), "seen")
    return new.unionByName(held).groupBy(GROUP, "pane").agg(
        F.sum("n").alias("n_new"), F.coalesce(F.sum("v"), F.lit(0)).alias("total"),
        F.max_by("so_far", "rank").alias("total_so_far"), F.max("seen").alias("seen"))


def still_open(panes: DataFrame, n: int) -> DataFrame:
    """The open windows, as ``OPEN_SCHEMA``, from their panes."""
    unfinished = F.when(F.col("pane") == F.floor(F.col("seen") / n), F.col("total"))
    return panes.groupBy(GROUP).agg(F.max("seen").alias("seen"), F.max_by("total_so_far", "pane").alias("total"),
                                    F.coalesce(F.sum(unfinished), F.lit(0)).alias("pending")).select(f"{GROUP}.*", "seen", "total", "pending")


def closing_panes(opened: DataFrame, n: int) -> DataFrame:
    """The last pane of each window, with the rows that did not fill another one."""
    return opened.select("key", F.timestamp_millis("start_ms").alias("window_start"), F.floor(F.col("seen") / n).cast("int").alias("pane_index"),
                         F.lit("ON_TIME").alias("timing"), F.lit(True).alias("is_last"), (F.col("seen") % n).alias("n_new"),
                         F.col("pending").alias("total"), F.col("total").alias("total_so_far"))


def run_count_panes(spark: SparkSession, source: Source, run: StreamRun, n: int, size_ms: int, lateness_ms: int | None = None,
                    max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """A pane for every ``n`` new rows of a key and window of what is in ``source`` now.

    Rows count in the order of the micro-batches, and by event time and id
    within one. With ``end_of_input`` each open window gets its closing pane in
    the result; a later run on the same folders goes on where this one ended.
    Windows stay open for any late row unless ``lateness_ms`` is given: then one
    closes as soon as an event is that much past its end, and a later row for
    it fails the run.
    """
    table, opened = BatchTable(run.table), BatchTable(f"{run.root}/open")
    clock = BatchTable(f"{run.root}/clock")

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.where("event_ms is not null").select(
            "key", (F.col("event_ms") - F.pmod("event_ms", F.lit(size_ms))).alias("start_ms"), "event_ms", "event_id", "value")
        before = read_batches(session, opened.path, OPEN_SCHEMA, batch_id - 1).drop("batch") if batch_id else session.createDataFrame([], OPEN_SCHEMA)
        panes = materialize(add_rows(rows, before, n))
        full = panes.where(F.col("pane") < F.floor(F.col("seen") / n)).select(
            f"{GROUP}.key", F.timestamp_millis(f"{GROUP}.start_ms").alias("window_start"), F.col("pane").cast("int").alias("pane_index"),
            F.lit("EARLY").alias("timing"), F.lit(False).alias("is_last"), "n_new", "total", "total_so_far")
        now = still_open(panes, n)
        if lateness_ms is not None:
            earlier = read_batches(session, clock.path, "high bigint", batch_id - 1).first()["high"] if batch_id else None
            end = F.col("start_ms") + size_ms + lateness_ms
            if earlier is not None and not rows.where(end <= earlier).isEmpty():
                raise ValueError("rows came after their windows had closed; start a new run with a longer lateness")
            high = max((x for x in (earlier, rows.agg(F.max("event_ms")).first()[0]) if x is not None), default=None)
            clock(session.createDataFrame([(high,)], "high bigint"), batch_id)
            past = F.coalesce(end <= F.lit(high), F.lit(False))
            full, now = full.unionByName(closing_panes(now.where(past), n)), now.where(~past)
        table(full, batch_id)
        opened(now, batch_id)

    stream = event_stream(spark, source, max_files_per_trigger).drop(MARKER)
    run_until_caught_up(stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(add).trigger(availableNow=True).start())
    panes = read_append_table(spark, run.table, PANES_SCHEMA)
    if not end_of_input:
        return panes
    last = spark.read.schema("batch bigint").parquet(f"{opened.path}-finished").agg(F.max("batch")).first()[0]
    return panes.unionByName(closing_panes(read_batches(spark, opened.path, OPEN_SCHEMA, last), n))
