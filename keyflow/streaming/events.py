"""Structured Streaming forms of the keyed and windowed jobs over ``key_events``.

Each job reads a folder (or file) of ``key_events`` parquet as a stream
with the declared schema, keeps its state in a checkpoint, and writes
results through an idempotent ``foreachBatch`` sink; restarting from the
checkpoint resumes without counting anything twice.

Update-mode jobs (fixed windows, global totals) keep every key and window
in state and drop nothing. Append-mode jobs (sessions, window value lists)
emit each result once, after the watermark passes it. The watermark delay is
taken from the rows present unless the caller names one, and a run that drops
a row all the same fails. A finite input is
ended by :func:`end_input`, which feeds one far-future end marker through a
second source so every open window closes; the marker never reaches the
output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.time import from_epoch_ms
from keyflow.operators.aggregate import total
from keyflow.operators.lateness import Clock, largest_delay_ms, window_lateness
from keyflow.session import ship_code
from keyflow.sources.paths import folder_names
from keyflow.sources.tables import KEY_EVENTS
from keyflow.streaming.sinks import BatchTable, UpsertTable, read_append_table, read_batches

# Event time of the end marker, 2200-01-01T00:00:00Z: far beyond any real event, yet
# inside the range that pandas timestamps (nanoseconds) can hold.
END_MARKER_MS = 7_258_118_400_000
MARKER = "_end_marker"

WINDOW_TOTALS_SCHEMA = "key string, window_start timestamp, window_end timestamp, total bigint, n bigint"
KEY_TOTALS_SCHEMA = "key string, total bigint"
CLOCK_SCHEMA = "last_ms bigint, before bigint, high bigint"
WINDOW_VALUES_SCHEMA = "key string, window_start timestamp, window_end timestamp, vals array<int>"


@dataclass
class StreamRun:
    """Folders of one streaming job: its checkpoint, its output table and its end-marker source."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def markers(self) -> str:
        return f"{self.root}/markers"


@dataclass(frozen=True)
class Source:
    """A folder watched for parquet files of ``key_events``; ``files`` is an optional name glob."""
    folder: str
    files: str | None = None


def table_source(spark: SparkSession, base_dir: str) -> Source:
    """The table ``key_events`` in ``base_dir``, which is one file or a folder of files."""
    name = "key_events.parquet"
    return Source(f"{base_dir}/{name}") if name in folder_names(spark, base_dir) else Source(base_dir, name)


def event_stream(spark: SparkSession, source: Source, max_files_per_trigger: int | None = None,
                 markers: str | None = None) -> DataFrame:
    """``key_events`` rows read as a stream, plus the end-marker source when given.

    Adds ``MARKER`` (true only for the end marker).
    """
    ship_code(spark)
    reader = spark.readStream.schema(KEY_EVENTS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.files:
        reader = reader.option("pathGlobFilter", source.files)
    events = reader.load(source.folder).withColumn(MARKER, F.lit(False))
    if markers is None:
        return events
    end = spark.readStream.schema(KEY_EVENTS).format("parquet").load(markers).withColumn(MARKER, F.lit(True))
    return events.unionByName(end)


def _stamped(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_ms").isNotNull()).withColumn("ts", from_epoch_ms(F.col("event_ms")))


def _start(result: DataFrame, run: StreamRun, mode: str, sink: BatchTable | UpsertTable,
           every: str | None = None) -> StreamingQuery:
    """Start the query: to the end of the present input, or every ``every`` (e.g. '1 minute')."""
    writer = (result.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` run has processed everything present.

    Fails if the watermark made Spark drop rows, which otherwise goes unnoticed.
    """
    dropped, ended = {}, False
    while not ended:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            lost = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
            dropped[progress.batchId] = max(lost, dropped.get(progress.batchId, 0))
    if sum(dropped.values()):
        raise ValueError(f"{sum(dropped.values())} rows came after their windows had closed and are not counted; "
                         "start a new run with a longer lateness, or leave the input open")


def safe_lateness(spark: SparkSession, source: Source) -> str:
    """The smallest watermark delay that drops none of the rows in ``source``, read in order of arrival."""
    reader = spark.read.schema(KEY_EVENTS)
    if source.files:
        reader = reader.option("pathGlobFilter", source.files)
    return f"{largest_delay_ms(reader.parquet(source.folder))} milliseconds"


def end_input(spark: SparkSession, run: StreamRun) -> None:
    """Declare the input finished: publish the end marker, which closes every window.

    After it, the job's watermark is far in the future, so the stream
    accepts no further rows; use it only when the input is complete.
    """
    marker = spark.createDataFrame([(None, None, None, END_MARKER_MS, END_MARKER_MS)], KEY_EVENTS)
    marker.write.mode("append").parquet(run.markers)


# ---- queries --------------------------------------------------------------------------------


def fixed_window_totals_query(events: DataFrame, size: str = "5 minutes", lateness: str | None = None) -> DataFrame:
    """Per key and tumbling window: total and count, revised as rows arrive (update mode).

    Without ``lateness`` every window stays in state and no row is ever
    dropped; with it, windows older than the watermark leave the state (which
    bounds it on an endless stream) and rows for them are dropped.
    """
    stamped = _stamped(events)
    if lateness:
        stamped = stamped.withWatermark("ts", lateness)
    g = stamped.groupBy("key", F.window("ts", size).alias("w")).agg(
        total(F.col("value")).alias("total"), F.count(F.lit(1)).alias("n"))
    return g.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "n")


def global_key_totals_query(events: DataFrame) -> DataFrame:
    """Running 64-bit total per key over all rows, stamped or not (update mode)."""
    return events.groupBy("key").agg(total(F.col("value")).alias("total"))


def session_totals_query(events: DataFrame, gap_ms: int, lateness: str) -> DataFrame:
    """Per key and session (rows exactly one gap apart split): bounds, total, count. Append mode.

    Each task merges its own rows into sessions before they are shuffled, so a
    hot key sends sessions, not rows. This turns on Spark's setting for it in the
    caller's session.
    """
    events.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    gap = f"{gap_ms * 1000 - 1} microseconds"
    g = (_stamped(events).withWatermark("ts", lateness)
         .groupBy("key", MARKER, F.session_window("ts", gap).alias("w"))
         .agg(total(F.col("value")).alias("total"), F.count(F.lit(1)).alias("n")))
    return g.select("key", MARKER, F.col("w.start").alias("window_start"),
                    (F.col("w.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("window_end"), "total", "n")


def window_values_query(events: DataFrame, size: str, lateness: str) -> DataFrame:
    """Per key and tumbling window: every value ascending, nulls last; emitted once (append)."""
    g = (_stamped(events).withWatermark("ts", lateness)
         .groupBy("key", MARKER, F.window("ts", size).alias("w"))
         .agg(F.array_sort(F.collect_list("value")).alias("_vals"),
              (F.count(F.lit(1)) - F.count("value")).alias("_nulls")))
    return g.select("key", MARKER, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.concat("_vals", F.array_repeat(F.lit(None).cast("int"), F.col("_nulls").cast("int")))
                    .alias("vals"))


# ---- jobs -----------------------------------------------------------------------------------


def run_update_job(spark: SparkSession, source: Source, run: StreamRun, build: Callable[[DataFrame], DataFrame],
                   key_cols: list[str], schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run an update-mode job over what is in ``source`` now; return the latest row per key."""
    def start() -> StreamingQuery:
        return _start(build(event_stream(spark, source, max_files_per_trigger)), run, "update", table)
    table = UpsertTable(run.table, schema, key_cols)
    run_until_caught_up(start())
    return table.read(spark)


def run_append_job(spark: SparkSession, source: Source, run: StreamRun, build: Callable[[DataFrame], DataFrame],
                   schema: str, max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Run an append-mode job over what is in ``source`` now.

    With ``end_of_input`` the input is declared complete and every remaining
    window is closed and emitted. When all present files fit one micro-batch
    the end marker rides in that batch (one run). A rate-limited source
    (``max_files_per_trigger``) is first run to its end, and only then is the
    marker published and run, so the marker cannot overtake data.
    """
    # An empty marker folder, so the second source has something to watch from the start.
    spark.createDataFrame([], KEY_EVENTS).write.mode("ignore").parquet(run.markers)

    def start() -> StreamingQuery:
        stream = event_stream(spark, source, max_files_per_trigger, markers=run.markers)
        return _start(build(stream), run, "append", BatchTable(run.table, keep=~F.col(MARKER), drop=[MARKER]))

    if end_of_input and not max_files_per_trigger:
        end_input(spark, run)
        run_until_caught_up(start())
    else:
        run_until_caught_up(start())
        if end_of_input:
            end_input(spark, run)
            run_until_caught_up(start())
    return read_append_table(spark, run.table, schema)


def run_on_time_windows(spark: SparkSession, source: Source, run: StreamRun, size_ms: int,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per key and window, total and count of the rows that arrive before the window closes.

    A window closes once an earlier arrival has an event time at or past its
    end. Each micro-batch adds its part of every window to the table, and its
    clock to another, where the next batch finds it. Files must come in order of
    arrival; how many a batch holds changes nothing, also where it parts rows
    that arrived at the same time.
    """
    table, clocks = BatchTable(run.table), BatchTable(f"{run.root}/clock")

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = Clock(*read_batches(session, clocks.path, CLOCK_SCHEMA, batch_id - 1).drop("batch").first()) if batch_id else Clock()
        kept = window_lateness(batch, size_ms, clock).where("n_rows > n_late")
        table(kept.select("key", "window_start", "window_end", "total", (F.col("n_rows") - F.col("n_late")).alias("n")), batch_id)
        clocks(session.createDataFrame([clock.after(batch)], CLOCK_SCHEMA), batch_id)

    writer = event_stream(spark, source, max_files_per_trigger).drop(MARKER).writeStream.option("checkpointLocation", run.checkpoint)
    run_until_caught_up(writer.foreachBatch(add).trigger(availableNow=True).start())
    parts = read_append_table(spark, run.table, WINDOW_TOTALS_SCHEMA)
    return parts.groupBy("key", "window_start", "window_end").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def start_update_job(spark: SparkSession, source: Source, run: StreamRun,
                     build: Callable[[DataFrame], DataFrame], table: UpsertTable, every: str = "1 minute",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start an update-mode job that keeps running, one micro-batch every ``every``.

    Read the results at any time with ``table.read(spark)``.
    """
    stream = build(event_stream(spark, source, max_files_per_trigger))
    return _start(stream, run, "update", table, every=every)


def start_append_job(spark: SparkSession, source: Source, run: StreamRun,
                     build: Callable[[DataFrame], DataFrame], every: str = "1 minute",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start an append-mode job that keeps running; each closed window is written once.

    Call :func:`end_input` when the input is complete to close the last windows.
    """
    spark.createDataFrame([], KEY_EVENTS).write.mode("ignore").parquet(run.markers)
    stream = build(event_stream(spark, source, max_files_per_trigger, markers=run.markers))
    return _start(stream, run, "append", BatchTable(run.table, keep=~F.col(MARKER), drop=[MARKER]), every=every)
