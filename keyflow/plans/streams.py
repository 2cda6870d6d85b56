"""Streaming jobs over ``key_events``, run to the end of the present input.

Each reads the table as a stream, keeps a checkpoint under its run folder
and writes results through an idempotent table sink; the returned
DataFrame is the final table. Running the same job again on the same run
folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import run_dir
from keyflow.streaming import events as ev
from keyflow.streaming.panes import run_count_panes

SESSION_GAP_MS = 6 * 60 * 1000


def _run(spark: SparkSession, name: str, out_dir: str | None) -> ev.StreamRun:
    return ev.StreamRun(out_dir or run_dir(spark, name))


def stream_fixed_window_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               source: ev.Source | None = None) -> DataFrame:
    """Per key and 5-minute window: total and count, revised until the end; nothing dropped."""
    return ev.run_update_job(spark, source or ev.table_source(spark, base_dir),
                             _run(spark, "stream_fixed_window_totals", out_dir),
                             ev.fixed_window_totals_query, ["key", "window_start"], ev.WINDOW_TOTALS_SCHEMA)


def stream_global_key_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             source: ev.Source | None = None) -> DataFrame:
    """Running total per key over all rows; the table holds each key's latest total."""
    return ev.run_update_job(spark, source or ev.table_source(spark, base_dir),
                             _run(spark, "stream_global_key_totals", out_dir),
                             ev.global_key_totals_query, ["key"], ev.KEY_TOTALS_SCHEMA)


def stream_session_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          source: ev.Source | None = None, lateness: str | None = None) -> DataFrame:
    """Per key and session (gap 6 minutes): each session emitted once, after it closes."""
    source = source or ev.table_source(spark, base_dir)
    lateness = lateness or ev.safe_lateness(spark, source)
    return ev.run_append_job(spark, source,
                             _run(spark, "stream_session_totals", out_dir),
                             lambda e: ev.session_totals_query(e, SESSION_GAP_MS, lateness),
                             ev.WINDOW_TOTALS_SCHEMA)


def stream_window_values(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         source: ev.Source | None = None, lateness: str | None = None) -> DataFrame:
    """Per key and 10-minute window: all values, emitted once when the window closes."""
    source = source or ev.table_source(spark, base_dir)
    lateness = lateness or ev.safe_lateness(spark, source)
    return ev.run_append_job(spark, source,
                             _run(spark, "stream_window_values", out_dir),
                             lambda e: ev.window_values_query(e, "10 minutes", lateness),
                             ev.WINDOW_VALUES_SCHEMA)


PANE_ROWS = 3
PANE_WINDOW_MS = 10 * 60 * 1000


def stream_late_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None, source: ev.Source | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per key and 10-minute window: total and count without the rows that come after the window has closed."""
    return ev.run_on_time_windows(spark, source or ev.table_source(spark, base_dir), _run(spark, "stream_late_rows", out_dir),
                                  PANE_WINDOW_MS, max_files_per_trigger)


def count_panes_stream(spark: SparkSession, source: ev.Source, out_dir: str | None = None, lateness_ms: int | None = None,
                       max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Streaming count-triggered panes: every 3 new rows per key and 10-minute window, plus a closing pane."""
    return run_count_panes(spark, source, _run(spark, "stream_count_panes", out_dir), PANE_ROWS, PANE_WINDOW_MS, lateness_ms,
                           max_files_per_trigger, end_of_input)


def stream_count_panes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count-triggered panes over ``key_events`` read as a stream."""
    return count_panes_stream(spark, ev.table_source(spark, base_dir), out_dir)
