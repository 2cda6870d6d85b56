"""Data-quality jobs: lateness, repeated deliveries and malformed CSV lines.

They size the knobs the other jobs depend on: how late events arrive (the
watermark delay of the streaming jobs), how often a delivery repeats (the
gap between at-least-once and exactly-once totals), and how many lines each
CSV file loses to quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.aggregate import total
from keyflow.operators.lateness import watermark_needs, window_lateness
from keyflow.plans.purchases import parse_purchase_lines
from keyflow.plans.revenue import parse_revenue_lines
from keyflow.sources.tables import read_table

MINUTE_MS, HOUR_MS, DAY_MS = 60_000, 3_600_000, 86_400_000
# Gaps are found inside one-second buckets of event time, then across bucket edges.
GAP_BUCKET_MS = 1000
GAP_QUANTILES = (0.5, 0.9, 0.99)
AUDIT_WINDOW_MS = 600_000

# Per key: stamped rows, rows arriving more than a minute, an hour, a day late, and the largest delay.
EVENT_LATENESS_SQL = """
SELECT key, count(*) AS n_stamped,
       count(*) FILTER (WHERE arrival_ms - event_ms > 60000) AS n_late_minute,
       count(*) FILTER (WHERE arrival_ms - event_ms > 3600000) AS n_late_hour,
       count(*) FILTER (WHERE arrival_ms - event_ms > 86400000) AS n_late_day,
       CAST(max(arrival_ms - event_ms) AS BIGINT) AS max_lateness_ms
FROM key_events WHERE event_ms IS NOT NULL GROUP BY key
"""

# Per key: rows delivered, distinct events, and repeated deliveries.
DUPLICATE_DELIVERIES_SQL = """
SELECT key, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(*) - count(DISTINCT event_id) AS n_repeats
FROM key_events GROUP BY key
"""

# Per key: total and count with every event counted once (copies share an event_id).
KEY_TOTALS_ONCE_SQL = """
SELECT key, CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n
FROM (SELECT DISTINCT * FROM key_events) GROUP BY key
"""


_WINDOW_LATENESS = """
SELECT key, w, value, coalesce(w + 600000 <= clock, false) AS late
FROM (SELECT *, event_ms - (((event_ms % 600000) + 600000) % 600000) AS w,
             max(event_ms) OVER (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
      FROM key_events WHERE event_ms IS NOT NULL)
"""

# Per key and 10-minute window: rows, and those that arrive after a later arrival time has closed the window.
LATE_ROW_AUDIT_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_dropped
FROM ({_WINDOW_LATENESS}) GROUP BY key, w
"""

# Per key and 10-minute window: total and count of the rows that arrive before it closes.
ON_TIME_WINDOW_TOTALS_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, epoch_ms(w + 600000) AS window_end,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n
FROM ({_WINDOW_LATENESS}) WHERE NOT late GROUP BY key, w
"""

# Per key: the delay that drops no row, and the most rows held at once with it.
WATERMARK_ADVICE_SQL = """
WITH stamped AS (SELECT key, event_ms, arrival_ms FROM key_events WHERE event_ms IS NOT NULL),
clock AS (
  SELECT arrival_ms, max(max(event_ms)) OVER (ORDER BY arrival_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         max(max(event_ms)) OVER (ORDER BY arrival_ms) AS high
  FROM stamped GROUP BY arrival_ms),
steps AS (SELECT high, min(arrival_ms) AS passed FROM clock GROUP BY high),
delays AS (
  SELECT key, greatest(coalesce(max(earlier - event_ms), 0), 0) AS delay_ms
  FROM stamped JOIN clock USING (arrival_ms) GROUP BY key),
rows_held AS (
  SELECT s.key, d.delay_ms, s.arrival_ms, s.event_ms + d.delay_ms AS until
  FROM stamped s JOIN delays d ON s.key IS NOT DISTINCT FROM d.key),
changes AS (
  SELECT key, delay_ms, arrival_ms AS moment, 1 AS change FROM rows_held
  UNION ALL
  SELECT key, delay_ms, passed + 1, -1 FROM rows_held ASOF JOIN steps ON until < high)
SELECT key, delay_ms, CAST(max(held) AS BIGINT) AS max_rows_held
FROM (SELECT key, delay_ms, sum(sum(change)) OVER (PARTITION BY key ORDER BY moment) AS held FROM changes GROUP BY key, delay_ms, moment)
GROUP BY key, delay_ms
"""


def _quarantine_sql() -> str:
    from keyflow.plans.purchases import VALID_PURCHASES_SQL
    from keyflow.plans.revenue import VALID_REVENUE_LINES_SQL
    rev = (f"SELECT line_id FROM ({VALID_REVENUE_LINES_SQL}) "
           "WHERE length(id) > 0 AND units IS NOT NULL AND rev IS NOT NULL")
    pur = (f"SELECT line_id FROM ({VALID_PURCHASES_SQL}) "
           "WHERE length(device) > 0 AND length(app) > 0 AND amount IS NOT NULL")
    return f"""
SELECT 'revenue_lines' AS source, path, count(*) AS n_lines,
       count(*) FILTER (WHERE line_id NOT IN ({rev})) AS n_malformed
FROM revenue_lines GROUP BY path
UNION ALL
SELECT 'purchase_lines' AS source, path, count(*) AS n_lines,
       count(*) FILTER (WHERE line_id NOT IN ({pur})) AS n_malformed
FROM purchase_lines GROUP BY path
"""


# Per CSV table and file: lines and malformed lines.
CSV_QUARANTINE_SUMMARY_SQL = _quarantine_sql()


def event_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: how many stamped rows arrive more than a minute, hour or day after their event time."""
    ev = read_table(spark, base_dir, "key_events").where(F.col("event_ms").isNotNull())
    late = F.col("arrival_ms") - F.col("event_ms")
    return ev.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_stamped"),
        F.count_if(late > MINUTE_MS).alias("n_late_minute"),
        F.count_if(late > HOUR_MS).alias("n_late_hour"),
        F.count_if(late > DAY_MS).alias("n_late_day"),
        F.max(late).alias("max_lateness_ms"))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: rows delivered, distinct events, and deliveries that repeat an event."""
    ev = read_table(spark, base_dir, "key_events")
    counts = ev.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_distinct("event_id").alias("n_events"))
    return counts.withColumn("n_repeats", F.col("n_rows") - F.col("n_events"))


def key_totals_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: total and row count with repeated deliveries of an event removed.

    Copies of an event share its ``event_id``; deduplicating by it shuffles
    on the event id, which no single key can skew.
    """
    once = read_table(spark, base_dir, "key_events").dropDuplicates(["event_id"])
    return once.groupBy("key").agg(total(F.col("value")).alias("total"), F.count(F.lit(1)).alias("n"))


def csv_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CSV table and source file: lines read and lines quarantined as malformed."""
    parts = []
    for name, parse in (("revenue_lines", parse_revenue_lines), ("purchase_lines", parse_purchase_lines)):
        parsed = parse(read_table(spark, base_dir, name))
        parts.append(parsed.select(F.lit(name).alias("source"), "path", "is_valid"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("source", "path").agg(F.count(F.lit(1)).alias("n_lines"),
                                              F.count_if(~F.col("is_valid")).alias("n_malformed"))


def event_gaps(df: DataFrame, key_cols: Sequence[str], ms: str, bucket_ms: int = GAP_BUCKET_MS) -> DataFrame:
    """Every gap between consecutive stamped events of a key: ``(keys..., gap_ms)``.

    Consecutive events are paired inside small event-time buckets (a window
    per key and bucket), and across buckets by pairing each non-empty
    bucket's first event with the previous bucket's last (a window over one
    small row per key and bucket). No task has to order all events of a key.
    """
    key_cols = list(key_cols)
    stamped = df.where(F.col(ms).isNotNull()).select(*key_cols, ms, F.floor(F.col(ms) / bucket_ms).alias("_b"))
    inside = Window.partitionBy(*key_cols, "_b").orderBy(ms)
    interior = (stamped.withColumn("_prev", F.lag(ms).over(inside)).where(F.col("_prev").isNotNull())
                .select(*key_cols, (F.col(ms) - F.col("_prev")).alias("gap_ms")))
    edges = stamped.groupBy(*key_cols, "_b").agg(F.min(ms).alias("_first"), F.max(ms).alias("_last"))
    across = Window.partitionBy(*key_cols).orderBy("_b")
    boundary = (edges.withColumn("_prev_last", F.lag("_last").over(across))
                .where(F.col("_prev_last").isNotNull())
                .select(*key_cols, (F.col("_first") - F.col("_prev_last")).alias("gap_ms")))
    return interior.unionByName(boundary)


def session_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key with at least two stamped events: the number of gaps between consecutive
    events, approximate 50th, 90th and 99th percentile gaps, and the largest gap (ms).

    Helps choose a session gap: a gap above most within-burst gaps and below
    the gaps that separate bursts. Percentiles are mergeable sketches, so a
    hot key's gaps are combined before the shuffle.
    """
    gaps = event_gaps(read_table(spark, base_dir, "key_events"), ["key"], "event_ms")
    q = F.percentile_approx("gap_ms", list(GAP_QUANTILES), 1_000)
    prof = gaps.groupBy("key").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q"),
                                   F.max("gap_ms").alias("max_gap_ms"))
    return prof.select("key", "n_gaps", F.col("_q")[0].alias("p50_gap_ms"), F.col("_q")[1].alias("p90_gap_ms"),
                       F.col("_q")[2].alias("p99_gap_ms"), "max_gap_ms")


def late_row_audit(spark: SparkSession, base_dir: str, window_ms: int = AUDIT_WINDOW_MS) -> DataFrame:
    """Per key and window: rows, and rows that arrive after the window has closed.

    A window closes once an earlier arrival has an event time at or past its end.
    """
    rows = window_lateness(read_table(spark, base_dir, "key_events"), window_ms)
    return rows.select("key", "window_start", "n_rows", F.col("n_late").alias("n_dropped"))


def watermark_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: the smallest watermark delay that drops no row, and the rows a stream holds with it at most."""
    return watermark_needs(read_table(spark, base_dir, "key_events"))
