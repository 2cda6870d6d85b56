"""Event-time window jobs over ``key_events``.

Only stamped rows take part; ``ts`` is ``event_ms`` as a UTC instant.
Repeated deliveries count again, null values add nothing, keys compare
exactly and a null key is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.aggregate import sorted_values, total
from keyflow.operators.panes import count_trigger_panes, list_panes, list_panes_so_far
from keyflow.operators.sweeps import most_at_once
from keyflow.operators.windows import (fixed_window_agg, result_timestamp, sliding_window_agg,
                                       window_metadata as with_metadata, with_event_time)
from keyflow.operators.windows import session_totals as sessions_of
from keyflow.sources.tables import read_table

SPECIAL_KEY = "com.kalomi.checkout"
SESSION_GAP_MS = 6 * 60 * 1000
DAY_MS = 86_400_000
PANE_ROWS = 3
# Rows of a key and window are ranked inside one-second buckets of event time.
PANE_BUCKET_MS = 1000

_STAMPED = "(SELECT * FROM key_events WHERE event_ms IS NOT NULL)"

# Per key, total and count in tumbling 5-minute windows.
FIXED_WINDOW_TOTALS_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, epoch_ms(w + 300000) AS window_end,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n
FROM (SELECT key, value, event_ms - (((event_ms % 300000) + 300000) % 300000) AS w FROM {_STAMPED})
GROUP BY key, w
"""

# Per key, total and count in 5-minute windows starting every 3 minutes.
SLIDING_WINDOW_TOTALS_SQL = f"""
SELECT key, epoch_ms(s) AS window_start, epoch_ms(s + 300000) AS window_end,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n
FROM (SELECT key, value, event_ms, unnest([b, b - 180000]) AS s
      FROM (SELECT *, event_ms - (((event_ms % 180000) + 180000) % 180000) AS b FROM {_STAMPED}))
WHERE event_ms < s + 300000
GROUP BY key, s
"""

# Stamped rows numbered into per-key sessions split by gaps of 6 minutes or more.
_SESSIONIZED = f"""
SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 360000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY key ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid
FROM (SELECT key, value, event_ms, lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms) AS prev
      FROM {_STAMPED})
"""

# Per key and session: first time, last time plus the gap, total and count.
SESSION_TOTALS_SQL = f"""
SELECT key, epoch_ms(min(event_ms)) AS window_start, epoch_ms(max(event_ms) + 360000) AS window_end,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n
FROM ({_SESSIONIZED}) GROUP BY key, sid
"""

# Per key: number of sessions, most rows in one session, longest span in ms.
SESSIONS_PER_KEY_SQL = f"""
SELECT key, count(*) AS n_sessions, max(n) AS max_rows, max(span) AS max_span_ms
FROM (SELECT key, sid, count(*) AS n, max(event_ms) - min(event_ms) AS span
      FROM ({_SESSIONIZED}) GROUP BY key, sid)
GROUP BY key
"""

# Per UTC day: the most sessions open at once, when that is first so, and all that are open on the day.
PEAK_OPEN_SESSIONS_SQL = f"""
WITH sessions AS (
  SELECT min(event_ms) AS first, max(event_ms) + 360000 AS past FROM ({_SESSIONIZED}) GROUP BY key, sid),
by_day AS (
  SELECT day, greatest(first, day * {DAY_MS}) AS first, least(past, (day + 1) * {DAY_MS}) AS past
  FROM (SELECT *, unnest(range(first // {DAY_MS}, (past - 1) // {DAY_MS} + 1)) AS day FROM sessions)),
levels AS (
  SELECT day, moment, sum(sum(change)) OVER (PARTITION BY day ORDER BY moment) AS n
  FROM (SELECT day, first AS moment, 1 AS change FROM by_day UNION ALL SELECT day, past, -1 FROM by_day)
  GROUP BY day, moment)
SELECT CAST(epoch_ms(day * {DAY_MS}) AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak,
       epoch_ms(min_by(moment, (-n, moment))) AS peak_from,
       (SELECT count(*) FROM by_day b WHERE b.day = levels.day) AS n_sessions
FROM levels GROUP BY day
"""

_TEN = f"(SELECT *, event_ms - (((event_ms % 600000) + 600000) % 600000) AS w FROM {_STAMPED})"

# Per key and 10-minute window: every value, ascending, nulls last.
WINDOW_VALUES_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, epoch_ms(w + 600000) AS window_end,
       list(value ORDER BY value ASC NULLS LAST) AS vals
FROM {_TEN} GROUP BY key, w
"""

# Per key and 10-minute window: total with the single default pane.
WINDOW_METADATA_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, epoch_ms(w + 600000) AS window_end,
       epoch_ms(w + 600000 - 1) AS result_ts, CAST(coalesce(sum(value), 0) AS BIGINT) AS total,
       CAST(0 AS INTEGER) AS pane_index, 'ON_TIME' AS timing, true AS is_first, true AS is_last
FROM {_TEN} GROUP BY key, w
"""

# Offset each value (+10 for the special key, else +100), then list per window.
MAP_THEN_WINDOW_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, epoch_ms(w + 600000) AS window_end,
       list(v ORDER BY v ASC NULLS LAST) AS vals
FROM (SELECT key, w, CAST(value AS BIGINT) + CASE WHEN key = '{SPECIAL_KEY}' THEN 10 ELSE 100 END AS v
      FROM {_TEN})
GROUP BY key, w
"""

# Sum per window, then add the key's offset once.
WINDOW_THEN_MAP_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, epoch_ms(w + 600000) AS window_end,
       epoch_ms(w + 600000 - 1) AS result_ts,
       CAST(coalesce(sum(value), 0) + CASE WHEN key = '{SPECIAL_KEY}' THEN 10 ELSE 100 END AS BIGINT) AS result
FROM {_TEN} GROUP BY key, w
"""

# Rows of each key and 10-minute window numbered by (event time, event id).
_RANKED = f"""
SELECT key, w, value,
       row_number() OVER (PARTITION BY key, w ORDER BY event_ms, event_id) AS rn,
       count(*) OVER (PARTITION BY key, w) AS cnt
FROM {_TEN}
"""

# Count-triggered panes (3 rows), each summing only its new rows.
_DISCARDING_PANES = f"""
SELECT key, w, CAST((rn - 1) // 3 AS INTEGER) AS pane_index, 'EARLY' AS timing, false AS is_last,
       count(*) AS n_new, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM ({_RANKED}) WHERE rn <= (cnt // 3) * 3
GROUP BY key, w, (rn - 1) // 3
UNION ALL
SELECT key, w, CAST(max(cnt) // 3 AS INTEGER), 'ON_TIME', true,
       count(*) FILTER (WHERE rn > (cnt // 3) * 3),
       CAST(coalesce(sum(value) FILTER (WHERE rn > (cnt // 3) * 3), 0) AS BIGINT)
FROM ({_RANKED}) GROUP BY key, w
"""

DISCARDING_COUNT_PANES_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, pane_index, timing, is_last, n_new, total
FROM ({_DISCARDING_PANES})
"""

# Count-triggered panes (3 rows), each summing all rows so far.
ACCUMULATING_COUNT_PANES_SQL = f"""
SELECT key, epoch_ms(w) AS window_start, pane_index, timing, is_last, n_new,
       CAST(sum(total) OVER (PARTITION BY key, w ORDER BY pane_index ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM ({_DISCARDING_PANES})
"""

_PANE_COLUMNS = """key, epoch_ms(w) AS window_start, CAST(p AS INTEGER) AS pane_index,
       CASE WHEN p = cnt // 3 THEN 'ON_TIME' ELSE 'EARLY' END AS timing, p = cnt // 3 AS is_last"""

# Count-triggered panes (3 rows), each listing only its new values.
DISCARDING_VALUE_PANES_SQL = f"""
SELECT {_PANE_COLUMNS}, count(rn) AS n_new,
       coalesce(list(value ORDER BY rn) FILTER (WHERE rn IS NOT NULL), []) AS vals,
       coalesce(string_agg(CAST(value AS VARCHAR), ',' ORDER BY rn), '') AS text
FROM (SELECT key, w, (rn - 1) // 3 AS p, rn, value, cnt FROM ({_RANKED})
      UNION ALL SELECT DISTINCT key, w, cnt // 3, NULL, NULL, cnt FROM ({_RANKED}))
GROUP BY key, w, p, cnt
"""

# Count-triggered panes (3 rows), each listing all values so far.
ACCUMULATING_VALUE_PANES_SQL = f"""
SELECT {_PANE_COLUMNS}, CASE WHEN p = cnt // 3 THEN cnt % 3 ELSE 3 END AS n_new, vals[1:least(3 * (p + 1), cnt)] AS vals
FROM (SELECT key, w, vals, cnt, unnest(range(cnt // 3 + 1)) AS p
      FROM (SELECT key, w, list(value ORDER BY rn) AS vals, count(*) AS cnt FROM ({_RANKED}) GROUP BY key, w))
"""


def _stamped(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_event_time(read_table(spark, base_dir, "key_events"), "event_ms")


def _offset(key):
    return F.when(key == F.lit(SPECIAL_KEY), F.lit(10)).otherwise(F.lit(100))


def fixed_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: total and row count in tumbling 5-minute windows."""
    return fixed_window_agg(_stamped(spark, base_dir), ["key"], "ts", "5 minutes",
                            total(F.col("value")).alias("total"), F.count(F.lit(1)).alias("n"))


def sliding_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: total and row count in 5-minute windows starting every 3 minutes."""
    return sliding_window_agg(_stamped(spark, base_dir), ["key"], "ts", "5 minutes", "3 minutes",
                              total(F.col("value")).alias("total"), F.count(F.lit(1)).alias("n"))


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions_of(read_table(spark, base_dir, "key_events"), ["key"], "event_ms", "value", SESSION_GAP_MS)


def session_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and activity session (gap 6 minutes): bounds, total and count."""
    return _sessions(spark, base_dir).select("key", "window_start", "window_end", "total", "n")


def sessions_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: number of sessions, most rows in one, longest span in milliseconds."""
    sessions = _sessions(spark, base_dir)
    return sessions.groupBy("key").agg(F.count(F.lit(1)).alias("n_sessions"),
                                       F.max("n").alias("max_rows"),
                                       F.max(F.col("last_ms") - F.col("first_ms")).alias("max_span_ms"))


def peak_open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: the most sessions open at once, when that is first so, and all that are open on the day.

    Sessions of all keys count together. One that goes on past midnight counts on each day, from midnight on.
    """
    end = F.col("last_ms") + SESSION_GAP_MS
    number = F.explode(F.sequence(F.floor(F.col("first_ms") / DAY_MS), F.floor((end - 1) / DAY_MS)))
    days = _sessions(spark, base_dir).select("first_ms", end.alias("past_ms"), number.alias("number")).select(
        "number", F.greatest("first_ms", F.col("number") * DAY_MS).alias("start_ms"), F.least("past_ms", (F.col("number") + 1) * DAY_MS).alias("end_ms"))
    counts = days.groupBy("number").agg(F.count("*").alias("n_sessions"))
    return most_at_once(days, ["number"]).join(counts, "number").select(
        F.date_from_unix_date(F.col("number").cast("int")).alias("day"), "peak",
        F.timestamp_millis("peak_from").alias("peak_from"), "n_sessions")


def window_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and 10-minute window: every value, ascending, nulls last."""
    return fixed_window_agg(_stamped(spark, base_dir), ["key"], "ts", "10 minutes",
                            sorted_values(F.col("value"), T.IntegerType()).alias("vals"))


def window_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute window totals with result timestamp and the default trigger's pane."""
    sums = fixed_window_agg(_stamped(spark, base_dir), ["key"], "ts", "10 minutes",
                            total(F.col("value")).alias("total"))
    return with_metadata(sums).select("key", "window_start", "window_end", "result_ts", "total",
                                      "pane_index", "timing", "is_first", "is_last")


def map_then_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset every value by its key (+10 special, +100 other), then list per 10-minute window."""
    shifted = _stamped(spark, base_dir).withColumn(
        "value", F.col("value").cast("bigint") + _offset(F.col("key")))
    return fixed_window_agg(shifted, ["key"], "ts", "10 minutes",
                            sorted_values(F.col("value"), T.LongType()).alias("vals"))


def window_then_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum per key and 10-minute window, then add the key's offset once per result."""
    sums = fixed_window_agg(_stamped(spark, base_dir), ["key"], "ts", "10 minutes",
                            total(F.col("value")).alias("total"))
    return sums.select("key", "window_start", "window_end",
                       result_timestamp(F.col("window_end")).alias("result_ts"),
                       (F.col("total") + _offset(F.col("key"))).alias("result"))


def _panes(spark: SparkSession, base_dir: str, accumulating: bool) -> DataFrame:
    stamped = _stamped(spark, base_dir).withColumn("window_start", F.window("ts", "10 minutes").start)
    bucket = F.floor(F.col("event_ms") / PANE_BUCKET_MS)
    return count_trigger_panes(stamped, ["key", "window_start"], ["ts", "event_id"], "value",
                               PANE_ROWS, accumulating=accumulating, bucket=bucket)


def discarding_count_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute windows firing a pane every 3 rows; each pane sums only its new rows."""
    return _panes(spark, base_dir, accumulating=False)


def accumulating_count_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute windows firing a pane every 3 rows; each pane sums all rows so far."""
    return _panes(spark, base_dir, accumulating=True)


def _windowed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stamped(spark, base_dir).withColumn("window_start", F.window("ts", "10 minutes").start)


def discarding_value_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute windows firing a pane every 3 rows; each pane lists its new values, also as text."""
    return list_panes(_windowed_rows(spark, base_dir), ["key", "window_start"], ["ts", "event_id"], "value", PANE_ROWS,
                      bucket=F.floor(F.col("event_ms") / PANE_BUCKET_MS))


def accumulating_value_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute windows firing a pane every 3 rows; each pane lists all values of the window so far."""
    return list_panes_so_far(_windowed_rows(spark, base_dir), ["key", "window_start"], ["ts", "event_id"], "value", PANE_ROWS)
