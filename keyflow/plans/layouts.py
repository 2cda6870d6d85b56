"""What records cost in storage under different layouts, measured before one is chosen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.wire import block_size, integer_sizes, text_size, varint_size
from keyflow.plans.bid_requests import _varint_len
from keyflow.plans.purchases import VALID_PURCHASE_ROWS_SQL, valid_purchases
from keyflow.session import materialize, run_dir
from keyflow.sources.records import COUNT_LAYOUTS, base64_line, encode_counts
from keyflow.sources.tables import read_table
from keyflow.sources.text import write_text

# Per 32-bit integer type: records, total and mean encoded bytes of all event values.
INTEGER_ENCODINGS_SQL = f"""
SELECT encoding, count(*) AS n_records, CAST(sum(CASE WHEN v = 0 THEN 0 ELSE 1 + size END) AS BIGINT) AS total_bytes,
       sum(CASE WHEN v = 0 THEN 0 ELSE 1 + size END) / count(*) AS mean_bytes
FROM (
  SELECT v, unnest(['int32', 'uint32', 'sint32', 'fixed32', 'sfixed32']) AS encoding,
         unnest([{_varint_len('v')}, {_varint_len('(v & 4294967295)')}, {_varint_len('(CASE WHEN v < 0 THEN -2 * v - 1 ELSE 2 * v END)')}, 4, 4]) AS size
  FROM (SELECT CAST(value AS BIGINT) AS v FROM key_events WHERE value IS NOT NULL))
GROUP BY encoding
"""

_PAIR = f"(2 + {_varint_len('strlen(app)')} + strlen(app) + {_varint_len('n')})"
_ENTRY = f"(1 + {_varint_len(_PAIR)} + {_PAIR})"

# Per layout of a device's purchase counts: records, total and mean encoded bytes.
MAP_LAYOUTS_SQL = f"""
WITH counts AS (SELECT device, app, count(*) AS n FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY device, app),
records AS (
  SELECT device, sum({_ENTRY}) AS entries, sum(1 + {_varint_len('strlen(app)')} + strlen(app)) AS names, sum({_varint_len('n')}) AS packed
  FROM counts GROUP BY device)
SELECT layout, count(*) AS n_records, CAST(sum(size) AS BIGINT) AS total_bytes, sum(size) / count(*) AS mean_bytes
FROM (SELECT unnest(['map', 'entries', 'lists']) AS layout, unnest([entries, entries, names + 1 + {_varint_len('packed')} + packed]) AS size FROM records)
GROUP BY layout
"""


def size_report(rows: DataFrame, sizes: dict[str, Column], name: str) -> DataFrame:
    """One row for each of several sizes of the same records: ``n_records``, ``total_bytes`` and ``mean_bytes``."""
    sums = rows.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias(label) for label, size in sizes.items()))
    lines = F.inline(F.array(*(F.struct(F.lit(label).alias(name), F.col("n").alias("n_records"), F.col(label).alias("total_bytes")) for label in sizes)))
    return sums.select(lines).where("n_records > 0").withColumn("mean_bytes", F.col("total_bytes") / F.col("n_records"))


def compare_integer_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded bytes of all event values under each 32-bit integer type; the default 0 is not written."""
    values = read_table(spark, base_dir, "key_events").where("value is not null")
    field = {name: F.when(F.col("value") != 0, 1 + size).otherwise(0) for name, size in integer_sizes(F.col("value")).items()}
    return size_report(values, field, "encoding")


def count_record_sizes(counts: Column) -> dict[str, Column]:
    """Encoded bytes of a map of counts under each layout, without encoding it."""
    pairs = F.map_entries(counts)
    add = lambda of: F.aggregate(pairs, F.lit(0).cast("long"), lambda total, pair: total + of(pair["key"], pair["value"]))
    entries = add(lambda app, n: 1 + block_size(2 + text_size(app) + varint_size(n)))
    packed = add(lambda app, n: varint_size(n))
    lists = add(lambda app, n: 1 + text_size(app)) + F.when(F.size(pairs) > 0, 1 + block_size(packed)).otherwise(0)
    return {"map": entries, "entries": entries, "lists": lists}


def app_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: its valid purchase lines per app, as a map."""
    pairs = valid_purchases(spark, base_dir).groupBy("device", "app").agg(F.count("*").cast("int").alias("n"))
    return pairs.groupBy("device").agg(F.map_from_entries(F.collect_list(F.struct("app", "n"))).alias("counts"))


def compare_map_layouts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each device's purchase counts as a map, an entry list and parallel lists, and report their sizes.

    Each layout's records are written as Base64 lines to a folder of its own.
    """
    out = out_dir or run_dir(spark, "compare_map_layouts")
    records = materialize(encode_counts(app_counts(spark, base_dir), "counts"))
    for layout in COUNT_LAYOUTS:
        write_text(records.select(base64_line(F.col(layout)).alias("line")), "line", f"{out}/{layout}")
    return size_report(records, {layout: F.octet_length(layout) for layout in COUNT_LAYOUTS}, "layout")
