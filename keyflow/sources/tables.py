"""Declared schemas of the input tables and a reader that uses them.

Inputs are read with a declared schema, never inferred, so a job's types do
not depend on what one file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyflow.session import ship_code

KEY_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

ENROLLMENTS = T.StructType([
    T.StructField("student", T.StringType()),
    T.StructField("course", T.IntegerType()),
])

MAJORS = T.StructType([
    T.StructField("student", T.StringType()),
    T.StructField("major", T.StringType()),
])

DEVICE = T.StructType([
    T.StructField("os", T.StringType()),
    T.StructField("ifa", T.StringType()),
    T.StructField("devicetype", T.IntegerType()),
])

BID_REQUESTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("device", DEVICE),
    T.StructField("badv", T.ArrayType(T.StringType())),
    T.StructField("bapp", T.ArrayType(T.StringType())),
    T.StructField("bcat", T.ArrayType(T.StringType())),
    T.StructField("cur", T.ArrayType(T.StringType())),
    T.StructField("tmax", T.IntegerType()),
])

ENCODED_REQUESTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "key_events": KEY_EVENTS,
    "text_lines": TEXT_LINES,
    "revenue_lines": TEXT_LINES,
    "purchase_lines": TEXT_LINES,
    "enrollments": ENROLLMENTS,
    "majors": MAJORS,
    "bid_requests": BID_REQUESTS,
    "encoded_requests": ENCODED_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema.

    Also makes sure executors can import this package, since several jobs
    run Python over the rows they read.
    """
    ship_code(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
