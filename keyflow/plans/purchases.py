"""Device purchase jobs over headerless CSV lines ``device_id,amount_cents,app_id``.

A valid line has at least three fields, a non-empty device and app (taken
exactly as written) and a 64-bit amount (spaces around it allowed).
Negative amounts are refunds and count. Malformed lines are quarantined.
An app is popular when it is on at least three distinct devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.aggregate import keys_with_min_distinct, sum_and_union, total
from keyflow.operators.joins import assert_reconciled, join_one_to_one, side_input_filter
from keyflow.session import materialize, run_dir
from keyflow.sources.csv import Field, parse_lines, quarantine, valid_rows
from keyflow.sources.records import base64_line, encode_purchase_summaries
from keyflow.sources.tables import read_table
from keyflow.sources.text import write_text

PURCHASE_FIELDS = [Field("device", "nonempty"), Field("amount", "bigint"), Field("app", "nonempty")]
POPULAR_MIN_DEVICES = 3
MIN_POPULAR_APPS = 2
# Relative standard error of the distinct-device sketch: lgConfigK 12 gives about 1.6%.
SKETCH_LG_K = 12

# Valid purchase lines, as DuckDB SQL over the table purchase_lines.
VALID_PURCHASES_SQL = """
SELECT line_id, f[1] AS device,
       CASE WHEN regexp_matches(trim(f[2], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS amount,
       f[3] AS app
FROM (SELECT line_id, string_split(value, ',') AS f FROM purchase_lines)
WHERE len(f) >= 3
"""

VALID_PURCHASE_ROWS_SQL = f"""(SELECT line_id, device, amount, app FROM ({VALID_PURCHASES_SQL})
WHERE length(device) > 0 AND length(app) > 0 AND amount IS NOT NULL)"""

# Per device: total amount and sorted distinct apps.
DEVICE_PURCHASES_SQL = f"""
SELECT device AS dev_id, CAST(sum(amount) AS BIGINT) AS iap_total, list_sort(list_distinct(list(app))) AS iap_app
FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY device
"""

# Per device: the purchase summary as compact JSON.
DEVICE_PURCHASES_JSON_SQL = f"""
SELECT dev_id,
       '{{"dev_id":' || to_json(struct_pack(id := dev_id))
       || CASE WHEN iap_total <> 0 THEN ',"iap_total":"' || CAST(iap_total AS VARCHAR) || '"' ELSE '' END
       || CASE WHEN len(iap_app) > 0 THEN ',"iap_app":' || to_json(iap_app) ELSE '' END
       || '}}' AS json
FROM ({DEVICE_PURCHASES_SQL})
"""

# Apps on at least three distinct devices, with their distinct device counts.
APPS_ON_MIN_DEVICES_SQL = f"""
SELECT app, count(DISTINCT device) AS n_devices FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY app HAVING count(DISTINCT device) >= 3
"""

_POPULAR = f"(SELECT app FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY app HAVING count(DISTINCT device) >= 3)"

# Devices using at least two distinct popular apps.
POPULAR_APP_DEVICES_SQL = f"""
SELECT device, count(DISTINCT app) AS n_popular
FROM {VALID_PURCHASE_ROWS_SQL} WHERE app IN {_POPULAR}
GROUP BY device HAVING count(DISTINCT app) >= 2
"""

# Valid purchase lines whose app is popular.
PURCHASES_OF_POPULAR_APPS_SQL = f"""
SELECT line_id, device, amount, app FROM {VALID_PURCHASE_ROWS_SQL} WHERE app IN {_POPULAR}
"""

# Purchase count and net amount per popular app.
POPULAR_APP_REVENUE_SQL = f"""
SELECT app, count(*) AS n_purchases, CAST(sum(amount) AS BIGINT) AS net_amount
FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY app HAVING count(DISTINCT device) >= 3
"""


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, PURCHASE_FIELDS)


def valid_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, device, amount and app of every valid purchase line."""
    parsed = parse_purchase_lines(read_table(spark, base_dir, "purchase_lines"))
    return valid_rows(parsed, ["line_id", "device", "amount", "app"])


def purchase_summaries(valid: DataFrame) -> DataFrame:
    """Per device: total amount and sorted distinct apps, in one aggregate."""
    return sum_and_union(valid.withColumnRenamed("device", "dev_id"), "dev_id", "amount", "app",
                         total_name="iap_total", set_name="iap_app")


def purchase_summaries_apart(valid: DataFrame) -> DataFrame:
    """The same summaries computed another way: totals and app sets apart, then joined."""
    v = valid.withColumnRenamed("device", "dev_id")
    totals = v.groupBy("dev_id").agg(total(F.col("amount")).alias("iap_total"))
    apps = (v.select("dev_id", "app").distinct().groupBy("dev_id")
             .agg(F.array_sort(F.collect_list("app")).alias("iap_app")))
    return join_one_to_one(totals, apps, "dev_id", names=("totals", "apps"))


def device_purchases_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine malformed lines to ``out_dir/quarantine``; summaries checked two ways.

    Any device where the two computations differ fails the job.
    """
    parsed = parse_purchase_lines(lines)
    quarantine(parsed).write.mode("error").parquet(f"{out_dir}/quarantine")
    valid = valid_rows(parsed, ["line_id", "device", "amount", "app"])
    checked = assert_reconciled(purchase_summaries(valid), purchase_summaries_apart(valid), "dev_id")
    return materialize(checked)


def device_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per device: total purchase amount and the set of apps, reconciled two ways."""
    out = out_dir or run_dir(spark, "device_purchases")
    return device_purchases_job(spark, read_table(spark, base_dir, "purchase_lines"), out)


def summary_json(df: DataFrame):
    """Compact JSON of a summary: 64-bit total as a string, default fields omitted."""
    return F.to_json(F.struct(
        F.struct(F.col("dev_id").alias("id")).alias("dev_id"),
        F.when(F.col("iap_total") != 0, F.col("iap_total").cast("string")).alias("iap_total"),
        F.when(F.size("iap_app") > 0, F.col("iap_app")).alias("iap_app")))


def device_purchases_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each device's summary as a JSON line, written as text files.

    Returns (dev_id, json) read back from the written lines.
    """
    out = out_dir or run_dir(spark, "device_purchases_json")
    summaries = purchase_summaries(valid_purchases(spark, base_dir))
    write_text(summaries, summary_json(summaries), f"{out}/json")
    lines = spark.read.option("lineSep", "\n").text(f"{out}/json")
    return lines.select(F.get_json_object("value", "$.dev_id.id").alias("dev_id"), F.col("value").alias("json"))


def device_purchases_base64(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-device summaries as Base64 binary records, one line each, written to text shards."""
    out = out_dir or run_dir(spark, "device_purchases_base64")
    summaries = purchase_summaries(valid_purchases(spark, base_dir))
    records = encode_purchase_summaries(summaries)
    encoded = materialize(records.select("dev_id", base64_line(F.col("payload")).alias("line")))
    write_text(encoded, "line", f"{out}/records")
    return encoded


def apps_on_min_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apps on at least three distinct devices, with exact distinct device counts."""
    return keys_with_min_distinct(valid_purchases(spark, base_dir), "app", "device",
                                  POPULAR_MIN_DEVICES, name="n_devices")


def popular_apps(valid: DataFrame) -> DataFrame:
    return keys_with_min_distinct(valid, "app", "device", POPULAR_MIN_DEVICES).select("app")


def popular_app_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices using at least two distinct popular apps.

    Pairs are deduplicated first, so repeated purchases count once.
    """
    valid = valid_purchases(spark, base_dir)
    pairs = valid.select("app", "device").distinct()
    used = side_input_filter(pairs, popular_apps(valid), "app")
    return (used.groupBy("device").agg(F.count(F.lit(1)).alias("n_popular"))
                .where(F.col("n_popular") >= MIN_POPULAR_APPS))


def purchases_of_popular_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid purchase lines whose app is popular over the whole input."""
    valid = valid_purchases(spark, base_dir)
    return side_input_filter(valid, popular_apps(valid), "app")


def popular_app_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per popular app: number of valid lines and net amount, in a single aggregate."""
    valid = valid_purchases(spark, base_dir)
    return (valid.groupBy("app").agg(F.count(F.lit(1)).alias("n_purchases"),
                                     total(F.col("amount")).alias("net_amount"),
                                     F.count_distinct("device").alias("_devices"))
                 .where(F.col("_devices") >= POPULAR_MIN_DEVICES).drop("_devices"))


def approx_distinct_devices_per_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per app from mergeable HLL sketches.

    Each task builds one small sketch per app and only sketches are
    shuffled, so memory per app is fixed however large the log grows.
    """
    valid = valid_purchases(spark, base_dir)
    return valid.groupBy("app").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device", SKETCH_LG_K)).alias("n_devices_est"))
