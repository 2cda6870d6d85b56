"""Make the purchase log fit to share: check a cleaning of its ids, and replace device ids by tokens."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.custom import apply_partitions
from keyflow.operators.joins import reconcile
from keyflow.plans.purchases import VALID_PURCHASE_ROWS_SQL, parse_purchase_lines, purchase_summaries, valid_purchases
from keyflow.session import run_dir
from keyflow.sources.csv import quarantine, valid_rows
from keyflow.sources.tables import read_table

#: Stands in for a caller's own secret.
EXAMPLE_SECRET = "example-secret"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_SUMMARY = "CAST(sum(amount) AS BIGINT) AS total, list_sort(list_distinct(list(app))) AS apps"

# Per device id: the summary as written beside the one with cleaned ids.
RECONCILE_CLEANED_PURCHASES_SQL = f"""
WITH written AS (SELECT device, {_SUMMARY} FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY device),
cleaned AS (
  SELECT device, {_SUMMARY}
  FROM (SELECT translate(trim(device, ' '), '{_UPPER}', '{_LOWER}') AS device, amount,
               translate(trim(app, ' '), '{_UPPER}', '{_LOWER}') AS app FROM {VALID_PURCHASE_ROWS_SQL})
  WHERE device <> '' AND app <> '' GROUP BY device)
SELECT coalesce(w.device, c.device) AS dev_id, w.total AS total_written, w.apps AS apps_written,
       c.total AS total_cleaned, c.apps AS apps_cleaned, coalesce(w.total = c.total AND w.apps = c.apps, false) AS agrees
FROM written w FULL JOIN cleaned c ON w.device = c.device
"""


def cleaned(name: Column) -> Column:
    """An id without spaces around it and with A-Z as a-z."""
    return F.translate(F.trim(name), _UPPER, _LOWER)


def reconcile_cleaned_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device id: total and apps as written, the same after cleaning ids, and whether they agree."""
    valid = valid_purchases(spark, base_dir)
    tidy = valid.withColumns({"device": cleaned(F.col("device")), "app": cleaned(F.col("app"))}).where("device <> '' and app <> ''")
    both = reconcile(purchase_summaries(valid), purchase_summaries(tidy), "dev_id", names=("written", "cleaned"))
    return both.select("dev_id", F.col("written.iap_total").alias("total_written"), F.col("written.iap_app").alias("apps_written"),
                       F.col("cleaned.iap_total").alias("total_cleaned"), F.col("cleaned.iap_app").alias("apps_cleaned"),
                       F.col("agree").alias("agrees"))


class KeyedTokens:
    """Replaces ids by their HMAC-SHA-256 under a secret; equal ids get equal tokens."""

    def __init__(self, secret: str):
        self.keyed = hmac.new(secret.encode(), digestmod=hashlib.sha256)

    def __call__(self, name: str) -> str:
        own = self.keyed.copy()
        own.update(name.encode())
        return own.hexdigest()

    def close(self) -> None:
        self.keyed = None


def pseudonymize(spark: SparkSession, lines: DataFrame, out_dir: str, open_tokens: Callable[[], object]) -> DataFrame:
    """Write purchases with tokens for device ids to ``out_dir/purchases`` and return them.

    ``open_tokens()`` is called once in each task. It returns a function from
    id to token whose ``close()`` runs after the task's last row, also after a
    failure. Malformed lines go to ``out_dir/quarantine`` without their text.
    """
    parsed = parse_purchase_lines(lines)
    quarantine(parsed).select("line_id", "path").write.mode("error").parquet(f"{out_dir}/quarantine")

    def replace(tokens, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(token=rows["device"].map(tokens))[["line_id", "token", "amount", "app"]]

    shared = apply_partitions(valid_rows(parsed, ["line_id", "device", "amount", "app"]), open_tokens, replace,
                              lambda tokens: tokens.close(), "line_id long, token string, amount long, app string")
    shared.write.mode("error").parquet(f"{out_dir}/purchases")
    return spark.read.parquet(f"{out_dir}/purchases")


def pseudonymize_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None, secret: str = EXAMPLE_SECRET) -> DataFrame:
    """Every valid purchase with a keyed token in place of its device id."""
    return pseudonymize(spark, read_table(spark, base_dir, "purchase_lines"), out_dir or run_dir(spark, "pseudonymize_purchases"),
                        lambda: KeyedTokens(secret))
