"""Double-entry bookkeeping of a purchase log with the caller's own functions."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.custom import apply_scalar, apply_table_fn
from keyflow.plans.purchases import VALID_PURCHASE_ROWS_SQL, parse_purchase_lines
from keyflow.session import materialize, run_dir
from keyflow.sources.tables import read_table

ENTRY = "line_id bigint, side string, kind string, account string, amount bigint"

# Two entries for every valid purchase line.
LEDGER_SQL = f"""
SELECT line_id, side, CASE WHEN amount < 0 THEN 'refund' ELSE 'sale' END AS kind,
       CASE WHEN (side = 'debit') = (amount >= 0) THEN device ELSE app END AS account, abs(amount) AS amount
FROM (SELECT *, unnest(['debit', 'credit']) AS side FROM {VALID_PURCHASE_ROWS_SQL})
"""


def purchase_output(is_valid: pd.Series, amount: pd.Series) -> pd.Series:
    """Sales, refunds or rejects for each line."""
    return pd.Series("rejects", is_valid.index).mask(is_valid & (amount >= 0), "sales").mask(is_valid & (amount < 0), "refunds")


def _entries(rows: pd.DataFrame, kind: str, debit: str, credit: str) -> pd.DataFrame:
    sides = [pd.DataFrame({"line_id": rows["line_id"], "side": side, "kind": kind, "account": rows[account], "amount": rows["amount"].abs()})
             for side, account in (("debit", debit), ("credit", credit))]
    return pd.concat(sides)


def book_sales(rows: pd.DataFrame) -> pd.DataFrame:
    return _entries(rows, "sale", debit="device", credit="app")


def book_refunds(rows: pd.DataFrame) -> pd.DataFrame:
    return _entries(rows, "refund", debit="app", credit="device")


def book_lines(lines: DataFrame, output: Callable[..., Column], bookings: dict[str, Callable[[pd.DataFrame], pd.DataFrame]], out_dir: str) -> DataFrame:
    """Send each line to an output, book those that have a booking function, and return the entries.

    ``output(is_valid, amount)`` names a line's output. Each output is written to
    a folder of its own under ``out_dir``, and the entries to ``entries``. The
    job fails if all debits and all credits differ.
    """
    parsed = parse_purchase_lines(lines).select("line_id", "is_valid", "device", "amount", "app", "value")
    routed = parsed.withColumn("output", output(F.col("is_valid"), F.col("amount")))
    routed.write.mode("error").partitionBy("output").parquet(f"{out_dir}/outputs")
    spark = lines.sparkSession
    sent = spark.read.schema(routed.schema).parquet(f"{out_dir}/outputs")
    booked = [apply_table_fn(sent.where(F.col("output") == name).drop("output"), book, ENTRY) for name, book in bookings.items()]
    entries = booked[0]
    for more in booked[1:]:
        entries = entries.unionByName(more)
    entries = materialize(entries)
    signed = F.when(F.col("side") == "debit", F.col("amount")).otherwise(-F.col("amount")).cast("decimal(38,0)")
    if difference := entries.agg(F.sum(signed)).first()[0]:
        raise ValueError(f"debits and credits differ by {difference}")
    entries.write.mode("error").parquet(f"{out_dir}/entries")
    return entries


def book_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two balanced ledger entries for every valid purchase line: sales and refunds between device and app."""
    return book_lines(read_table(spark, base_dir, "purchase_lines"), apply_scalar(purchase_output, "string"),
                      {"sales": book_sales, "refunds": book_refunds}, out_dir or run_dir(spark, "book_purchases"))
