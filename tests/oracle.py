"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["key_events", "text_lines", "revenue_lines", "purchase_lines", "enrollments",
          "majors", "bid_requests", "encoded_requests", "documents"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_matches_sql(df, sf_dir: str, sql: str) -> None:
    cols, expected = duck_rows(sf_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = bag(df.collect())
    want = bag(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing {missing}; "
                             f"{sum((got - want).values())} extra {extra}")
