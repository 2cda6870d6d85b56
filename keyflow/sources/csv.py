"""Headerless, unquoted CSV lines to typed records.

A spec lists the leading fields and their kinds; later fields are ignored.
Parsing keeps every input row and adds ``is_valid``, so one parse feeds both
the typed output and the quarantine of malformed lines. Every field is
validated, including fields a later step does not use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import fields as fx
from keyflow.functions.guards import require


@dataclass(frozen=True)
class Field:
    """One CSV field: ``kind`` is 'text' (any, even empty), 'nonempty', 'int' or 'bigint'."""
    name: str
    kind: str


def parse_lines(lines: DataFrame, spec: Sequence[Field], keep: Sequence[str] = ("line_id", "path", "line_no"),
                value: str = "value") -> DataFrame:
    """Typed fields of each line plus ``is_valid``; invalid lines keep nulls."""
    parts = fx.split_fields(F.col(value))
    typed, checks = [], [F.size(parts) >= len(spec)]
    for i, f in enumerate(spec):
        raw = fx.field(parts, i)
        if f.kind == "int":
            v = fx.as_int(raw)
            checks.append(v.isNotNull())
        elif f.kind == "bigint":
            v = fx.as_bigint(raw)
            checks.append(v.isNotNull())
        elif f.kind == "nonempty":
            v = raw
            checks.append(fx.non_empty(raw))
        elif f.kind == "text":
            v = raw
            checks.append(raw.isNotNull())
        else:
            raise ValueError(f"unknown field kind {f.kind!r}")
        typed.append((f.name, v))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(*keep, value, *[F.when(ok, v).alias(n) for n, v in typed], ok.alias("is_valid"))


def valid_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parsed.where(F.col("is_valid")).select(*columns)


def quarantine(parsed: DataFrame, keep: Sequence[str] = ("line_id", "path", "line_no", "value")) -> DataFrame:
    """The malformed lines, with where they came from."""
    return parsed.where(~F.col("is_valid")).select(*keep)


def strict(parsed: DataFrame, columns: Sequence[str], line_ref: str = "line_id") -> DataFrame:
    """The typed rows; the first malformed line fails the whole job."""
    msg = F.concat(F.lit("malformed CSV line "), F.col(line_ref).cast("string"))
    return parsed.where(require(F.col("is_valid"), msg)).select(*columns)
