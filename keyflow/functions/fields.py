"""Column expressions for headerless, unquoted comma-separated lines.

A line splits on every comma, empty fields included. Numbers may be padded
with spaces; after trimming spaces they must be an optionally signed run of
digits that fits the target type. Text fields are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits: the integer syntax accepted.
# \A and \z anchor the whole text (Java's $ would also match before a final line break).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, trailing empty fields kept."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(fields, index)


def _int_text(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed)


def as_int(text: Column) -> Column:
    """The 32-bit integer written in ``text``, or null if it is not one."""
    return _int_text(text).try_cast("int")


def as_bigint(text: Column) -> Column:
    """The 64-bit integer written in ``text``, or null if it is not one."""
    return _int_text(text).try_cast("bigint")


def non_empty(text: Column) -> Column:
    return text.isNotNull() & (F.length(text) > 0)
