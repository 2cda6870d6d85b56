"""Event-time expressions.

Event time is an explicit ``timestamp`` column, taken from epoch milliseconds.
Windows are ``[start, end)`` and aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_epoch_ms(ms: Column) -> Column:
    """The UTC instant ``ms`` milliseconds after 1970-01-01T00:00:00Z."""
    return F.timestamp_millis(ms)


def minus_ms(ts: Column, ms: int) -> Column:
    """``ts`` moved back by ``ms`` milliseconds (the last instant of a window)."""
    return F.timestamp_millis(F.unix_millis(ts) - F.lit(ms))
