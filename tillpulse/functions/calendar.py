"""Calendar expressions: store-local wall clock, business dates and month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(ts: str = "opened_at", tz: str = "timezone") -> Column:
    """Wall-clock time of a UTC instant in the named zone, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.col(tz), F.col(ts).cast("timestamp_ntz"))


def local_date(ts: str = "opened_at", tz: str = "timezone") -> Column:
    return F.to_date(local_time(ts, tz))


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def whole_seconds_between(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 1000000")
