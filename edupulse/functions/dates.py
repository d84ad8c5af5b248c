"""Date and time expressions.  Sessions run in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = _dt.date(9999, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_to_date(c) -> Column:
    """``yyyyMMdd`` text to a date; malformed text gives null."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def utc_timestamp(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``pattern`` read as a UTC instant; malformed text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def day_key(ts) -> Column:
    """A timestamp's UTC date as ``yyyyMMdd``, whatever the session's time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def audit_time(clock: _dt.datetime | None = None) -> Column:
    """The audit clock: the query's current time, or a fixed instant for reproducible runs."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def open_end() -> Column:
    """End date of an open history row."""
    return F.lit(OPEN_END).cast("date")
