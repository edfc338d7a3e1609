"""Time arithmetic in epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a non-negative duration to microseconds."""
    if duration < timedelta(0):
        raise ValueError(f"a length of time must not be negative, got {duration}")
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    if divisor <= 0:
        raise ValueError(f"the divisor must be positive, got {divisor}")
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def slot(ts: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the epoch."""
    return floor_div(F.unix_micros(ts), micros(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a time bucket indexed by :func:`slot`."""
    return F.timestamp_micros(bucket_index * micros(bucket_size))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))
