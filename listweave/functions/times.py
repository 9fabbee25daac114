"""Bucket timestamps in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return F.expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the number of whole ``width`` intervals from the Unix epoch to ``time_col``."""
    epoch_micros = f"unix_micros({time_col})"
    width_micros = f"{to_micros(width)}L"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {width_micros})) div {width_micros}"
    )


def explode_nearby_buckets(
    time_col: str, width: timedelta, min_offset: int, max_offset: int
) -> Column:
    """Emit one row per bucket in the inclusive offset range, relative to ``time_col``'s bucket."""
    bucket = time_bucket(time_col, width)
    return F.explode(F.sequence(bucket + min_offset, bucket + max_offset))


def utc_hour(time_col: str) -> Column:
    """Truncate ``time_col`` to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(time_col, timedelta(hours=1)) * 3600)


def utc_date(time_col: str) -> Column:
    """Return the UTC date of ``time_col``."""
    return F.date_from_unix_date(time_bucket(time_col, timedelta(days=1)).cast("int"))
