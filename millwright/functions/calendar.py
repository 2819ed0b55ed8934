"""Column expressions for dates, weeks and durations, all in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
)


def midnight(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp")


def week_start(time_col: Column | str) -> Column:
    """Return the Monday on or before the date of `time_col`."""
    return trunc(to_date(time_col), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`. Feed timestamps have no fractional seconds."""
    return unix_seconds(end) - unix_seconds(start)


def time_bucket(time_col: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains `time_col`."""
    return floor(unix_seconds(time_col) / bucket_seconds)


def arrived_within(time_col: str, tolerance_seconds: int) -> Column:
    """Check whether `time_col` is at most `tolerance_seconds` before or after `received_at`. False if either is null."""
    return coalesce(
        F.abs(unix_micros("received_at") - unix_micros(time_col))
        <= tolerance_seconds * 1_000_000,
        lit(False),
    )
