"""Metric definitions shared across jobs."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
)

from millwright.schemas import PERCENT
from millwright.settings import HOUR, THRESHOLD_CHANNELS, Limits


def is_flagged(limits: Limits = Limits()) -> Column:
    """Return true if any channel strictly exceeds its threshold, otherwise false or null.

    A null channel neither flags a reading nor prevents other channels from flagging it. The condition
    is a plain OR of comparisons to allow predicate pushdown into Parquet scans.
    """
    return reduce(
        or_, [col(channel) > limit for channel, limit in limits.by_channel().items()]
    )


def all_not_null(*columns: str) -> Column:
    return reduce(and_, [col(column).isNotNull() for column in columns])


def reading_counts(limits: Limits = Limits()) -> list[Column]:
    """Return the `readings` and `flagged` count aggregates."""
    return [count("*").alias("readings"), count_if(is_flagged(limits)).alias("flagged")]


def channel_averages(channels: Iterable[str] = THRESHOLD_CHANNELS) -> list[Column]:
    """Return an `avg_<channel>` aggregate for each channel."""
    return [avg(channel).alias(f"avg_{channel}") for channel in channels]


def channel_totals(channels: Iterable[str] = THRESHOLD_CHANNELS) -> list[Column]:
    """Return `sum_<channel>` and `count_<channel>` aggregates, which are additive, unlike averages."""
    return [
        expr(f"{agg}({channel}) AS {agg}_{channel}")
        for channel in channels
        for agg in ("sum", "count")
    ]


def channel_averages_from_totals(
    channels: Iterable[str] = THRESHOLD_CHANNELS,
) -> dict[str, Column]:
    """Compute `avg_<channel>` from the columns produced by `channel_totals`."""
    return {
        f"avg_{channel}": try_divide(f"sum_{channel}", f"count_{channel}")
        for channel in channels
    }


def downtime_seconds() -> Column:
    """Return a maintenance log's downtime rounded to whole seconds, kept as a double to avoid overflow."""
    return F.round(col("downtime_hours") * HOUR)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage to two decimal places, or null if its magnitude exceeds 999.99 or `denominator` is 0."""
    return (try_divide(numerator, denominator) * 100).try_cast(PERCENT)
