"""Cleaning rules for raw feeds: cast types, fill missing values, then deduplicate."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from millwright.functions.parsing import (
    empty_to_null,
    parse_count,
    parse_date,
    parse_iso_time,
    parse_number,
    parse_time,
)
from millwright.operators.picks import first_per_key
from millwright.schemas import MACHINES, MAINTENANCE, PRODUCTION, SENSOR, TEXT, Feed
from millwright.settings import CHANNELS

PARSERS = {
    MACHINES: {"install_date": parse_iso_time},
    SENSOR: {"timestamp": parse_time, **dict.fromkeys(CHANNELS, parse_number)},
    MAINTENANCE: {"maintenance_date": parse_time, "downtime_hours": parse_number},
    PRODUCTION: {
        "date": parse_date,
        "units_produced": parse_count,
        "defect_count": parse_count,
    },
}

# Defaults for missing values. Sensor channels are never filled because their nulls are informative.
FILL_DEFAULTS = {
    MACHINES: {"manufacturer": "Unknown"},
    SENSOR: {},
    MAINTENANCE: {"downtime_hours": 0.0},
    PRODUCTION: {"units_produced": 0, "defect_count": 0},
}

# Deduplication keeps the first row per id in this order, nulls last. Arrival time takes priority;
# the other columns are tiebreakers that make the result independent of read order.
DEDUP_ORDER = {
    SENSOR: ("received_at", "timestamp", "machine_id", *CHANNELS),
    MAINTENANCE: (
        "received_at",
        "maintenance_date",
        "machine_id",
        "issue_type",
        "downtime_hours",
        "notes",
    ),
}


def cast_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the typed columns, converting empty strings and unparseable values to null."""
    return raw_df.withColumns(_parsed_columns(feed))


def fill_missing(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply FILL_DEFAULTS. For production, first add `units_reported` to distinguish reported from filled zeros."""
    if feed == PRODUCTION:
        typed_df = typed_df.withColumn(
            "units_reported", col("units_produced").isNotNull()
        )
    return typed_df.fillna(FILL_DEFAULTS[feed]) if FILL_DEFAULTS[feed] else typed_df


def deduplicate(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep one whole row per reading or log id. The machines and production feeds are not deduplicated."""
    if feed not in DEDUP_ORDER:
        return df
    return first_per_key(
        df, [feed.key], [asc_nulls_last(column) for column in DEDUP_ORDER[feed]]
    )


def standardise(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and fill raw rows without deduplicating. Supports streaming input and preserves extra columns."""
    extra_cols = [name for name in raw_df.columns if name not in feed.clean.names]
    return fill_missing(cast_columns(raw_df, feed), feed).select(
        *feed.clean.names, *extra_cols
    )


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Standardise and deduplicate a raw feed to produce its silver rows."""
    return deduplicate(standardise(raw_df, feed), feed)


@cache
def _parsed_columns(feed: Feed) -> dict[str, Column]:
    """Build a feed's parsing expressions. Cached to avoid hundreds of JVM calls in every streaming micro-batch."""
    string_parsers = {
        field.name: empty_to_null for field in feed.clean if field.dataType == TEXT
    }
    return {
        name: parse(col(name))
        for name, parse in {**string_parsers, **PARSERS[feed]}.items()
    }
