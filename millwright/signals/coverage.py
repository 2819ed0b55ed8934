"""Sensor data coverage: hourly resampling and gap detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from millwright.fleet import Fleet, dated_readings
from millwright.functions.calendar import midnight, seconds_between, time_bucket
from millwright.operators.spans import SPAN_COLUMN, find_skewed_keys, partition_by_span
from millwright.settings import HOUR, THRESHOLD_CHANNELS, REPORTING_DAY

CARRIES_PER_SPAN = 12


def sensor_hourly_grid(
    spark: SparkSession, folder: str, carry_hours: int = 6
) -> DataFrame:
    """Resample each machine's readings to an hourly grid, forward-filling values for less than `carry_hours`.

    Readings are sorted once, by machine and time span, and the last reading at or before each hour boundary
    fills the grid until the next one. Skewed machines are pre-aggregated to their latest values per hour,
    so their window partition size is bounded by the number of hours.
    """

    def latest_non_null(channel: str) -> Column:
        return max_by(
            channel, when(isnotnull(channel), struct("timestamp", "reading_id"))
        ).alias(channel)

    fleet = Fleet(spark, folder)
    span_hours = CARRIES_PER_SPAN * carry_hours
    hour = ceil(unix_seconds("timestamp") / HOUR)
    readings = dated_readings(fleet.readings).select(
        "machine_id", "timestamp", "reading_id", *THRESHOLD_CHANNELS
    )
    sample, row_count = fleet.sampled_readings()
    if skewed_keys := find_skewed_keys(
        dated_readings(sample), "machine_id", hour, span_hours
    ):
        is_skewed = col("machine_id").isin(skewed_keys)
        skewed_groups = readings.where(is_skewed).groupBy(
            "machine_id", hour.alias("hour")
        )
        hourly = skewed_groups.agg(
            F.max("timestamp").alias("timestamp"),
            *map(latest_non_null, THRESHOLD_CHANNELS),
        ).drop("hour")
        readings = readings.where(~is_skewed).unionByName(
            hourly, allowMissingColumns=True
        )
    partitioned = partition_by_span(
        readings, "machine_id", hour, span_hours, carry_hours - 1, row_count
    ).withColumn("hour", hour)
    span_window = Window.partitionBy("machine_id", SPAN_COLUMN).orderBy(
        "timestamp", "reading_id"
    )
    cumulative_window = span_window.rowsBetween(Window.unboundedPreceding, 0)
    expiry = col("hour") + carry_hours
    fill_columns = {
        "since": greatest("hour", col(SPAN_COLUMN) * span_hours),
        "until": least(
            lead("hour").over(span_window), expiry, (col(SPAN_COLUMN) + 1) * span_hours
        ),
    }
    for channel in THRESHOLD_CHANNELS:
        fill_columns[f"last_{channel}"] = last(channel, ignorenulls=True).over(
            cumulative_window
        )
        fill_columns[f"{channel}_expiry"] = F.max(
            when(isnotnull(channel), expiry)
        ).over(cumulative_window)
    grid_time = timestamp_seconds(col("grid_hour") * HOUR)
    return (
        partitioned.withColumns(fill_columns)
        .where("since < until")
        .withColumn("grid_hour", expr("explode(sequence(since, until - 1))"))
        .select(
            "machine_id",
            grid_time.alias("grid_time"),
            *[
                expr(f"IF(grid_hour < {name}_expiry, last_{name}, NULL) AS {name}")
                for name in THRESHOLD_CHANNELS
            ],
            seconds_between("timestamp", grid_time).alias("age_seconds"),
        )
    )


def sensor_silences(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY, gap_hours: int = 12
) -> DataFrame:
    """Find gaps in readings longer than `gap_hours`. `resumed_at` is null if a gap is still open at `as_of`.

    Such a gap cannot fit inside a time bucket of `gap_hours`, so only each bucket's first and last readings are needed.
    """
    cutoff = midnight(as_of)
    buckets = (
        dated_readings(Fleet(spark, folder).readings)
        .where(col("timestamp") < cutoff)
        .groupBy("machine_id", time_bucket("timestamp", gap_hours * HOUR).alias("slot"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
    )
    resumed_at = lead("first").over(Window.partitionBy("machine_id").orderBy("slot"))
    return (
        buckets.select("machine_id", "silent_from", resumed_at.alias("resumed_at"))
        .withColumn(
            "silent_seconds",
            seconds_between("silent_from", coalesce("resumed_at", cutoff)),
        )
        .where(col("silent_seconds") > gap_hours * HOUR)
    )
