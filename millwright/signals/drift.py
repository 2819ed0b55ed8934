"""Spike and drift detection based on each machine's own history instead of fixed limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    to_date,
    try_divide,
    unix_seconds,
    when,
)

from millwright.fleet import Fleet, dated_readings
from millwright.operators.recurrences import exponential_average, floored_running_sum
from millwright.operators.trailing import (
    SECOND_COLUMN,
    moments_of,
    with_trailing_aggregates,
)
from millwright.settings import HOUR

# Minimum sample size for a baseline, and the floor on its standard deviation in degrees.
MIN_BASELINE_VALUES = 4
MIN_BASELINE_DEVIATION = 0.5


def sensor_rolling_baseline(
    spark: SparkSession, folder: str, hours: int = 24, sigmas: float = 3.0
) -> DataFrame:
    """Flag temperature spikes using each machine's rolling mean and standard deviation over the previous `hours`."""
    fleet = Fleet(spark, folder)
    readings = dated_readings(fleet.readings).where("temperature IS NOT NULL")
    readings = fleet.rescannable(
        readings.select("reading_id", "machine_id", "timestamp", "temperature")
    )
    events = readings.withColumn(SECOND_COLUMN, unix_seconds("timestamp"))
    rolling_stats = with_trailing_aggregates(
        events, "machine_id", hours * HOUR, {"past": moments_of(col("temperature"))}
    )
    count = col("past.count")
    mean = col("past.mean")
    sample_variance = try_divide("past.squares", count - 1)
    variance = greatest(sample_variance, lit(MIN_BASELINE_DEVIATION**2))
    return rolling_stats.select(
        *readings.columns,
        count.alias("baseline_count"),
        mean.alias("baseline_mean"),
        when(count >= MIN_BASELINE_VALUES, mean + sigmas * sqrt(variance)).alias(
            "upper_limit"
        ),
    ).withColumn("is_spike", expr("coalesce(temperature - upper_limit > 1e-6, false)"))


def vibration_smoothing(
    spark: SparkSession, folder: str, weight: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing to each machine's vibration to distinguish wear from isolated spikes."""
    series = Fleet(spark, folder).series("vibration", complete=True)
    return exponential_average(series, "vibration", weight, "smoothed").rows


def pressure_drift_alarms(
    spark: SparkSession, folder: str, slack: float = 0.5, alarm_threshold: float = 5.0
) -> DataFrame:
    """Return the days on which a machine's CUSUM chart shows upward pressure drift, even below the fixed limit.

    Each reading adds its z-score, based on the machine's mean and standard deviation, minus `slack`.
    """
    series = (
        Fleet(spark, folder)
        .series("pressure", complete=True)
        .overall(
            mean=avg("pressure"),
            sd=stddev_pop("pressure"),
            low=F.min("pressure"),
            high=F.max("pressure"),
        )
        .where("low < high")
    )
    return (
        floored_running_sum(
            series, expr("try_divide(pressure - mean, sd)") - slack, "score"
        )
        .rows.where(col("score") > alarm_threshold)
        .groupBy("machine_id", to_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("alarms"),
            F.min("timestamp").alias("first_alarm_at"),
            F.max("score").alias("peak_score"),
        )
    )
