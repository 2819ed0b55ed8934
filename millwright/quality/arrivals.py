"""Timeliness and completeness reports: late-arriving data, missing data and fleet reporting coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    to_date,
    when,
)

from millwright.fleet import Fleet, dated_readings
from millwright.functions.calendar import seconds_between, week_start
from millwright.functions.measures import all_not_null
from millwright.schemas import SENSOR
from millwright.settings import DAY, HOUR, WEEK

# Inclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {"early": -1, "within_hour": HOUR, "within_day": DAY, "within_week": WEEK}

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings by arrival date and delay band, to size reloads and detect clock skew."""
    delay = seconds_between("timestamp", "received_at")
    band = coalesce(
        when(delay.isNull(), "undated"),
        *[when(delay <= max_delay, name) for name, max_delay in DELAY_BANDS.items()],
        lit("older"),
    )
    return (
        Fleet(spark, folder)
        .readings.groupBy(
            to_date("received_at").alias("received_day"), band.alias("delay_band")
        )
        .agg(count("*").alias("readings"), F.max(delay).alias("max_delay_seconds"))
    )


def faulty_clocks(spark: SparkSession, folder: str, behind_days: int = 30) -> DataFrame:
    """Find machines with clock skew: readings timestamped after arrival, or more than `behind_days` before it."""
    delay = seconds_between("timestamp", "received_at")
    is_ahead = delay < 0
    is_behind = delay > behind_days * DAY
    skewed_received_at = when(is_ahead | is_behind, col("received_at"))
    return (
        dated_readings(Fleet(spark, folder).readings)
        .groupBy("machine_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_ahead).alias("readings_ahead"),
            count_if(is_behind).alias("readings_behind"),
            F.max(when(is_ahead, -delay)).alias("max_seconds_ahead"),
            F.min(skewed_received_at).alias("first_wrong_at"),
            F.max(skewed_received_at).alias("last_wrong_at"),
            (F.max(skewed_received_at) == F.max("received_at")).alias("still_wrong"),
        )
        .where("last_wrong_at IS NOT NULL")
    )


def missing_production_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of missing days between each machine's production records.

    Rows are first deduplicated by machine and day, so each window partition is bounded by the number of days.
    """
    machine_days = (
        Fleet(spark, folder).production.select("machine_id", "date").distinct()
    )
    next_date = lead("date").over(Window.partitionBy("machine_id").orderBy("date"))
    gaps = machine_days.where(all_not_null("machine_id", "date")).select(
        "machine_id",
        date_add("date", 1).alias("first_missing"),
        date_sub(next_date, 1).alias("last_missing"),
        (datediff(next_date, "date") - 1).alias("missing_days"),
    )
    return gaps.where("missing_days > 0")


def approx_reporting_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct machines and readings per day, per week and overall, in one pass over the raw feed.

    Ids are aggregated into daily HyperLogLog sketches, which are merged for the longer periods.
    """
    id_columns = {"approx_machines": "machine_id", "approx_readings": "reading_id"}
    sketches = [
        hll_sketch_agg(column, SKETCH_PRECISION).alias(column)
        for column in id_columns.values()
    ]
    daily_sketches = (
        Fleet(spark, folder)
        .raw(SENSOR)
        .groupBy(to_date("received_at").alias("day"))
        .agg(count("*").alias("rows"), *sketches)
    )
    periods = create_map(
        lit("day"), "day", lit("week"), week_start("day"), lit("all"), lit(None)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(column)).alias(name)
        for name, column in id_columns.items()
    ]
    return (
        daily_sketches.select("*", explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )
