"""Per-machine forecasts of the time to the vibration limit and of next week's production."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    ln,
    median,
    sequence,
    when,
)

from millwright.fleet import Fleet, dated_logs
from millwright.functions.calendar import midnight, seconds_between
from millwright.functions.measures import all_not_null
from millwright.operators.joins import lookup_join
from millwright.reports.machine_measures import daily_production
from millwright.settings import DAY, LAST_WEEK_START, REPORTING_DAY, Limits
from millwright.sources.scratch import stage

MIN_TREND_POINTS = 5

# Slopes at or below this threshold (mm/s per day) are treated as flat and never reach the limit.
FLAT_SLOPE = 0.001


def vibration_trend_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DAY,
    limits: Limits = Limits(),
) -> DataFrame:
    """Fit a linear trend to each machine's vibration since its last repair and estimate the days to the limit."""
    fleet = Fleet(spark, folder)
    cutoff = midnight(as_of)
    last_repairs_df = (
        dated_logs(fleet.logs)
        .where(col("maintenance_date") < cutoff)
        .groupBy("machine_id")
        .agg(F.max("maintenance_date").alias("repaired_at"))
    )
    readings = fleet.readings.where(
        isnotnull("vibration") & (col("timestamp") < cutoff)
    )
    is_constant = "min(vibration) = max(vibration)"
    headroom = limits.vibration - col("current_level")
    slope = col("slope_per_day")
    return (
        lookup_join(readings, last_repairs_df, ["machine_id"], "reading_id", "inner")
        .where("timestamp > repaired_at")
        .withColumn("days", seconds_between(cutoff, "timestamp") / DAY)
        .groupBy("machine_id")
        .agg(
            count_distinct("timestamp").alias("points"),
            count("*").alias("readings"),
            expr(
                f"IF({is_constant}, 0D, regr_slope(vibration, days)) AS slope_per_day"
            ),
            expr(
                f"IF({is_constant}, min(vibration), regr_intercept(vibration, days)) AS current_level"
            ),
        )
        .where(col("points") >= MIN_TREND_POINTS)
        .withColumn(
            "days_to_limit",
            when(headroom <= 0, 0.0).when(slope > FLAT_SLOPE, headroom / slope),
        )
        .drop("points")
    )


def forecast_units(history_df: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast daily units as each machine's baseline level times a fleet-wide weekday seasonality factor.

    The level is a median, so it is robust to days shortened by repairs. `history_df` has one row per
    machine and day, which bounds each median's input. Only the seven factors are collected to the driver.
    """
    log_units = ln("units_produced")
    centred_df = history_df.withColumn(
        "relative", log_units - avg(log_units).over(Window.partitionBy("machine_id"))
    )
    weekday_factors = dict(
        centred_df.groupBy(F.weekday("date")).agg(exp(avg("relative"))).collect()
    )
    factor = get(
        lit([weekday_factors.get(weekday, 1.0) for weekday in range(7)]),
        F.weekday("date"),
    )
    return (
        history_df.groupBy("machine_id")
        .agg(median(col("units_produced") / factor).alias("level"))
        .withColumn(
            "date",
            explode(
                sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
            ),
        )
        .select("machine_id", "date", (col("level") * factor).alias("forecast_units"))
    )


def production_forecast(
    spark: SparkSession, folder: str, first_day: date = LAST_WEEK_START, days: int = 7
) -> DataFrame:
    """Return forecast and actual daily units per machine starting at `first_day`, fitting on earlier days only."""
    daily_df = daily_production(Fleet(spark, folder).production).drop("defect_count")
    daily_df = stage(
        daily_df.where(all_not_null("machine_id", "date") & (col("units_produced") > 0))
    )
    forecast_df = forecast_units(
        daily_df.where(col("date") < first_day), first_day, days
    )
    actual_df = daily_df.where(col("date") >= first_day).withColumnRenamed(
        "units_produced", "actual_units"
    )
    return forecast_df.join(actual_df, ["machine_id", "date"], "left").select(
        *actual_df.columns, "forecast_units"
    )
