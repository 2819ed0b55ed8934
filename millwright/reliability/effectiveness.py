"""Equipment effectiveness: output lost to downtime, reduced speed and defects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, unix_seconds, when

from millwright.fleet import Fleet
from millwright.functions.calendar import week_start
from millwright.functions.measures import downtime_seconds, total
from millwright.operators.joins import union_by_name
from millwright.operators.series import Series
from millwright.reliability.downtime import (
    covered_seconds_per_period,
    build_downtime_intervals,
    weekly_availability,
)
from millwright.reports.production import valid_production_days, median_daily_output
from millwright.settings import DAY, HOUR, PERIOD_START, PERIOD_WEEKS
from millwright.sources.archive import read_machine_ratings, read_planned_shifts


def equipment_effectiveness(
    spark: SparkSession,
    folder: str,
    first_monday: date = PERIOD_START,
    weeks: int = PERIOD_WEEKS,
) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per registered machine for each week in which it had output.

    `oee` is good units divided by seven times the machine's best daily output. It is the product of
    `availability`, `performance` while running and `quality`, which break down the losses.
    Each window partition has one row per week, so its size is bounded by the date range.
    """
    fleet = Fleet(spark, folder)
    capacity = 7.0 * F.max("best_day").over(Window.partitionBy("machine_id"))
    output = _weekly_output(fleet.production).withColumn("capacity", capacity)
    availability = weekly_availability(fleet.machines, fleet.logs, first_monday, weeks)
    return availability.join(output, ["machine_id", "week_start"]).selectExpr(
        "machine_id",
        "week_start",
        "availability",
        "try_divide(units, capacity * availability) AS performance",
        "good_units / units AS quality",
        "good_units / capacity AS oee",
    )


def planned_effectiveness(
    spark: SparkSession,
    archive: str,
    first_monday: date = PERIOD_START,
    weeks: int = PERIOD_WEEKS,
) -> DataFrame:
    """Compute OEE against the shift plan and rated output for each machine and week with planned shifts.

    Overlapping shifts count once, and only downtime within a shift counts. A week without valid production
    records has zero output. `performance` and `oee` are null for a machine without a positive rating.
    """
    fleet = Fleet(spark, archive)
    join_keys = ["machine_id", "week_start"]
    shifts = read_planned_shifts(spark, archive).where("machine_id IS NOT NULL")
    shifts = shifts.selectExpr(
        "machine_id", "unix_seconds(starts_at) AS begin", "unix_seconds(ends_at) AS end"
    )
    downtime = build_downtime_intervals(fleet.logs)
    intervals = {
        "planned_seconds": shifts,
        "down": downtime,
        "either": shifts.unionByName(downtime),
    }
    coverage = union_by_name(
        covered_seconds_per_period(df, first_monday, weeks, 7, name)
        for name, df in intervals.items()
    )
    ratings = read_machine_ratings(spark, archive).selectExpr(
        "machine_id", f"rated_daily_units / {DAY} AS rate"
    )
    return (
        coverage.groupBy("machine_id", col("period_start").alias("week_start"))
        .agg(*[total(name).alias(name) for name in intervals])
        .where("planned_seconds > 0")
        .join(_weekly_output(fleet.production), join_keys, "left")
        .join(ratings.where("rate > 0"), "machine_id", "left")
        .selectExpr(
            *join_keys,
            "planned_seconds",
            "either - down AS running_seconds",
            "running_seconds / planned_seconds AS availability",
            "try_divide(zeroifnull(units), rate * running_seconds) AS performance",
            "good_units / units AS quality",
            "zeroifnull(good_units) / (rate * planned_seconds) AS oee",
        )
    )


def lost_output_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the units lost per plant and repair cause, weighting downtime by each machine's throughput.

    Overlapping downtime counts once and is attributed to the log that started first, with ties going to the
    smaller id. Logs without a timestamp or machine id never overlap. Hours are converted to units at the machine's
    median daily output; `unvalued_hours` is the downtime of machines that never reported output.
    """
    fleet = Fleet(spark, folder)
    begin = when(isnotnull("machine_id"), unix_seconds("maintenance_date")).alias(
        "begin"
    )
    downtime = fleet.logs.select(
        "machine_id", "log_id", "issue_type", begin, downtime_seconds().alias("seconds")
    )
    series = Series.of(
        fleet.rescannable(downtime.where("seconds > 0")),
        "machine_id",
        ["begin", "log_id"],
    )
    attributed_seconds = expr("greatest(seconds - greatest(down_until - begin, 0), 0)")
    return (
        series.greatest_before(down_until=expr("begin + seconds"))
        .rows.groupBy("machine_id", "issue_type")
        .agg(
            count("*").alias("stops"), (F.sum(attributed_seconds) / HOUR).alias("hours")
        )
        .join(median_daily_output(fleet.production), "machine_id", "left")
        .join(fleet.machines, "machine_id", "left")
        .groupBy("plant_location", "issue_type")
        .agg(
            F.sum("stops").alias("stops"),
            F.sum("hours").alias("downtime_hours"),
            expr("sum(IF(usual_units IS NULL, hours, 0)) AS unvalued_hours"),
            expr("coalesce(sum(hours * usual_units / 24), 0) AS lost_units"),
        )
    )


def _weekly_output(production: DataFrame) -> DataFrame:
    return (
        valid_production_days(production)
        .groupBy("machine_id", week_start("date").alias("week_start"))
        .agg(
            expr("sum(double(units_produced)) AS units"),
            expr("sum(double(units_produced - defect_count)) AS good_units"),
            F.max("units_produced").alias("best_day"),
        )
    )
