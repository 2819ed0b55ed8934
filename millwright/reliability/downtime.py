"""Downtime metrics from the maintenance logs: causes, weekly availability and repair intervals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    row_number,
    try_divide,
    unix_seconds,
    when,
)

from millwright.fleet import Fleet, dated_logs
from millwright.functions.calendar import midnight, seconds_between, time_bucket
from millwright.functions.measures import downtime_seconds
from millwright.settings import (
    DAY,
    HOUR,
    PERIOD_START,
    PERIOD_WEEKS,
    REPORTING_DAY,
    WEEK,
)


def downtime_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each plant's downtime causes by minutes lost, with their shares and cumulative shares."""
    fleet = Fleet(spark, folder)
    minutes = F.round(col("downtime_hours") * 60)
    causes = (
        fleet.logs.where(minutes >= 1)
        .groupBy("machine_id", "issue_type")
        .agg(count("*").alias("events"), F.sum(minutes).alias("minutes"))
        .join(fleet.machines, "machine_id", "left")
        .groupBy("plant_location", "issue_type")
        .agg(F.sum("events").alias("events"), F.sum("minutes").alias("minutes"))
    )
    plant_window = Window.partitionBy("plant_location")
    rank_window = plant_window.orderBy(desc("minutes"), asc_nulls_last("issue_type"))
    plant_minutes = F.sum("minutes").over(plant_window)
    return causes.select(
        "plant_location",
        "issue_type",
        "events",
        col("minutes").try_cast("bigint").alias("downtime_minutes"),
        row_number().over(rank_window).alias("issue_rank"),
        (col("minutes") / plant_minutes).alias("share"),
        (F.sum("minutes").over(rank_window) / plant_minutes).alias("cumulative_share"),
    )


def build_downtime_intervals(logs: DataFrame) -> DataFrame:
    """Return each dated log's downtime interval as `begin` and exclusive `end`, in epoch seconds."""
    begin = unix_seconds("maintenance_date")
    return dated_logs(logs).select(
        "machine_id", begin.alias("begin"), (begin + downtime_seconds()).alias("end")
    )


def covered_seconds_per_period(
    intervals: DataFrame,
    first_day: date,
    num_periods: int,
    days_each: int,
    output_column: str,
) -> DataFrame:
    """Compute the seconds covered by at least one interval per machine and `period_start`, as `output_column`.

    Intervals are split at period boundaries and only the longest per start second is kept, so a window partition
    has at most one row per second of a period. Each interval then contributes the part extending past all earlier ones.
    """
    length = days_each * DAY
    origin = unix_seconds(midnight(first_day))
    clamped_bounds = {
        bound: least(
            greatest(col(bound) - origin, lit(0)), lit(num_periods * length)
        ).cast("bigint")
        for bound in ("begin", "end")
    }
    segments = (
        intervals.where("begin < end")
        .withColumns(clamped_bounds)
        .where("begin < end")
        .withColumn(
            "period",
            expr(f"explode(sequence(begin DIV {length}, (end - 1) DIV {length}))"),
        )
        .groupBy(
            "machine_id", "period", expr(f"greatest(begin, period * {length}) AS begin")
        )
        .agg(expr(f"max(least(end, (period + 1) * {length})) AS end"))
    )
    preceding = (
        Window.partitionBy("machine_id", "period")
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added = greatest(
        col("end") - greatest("begin", F.max("end").over(preceding)), lit(0)
    )
    coverage = (
        segments.withColumn("added", added)
        .groupBy("machine_id", "period")
        .agg(F.sum("added").alias("seconds"))
    )
    period_start = date_add(lit(first_day), col("period").cast("int") * days_each)
    return coverage.select(
        "machine_id",
        period_start.alias("period_start"),
        col("seconds").alias(output_column),
    )


def down_seconds(
    logs: DataFrame, first_day: date, num_periods: int, days_each: int
) -> DataFrame:
    return covered_seconds_per_period(
        build_downtime_intervals(logs),
        first_day,
        num_periods,
        days_each,
        "down_seconds",
    )


def weekly_availability(
    machines: DataFrame, logs: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    week_starts = lit([first_monday + timedelta(weeks=week) for week in range(weeks)])
    downtime = down_seconds(logs, first_monday, weeks, days_each=7).withColumnRenamed(
        "period_start", "week_start"
    )
    return (
        machines.select("machine_id", explode(week_starts).alias("week_start"))
        .join(downtime, ["machine_id", "week_start"], "left")
        .fillna({"down_seconds": 0})
        .withColumn("availability", (WEEK - col("down_seconds")) / WEEK)
    )


def machine_availability(
    spark: SparkSession,
    folder: str,
    first_monday: date = PERIOD_START,
    weeks: int = PERIOD_WEEKS,
) -> DataFrame:
    """Compute each registered machine's weekly uptime share, counting overlapping repairs once."""
    fleet = Fleet(spark, folder)
    return weekly_availability(fleet.machines, fleet.logs, first_monday, weeks)


def downtime_reconciliation(
    spark: SparkSession,
    folder: str,
    first_day: date = PERIOD_START,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Reconcile the machine-days that production records or maintenance logs mark as downtime, with a `finding`.

    The health snapshot counts each of the `unreported_records` as a day of downtime. Such a day is 'explained' if
    logged downtime overlaps it and an 'unlogged_stop' otherwise. A full day of logged downtime with no unreported
    records is 'made_while_down' if units were produced, and otherwise an 'uncounted_stop', even if it has no record.
    """
    fleet = Fleet(spark, folder)
    day = col("date")
    downtime = down_seconds(
        fleet.logs, first_day, (as_of - first_day).days, days_each=1
    )
    finding_sql = f"""
        CASE WHEN unreported_records > 0 THEN IF(down_seconds > 0, 'explained', 'unlogged_stop')
             WHEN down_seconds = {DAY} THEN IF(units_produced > 0, 'made_while_down', 'uncounted_stop') END"""
    return (
        fleet.production.where(
            isnotnull("machine_id") & (day >= first_day) & (day < as_of)
        )
        .groupBy("machine_id", "date")
        .agg(
            expr("max(IF(units_reported, units_produced, NULL)) AS units_produced"),
            expr("count_if(NOT units_reported) AS unreported_records"),
        )
        .join(
            downtime.withColumnRenamed("period_start", "date"),
            ["machine_id", "date"],
            "full",
        )
        .fillna({"down_seconds": 0, "unreported_records": 0})
        .withColumn("finding", expr(finding_sql))
        .where("finding IS NOT NULL")
    )


def repeat_repairs(logs: DataFrame, within_seconds: int) -> DataFrame:
    """Count each machine's logs that follow a strictly earlier log of the same issue by at most `within_seconds`.

    In a time bucket of that length, every log is a repeat except those at the earliest timestamp, which
    depend only on the previous bucket's last log. The window therefore runs over buckets instead of logs.
    """
    group_keys = ["machine_id", "issue_type"]
    buckets = (
        dated_logs(logs)
        .where("issue_type IS NOT NULL")
        .groupBy(*group_keys, "maintenance_date")
        .count()
        .groupBy(
            *group_keys, time_bucket("maintenance_date", within_seconds).alias("slot")
        )
        .agg(
            F.sum("count").alias("logs"),
            min_by("count", "maintenance_date").alias("opening_logs"),
            F.min("maintenance_date").alias("first"),
            F.max("maintenance_date").alias("last"),
        )
    )
    gap_seconds = seconds_between(
        lag("last").over(Window.partitionBy(*group_keys).orderBy("slot")), "first"
    )
    repeats = col("logs") - when(gap_seconds <= within_seconds, 0).otherwise(
        col("opening_logs")
    )
    return (
        buckets.withColumn("repeats", repeats)
        .groupBy("machine_id")
        .agg(F.sum("repeats").alias("repeat_repairs"))
    )


def machine_reliability(
    spark: SparkSession, folder: str, repeat_hours: int = 168
) -> DataFrame:
    """Compute each machine's mean time between repairs, mean time to repair (MTTR) and repeat repair count."""
    logs = dated_logs(Fleet(spark, folder).logs)
    span_hours = (
        seconds_between(F.min("maintenance_date"), F.max("maintenance_date")) / HOUR
    )
    stats = logs.groupBy("machine_id").agg(
        count("*").alias("events"),
        try_divide(span_hours, count_distinct("maintenance_date") - 1).alias(
            "mean_hours_between"
        ),
        expr("avg(IF(downtime_hours > 0, downtime_hours, NULL)) AS mean_repair_hours"),
    )
    return stats.join(
        repeat_repairs(logs, repeat_hours * HOUR), "machine_id", "left"
    ).fillna({"repeat_repairs": 0})
