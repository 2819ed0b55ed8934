"""Repair planning metrics: concurrent repairs and transitions between issue types."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    transform,
    unix_seconds,
    when,
)

from millwright.fleet import Fleet, dated_logs
from millwright.functions.calendar import seconds_between
from millwright.functions.measures import downtime_seconds
from millwright.operators.joins import with_machine
from millwright.operators.series import Series
from millwright.settings import DAY
from millwright.sources.scratch import stage


def repair_crew_load(
    spark: SparkSession, folder: str, max_repair_days: int = 366
) -> DataFrame:
    """Return repairs started and peak concurrent repairs per plant and day with repair work, for crew sizing.

    Each repair emits +1 at its start, 0 at each midnight it crosses and -1 at its end, so a running sum
    counts open repairs without a self-join. Logs without downtime are excluded, and repair duration is
    capped at `max_repair_days`.
    """
    fleet = Fleet(spark, folder)
    repairs = with_machine(
        dated_logs(fleet.logs).where(downtime_seconds() > 0),
        fleet.machines,
        ["plant_location"],
        "log_id",
    )
    start = unix_seconds("maintenance_date")
    end = start + least(downtime_seconds(), lit(max_repair_days * DAY)).cast("bigint")
    days = sequence(floor(start / DAY) * DAY, end - 1, lit(DAY))
    event_times = array_append(transform(days, lambda day: greatest(day, start)), end)
    change = when(col("second") == start, 1).when(col("second") == end, -1).otherwise(0)
    changes = (
        repairs.withColumn("second", explode(event_times))
        .withColumn("change", change)
        .groupBy("plant_location", "second")
        .agg(F.sum("change").alias("change"), expr("count_if(change = 1) AS begun"))
    )
    return (
        Series.of(stage(changes), "plant_location", ["second"])
        .running_sum(open_repairs=col("change"))
        .rows.where("open_repairs > 0")
        .groupBy("plant_location", to_date(timestamp_seconds("second")).alias("day"))
        .agg(
            F.sum("begun").alias("repairs_begun"),
            F.max("open_repairs").alias("peak_open_repairs"),
        )
    )


def issue_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and mean interval of issue type transitions between a machine's consecutive repairs.

    Repairs with a null issue type are skipped. An issue that recurs quickly indicates an ineffective repair.
    """
    fleet = Fleet(spark, folder)
    logs = dated_logs(fleet.logs).where("issue_type IS NOT NULL")
    logs = fleet.rescannable(
        logs.select("machine_id", "maintenance_date", "log_id", "issue_type")
    )
    days_between = seconds_between("before.maintenance_date", "maintenance_date") / DAY
    return (
        Series.of(logs, "machine_id", ["maintenance_date", "log_id"])
        .previous(before=struct("issue_type", "maintenance_date"))
        .rows.where("before IS NOT NULL")
        .groupBy(
            col("before.issue_type").alias("issue_type"),
            col("issue_type").alias("next_issue_type"),
        )
        .agg(count("*").alias("repairs"), avg(days_between).alias("mean_days_between"))
        .withColumn(
            "share",
            col("repairs") / F.sum("repairs").over(Window.partitionBy("issue_type")),
        )
    )
