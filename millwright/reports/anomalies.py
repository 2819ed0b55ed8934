"""Reports on flagged readings by machine, plant and manufacturer."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide, year

from millwright.fleet import Fleet
from millwright.functions.measures import reading_counts, total
from millwright.operators.joins import union_by_name
from millwright.operators.picks import top_per_key
from millwright.settings import LAST_WEEK_START, Limits


def anomaly_rate(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the share of flagged readings and the violation count for each limit, per machine and overall."""
    reading_count, flagged_count = reading_counts(limits)
    over_limit = [
        count_if(col(name) > limit).alias(f"over_{name}")
        for name, limit in limits.by_channel().items()
    ]
    per_machine = (
        Fleet(spark, folder)
        .readings.groupBy("machine_id")
        .agg(reading_count, *over_limit, flagged_count)
    )
    overall = per_machine.agg(
        *[total(name).alias(name) for name in per_machine.columns[1:]]
    )
    scopes = {"machine": per_machine, "all": overall}
    counts = union_by_name(
        df.select(lit(scope).alias("scope"), "*") for scope, df in scopes.items()
    )
    return counts.withColumn("flagged_share", try_divide("flagged", "readings"))


def top_risk_machines(
    spark: SparkSession,
    folder: str,
    week_start: date = LAST_WEEK_START,
    top_n: int = 10,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return each plant's `top_n` machines, ranked by their share of flagged readings in the given week."""
    fleet = Fleet(spark, folder)
    at_risk = (
        fleet.readings_between(week_start, week_start + timedelta(days=6))
        .groupBy("machine_id")
        .agg(*reading_counts(limits))
        .where("flagged > 0")
        .withColumn("flagged_share", try_divide("flagged", "readings"))
        .join(fleet.machines, "machine_id")
    )
    order_by = [desc("flagged_share"), desc("flagged"), "machine_id"]
    ranked = top_per_key(at_risk, ["plant_location"], order_by, top_n, rank="risk_rank")
    return ranked.select(
        "plant_location",
        "risk_rank",
        "machine_id",
        "readings",
        "flagged",
        "flagged_share",
    )


def manufacturer_scorecard(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Summarize anomalies, repairs and downtime per machine by manufacturer and installation year."""
    fleet = Fleet(spark, folder)
    readings = fleet.readings.groupBy("machine_id").agg(*reading_counts(limits))
    repairs = fleet.logs.groupBy("machine_id").agg(
        count("*").alias("events"), F.sum("downtime_hours").alias("hours")
    )
    return (
        fleet.machines.join(readings, "machine_id", "left")
        .join(repairs, "machine_id", "left")
        .groupBy("manufacturer", year("install_date").alias("install_year"))
        .agg(
            count("*").alias("machine_count"),
            total("readings").alias("readings"),
            try_divide(F.sum("flagged"), F.sum("readings")).alias("flagged_share"),
            total("events").alias("maintenance_events"),
            (total("hours") / count("*")).alias("downtime_per_machine"),
        )
    )
