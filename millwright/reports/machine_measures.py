"""Per-machine metrics from each feed, and the reporting tables built from them.

Facts are aggregated to one row per machine before joining to the machine register, which avoids
join skew even when one machine produces a third of all rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    try_sum,
    when,
)

from millwright.fleet import Fleet
from millwright.functions.measures import channel_averages, is_flagged, percentage
from millwright.operators.joins import with_machine
from millwright.operators.picks import first_per_key
from millwright.schemas import GOLD, PERCENT
from millwright.settings import REPORTING_DAY, Limits

ANOMALY_FLAG = "potential_fault_detected"


def sensor_averages(readings: DataFrame) -> DataFrame:
    return readings.groupBy("machine_id").agg(*channel_averages())


def production_totals(production: DataFrame) -> DataFrame:
    """Aggregate production per machine. A record without reported units counts as a downtime day."""
    return production.groupBy("machine_id").agg(
        count("*").alias("total_production_records"),
        try_sum("units_produced").alias("lifetime_units_produced"),
        count_if(~col("units_reported")).alias("downtime_days"),
    )


def get_latest_logs(logs: DataFrame) -> DataFrame:
    """Return the latest log for each machine. Null dates sort last; ties are broken by the highest log id."""
    latest = first_per_key(
        logs, ["machine_id"], [desc_nulls_last("maintenance_date"), desc("log_id")]
    )
    return latest.select(
        "machine_id",
        *[
            col(name).alias(f"last_{name}")
            for name in ("log_id", "maintenance_date", "issue_type")
        ],
    )


def with_downtime_percentage(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "downtime_percentage", percentage("downtime_days", "total_production_records")
    )


def build_health_metrics(
    machines: DataFrame, readings: DataFrame, logs: DataFrame, production: DataFrame
) -> DataFrame:
    """Left join all per-machine metrics to the register. Metrics are null, not 0, for machines missing from a feed."""
    for metrics in (
        sensor_averages(readings),
        production_totals(production),
        get_latest_logs(logs),
    ):
        machines = machines.join(metrics, "machine_id", "left")
    return with_downtime_percentage(machines).drop("last_log_id")


def machine_health(
    machines: DataFrame, readings: DataFrame, logs: DataFrame, production: DataFrame
) -> DataFrame:
    return build_health_metrics(machines, readings, logs, production).select(
        GOLD["machine_health"].names
    )


def maintenance_totals(logs: DataFrame) -> DataFrame:
    """Aggregate maintenance logs per machine. Missing downtime is filled with 0 upstream, which lowers the mean."""
    return logs.groupBy("machine_id").agg(
        count("*").alias("total_maintenance_events"),
        avg("downtime_hours").alias("avg_downtime_per_event"),
        F.max("maintenance_date").alias("last_maintenance_date"),
    )


def maintenance_analytics(machines: DataFrame, logs: DataFrame) -> DataFrame:
    return machines.join(maintenance_totals(logs), "machine_id", "left").select(
        GOLD["maintenance_analytics"].names
    )


def daily_production(production: DataFrame) -> DataFrame:
    """Keep the first record issued per machine and date. Later records are duplicates, so they are not summed."""
    order_by = ["record_id", "received_at", "units_produced", "defect_count"]
    deduplicated = first_per_key(production, ["machine_id", "date"], order_by)
    return deduplicated.select("machine_id", "date", "units_produced", "defect_count")


def production_analytics(machines: DataFrame, production: DataFrame) -> DataFrame:
    is_idle = col("units_produced") == 0
    defect_rate = when(is_idle, lit(0).cast(PERCENT)).otherwise(
        percentage("defect_count", "units_produced")
    )
    daily = daily_production(production).withColumn("defect_rate", defect_rate)
    return daily.join(machines, "machine_id", "left").select(
        GOLD["production_analytics"].names
    )


def sensor_anomalies(
    machines: DataFrame, readings: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    flagged = readings.where(is_flagged(limits)).withColumn(
        "anomaly_flag", lit(ANOMALY_FLAG)
    )
    return with_machine(flagged, machines, ["machine_type"], "reading_id").select(
        GOLD["sensor_anomalies"].names
    )


def sensor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean temperature, vibration and pressure per machine in the readings, including unregistered ones."""
    return sensor_averages(Fleet(spark, folder).readings)


def production_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return record, unit and downtime day totals per machine in the production feed, including unregistered ones."""
    return production_totals(Fleet(spark, folder).production)


def maintenance_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return event count, mean downtime and latest date per machine in the logs, including unregistered ones."""
    return maintenance_totals(Fleet(spark, folder).logs)


def latest_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest log per machine in the logs, including unregistered machines."""
    return get_latest_logs(Fleet(spark, folder).logs)


def machine_health_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return every machine register column with all sensor, production and latest-maintenance metrics."""
    fleet = Fleet(spark, folder)
    return build_health_metrics(
        fleet.machines, fleet.readings, fleet.logs, fleet.production
    )


def days_since_maintenance(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the number of calendar days from each registered machine's latest maintenance to `as_of`."""
    fleet = Fleet(spark, folder)
    latest = fleet.machines.select("machine_id").join(
        get_latest_logs(fleet.logs), "machine_id", "left"
    )
    return latest.withColumn(
        "days_since_maintenance", datediff(lit(as_of), "last_maintenance_date")
    )
