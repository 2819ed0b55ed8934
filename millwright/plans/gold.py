"""Gold layer: the four materialised reporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from millwright.fleet import Fleet
from millwright.operators.joins import union_by_name
from millwright.plans.silver import get_bronze_rows, silver_table, write_silver_table
from millwright.reports.machine_measures import (
    machine_health,
    maintenance_analytics,
    production_analytics,
    sensor_anomalies,
)
from millwright.schemas import FEEDS, GOLD
from millwright.session import run_concurrently
from millwright.settings import Limits
from millwright.sources.lake import Lake
from millwright.sources.tables import Batch, Table


def gold_table(lake: Lake, name: str) -> Table:
    return lake.table("gold", name, GOLD[name])


def compute_gold_rows(fleet: Fleet, name: str, limits: Limits = Limits()) -> DataFrame:
    builders = {
        "machine_health": lambda: machine_health(
            fleet.machines, fleet.readings, fleet.logs, fleet.production
        ),
        "maintenance_analytics": lambda: maintenance_analytics(
            fleet.machines, fleet.logs
        ),
        "production_analytics": lambda: production_analytics(
            fleet.machines, fleet.production
        ),
        "sensor_anomalies": lambda: sensor_anomalies(
            fleet.machines, fleet.readings, limits
        ),
    }
    return builders[name]()


def build_gold(
    lake: Lake, limits: Limits = Limits(), batch: Batch | None = None
) -> None:
    fleet = Fleet(lake.spark, lake)

    def rebuild(name: str) -> None:
        gold_table(lake, name).replace(compute_gold_rows(fleet, name, limits), batch)

    run_concurrently(lake.spark, rebuild, GOLD)


def run_gold(lake: Lake, limits: Limits = Limits()) -> DataFrame:
    """Rebuild the four gold tables from the silver tables and return `gold_summary`."""
    build_gold(lake, limits)
    return gold_summary(lake)


def gold_summary(lake: Lake) -> DataFrame:
    """Return the row count and distinct machine count of each gold table."""
    metrics = [
        count("*").alias("row_count"),
        count_distinct("machine_id").alias("machine_count"),
    ]
    return union_by_name(
        gold_table(lake, name).read().select(lit(name).alias("table_name"), *metrics)
        for name in GOLD
    )


def gold_machine_health(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return each machine's health snapshot: sensor averages, lifetime output, downtime and latest repair."""
    return _rebuild_gold_table(spark, folder, "machine_health", lake)


def gold_maintenance_analytics(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return maintenance statistics per machine: event count, mean downtime and latest date."""
    return _rebuild_gold_table(spark, folder, "maintenance_analytics", lake)


def gold_production_analytics(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return daily production per machine, with the defect rate as a percentage."""
    return _rebuild_gold_table(spark, folder, "production_analytics", lake)


def gold_sensor_anomalies(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Rebuild and return the table of readings that exceed a limit, flagged as potential faults."""
    return _rebuild_gold_table(spark, folder, "sensor_anomalies", lake, limits)


def gold_layer_run(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write a fleet's silver tables, build the gold tables from them and return `gold_summary`."""
    fleet, lake = Fleet(spark, folder), lake or Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda feed: write_silver_table(
            silver_table(lake, feed), get_bronze_rows(fleet, feed), feed
        ),
        FEEDS,
    )
    return run_gold(lake, limits)


def _rebuild_gold_table(
    spark: SparkSession,
    folder: str,
    name: str,
    lake: Lake | None,
    limits: Limits = Limits(),
) -> DataFrame:
    table = gold_table(lake or Lake.temporary(spark), name)
    table.replace(compute_gold_rows(Fleet(spark, folder), name, limits))
    return table.read()
