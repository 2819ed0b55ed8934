"""Keep silver tables current by upserting incoming batches instead of rebuilding the tables.

Each merge selects one row per id using a total ordering of its duplicates. Merges are therefore
idempotent, and the result does not depend on how batches are split or ordered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from millwright.fleet import Fleet
from millwright.operators.cleaning import DEDUP_ORDER, standardise
from millwright.operators.picks import first_by, last_by
from millwright.operators.upserts import append_new_rows, upsert
from millwright.plans.bronze import add_lineage
from millwright.plans.landing import extract_feed_rows, rejected_records, split_records
from millwright.plans.silver import get_bronze_rows, silver_table, write_silver_table
from millwright.schemas import INTEGER, MACHINES, PRODUCTION, SENSOR, TIME, Feed, schema
from millwright.sources.archive import read_landing_files, read_machine_updates
from millwright.sources.lake import Lake
from millwright.sources.replay import split_evenly
from millwright.sources.scratch import briefly_staged
from millwright.sources.tables import Partitioning, Table


def upsert_to_silver(lake: Lake, raw_rows: DataFrame, feed: Feed) -> None:
    """Upsert raw readings or logs with lineage into silver, keeping the first row per key in deduplication order."""
    table = silver_table(lake, feed)
    first_record = first_by(
        struct(*table.schema.names),
        [*DEDUP_ORDER[feed], "ingestion_timestamp", "source_file"],
    )
    upsert(
        table,
        standardise(raw_rows, feed).select(table.schema.names),
        feed.key,
        first_record,
    )


def merge_sensor_files(lake: Lake, files: DataFrame) -> None:
    """Merge valid records from sensor landing files into silver and quarantine the rest."""
    quarantine = lake.table(
        "quarantine", "sensor_merge", partitioning=Partitioning.by_day("received_at")
    )
    with briefly_staged(split_records(files.where(col("feed") == SENSOR.name))) as (
        records,
    ):
        append_new_rows(quarantine, rejected_records(records), ["file_id", "line_no"])
        upsert_to_silver(
            lake,
            add_lineage(extract_feed_rows(records, SENSOR), col("source_file")),
            SENSOR,
        )


def current_production_table(lake: Lake) -> Table:
    table_schema = schema(PRODUCTION.clean, first_received_at=TIME)
    return lake.id_table("silver", "current_production", "record_id", table_schema)


def upsert_production_records(lake: Lake, production: DataFrame) -> None:
    """Upsert cleaned production rows, keeping the most recently received version of each record."""
    order_by = [
        "received_at",
        "units_reported",
        "units_produced",
        "defect_count",
        "date",
        "machine_id",
    ]
    latest_record = last_by(struct(*PRODUCTION.clean.names), order_by)
    updates = production.withColumn("first_received_at", col("received_at"))
    merged_record = latest_record.withField(
        "first_received_at", F.min("first_received_at")
    )
    upsert(current_production_table(lake), updates, "record_id", merged_record)


def current_machines_table(lake: Lake) -> Table:
    table_schema = schema(MACHINES.clean, update_id=INTEGER, changed_at=TIME)
    return lake.id_table("silver", "current_machines", "machine_id", table_schema)


def upsert_machine_records(lake: Lake, rows: DataFrame) -> None:
    """Upsert cleaned machine records; the latest change replaces the entire row.

    Rows from a machine register export have no `update_id` or `changed_at`, so any change supersedes them.
    """
    table = current_machines_table(lake)
    latest_record = last_by(struct(*table.schema.names), ["changed_at", "update_id"])
    upsert(table, rows.to(table.schema), "machine_id", latest_record)


def silver_sensor_merge(
    spark: SparkSession, archive: str, lake: Lake | None = None, batches: int = 2
) -> DataFrame:
    """Write the silver readings, merge in the sensor landing files in batches and return the result."""
    lake = lake or Lake.temporary(spark)
    write_silver_table(
        silver_table(lake, SENSOR),
        get_bronze_rows(Fleet(spark, archive), SENSOR),
        SENSOR,
    )
    for files in split_evenly(read_landing_files(spark, archive), batches):
        merge_sensor_files(lake, files)
    return silver_table(lake, SENSOR).read().select(SENSOR.clean.names)


def production_corrections_upsert(
    spark: SparkSession, folder: str, lake: Lake | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the production feed in batches and return the latest version of each record."""
    lake = lake or Lake.temporary(spark)
    for production in split_evenly(Fleet(spark, folder).production, batches):
        upsert_production_records(lake, production)
    return current_production_table(lake).read()


def machines_upsert(
    spark: SparkSession, archive: str, lake: Lake | None = None, batches: int = 2
) -> DataFrame:
    """Load the machine register, apply its change log in batches and return each machine's current record."""
    lake = lake or Lake.temporary(spark)
    upsert_machine_records(lake, Fleet(spark, archive).machines)
    for updates in split_evenly(
        read_machine_updates(spark, archive), batches, "changed_at"
    ):
        upsert_machine_records(lake, standardise(updates, MACHINES))
    return current_machines_table(lake).read()
