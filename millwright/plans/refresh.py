"""Incrementally refresh bronze, silver and gold from new landing files for all four feeds.

Readings make up most of the data, so only the days that a batch changes are reprocessed: gold is built
from daily totals and flagged readings that are synced with silver by day partition. Logs and production
are fully reaggregated from silver, since updating a machine's record relabels its whole history.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from millwright.fleet import Fleet
from millwright.functions.measures import (
    channel_averages_from_totals,
    channel_totals,
    is_flagged,
)
from millwright.operators.cleaning import standardise
from millwright.plans.bronze import add_lineage, bronze_table
from millwright.plans.gold import compute_gold_rows, gold_table
from millwright.plans.landing import (
    extract_feed_rows,
    load_new_files,
    rejected_records,
    split_records,
)
from millwright.plans.merges import upsert_to_silver
from millwright.plans.silver import (
    build_silver,
    get_bronze_rows,
    silver_table,
    write_silver_table,
)
from millwright.reports.machine_measures import machine_health, sensor_anomalies
from millwright.schemas import FEEDS, GOLD, MACHINES, PRODUCTION, SENSOR, Feed
from millwright.session import run_concurrently
from millwright.settings import THRESHOLD_CHANNELS, Limits
from millwright.sources.archive import read_landing_files
from millwright.sources.lake import Lake
from millwright.sources.replay import split_evenly
from millwright.sources.tables import Batch, Partitioning, Table


def refresh_layers(lake: Lake, files: DataFrame, limits: Limits = Limits()) -> None:
    """Refresh all twelve tables of an existing lake with the files that it has not loaded yet.

    The result matches a full rebuild over the old and new rows. Malformed records go to `quarantine/refresh`.
    """
    load_new_files(
        lake,
        "refreshed_files",
        files,
        split_records,
        partial(_apply_batch_to_layers, lake, limits),
    )


def landing_gold_refresh(
    spark: SparkSession, archive: str, lake: Lake | None = None, batches: int = 2
) -> DataFrame:
    """Build the three layers if missing, refresh them from the landing files and return the health snapshot."""
    fleet, lake = Fleet(spark, archive), lake or Lake.temporary(spark)
    required_tables = [
        *[bronze_table(lake, feed) for feed in FEEDS],
        *[gold_table(lake, name) for name in GOLD],
    ]
    if not all(table.exists() for table in required_tables):
        run_concurrently(
            spark,
            lambda feed: bronze_table(lake, feed).replace(get_bronze_rows(fleet, feed)),
            FEEDS,
        )
        build_silver(lake)
        _refresh_gold(lake, Limits())
    for files in split_evenly(read_landing_files(spark, archive), batches):
        refresh_layers(lake, files)
    return gold_table(lake, "machine_health").read()


def _apply_batch_to_layers(
    lake: Lake, limits: Limits, records: DataFrame, batch: Batch
) -> None:
    def load_feed(feed: Feed) -> None:
        bronze = bronze_table(lake, feed)
        silver = silver_table(lake, feed)
        rows = add_lineage(extract_feed_rows(records, feed), col("source_file"))
        bronze.append(rows, batch)
        if feed == MACHINES:
            write_silver_table(silver, bronze.read(), feed, batch)
        elif feed == PRODUCTION:
            silver.append(standardise(rows, feed).select(silver.schema.names), batch)
        else:
            upsert_to_silver(lake, rows, feed)

    lake.table("quarantine", "refresh").append(rejected_records(records), batch)
    run_concurrently(lake.spark, load_feed, FEEDS)
    _refresh_gold(lake, limits, batch)


def _refresh_gold(lake: Lake, limits: Limits, batch: Batch | None = None) -> None:
    fleet = Fleet(lake.spark, lake)

    def aggregate_daily(readings: DataFrame) -> DataFrame:
        return readings.groupBy("machine_id", to_date("timestamp").alias("day")).agg(
            *channel_totals()
        )

    def compute_rows(name: str) -> DataFrame:
        if name == "machine_health":
            daily = _recompute_changed_days(
                lake,
                lake.table(
                    "state", "sensor_days", partitioning=Partitioning.by_column("day")
                ),
                aggregate_daily,
            )
            sums = daily.groupBy("machine_id").agg(
                *[F.sum(column).alias(column) for column in daily.columns[2:]]
            )
            means = sums.withColumns(
                dict(zip(THRESHOLD_CHANNELS, channel_averages_from_totals().values()))
            )
            return machine_health(fleet.machines, means, fleet.logs, fleet.production)
        if name == "sensor_anomalies":
            limits_suffix = "_".join(
                f"{limit:g}".replace(".", "p") for limit in limits.by_channel().values()
            )
            table = lake.table(
                "state",
                f"readings_above_{limits_suffix}",
                partitioning=Partitioning.by_day("timestamp"),
            )
            flagged = _recompute_changed_days(
                lake, table, lambda readings: readings.where(is_flagged(limits))
            )
            return sensor_anomalies(fleet.machines, flagged, limits)
        return compute_gold_rows(fleet, name)

    run_concurrently(
        lake.spark,
        lambda name: gold_table(lake, name).replace(compute_rows(name), batch),
        GOLD,
    )


def _recompute_changed_days(
    lake: Lake, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recompute the day partitions of `table` whose silver readings changed, and return the full table."""
    source = silver_table(lake, SENSOR)
    changed_days = source.partitions(
        changed_since=table.batches().get("silver_version", 0)
    )
    batch = Batch("silver_version", source.version().number)
    table.replace_partitions(
        changed_days, transform(source.read(partitions=changed_days)), batch
    )
    return table.read()
