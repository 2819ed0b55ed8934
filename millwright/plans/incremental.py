"""Gold tables updated incrementally from stored totals, without rereading earlier facts.

Averages are stored as additive sums and counts. Each table is committed together with its load
number, so replaying a load, after a crash or by mistake, is idempotent.
Rerunning a query on the same lake loads only the data that has arrived since the last run.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_date, try_sum

from millwright.fleet import Fleet, dated_readings
from millwright.functions.calendar import midnight
from millwright.functions.measures import (
    channel_averages_from_totals,
    channel_totals,
    reading_counts,
)
from millwright.operators.cleaning import DEDUP_ORDER, clean
from millwright.operators.joins import union_by_name
from millwright.operators.upserts import read_key_range
from millwright.plans.gold import gold_table
from millwright.reports.machine_measures import (
    get_latest_logs,
    machine_health,
    production_totals,
    with_downtime_percentage,
)
from millwright.schemas import FACT_FEEDS, MAINTENANCE, PRODUCTION, SENSOR, Feed
from millwright.session import run_concurrently
from millwright.settings import (
    CHANNELS,
    HOLDOUT_START,
    LAST_WEEK_START,
    THRESHOLD_CHANNELS,
    Limits,
)
from millwright.sources.lake import Lake
from millwright.sources.replay import plan_loads
from millwright.sources.scratch import stage_with_metrics
from millwright.sources.tables import Batch, Partitioning, Table

HEALTH_WRITER = "health_load"
DAILY_WRITER = "daily_load"


def apply_health_load(
    lake: Lake,
    machines: DataFrame,
    facts: Mapping[Feed, DataFrame],
    load_number: int,
    anew: bool = False,
) -> None:
    """Apply one load of raw facts to the health snapshot, resetting it if `anew`. Loads are numbered in arrival order.

    The totals are committed before the load's ids are marked as seen. If the job fails between
    the two, a retry skips the totals and completes the remaining steps.
    """
    batch = Batch(HEALTH_WRITER, load_number)
    totals = lake.table("state", "health_totals")
    snapshot = gold_table(lake, "machine_health")
    if snapshot.has_applied(batch):
        return

    def get_new_rows(feed: Feed) -> DataFrame:
        """Return the load's cleaned rows, excluding ids seen in earlier loads."""
        rows = clean(facts[feed], feed)
        seen_ids = _seen_ids_table(lake, feed)
        if anew or not seen_ids.exists():
            return rows
        return rows.join(
            read_key_range(seen_ids, facts[feed], feed.key), feed.key, "left_anti"
        )

    if not totals.has_applied(batch):
        last_log = struct(
            "last_maintenance_date", "last_log_id", "last_issue_type"
        ).alias("last_log")
        aggregates = [
            get_new_rows(SENSOR)
            .groupBy("machine_id")
            .agg(*channel_totals(THRESHOLD_CHANNELS)),
            production_totals(clean(facts[PRODUCTION], PRODUCTION)),
            get_latest_logs(get_new_rows(MAINTENANCE)).select("machine_id", last_log),
        ]
        combined = union_by_name(
            [*aggregates, totals.read()] if totals.exists() and not anew else aggregates
        )
        totals.replace(
            _merge_totals(combined, ["machine_id"], greatest=["last_log"]), batch
        )

    measures = (
        totals.read()
        .select("*", "last_log.*")
        .withColumns(channel_averages_from_totals(THRESHOLD_CHANNELS))
    )
    health = with_downtime_percentage(
        machines.join(measures, "machine_id", "left")
    ).select(snapshot.schema.names)

    def mark_seen(feed: Feed) -> None:
        seen_ids = _seen_ids_table(lake, feed)
        (seen_ids.replace if anew else seen_ids.append)(
            facts[feed].select(feed.key).distinct(), batch
        )

    run_concurrently(lake.spark, mark_seen, DEDUP_ORDER)
    snapshot.replace(health, batch)


def daily_sensor_table(lake: Lake) -> Table:
    return lake.table(
        "gold", "daily_sensor", partitioning=Partitioning.by_column("day")
    )


def add_to_daily_table(
    lake: Lake,
    readings: DataFrame,
    load_number: int,
    late_from: date,
    anew: bool = False,
    limits: Limits = Limits(),
) -> None:
    """Merge new silver readings into the daily table, overwriting only the affected day partitions.

    `added_readings` counts the readings received on or after `late_from`.
    """
    table = daily_sensor_table(lake)
    batch = Batch(DAILY_WRITER, load_number)
    if table.has_applied(batch):
        return
    keys = ["machine_id", "day"]
    totals = (
        dated_readings(readings)
        .groupBy("machine_id", to_date("timestamp").alias("day"))
        .agg(
            *reading_counts(limits),
            count_if(col("received_at") >= midnight(late_from)).alias("added_readings"),
            *channel_totals(CHANNELS),
        )
    )
    affected_days = table.partitions()
    if table.exists() and not anew:
        totals, affected_days = stage_with_metrics(totals, table.partitioning.touched())
        totals = _merge_totals(
            totals.unionByName(
                table.read(partitions=affected_days).select(totals.columns)
            ),
            keys,
        )
    table.replace_partitions(
        affected_days, totals.withColumns(channel_averages_from_totals(CHANNELS)), batch
    )


def diff_health_versions(lake: Lake, old_version: int, new_version: int) -> DataFrame:
    """Return the machines whose latest maintenance or downtime differs between two snapshot versions."""
    compared_columns = ("last_maintenance_date", "last_issue_type", "downtime_days")
    output_columns = (*compared_columns, "lifetime_units_produced")
    paired = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in output_columns
        for side in ("old", "new")
    ]
    table = gold_table(lake, "machine_health")
    return (
        table.read(old_version)
        .alias("old")
        .join(table.read(new_version).alias("new"), "machine_id", "full")
        .where(
            " OR ".join(f"NOT old.{name} <=> new.{name}" for name in compared_columns)
        )
        .select("machine_id", *paired)
    )


def machine_health_incremental(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    load_starts: Sequence[date] = (HOLDOUT_START, LAST_WEEK_START),
) -> DataFrame:
    """Build the health snapshot incrementally, in loads split by arrival date, and return the final snapshot."""
    fleet = Fleet(spark, folder)
    lake = lake or Lake.temporary(spark)
    arrivals = union_by_name(
        fleet.raw(feed).select("received_at") for feed in FACT_FEEDS
    )
    last_applied = gold_table(lake, "machine_health").batches().get(HEALTH_WRITER, -1)
    for load in plan_loads(
        lake.table("state", "health_loads"), last_applied, arrivals, load_starts
    ):
        facts = {feed: load.select(fleet.raw(feed)) for feed in FACT_FEEDS}
        apply_health_load(
            lake, fleet.machines, facts, load.number, anew=load.after is None
        )
    return gold_table(lake, "machine_health").read()


def sensor_daily_backfill(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    cutoff: date = LAST_WEEK_START,
) -> DataFrame:
    """Build the daily sensor table from readings received before `cutoff`, backfill the rest and return its rows."""
    fleet = Fleet(spark, folder)
    lake = lake or Lake.temporary(spark)
    readings = fleet.rescannable(fleet.readings.drop("reading_id"))
    last_applied = daily_sensor_table(lake).batches().get(DAILY_WRITER, -1)
    for load in plan_loads(
        lake.table("state", "daily_loads"), last_applied, readings, [cutoff]
    ):
        add_to_daily_table(
            lake, load.select(readings), load.number, cutoff, anew=load.after is None
        )
    counts = ["readings", "added_readings", "flagged"]
    return (
        daily_sensor_table(lake)
        .read()
        .select("machine_id", "day", *counts, *channel_averages_from_totals(CHANNELS))
    )


def machine_health_versions(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    cutoff: date = LAST_WEEK_START,
) -> DataFrame:
    """Publish the snapshot as of `cutoff` and as of now, and list the machines that changed in between."""
    fleet = Fleet(spark, folder)
    lake = lake or Lake.temporary(spark)
    table = gold_table(lake, "machine_health")
    prior_facts = [
        clean(fleet.raw(feed).where(col("received_at") < midnight(cutoff)), feed)
        for feed in FACT_FEEDS
    ]
    table.replace(machine_health(fleet.machines, *prior_facts))
    table.replace(
        machine_health(fleet.machines, fleet.readings, fleet.logs, fleet.production)
    )
    latest_version = table.version().number
    return diff_health_versions(lake, latest_version - 1, latest_version)


def _seen_ids_table(lake: Lake, feed: Feed) -> Table:
    return lake.id_table("state", f"seen_{feed.table}_ids", feed.key)


def _merge_totals(
    totals: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per key, taking the max of the `greatest` columns and summing the rest."""
    names = [name for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(
        *[(F.max if name in greatest else try_sum)(name).alias(name) for name in names]
    )
