"""SCD Type 2 history of the machine register, and point-in-time joins of facts to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
)

from millwright.fleet import Fleet
from millwright.functions.calendar import week_start
from millwright.functions.measures import is_flagged
from millwright.operators.as_of import as_of_join
from millwright.operators.cleaning import standardise
from millwright.operators.joins import union_by_name
from millwright.operators.picks import first_per_key
from millwright.operators.series import Series
from millwright.schemas import MACHINES
from millwright.settings import Limits
from millwright.sources.archive import read_machine_updates
from millwright.sources.lake import Lake
from millwright.sources.scratch import stage

TRACKED_ATTRIBUTES = MACHINES.clean.names[1:]


def build_machine_states(machines: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Union the initial machine records with their deduplicated updates; `changed_at` is null for initial records."""
    updates = first_per_key(
        standardise(raw_updates, MACHINES),
        ["machine_id", "changed_at"],
        [desc("update_id")],
    )
    return union_by_name([machines, updates])


def build_machine_versions(states: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions, skipping unchanged states.

    Each version is valid until the next one. A null `valid_from` or `valid_to` is unbounded.
    """
    attributes = struct(*TRACKED_ATTRIBUTES)
    changes = (
        Series.of(stage(states.drop("update_id")), "machine_id", ["changed_at"])
        .previous(entry_before=attributes)
        .where(~attributes.eqNullSafe(col("entry_before")))
    )
    versions = (
        changes.running_sum(version=lit(1))
        .reversed()
        .previous(valid_to=col("changed_at"))
    )
    return versions.rows.select(
        "machine_id",
        col("version").cast("int"),
        *TRACKED_ATTRIBUTES,
        col("changed_at").alias("valid_from"),
        "valid_to"
    )


def weekly_anomalies_by_plant(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Count readings and anomalies by week and plant, taking the plant from `states` as of each reading.

    `readings` must have non-null timestamps and an `is_flagged` column.
    """
    readings_with_plant = as_of_join(
        readings,
        states,
        "machine_id",
        row_order=("timestamp", "reading_id"),
        mark_order=("changed_at", "update_id"),
        value=col("plant_location"),
        name="plant_location",
    )
    return readings_with_plant.groupBy(
        "plant_location", week_start("timestamp").alias("week_start")
    ).agg(
        count("*").alias("readings"),
        count_if("is_flagged").alias("flagged"),
        count_distinct("machine_id").alias("machine_count"),
    )


def machine_history(
    spark: SparkSession, archive: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return the machine history table: each version of a machine's record with its validity period."""
    states = build_machine_states(
        Fleet(spark, archive).machines, read_machine_updates(spark, archive)
    )
    table = (lake or Lake.temporary(spark)).table("silver", "machine_history")
    table.replace(build_machine_versions(states))
    return table.read()


def anomalies_by_plant_as_of(
    spark: SparkSession, archive: str, limits: Limits = Limits()
) -> DataFrame:
    """Return weekly reading and anomaly counts by each machine's plant at the time of the reading."""
    fleet = Fleet(spark, archive)
    states = build_machine_states(fleet.machines, read_machine_updates(spark, archive))
    readings = fleet.readings.where(isnotnull("timestamp")).select(
        "machine_id", "timestamp", "reading_id", is_flagged(limits).alias("is_flagged")
    )
    return weekly_anomalies_by_plant(stage(states), fleet.rescannable(readings))
