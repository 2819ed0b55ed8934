"""Quality gate that passes valid fact rows and quarantines the rest with every rule they violate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from millwright.fleet import Fleet
from millwright.operators.joins import union_by_name, with_machine
from millwright.quality.checks import QualityError
from millwright.schemas import FACT_FEEDS, PRODUCTION, Feed
from millwright.session import run_concurrently
from millwright.sources.lake import Lake
from millwright.sources.scratch import briefly_staged
from millwright.sources.tables import Table

NON_NEGATIVE_COLUMNS = (
    "vibration",
    "pressure",
    "rpm",
    "downtime_hours",
    "units_produced",
    "defect_count",
)


def passed_table(lake: Lake, feed: Feed) -> Table:
    return lake.table("silver", f"passed_{feed.table}", feed.clean)


def failed_table(lake: Lake, feed: Feed) -> Table:
    return lake.table("quarantine", f"implausible_{feed.table}")


def with_rule_violations(df: DataFrame, machines: DataFrame, feed: Feed) -> DataFrame:
    """Add `faults`, the sorted names of the rules each cleaned row violates. Null comparisons are not violations."""
    event_time = col(feed.time_column).cast("timestamp")
    rules: dict[str, Column] = {
        "unknown_machine": isnull("registered"),
        "undated": event_time.isNull(),
        "future": event_time > col("received_at"),
        "before_install": event_time < col("install_date"),
        "negative": expr(
            " OR ".join(
                f"{name} < 0"
                for name in NON_NEGATIVE_COLUMNS
                if name in feed.clean.names
            )
        ),
    }
    if feed == PRODUCTION:
        rules["excess_defects"] = expr(
            "units_reported AND defect_count > units_produced"
        )
    registered_machines = machines.withColumn("registered", lit(True))
    violations = array_compact(
        array(*[when(rules[name], name) for name in sorted(rules)])
    )
    enriched_df = with_machine(
        df, registered_machines, ["registered", "install_date"], feed.key
    )
    return enriched_df.select(*df.columns, violations.alias("faults"))


def apply_quality_gate(
    lake: Lake, df: DataFrame, machines: DataFrame, feed: Feed
) -> None:
    """Overwrite a feed's passed and quarantine tables, then reconcile their combined row count with `df`."""
    passed = passed_table(lake, feed)
    failed = failed_table(lake, feed)
    with briefly_staged(with_rule_violations(df, machines, feed)) as (checked_df,):
        passed.replace(checked_df.where("size(faults) = 0").drop("faults"))
        failed.replace(checked_df.where("size(faults) > 0"))
    stored_count = passed.read().count() + failed.read().count()
    input_count = df.count()
    if stored_count != input_count:
        raise QualityError(
            f"the gate stored {stored_count} of the {input_count} rows of {feed.table}"
        )


def silver_quality_gate(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Publish valid facts and return the quarantined rows; write counts by table and rule to `audit/quality_gate`."""
    fleet, lake = Fleet(spark, folder), lake or Lake.temporary(spark)

    def run_gate(feed: Feed) -> DataFrame:
        apply_quality_gate(
            lake, fleet.rescannable(fleet.clean(feed)), fleet.machines, feed
        )
        id_columns = [
            lit(feed.table).alias("table_name"),
            col(feed.key).alias("row_id"),
        ]
        return (
            failed_table(lake, feed)
            .read()
            .select(*id_columns, "machine_id", "received_at", "faults")
        )

    quarantined = union_by_name(run_concurrently(spark, run_gate, FACT_FEEDS))
    by_rule = quarantined.select(
        "table_name", explode("faults").alias("fault")
    ).groupBy("table_name", "fault")
    lake.table("audit", "quality_gate").replace(
        by_rule.agg(count("*").alias("row_count"))
    )
    return quarantined.withColumn("faults", array_join("faults", ","))
