"""Key-level data quality: key uniqueness, conflicting duplicates and orphaned machine ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    try_divide,
)

from millwright.fleet import Fleet
from millwright.functions.measures import total
from millwright.operators.cleaning import DEDUP_ORDER
from millwright.operators.joins import lookup_join, union_by_name
from millwright.schemas import FACT_FEEDS, Feed
from millwright.session import run_concurrently
from millwright.sources.scratch import stage


def profile_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return one row with a uniqueness flag and duplicate counts for `key`. Null counts as a single value."""
    stats = (
        df.groupBy(key)
        .count()
        .agg(
            total("count").alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
            coalesce(F.max("count"), lit(0)).alias("max_copies"),
        )
    )
    return stats.select(
        lit(key).alias("key_column"),
        "*",
        expr("row_count = distinct_keys AS is_unique"),
    )


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each table's key is unique, before and after cleaning."""
    return union_by_name(
        profile_key_uniqueness(df, feed.key).select(
            lit(stage_name).alias("stage"), lit(feed.table).alias("table_name"), "*"
        )
        for stage_name, feed, df in Fleet(spark, folder).stages()
    )


def dedup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that deduplication removes from each feed, and how many of them are exact duplicates."""
    fleet = Fleet(spark, folder)

    def reconcile(feed: Feed) -> DataFrame:
        distinct_rows = fleet.raw(feed).groupBy(feed.raw.names).count()
        key_counts = distinct_rows.groupBy(feed.key).agg(
            F.sum("count").alias("copies"), count("*").alias("versions")
        )
        return key_counts.select(
            lit(feed.table).alias("table_name"),
            total("copies").alias("raw_rows"),
            count("*").alias("silver_rows"),
            total(col("copies") - 1).alias("removed_rows"),
            try_divide(F.sum(col("copies") - 1), F.sum("copies")).alias(
                "removed_share"
            ),
            total(col("copies") - col("versions")).alias("exact_repeats"),
        )

    return union_by_name(map(reconcile, DEDUP_ORDER))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys whose duplicates differ in more than arrival time, where deduplication loses information.

    Duplicate keys are found from the key column alone, so only the few matching rows are compared in full.
    """
    fleet = Fleet(spark, folder)

    def find_conflicts(feed: Feed) -> DataFrame:
        raw_df = fleet.raw(feed)
        duplicate_keys = stage(
            raw_df.groupBy(feed.key).count().where("count > 1").select(feed.key)
        )
        duplicates = lookup_join(
            raw_df, duplicate_keys, [feed.key], "received_at", "left_semi"
        )
        differing_columns = [
            expr(
                f"IF(min(`{name}`) < max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"
            )
            for name in feed.source_columns[1:]
        ]
        return (
            duplicates.groupBy(feed.source_columns)
            .count()
            .groupBy(lit(feed.table).alias("table_name"), col(feed.key).alias("row_id"))
            .agg(
                F.sum("count").alias("copies"),
                count("*").alias("versions"),
                concat_ws(",", *differing_columns).alias("differing_columns"),
            )
            .where("versions > 1")
        )

    return union_by_name(run_concurrently(spark, find_conflicts, FACT_FEEDS))


def orphan_machine_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact machine ids, including null, that are not in the machines table. Per-machine reports omit them."""
    fleet = Fleet(spark, folder)
    facts = union_by_name(
        fleet.clean(feed).select(
            lit(feed.table).alias("table_name"), "machine_id", "received_at"
        )
        for feed in FACT_FEEDS
    )
    referenced_machines = facts.groupBy("table_name", "machine_id").agg(
        count("*").alias("row_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return referenced_machines.join(fleet.machines, "machine_id", "left_anti").select(
        referenced_machines.columns
    )
