"""Small-file compaction for versioned tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
)

from millwright.fleet import Fleet
from millwright.operators.joins import lookup_join
from millwright.schemas import SENSOR
from millwright.sources.lake import Lake
from millwright.sources.replay import split_evenly
from millwright.sources.scratch import stage, stage_with_metrics
from millwright.sources.tables import Partitioning, Table

TARGET_FILE_BYTES = 128 * 2**20


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the partitions that have more files than their size requires, in a single new version.

    Returns each `partition` with its `files_before`, `bytes_before` and whether it was `rewritten`.
    An interrupted run leaves the latest version intact. Older versions are expired immediately.
    """
    metrics = [
        count("*").alias("files_before"),
        F.sum("file_size").alias("bytes_before"),
    ]
    stats = _files(table).groupBy("partition").agg(*metrics)
    stats = stats.withColumn("bound", ceil(col("bytes_before") / target_bytes))
    stats = stats.withColumn("rewritten", col("files_before") > col("bound"))
    stats, fragmented_partitions = stage_with_metrics(
        stats, collect_list(when(col("rewritten"), col("partition")))
    )
    if fragmented_partitions and table.partitioning:
        existing = table.read(partitions=fragmented_partitions)
        rows = existing.select(
            struct("*").alias("row"), table.partitioning.value().alias("partition")
        )
        repartitioned = lookup_join(rows, stats, ["partition"], "row").repartition(
            "partition", pmod(xxhash64("row"), "bound")
        )
        table.replace_partitions(
            fragmented_partitions, repartitioned.select("row.*"), arranged=True
        )
    elif fragmented_partitions:
        table.replace(
            table.read().repartition(
                math.ceil(stats.first().bytes_before / target_bytes)
            )
        )
    table.expire(kept_versions=1)
    return stats.drop("bound")


def sensor_table_compaction(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    loads: int = 5,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the readings partitioned by day in several loads, compact them, and report daily row and file statistics."""
    fleet = Fleet(spark, folder)
    lake = lake or Lake.temporary(spark)
    table = lake.table(
        "silver", "sensor_by_day", SENSOR.clean, Partitioning.by_day("timestamp")
    )
    first_batch, *remaining_batches = split_evenly(
        fleet.rescannable(fleet.readings), loads
    )
    table.replace(first_batch)
    for batch in remaining_batches:
        table.append(batch)
    stats_before = compact(table, target_bytes)
    daily_stats = (
        table.read()
        .groupBy(_partition_column(table))
        .agg(
            F.min(to_date("timestamp")).alias("day"),
            count("*").alias("readings"),
            count_distinct("machine_id").alias("machine_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    stats_after = (
        _files(table).groupBy("partition").agg(count("*").alias("files_after"))
    )
    report = daily_stats.join(stats_before, "partition").join(stats_after, "partition")
    return stage(
        report.select(
            *daily_stats.columns[1:],
            "files_before",
            "bytes_before",
            "files_after",
            "rewritten"
        )
    )


def _files(table: Table) -> DataFrame:
    return (
        table.read()
        .select(_partition_column(table), "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )


def _partition_column(table: Table) -> Column:
    return (table.partitioning.value() if table.partitioning else lit("")).alias(
        "partition"
    )
