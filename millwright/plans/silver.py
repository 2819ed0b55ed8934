"""The silver layer: typed, null-filled and deduplicated tables, validated before they are published."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from millwright.fleet import SILVER_PARTITIONING, Fleet
from millwright.operators.cleaning import DEDUP_ORDER, FILL_DEFAULTS, clean, standardise
from millwright.operators.joins import fits_broadcast, union_by_name
from millwright.operators.picks import first_per_key
from millwright.operators.sifting import (
    repeated_keys,
    split_by_candidate_keys,
    find_candidate_duplicate_ids,
)
from millwright.plans.bronze import add_lineage, bronze_table
from millwright.quality.checks import validate_constraints
from millwright.schemas import (
    FEEDS,
    LINEAGE,
    MACHINES,
    MAINTENANCE,
    PRODUCTION,
    SENSOR,
    Feed,
    schema,
)
from millwright.session import run_concurrently, small_tasks, with_concurrent_writers
from millwright.sources.lake import Lake
from millwright.sources.scratch import briefly_staged
from millwright.sources.tables import Batch, Partitioning, Table

# Keep the last landed record per machine. Exported rows have no values for these columns, so they rank lowest.
ARRIVAL_ORDER = ("received_at", "file_id", "line_no")

# A run is the rows of one source file that fall in one partition. A run this large justifies its own output file.
MIN_RUN_ROWS = 2**15


def silver_table(lake: Lake, feed: Feed) -> Table:
    return lake.table(
        "silver", feed.table, schema(feed.clean, LINEAGE), SILVER_PARTITIONING.get(feed)
    )


def write_silver_table(
    table: Table, bronze: DataFrame, feed: Feed, batch: Batch | None = None
) -> None:
    """Overwrite a silver table, unless a filled column contains nulls or a deduplicated key is not unique.

    Only rows with duplicate ids are shuffled by id. Of the other rows, long runs are written by
    the task that read them, and the rest are shuffled to their target partitions.
    """

    def audit(written: DataFrame) -> None:
        validate_constraints(
            written,
            table.path,
            FILL_DEFAULTS[feed],
            unique=feed.key if feed in DEDUP_ORDER else None,
        )

    if feed == MACHINES and set(ARRIVAL_ORDER) <= set(bronze.columns):
        bronze = first_per_key(
            bronze, [feed.key], [desc_nulls_last(name) for name in ARRIVAL_ORDER]
        )
    partitioning = table.partitioning
    columns = table.schema.names
    with small_tasks(bronze.sparkSession):
        with_metadata = (
            _with_file_metadata(bronze)
            if partitioning and not fits_broadcast(bronze)
            else None
        )
        if with_metadata is None:
            table.replace(
                union_by_name(_build_silver_parts(bronze, feed)).select(columns),
                batch,
                audit,
            )
            return
        with briefly_staged(
            _find_long_runs(standardise(with_metadata, feed), partitioning)
        ) as (long_run_keys,):
            *deduplicated, unshuffled = _build_silver_parts(
                with_metadata.withColumn(
                    "_raw", struct(*feed.raw.names, *LINEAGE.names)
                ),
                feed,
            )
            long_runs, short_runs = split_by_candidate_keys(
                _with_run_key(unshuffled, partitioning), long_run_keys, "_run"
            )
            # Standardise these few rows again from `_raw`, so the scan that finds them parses only the time column.
            short_runs = standardise(short_runs.select("_raw.*"), feed)
            shuffled = partitioning.gather(
                union_by_name(
                    rows.select(columns) for rows in (*deduplicated, short_runs)
                )
            )
            table.replace(
                with_concurrent_writers(
                    long_runs.select(columns).unionByName(shuffled)
                ),
                batch,
                audit,
                arranged=True,
            )


def build_silver(lake: Lake, batch: Batch | None = None) -> None:
    def rebuild(feed: Feed) -> None:
        write_silver_table(
            silver_table(lake, feed), bronze_table(lake, feed).read(), feed, batch
        )

    run_concurrently(lake.spark, rebuild, FEEDS)


def run_silver(lake: Lake) -> DataFrame:
    """Rebuild the four silver tables from the stored bronze tables and return `silver_summary`."""
    build_silver(lake)
    return silver_summary(lake)


def silver_summary(lake: Lake) -> DataFrame:
    """Return each table's bronze row count and its silver counts of rows, distinct keys and undated rows."""

    def summarise_feed(feed: Feed) -> DataFrame:
        bronze_counts = (
            bronze_table(lake, feed).read().agg(count("*").alias("bronze_rows"))
        )
        silver_counts = (
            silver_table(lake, feed)
            .read()
            .agg(
                count("*").alias("silver_rows"),
                count_distinct(feed.key).alias("distinct_keys"),
                count_if(isnull(feed.time_column)).alias("undated_rows"),
            )
        )
        return union_by_name([bronze_counts, silver_counts]).withColumn(
            "table_name", lit(feed.table)
        )

    metrics = ("bronze_rows", "silver_rows", "distinct_keys", "undated_rows")
    return (
        union_by_name(map(summarise_feed, FEEDS))
        .groupBy("table_name")
        .agg(*[F.max(name).alias(name) for name in metrics])
    )


def get_bronze_rows(fleet: Fleet, feed: Feed) -> DataFrame:
    """Return a feed's raw rows with lineage: the stored lineage for a lake, or this load's lineage for an archive."""
    return (
        bronze_table(fleet.lake, feed).read()
        if fleet.lake
        else add_lineage(fleet.raw(feed), feed.file_name)
    )


def silver_machines(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return silver machines, with parsed installation dates and 'Unknown' for missing manufacturers."""
    return _rebuild_silver_table(spark, folder, MACHINES, lake)


def silver_sensor(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return silver readings: the first row per id, with parsed timestamps and channels and nulls kept."""
    return _rebuild_silver_table(spark, folder, SENSOR, lake)


def silver_maintenance(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return silver logs: the first row per id, with parsed timestamps and unknown downtime set to 0."""
    return _rebuild_silver_table(spark, folder, MAINTENANCE, lake)


def silver_production(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return all silver production records, with missing counts set to 0 and unreported units flagged."""
    return _rebuild_silver_table(spark, folder, PRODUCTION, lake)


def silver_layer_run(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Write a fleet's raw rows to bronze, clean them into silver and return the summary counts."""
    fleet, lake = Fleet(spark, folder), lake or Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda feed: bronze_table(lake, feed).replace(get_bronze_rows(fleet, feed)),
        FEEDS,
    )
    return run_silver(lake)


def _rebuild_silver_table(
    spark: SparkSession, folder: str, feed: Feed, lake: Lake | None
) -> DataFrame:
    table = silver_table(lake or Lake.temporary(spark), feed)
    write_silver_table(table, get_bronze_rows(Fleet(spark, folder), feed), feed)
    return table.read().select(feed.clean.names)


def _build_silver_parts(bronze: DataFrame, feed: Feed) -> list[DataFrame]:
    """Return the silver rows as disjoint DataFrames, the last of which is not shuffled."""
    if feed not in DEDUP_ORDER:
        return [clean(bronze, feed)]
    candidate_ids, _ = split_by_candidate_keys(
        bronze.select(feed.key),
        find_candidate_duplicate_ids(bronze, feed.key),
        feed.key,
    )
    duplicate_rows, unique_rows = split_by_candidate_keys(
        bronze, repeated_keys(candidate_ids, feed.key), feed.key
    )
    return [clean(duplicate_rows, feed), standardise(unique_rows, feed)]


def _with_file_metadata(rows: DataFrame) -> DataFrame | None:
    """Add each row's source `_file` and `_split` offset, or return None if file metadata is unavailable."""
    try:
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumns(
            {"_file": metadata["file_path"], "_split": metadata["file_block_start"]}
        )
    except AnalysisException:
        return None


def _with_run_key(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Add `_run`, a hash of file and partition. It omits `_split` because two scans may split a file differently."""
    return rows.withColumn("_run", xxhash64("_file", expr(partitioning.rule)))


def _find_long_runs(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Return the keys of runs that average at least MIN_RUN_ROWS rows per input split."""
    counts = _with_run_key(rows, partitioning).groupBy("_run", "_split").count()
    return (
        counts.groupBy("_run")
        .agg(avg("count").alias("rows"))
        .where(col("rows") >= MIN_RUN_ROWS)
        .select("_run")
    )
