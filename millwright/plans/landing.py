"""Landing zone ingestion: validate many small CSV files of varying quality line by line and load them into bronze.

Each input row holds the full text of one file, so parsing and validation run in the task that
reads it, without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    create_map,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    try_element_at,
    when,
)

from millwright.functions import csv_text
from millwright.functions.parsing import empty_to_null
from millwright.plans.bronze import add_lineage
from millwright.schemas import FEEDS, MACHINES, SENSOR, Feed
from millwright.session import run_concurrently
from millwright.sources.archive import read_landing_files
from millwright.sources.lake import Lake
from millwright.sources.tables import Batch, Table

_MAX_SOURCE_COLUMNS = max(len(feed.source_columns) for feed in FEEDS)


def declared_column_names() -> Column:
    """Return the expected column names for the row's `feed`, or null for an unknown feed."""
    columns_by_feed = create_map(
        *[lit(part) for feed in FEEDS for part in (feed.name, feed.source_columns)]
    )
    return try_element_at(columns_by_feed, "feed")


def inspect_headers(files: DataFrame) -> DataFrame:
    """Add each file's `lines`, its `header` and `declared` column names, and a `status` that compares the two."""
    status = """
        CASE WHEN declared IS NULL THEN 'unknown_feed'
             WHEN header IS NULL THEN 'empty'
             WHEN header = declared THEN 'ok'
             WHEN sort_array(header) = sort_array(declared) THEN 'reordered'
             ELSE 'mismatch' END"""
    return (
        files.withColumns(
            {
                "lines": csv_text.lines(col("csv_text")),
                "declared": declared_column_names(),
            }
        )
        .withColumn("header_line", get(array_remove("lines", ""), 0))
        .withColumn("header", csv_text.parse_header(col("header_line")))
        .withColumn("status", expr(status))
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with `line_no`, `text`, `fields` and the `inspect_headers` columns.

    `places` holds the header index of each declared column. Every file also gets one row with a
    null `line_no`, so that files without records are not dropped.
    """
    inspected_files = inspect_headers(
        files.withColumnRenamed("file_name", "source_file")
    ).withColumns(
        {
            "header_no": array_position("lines", col("header_line")),
            "places": expr(
                "transform(declared, name -> int(array_position(header, name)) - 1)"
            ),
        }
    )
    is_record = (col("index") >= col("header_no")) & (col("text") != "")
    return (
        inspected_files.select("*", posexplode_outer("lines").alias("index", "text"))
        .where(is_record | (coalesce("index", lit(0)) == 0))
        .withColumn("line_no", when(is_record, col("index") + 1).cast("bigint"))
        .withColumn("fields", _prevent_inlining(csv_text.fields(col("text"))))
    )


def split_records(files: DataFrame) -> DataFrame:
    """Validate `parse_records` rows: valid ones get `cells` in declared order, invalid ones `text` and a `reason`."""
    cells = array(
        *[
            expr(f"get(fields, get(places, {index}))")
            for index in range(_MAX_SOURCE_COLUMNS)
        ]
    )
    # The first column is the feed's key. In every feed except machines, the second is an optional machine id.
    has_valid_machine_id = (col("feed") == MACHINES.name) | cells[1].rlike(
        r"^[0-9]{0,18}\z"
    )
    reason = (
        when(~col("status").isin("ok", "reordered"), col("status"))
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") != size("places"), "wrong_field_count")
        .when(~(cells[0].rlike(r"^[0-9]{1,18}\z") & has_valid_machine_id), "unsound_id")
    )
    return (
        parse_records(files)
        .withColumn("reason", reason)
        .withColumns(
            {
                "cells": when(isnull("reason"), cells),
                "text": when(isnotnull("reason"), col("text")),
            }
        )
        .select(
            "file_id",
            "feed",
            "source_file",
            "received_at",
            "status",
            "line_no",
            "cells",
            "text",
            "reason",
        )
    )


def accepted_records(records: DataFrame) -> DataFrame:
    return records.where("line_no IS NOT NULL AND reason IS NULL")


def extract_feed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's accepted records cast to its raw schema, with their source file and line number."""
    columns = [
        empty_to_null(col("cells")[index]).try_cast(feed.raw[name].dataType).alias(name)
        for index, name in enumerate(feed.source_columns)
    ]
    feed_records = accepted_records(records).where(col("feed") == feed.name)
    return feed_records.select(
        "file_id", "line_no", *columns, "source_file", "received_at"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    rejected = records.where("line_no IS NOT NULL AND reason IS NOT NULL")
    return rejected.select(
        "file_id", "feed", "source_file", "received_at", "line_no", "text", "reason"
    )


def build_file_audit(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id", "feed", "status").agg(
        expr("count_if(line_no IS NOT NULL AND reason IS NULL) AS accepted"),
        expr("count_if(line_no IS NOT NULL AND reason IS NOT NULL) AS quarantined"),
    )


def landed_table(lake: Lake, feed: Feed) -> Table:
    return lake.table("bronze", f"landed_{feed.table}")


def quarantine_table(lake: Lake) -> Table:
    return lake.table("quarantine", "landing")


def loaded_files_table(lake: Lake) -> Table:
    return lake.table("audit", "loaded_files")


def load_new_files(
    lake: Lake,
    audit_name: str,
    files: DataFrame,
    parse_files: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, Batch], None],
) -> None:
    """Parse the files not yet in `audit/<audit_name>`, write their records and mark the files as loaded.

    The records are first staged as one numbered load. Writes are idempotent per table and load, so an
    interrupted load is replayed before the next one starts.
    """
    staging_table = lake.table("state", f"{audit_name}_load")
    audit_table = lake.table("audit", audit_name)

    def complete_load() -> None:
        batch = Batch(audit_name, staging_table.version().number)
        if not audit_table.has_applied(batch):
            write_batch(staging_table.read(), batch)
            audit_table.append(build_file_audit(staging_table.read()), batch)
            staging_table.expire(kept_versions=1)

    if staging_table.exists():
        complete_load()
        files = files.join(audit_table.read(), "file_id", "left_anti")
        if files.isEmpty():
            return
    staging_table.replace(parse_files(files))
    complete_load()


def load_files(
    lake: Lake, files: DataFrame, feeds: Sequence[Feed] | None = None
) -> None:
    """Append valid records from new files to bronze and quarantine the rest, optionally only for `feeds`."""

    def write_batch(records: DataFrame, batch: Batch) -> None:
        landed = {
            landed_table(lake, feed): extract_feed_rows(records, feed) for feed in FEEDS
        }
        rows_by_table = {
            table: add_lineage(rows, col("source_file"))
            for table, rows in landed.items()
        }
        rows_by_table[quarantine_table(lake)] = rejected_records(records)
        run_concurrently(
            lake.spark,
            lambda table: table.append(rows_by_table[table], batch),
            rows_by_table,
        )

    selected_files = (
        files.where(col("feed").isin([feed.name for feed in feeds])) if feeds else files
    )
    load_new_files(lake, "loaded_files", selected_files, split_records, write_batch)


def landing_schema_check(spark: SparkSession, archive: str) -> DataFrame:
    """Check each landing file's header against its feed's schema; report the status and missing and extra columns."""

    def format_difference(left: str, right: str) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return inspect_headers(read_landing_files(spark, archive)).select(
        "file_id",
        "feed",
        "status",
        format_difference("declared", "header").alias("missing_columns"),
        format_difference("header", "declared").alias("extra_columns"),
    )


def landing_file_load(
    spark: SparkSession, archive: str, lake: Lake | None = None
) -> DataFrame:
    """Load the landing files into bronze and return the accepted and quarantined record counts per file."""
    lake = lake or Lake.temporary(spark)
    load_files(lake, read_landing_files(spark, archive))
    return loaded_files_table(lake).read()


def landing_sensor_records(spark: SparkSession, archive: str) -> DataFrame:
    """Return the accepted records from all sensor landing files as one raw DataFrame."""
    return extract_feed_rows(split_records(read_landing_files(spark, archive)), SENSOR)


def _prevent_inlining(column: Column) -> Column:
    """Wrap a column in a generator so that Spark does not inline its expression into each downstream filter."""
    return explode_outer(array(column))
