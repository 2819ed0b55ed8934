"""Load landing files with arbitrary columns and ids into bronze tables using schema evolution."""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, map_from_arrays

from millwright.functions.parsing import empty_to_null
from millwright.operators.joins import union_by_name
from millwright.plans.bronze import add_lineage
from millwright.plans.landing import (
    accepted_records,
    load_new_files,
    rejected_records,
    parse_records,
)
from millwright.schemas import FEEDS, LINEAGE, Feed
from millwright.session import run_concurrently
from millwright.sources.archive import read_landing_files
from millwright.sources.lake import Lake
from millwright.sources.replay import split_evenly
from millwright.sources.tables import Batch, SchemaMismatch, Table

MAX_COLUMNS = 1000
METADATA_COLUMNS = ("file_id", "line_no", "received_at", *LINEAGE.names)
# Matching source columns get an extra leading underscore to avoid colliding with metadata columns.
_RESERVED_NAME_PATTERN = re.compile(f"_*({'|'.join(METADATA_COLUMNS)})")


def delivered_table(lake: Lake, feed: Feed) -> Table:
    return lake.table("bronze", f"delivered_{feed.table}", widens=True)


def load_as_delivered(
    lake: Lake, files: DataFrame, max_columns: int = MAX_COLUMNS
) -> None:
    """Append records from new files by column name, storing values as strings and adding new columns as needed.

    A header must have unique, non-empty names, including at least one declared column. Malformed records and
    records from invalid files go to `quarantine/as_delivered`. A batch fails if any feed exceeds `max_columns`.
    """
    load_new_files(
        lake,
        "delivered_files",
        files,
        _parse_records_by_header,
        partial(_route_records, lake, max_columns),
    )


def bronze_schema_evolution(
    spark: SparkSession, archive: str, lake: Lake | None = None, batches: int = 2
) -> DataFrame:
    """Load the landing files as is, in batches, and return each non-null value with its file, line and column."""
    lake = lake or Lake.temporary(spark)
    for files in split_evenly(read_landing_files(spark, archive), batches):
        load_as_delivered(lake, files)

    def unpivot_feed(feed: Feed) -> DataFrame:
        rows = delivered_table(lake, feed).read()
        names = [name for name in rows.columns if name not in METADATA_COLUMNS]
        entries = [
            part
            for name in names
            for part in (
                lit(name[1:] if _is_reserved(name) else name),
                _quoted_column(name),
            )
        ]
        cell = explode(create_map(*entries).cast("map<string, string>")).alias(
            "column_name", "cell_value"
        )
        return rows.select("file_id", "line_no", lit(feed.name).alias("feed"), cell)

    unpivoted = union_by_name(map(unpivot_feed, FEEDS)).where("cell_value IS NOT NULL")
    return unpivoted.select("file_id", "line_no", "column_name", "feed", "cell_value")


def _parse_records_by_header(files: DataFrame) -> DataFrame:
    reason = """
        CASE WHEN status IN ('unknown_feed', 'empty') THEN status
             WHEN header <> array_distinct(array_remove(header, '')) THEN 'unusable_names'
             WHEN NOT arrays_overlap(header, declared) THEN 'no_declared_column'
             WHEN fields IS NULL THEN 'bad_quoting'
             WHEN size(fields) <> size(header) THEN 'wrong_field_count'
             WHEN text = header_line THEN 'repeated_header' END"""
    return parse_records(files).selectExpr(
        *[
            "file_id",
            "feed",
            "source_file",
            "received_at",
            "status",
            "line_no",
            "header",
            "fields",
        ],
        f"{reason} AS reason",
        "IF(reason IS NULL, NULL, text) AS text",
    )


def _route_records(
    lake: Lake, max_columns: int, records: DataFrame, batch: Batch
) -> None:
    def append_feed(feed: Feed) -> None:
        rows = accepted_records(records).where(col("feed") == feed.name)
        column_names = (
            rows.select("header")
            .distinct()
            .select(explode("header"))
            .distinct()
            .take(max_columns + 1)
        )
        if len(column_names) > max_columns:
            raise SchemaMismatch(
                f"the new files of {feed.name} have more than {max_columns} column names"
            )
        columns = [
            empty_to_null(col("cells")[name]).alias(
                f"_{name}" if _is_reserved(name) else name
            )
            for (name,) in sorted(column_names)
        ]
        rows = add_lineage(rows, col("source_file")).withColumn(
            "cells", map_from_arrays("header", "fields")
        )
        delivered_table(lake, feed).append(
            rows.select(*METADATA_COLUMNS, *columns), batch
        )

    run_concurrently(lake.spark, append_feed, FEEDS)
    lake.table("quarantine", "as_delivered").append(rejected_records(records), batch)


def _is_reserved(name: str) -> bool:
    return bool(_RESERVED_NAME_PATTERN.fullmatch(name))


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
