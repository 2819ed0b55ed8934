"""Bronze layer: raw ingestion of the four CSV feeds, with source file and ingestion time as lineage."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, current_timestamp, lit

from millwright.operators.joins import union_by_name
from millwright.quality.checks import require_files
from millwright.schemas import FEEDS, LINEAGE, Feed, schema
from millwright.session import run_concurrently
from millwright.sources.csv_feeds import CsvSource
from millwright.sources.lake import Lake
from millwright.sources.tables import Batch, Table

# Cap the rows per file: one task may have to clean a whole file, however many rows are compressed into it.
BRONZE_FILE_ROWS = 1_000_000


def bronze_table(lake: Lake, feed: Feed) -> Table:
    """Return the feed's bronze table. Its schema has the declared columns and evolves to keep any extra ones."""
    return lake.table(
        "bronze",
        feed.table,
        schema(feed.raw, LINEAGE),
        widens=True,
        file_rows=BRONZE_FILE_ROWS,
    )


def add_lineage(df: DataFrame, source_file: Column | str) -> DataFrame:
    """Add the ingestion timestamp, which is the same for all rows in a load, and the source file name."""
    # Use a literal for batches: a merge reads its input in several jobs, each with its own current_timestamp().
    now = current_timestamp() if df.isStreaming else lit(datetime.now(UTC))
    return df.withColumns({"ingestion_timestamp": now, "source_file": lit(source_file)})


def load_feed(
    lake: Lake, source: CsvSource, feed: Feed, batch: Batch | None = None
) -> None:
    """Overwrite the feed's bronze table with the contents of its CSV files."""
    df = add_lineage(source.read(lake.spark, feed), feed.file_name)
    # This load runs as a single job, whose timestamp is also the default for missing arrival times.
    df = df.withColumn("ingestion_timestamp", current_timestamp())
    bronze_table(lake, feed).replace(df, batch, audit=require_files)


def build_bronze(lake: Lake, source: CsvSource, batch: Batch | None = None) -> None:
    run_concurrently(
        lake.spark, lambda feed: load_feed(lake, source, feed, batch), FEEDS
    )


def run_bronze(lake: Lake, source: CsvSource) -> DataFrame:
    """Load all four feeds and return `bronze_summary`."""
    build_bronze(lake, source)
    return bronze_summary(lake)


def bronze_summary(lake: Lake) -> DataFrame:
    """Return the row and column counts of each bronze table."""

    def summarise_feed(feed: Feed) -> DataFrame:
        df = bronze_table(lake, feed).read()
        return df.select(
            lit(feed.table).alias("table_name"),
            lit(feed.file_name).alias("source_file"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_by_name(map(summarise_feed, FEEDS))
