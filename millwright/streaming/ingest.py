"""Streaming ingestion of landing files into bronze and sensor readings into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millwright.fleet import Fleet
from millwright.plans.bronze import add_lineage
from millwright.plans.landing import landed_table, load_files
from millwright.plans.merges import upsert_to_silver
from millwright.plans.silver import silver_table
from millwright.schemas import LANDING_FILES, SENSOR
from millwright.sources.archive import read_landing_files
from millwright.sources.csv_feeds import read_landing_folder
from millwright.sources.lake import Lake
from millwright.streaming.runner import Streams


def start_bronze_ingest(streams: Streams) -> list[StreamingQuery]:
    """Append each incoming sensor file's valid records to bronze exactly once and quarantine the invalid ones."""
    files = streams.read("landing_files", LANDING_FILES)
    return [
        streams.start(
            "bronze_ingest",
            files,
            lambda batch_df, _: load_files(streams.lake, batch_df, [SENSOR]),
        )
    ]


def start_csv_ingest(streams: Streams) -> list[StreamingQuery]:
    """Load CSV files moved into `<inbox>/<feed>/` to bronze for all feeds and quarantine invalid records."""
    files = read_landing_folder(streams.lake.spark.readStream, streams.inbox)
    return [
        streams.start(
            "csv_ingest", files, lambda batch_df, _: load_files(streams.lake, batch_df)
        )
    ]


def start_silver_sensor(streams: Streams) -> list[StreamingQuery]:
    """Clean incoming readings and upsert them into silver.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state.
    The silver table serves as the state instead.
    """

    def upsert_batch(batch_df: DataFrame, _) -> None:
        upsert_to_silver(
            streams.lake, add_lineage(batch_df, col("source_file")), SENSOR
        )

    return [streams.start("silver_sensor", streams.read_feed(SENSOR), upsert_batch)]


def stream_bronze_ingest(
    spark: SparkSession, archive: str, lake: Lake | None = None
) -> DataFrame:
    """Replay an archive's landing files with checkpoint restarts and return the stored bronze sensor records."""
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay(
        {"landing_files": read_landing_files(spark, archive)}, start_bronze_ingest
    )
    return landed_table(streams.lake, SENSOR).read().drop("ingestion_timestamp")


def stream_silver_sensor(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the sensor feed with checkpoint restarts and return the stored silver readings."""
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay({SENSOR.name: Fleet(spark, folder).raw(SENSOR)}, start_silver_sensor)
    return silver_table(streams.lake, SENSOR).read().select(SENSOR.clean.names)
