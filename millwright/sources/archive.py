"""Readers for archives: folders of raw input data with one `<name>.parquet` per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.schemas import (
    LANDING_FILES,
    MACHINE_RATINGS,
    MACHINE_UPDATES,
    PLANNED_SHIFTS,
    Feed,
)
from millwright.session import use_utc


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return _read_parquet(spark, folder, feed.name, feed.raw)


def read_machine_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _read_parquet(spark, folder, "machine_updates", MACHINE_UPDATES)


def read_machine_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _read_parquet(spark, folder, "machine_ratings", MACHINE_RATINGS)


def read_planned_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return _read_parquet(spark, folder, "planned_shifts", PLANNED_SHIFTS)


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return _read_parquet(spark, folder, "landing_files", LANDING_FILES)


def _read_parquet(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
