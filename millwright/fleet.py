"""Unified access to a fleet's raw and cleaned tables in a lake or an archive."""

from collections.abc import Iterator
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millwright.functions.measures import all_not_null
from millwright.operators.cleaning import clean, standardise
from millwright.operators.series import Series
from millwright.operators.spans import sample_for_tasks
from millwright.schemas import FEEDS, MACHINES, MAINTENANCE, PRODUCTION, SENSOR, Feed
from millwright.settings import CHANNELS
from millwright.sources.archive import read_feed
from millwright.sources.files import Folder
from millwright.sources.lake import Lake
from millwright.sources.scratch import stage
from millwright.sources.tables import Partitioning

READINGS_BY_DAY = Partitioning.by_day(SENSOR.time_column)

# Full rebuilds, merges and streaming jobs use the same partitioning for each silver table.
SILVER_PARTITIONING = {
    SENSOR: READINGS_BY_DAY,
    MAINTENANCE: Partitioning.by_week(MAINTENANCE.time_column),
    PRODUCTION: Partitioning.by_week(PRODUCTION.time_column),
}


class Fleet:
    """Reader for the four feeds in `folder`, which is either a lake or an archive.

    For a lake, reads the stored bronze and silver tables. For an archive, reads the raw records
    and applies the same cleaning rules on the fly.
    """

    def __init__(self, spark: SparkSession, folder: str | Lake):
        lake = folder if isinstance(folder, Lake) else Lake(spark, str(folder))
        base_dir = Folder(spark, lake.base)
        self.spark = spark
        self.folder = lake.base
        self.lake = (
            lake if base_dir.exists("silver") or base_dir.exists("bronze") else None
        )

    def raw(self, feed: Feed) -> DataFrame:
        if self.lake:
            return (
                self.lake.table("bronze", feed.table, feed.raw)
                .read()
                .select(feed.raw.names)
            )
        return read_feed(self.spark, self.folder, feed)

    def clean(self, feed: Feed) -> DataFrame:
        if self.lake:
            table = self.lake.table(
                "silver", feed.table, feed.clean, SILVER_PARTITIONING.get(feed)
            )
            return table.read().select(feed.clean.names)
        return clean(self.raw(feed), feed)

    def readings_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return readings in the inclusive date range, with partition pruning when reading from a lake."""
        reading_date = (
            col(READINGS_BY_DAY.label) if self.lake else expr(READINGS_BY_DAY.rule)
        )
        return self.readings.where(reading_date.between(start_date, end_date))

    def rescannable(self, df: DataFrame) -> DataFrame:
        """Materialize cleaned archive data so repeated scans do not recompute it. Lake data is returned as is."""
        return df if self.lake else stage(df)

    def sampled_readings(self) -> tuple[DataFrame, int]:
        """Return a sample of the readings (see `sample_for_tasks`) and the total row count.

        Archive readings are not deduplicated first, which avoids a shuffle.
        """
        readings_df = self.readings if self.lake else self.raw(SENSOR)
        row_count = readings_df.count()
        sample_df = sample_for_tasks(readings_df, row_count)
        return sample_df if self.lake else standardise(sample_df, SENSOR), row_count

    def series(self, *channels: str, complete: bool = False) -> Series:
        """Return each machine's timestamped readings, ordered by timestamp and then reading id.

        If `complete` is true, drop readings with a null in any of `channels`.
        """
        has_required_values = all_not_null(
            "machine_id", "timestamp", *(channels if complete else ())
        )
        readings_df = self.readings.where(has_required_values).select(
            "reading_id", "machine_id", "timestamp", *channels
        )
        return Series.of(
            self.rescannable(readings_df), "machine_id", ["timestamp", "reading_id"]
        )

    def stages(self) -> Iterator[tuple[str, Feed, DataFrame]]:
        """Yield each feed before and after cleaning, labelled 'raw' and 'silver'."""
        for feed in FEEDS:
            yield "raw", feed, self.raw(feed)
            yield "silver", feed, self.clean(feed)

    @cached_property
    def machines(self) -> DataFrame:
        return self.clean(MACHINES)

    @cached_property
    def readings(self) -> DataFrame:
        return self.clean(SENSOR)

    @cached_property
    def logs(self) -> DataFrame:
        return self.clean(MAINTENANCE)

    @cached_property
    def production(self) -> DataFrame:
        return self.clean(PRODUCTION)


def complete_readings(fleet: Fleet) -> DataFrame:
    """Return readings whose machine id and four channels are all non-null. The result is cheap to rescan."""
    complete_df = fleet.readings.where(all_not_null("machine_id", *CHANNELS))
    return fleet.rescannable(complete_df.select("reading_id", "machine_id", *CHANNELS))


def dated_readings(readings_df: DataFrame) -> DataFrame:
    """Return readings with a non-null machine id and timestamp."""
    return readings_df.where(all_not_null("machine_id", "timestamp"))


def dated_logs(logs_df: DataFrame) -> DataFrame:
    """Return maintenance logs with a non-null machine id and maintenance date."""
    return logs_df.where(all_not_null("machine_id", "maintenance_date"))
