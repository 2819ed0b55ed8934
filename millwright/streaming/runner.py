"""Shared streaming utilities for reading an inbox, writing to lake tables and replaying historical data."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millwright.schemas import Feed
from millwright.session import run_concurrently
from millwright.sources.files import Folder
from millwright.sources.lake import Lake
from millwright.sources.replay import split_evenly
from millwright.sources.scratch import stage
from millwright.sources.tables import Batch

# A delivery is split into one file per core, with this lower bound to avoid small files.
MIN_ROWS_PER_FILE = 25_000


@dataclass(frozen=True)
class Streams:
    """Source, sink and trigger settings for streaming jobs.

    Deliveries are Parquet files that land in `<inbox>/<feed>/`. Without an `interval`, a job
    processes the available data and stops; with one, such as "1 minute", it keeps running. Either way
    it resumes from its checkpoint under `<lake>/checkpoints/`.
    """

    lake: Lake
    inbox: str
    interval: str | None = None

    @classmethod
    def with_own_inbox(cls, spark: SparkSession, lake: Lake | None = None) -> "Streams":
        """Create an instance with its inbox inside the lake, next to the checkpoints that track the processed files."""
        lake = lake or Lake.temporary(spark)
        return cls(lake, f"{lake.base}/inbox")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Stream the rows delivered under `name`. A job may start before the first delivery."""
        folder = Folder(self.lake.spark, f"{self.inbox}/{name}")
        folder.create()
        return self.lake.spark.readStream.schema(schema).parquet(
            folder.uri, recursiveFileLookup=True
        )

    def read_feed(self, feed: Feed) -> DataFrame:
        """Stream a feed's raw rows with an added `source_file` column."""
        return self.read(feed.name, feed.raw).withColumn(
            "source_file", col("_metadata.file_name")
        )

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Batch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch`, which must be idempotent because a failed batch is retried."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.lake.path("checkpoints", name))
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, Batch(name, batch_id))
            )
            .start()
        )

    def deliver(self, name: str, df: DataFrame) -> None:
        """Atomically publish `df` to the inbox as a single delivery."""
        self._reveal(name, self._prepare(name, df, df.count()))

    def replay(
        self,
        history: Mapping[str, DataFrame],
        job: Callable[["Streams"], Sequence[StreamingQuery]],
        deliveries: int = 3,
    ) -> None:
        """Replay historical feeds in arrival order, restarting `job` from its checkpoint for each delivery.

        Rows already in the inbox are skipped, so a replay can be rerun or extended.
        """

        def stage_deliveries(name: str) -> list[str]:
            pending_df = self._undelivered(name, history[name])
            row_count = pending_df.count()
            splits = split_evenly(pending_df, deliveries) if row_count else [pending_df]
            return run_concurrently(
                spark,
                partial(self._prepare, name, row_count=row_count // deliveries),
                splits,
            )

        spark = self.lake.spark
        for staged_ids in zip_longest(
            *run_concurrently(spark, stage_deliveries, history)
        ):
            for name, delivery_id in zip(history, staged_ids):
                if delivery_id:
                    self._reveal(name, delivery_id)
            await_queries(job(self))

    def _undelivered(self, name: str, df: DataFrame) -> DataFrame:
        if not Folder(self.lake.spark, self.inbox).children(name):
            return df
        delivered_df = self.lake.spark.read.schema(df.schema).parquet(
            f"{self.inbox}/{name}", recursiveFileLookup=True
        )
        return stage(df.exceptAll(delivered_df))

    def _prepare(self, name: str, df: DataFrame, row_count: int) -> str:
        """Stage a delivery in an underscore-prefixed directory, which Spark's file listing ignores."""
        delivery_id = uuid.uuid4().hex
        rows_per_file = max(
            row_count // self.lake.spark.sparkContext.defaultParallelism,
            MIN_ROWS_PER_FILE,
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self.inbox}/{name}/_{delivery_id}"
        )
        return delivery_id

    def _reveal(self, name: str, delivery_id: str) -> None:
        Folder(self.lake.spark, f"{self.inbox}/{name}").rename(
            f"_{delivery_id}", delivery_id
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
