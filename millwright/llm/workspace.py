"""Staging tables for multi-step operators, and skew-tolerant group aggregates."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
)

from millwright.operators.joins import fits_broadcast
from millwright.session import parallelism
from millwright.sources.scratch import briefly_staged

STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Every step is materialized to a table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
SLICES_PER_TASK = 8
MIN_SLICE_ROWS = 16


@dataclass(frozen=True)
class Groups:
    """A staged table with one row per `key`. Its `group_size` column sums to at most `total`."""

    table: DataFrame
    key: str
    total: int

    def where(self, condition: Column) -> "Groups":
        return replace(self, table=self.table.where(condition))

    def attach(
        self, df: DataFrame, salt_by: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join each row to its group's aggregates, using a broadcast join if they fit and a salted join otherwise.

        Each group gets one salt value per slice of rows. Fewer than `SLICES_PER_TASK` groups per task can
        be larger than one slice, which bounds the number of skewed keys to broadcast.
        """
        if fits_broadcast(self.table):
            return df.join(broadcast(self.table), self.key, how)
        rows_per_salt = max(
            math.ceil(self.total / (SLICES_PER_TASK * parallelism(df.sparkSession))),
            MIN_SLICE_ROWS,
        )
        n_salts = greatest(ceil(col("group_size") / rows_per_salt), lit(1)).cast("int")
        skewed_keys = self.table.where(col("group_size") > rows_per_salt).select(
            self.key, n_salts.alias("salts")
        )
        salt = pmod(F.hash(salt_by), coalesce("salts", lit(1)))
        salted = df.join(broadcast(skewed_keys), self.key, "left").withColumn(
            "salt", salt
        )
        replicated = self.table.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated, [self.key, "salt"], how).drop("salt", "salts")


class Workspace:
    """Stages tables in the cluster's shared storage, so losing an executor reruns at most the current step."""

    def __init__(self, cleanup: ExitStack):
        self._cleanup = cleanup

    def stage(self, df: DataFrame) -> DataFrame:
        return self.measure(df)[0]

    def measure(self, df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
        """Stage `df` and return the staged DataFrame followed by the value of each aggregate."""
        return self._cleanup.enter_context(briefly_staged(df, *aggregates))

    def summarise(
        self, df: DataFrame, key: str, *aggregates: Column, larger_than: int = 0
    ) -> Groups:
        """Compute the size and aggregates of groups with more than `larger_than` rows, using map-side aggregation."""
        summaries = df.groupBy(key).agg(count("*").alias("group_size"), *aggregates)
        table, total = self.measure(
            summaries.where(col("group_size") > larger_than), F.sum("group_size")
        )
        return Groups(table, key, total or 0)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit. Final results must be staged outside the workspace."""
    with ExitStack() as cleanup:
        for name, value in STEP_SETTINGS.items():
            cleanup.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield Workspace(cleanup)
