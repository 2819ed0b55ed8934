"""Staging of intermediate results in the cluster's shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from millwright.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty folder in shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), f"millwright-{purpose}")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back.

    This truncates the lineage like `checkpoint()`, but later scans get column pruning, predicate
    pushdown and accurate size statistics for choosing a join strategy.
    """
    return _stage_to_folder(create_scratch_folder(rows.sparkSession, "stage"), rows)[0]


def stage_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the staged DataFrame followed by the value of each aggregate, observed during the write."""
    return _stage_to_folder(
        create_scratch_folder(rows.sparkSession, "stage"), rows, *aggregates
    )


@contextmanager
def briefly_staged(rows: DataFrame, *aggregates: Column) -> Iterator[tuple[Any, ...]]:
    """Stage like `stage_with_metrics`, then clean up on block exit so long-running jobs do not accumulate files."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _stage_to_folder(folder, rows, *aggregates)
    finally:
        folder.discard()


def _stage_to_folder(
    folder: TemporaryFolder, rows: DataFrame, *aggregates: Column
) -> tuple[Any, ...]:
    path = f"{folder.uri}/rows"
    observation = Observation()
    metrics = {
        f"figure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = (
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
        if metrics
        else rows
    )
    observed_df.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), *[
        observation.get[name] for name in metrics
    ]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwright-"))
    return sc.getCheckpointDir()
