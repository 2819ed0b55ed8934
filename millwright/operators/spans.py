"""Partitioning of events by key and time span, so that a lookback calculation needs only one shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    floor,
    sequence,
)

from millwright.session import parallelism

SPAN_COLUMN = "_span"
ROWS_PER_TASK = 500_000
SAMPLES_PER_TASK = 64


def task_count(df: DataFrame, row_count: int) -> int:
    """Return a task count high enough for each task to sort its partition in memory."""
    return max(parallelism(df.sparkSession), math.ceil(row_count / ROWS_PER_TASK))


def sample_for_tasks(df: DataFrame, row_count: int) -> DataFrame:
    """Sample about SAMPLES_PER_TASK rows per task."""
    return df.sample(
        min(SAMPLES_PER_TASK * task_count(df, row_count) / max(row_count, 1), 1.0),
        seed=0,
    )


def find_skewed_keys(
    sample: DataFrame, key: str, event_time: Column, span_length: int
) -> list:
    """Return the keys with more than two tasks' worth of rows in a single span.

    `sample` must come from `sample_for_tasks`. There are fewer such keys than tasks.
    """
    span_counts = sample.groupBy(
        key, floor(event_time / span_length).alias(SPAN_COLUMN)
    ).agg(count("*").alias("_rows"))
    return (
        span_counts.where(col("_rows") > 2 * SAMPLES_PER_TASK)
        .agg(collect_set(key))
        .first()[0]
    )


def partition_by_span(
    events: DataFrame,
    key: str,
    event_time: Column,
    span_length: int,
    lookback: int,
    row_count: int,
) -> DataFrame:
    """Repartition by key and SPAN_COLUMN, replicating each event into later spans that start within `lookback` of it."""
    spans = sequence(
        floor(event_time / span_length), floor((event_time + lookback) / span_length)
    )
    return events.withColumn(SPAN_COLUMN, explode_outer(spans)).repartition(
        task_count(events, row_count), key, SPAN_COLUMN
    )
