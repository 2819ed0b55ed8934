"""Runs of consecutive readings: anomaly episodes and stuck sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    min_by,
    struct,
    when,
)

from millwright.fleet import Fleet
from millwright.functions.measures import is_flagged
from millwright.operators.series import Series
from millwright.settings import CHANNELS, THRESHOLD_CHANNELS, Limits


def anomaly_episodes(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each run of consecutive flagged readings with its peak values and recovery time.

    Uses gaps-and-islands grouping: an episode's readings and the normal reading that ends it all have
    the same number of preceding normal readings, so that count is the grouping key.
    """
    flagged = col("flagged")
    normal_indicator = (~flagged).cast("int")
    series = (
        Fleet(spark, folder)
        .series(*THRESHOLD_CHANNELS)
        .with_columns(flagged=coalesce(is_flagged(limits), lit(False)))
        .running_sum(normal_so_far=normal_indicator)
    )
    # lag() cannot cross slice boundaries, so keep each slice's first reading in case the previous one was flagged.
    candidates = series.with_columns(
        may_end_episode=lag(flagged, 1, True).over(series.window)
    ).rows
    flagged_time = when(flagged, col("timestamp"))
    return (
        candidates.where("flagged OR may_end_episode")
        .groupBy(
            "machine_id", (col("normal_so_far") - normal_indicator).alias("episode")
        )
        .agg(
            min_by("reading_id", struct("timestamp", "reading_id")).alias(
                "first_reading_id"
            ),
            F.min(flagged_time).alias("started_at"),
            F.max(flagged_time).alias("ended_at"),
            count_if(flagged).alias("readings"),
            *[
                F.max(when(flagged, col(channel))).alias(f"max_{channel}")
                for channel in THRESHOLD_CHANNELS
            ],
            F.max(when(~flagged, col("timestamp"))).alias("recovered_at"),
        )
        .where("readings > 0")
        .drop("episode")
    )


def stuck_sensor_runs(
    spark: SparkSession, folder: str, min_readings: int = 5
) -> DataFrame:
    """Find runs where a channel stays constant for at least `min_readings` (must be 2 or more). Nulls are skipped.

    Runs are detected within each slice of the series. Only boundary runs, at most two per slice, are
    compared across the machine's slices and merged.
    """
    partial_runs = _runs_within_slices(Fleet(spark, folder).series(*CHANNELS))
    meets_min_length = col("readings") >= min_readings
    inner_run = expr("IF(opens_slice OR closes_slice, NULL, first_reading_id)")
    merge_window = Window.partitionBy("machine_id", "channel", "inner_run").orderBy(
        "started_at", "first_reading_id"
    )
    is_continuation = col("opens_slice") & col("stuck_value").eqNullSafe(
        lag("stuck_value").over(merge_window)
    )
    return (
        partial_runs.withColumn("inner_run", inner_run)
        .where(isnull("inner_run") | meets_min_length)
        .withColumn("own_start", when(~is_continuation, col("first_reading_id")))
        .withColumn(
            "first_reading_id", last("own_start", ignorenulls=True).over(merge_window)
        )
        .groupBy(
            "machine_id", "channel", "inner_run", "first_reading_id", "stuck_value"
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .where(meets_min_length)
        .drop("inner_run")
    )


def _runs_within_slices(series: Series) -> DataFrame:
    """Find runs of equal values that have multiple readings or touch a slice boundary. All channels share one sort."""
    context_columns = {}
    run_start_columns = {}
    channel_structs = []
    for channel in CHANNELS:
        context_columns[f"earlier_{channel}"] = last(channel, ignorenulls=True).over(
            series.before
        )
        measured_id = when(isnotnull(channel), col("reading_id"))
        context_columns[f"closing_{channel}"] = last(
            measured_id, ignorenulls=True
        ).over(series.whole_slice)
        start = expr(
            f"IF({channel} IS NULL OR {channel} <=> earlier_{channel}, NULL, struct(reading_id, timestamp))"
        )
        run_start_columns[f"start_{channel}"] = last(start, ignorenulls=True).over(
            series.so_far
        )
        struct_sql = f"""struct(
            '{channel}' AS channel, {channel} AS stuck_value,
            start_{channel}.reading_id AS first_reading_id, start_{channel}.timestamp AS started_at,
            earlier_{channel} IS NULL AS opens_slice, reading_id = closing_{channel} AS closes_slice)"""
        channel_structs.append(expr(struct_sql))
    is_repeat = expr("reading_id <> first_reading_id")
    return (
        series.with_columns(**context_columns)
        .with_columns(**run_start_columns)
        .rows.select(
            "machine_id", "reading_id", "timestamp", inline(array(*channel_structs))
        )
        .where(
            isnotnull("stuck_value") & (is_repeat | expr("opens_slice OR closes_slice"))
        )
        .groupBy(
            "machine_id", "channel", "first_reading_id", "stuck_value", "started_at"
        )
        .agg(
            F.max("timestamp").alias("ended_at"),
            (count_if(is_repeat) + 1).alias("readings"),
            bool_or("opens_slice").alias("opens_slice"),
            bool_or("closes_slice").alias("closes_slice"),
        )
    )
