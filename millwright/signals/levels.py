"""Baseline statistics per channel and machine type, for comparison with the fixed limits and over time."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    to_json,
    var_pop,
)

from millwright.fleet import Fleet
from millwright.functions.calendar import midnight
from millwright.operators.iteration import iterate_until_converged
from millwright.operators.joins import lookup_join, with_machine
from millwright.operators.series import Series
from millwright.settings import CHANNELS, LAST_WEEK_START, THRESHOLD_CHANNELS
from millwright.sources.scratch import stage

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each channel per machine type using mergeable sketches."""
    fleet = Fleet(spark, folder)
    summaries = [
        struct(
            lit(channel).alias("channel"),
            count(channel).alias("value_count"),
            percentile_approx(
                channel, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for channel in CHANNELS
    ]
    return (
        _readings_by_type(fleet)
        .groupBy("machine_type")
        .agg(array(*summaries).alias("summaries"))
        .select("machine_type", inline("summaries"))
        .where("value_count > 0")
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def sigma_clip(
    df: DataFrame, group_keys: Sequence[str], sigmas: float, max_iterations: int
) -> DataFrame:
    """Compute the `mean` and `sd` of `value` per group after iteratively removing outliers.

    The input is scanned once to build a histogram of distinct values, and each iteration runs on that histogram.
    The retained values always form an interval, so a group has converged when its min and max are both in range.
    """
    histogram = stage(df.groupBy(struct(*group_keys).alias("group"), "value").count())

    def in_range(column: str) -> Column:
        return F.abs(col(column) - col("mean")) <= sigmas * col("sd") + 1e-9

    def discard_outliers(state: DataFrame) -> DataFrame:
        candidates = lookup_join(histogram, state, ["group"], "value", "inner").where(
            "value BETWEEN low AND high"
        )
        return _summarize_histogram(
            candidates.where(in_range("value")), ["group", "value_count"]
        )

    initial_state = _summarize_histogram(histogram, ["group"]).withColumn(
        "value_count", col("kept_count")
    )
    clipped = iterate_until_converged(
        initial_state,
        discard_outliers,
        in_range("low") & in_range("high"),
        max_iterations,
    )
    return clipped.select("group.*", "value_count", "kept_count", "mean", "sd")


def clipped_sensor_baselines(
    spark: SparkSession, folder: str, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute a baseline and alarm limit per machine type and channel, using sigma clipping to exclude faults."""
    values = _readings_by_type(Fleet(spark, folder)).unpivot(
        "machine_type", THRESHOLD_CHANNELS, "channel", "value"
    )
    return (
        sigma_clip(
            values.where("value IS NOT NULL"),
            ["machine_type", "channel"],
            sigmas,
            max_iterations,
        )
        .withColumn("upper_limit", col("mean") + sigmas * col("sd"))
        .withColumnsRenamed({"mean": "baseline_mean", "sd": "baseline_stddev"})
    )


def sensor_distribution_shift(
    spark: SparkSession,
    folder: str,
    cutoff: date = LAST_WEEK_START,
    significance: float = 0.001,
) -> DataFrame:
    """Measure the distribution shift between each machine type's readings before and since `cutoff`.

    A shift suggests refitting limits and models. `distance` is the exact two-sample Kolmogorov-Smirnov statistic,
    the maximum difference between the two empirical CDFs. It is computed from a histogram of distinct values.
    """
    group_keys = ["machine_type", "channel"]
    readings = _readings_by_type(Fleet(spark, folder)).withColumn(
        "recent", col("timestamp") >= midnight(cutoff)
    )
    histogram = (
        readings.unpivot(["machine_type", "recent"], CHANNELS, "channel", "value")
        .where("value IS NOT NULL AND recent IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(
            expr("count_if(NOT recent) AS earlier"), count_if("recent").alias("recent")
        )
        .withColumn("group", to_json(struct(*group_keys)))
    )
    cumulative = (
        Series.of(stage(histogram), "group", ["value"])
        .overall(earlier_count=F.sum("earlier"), recent_count=F.sum("recent"))
        .running_sum(earlier_so_far=col("earlier"), recent_so_far=col("recent"))
    )
    critical_value = math.sqrt(-math.log(significance / 2) / 2) * expr(
        "sqrt(1 / earlier_count + 1 / recent_count)"
    )
    return (
        cumulative.rows.where("earlier_count > 0 AND recent_count > 0")
        .groupBy(*group_keys, "earlier_count", "recent_count")
        .agg(
            expr("sum(earlier * value) / earlier_count AS earlier_mean"),
            expr("sum(recent * value) / recent_count AS recent_mean"),
            expr(
                "max(abs(earlier_so_far / earlier_count - recent_so_far / recent_count)) AS distance"
            ),
        )
        .withColumn("has_shifted", col("distance") > critical_value)
    )


def _readings_by_type(fleet: Fleet) -> DataFrame:
    return with_machine(
        fleet.readings, fleet.machines, ["machine_type"], "reading_id", "inner"
    )


def _summarize_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population standard deviation and range of values weighted by `count`.

    Spark's numerically stable variance does not support weights, so it is computed per distinct count
    and the partial results are pooled. A group of n values has at most sqrt(2n) distinct counts.
    """
    partial_stats = histogram.groupBy(*keys, "count").agg(
        F.sum("count").alias("size"),
        avg("value").alias("part_mean"),
        var_pop("value").alias("part_variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_window = Window.partitionBy(*keys)
    pooled_mean = F.sum(col("size") * col("part_mean")).over(group_window) / F.sum(
        "size"
    ).over(group_window)
    variance = (
        "sum(size * (part_variance + pow(part_mean - pooled_mean, 2))) / sum(size)"
    )
    return (
        partial_stats.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("kept_count"),
            expr("IF(min(low) = max(high), min(low), max(pooled_mean)) AS mean"),
            expr(f"IF(min(low) = max(high), 0, sqrt({variance})) AS sd"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
