"""Closed-form models with one set of parameters per machine type, each fitted in a single aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, expr, lit, struct, to_date

from millwright.fleet import Fleet, dated_readings
from millwright.functions.measures import all_not_null
from millwright.operators.joins import lookup_join, with_machine
from millwright.operators.moments import (
    cholesky_by_group,
    is_invertible,
    least_squares,
    with_squared_distance,
)
from millwright.reports.production import valid_production_days
from millwright.settings import CHANNELS, THRESHOLD_CHANNELS
from millwright.sources.scratch import stage

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SCORE = 18.47
MIN_READINGS_PER_TYPE = 10
MIN_DAYS_PER_TYPE = 30


def multivariate_anomaly_scores(
    spark: SparkSession, folder: str, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Score each complete reading by its squared Mahalanobis distance within its machine type.

    High scores indicate unusual combinations, such as high temperature at low RPM, that per-channel thresholds miss.
    """
    fleet = Fleet(spark, folder)
    # Wrap the machine type in a struct to make the join key null-safe.
    machines = fleet.machines.withColumn("kind", struct("machine_type"))
    complete = fleet.readings.where(all_not_null("machine_id", *CHANNELS)).select(
        "reading_id", "machine_id", *CHANNELS
    )
    readings = stage(with_machine(complete, machines, ["kind"], "reading_id", "inner"))
    is_valid_fit = (col("row_count") >= MIN_READINGS_PER_TYPE) & is_invertible(
        len(CHANNELS)
    )
    type_stats = stage(cholesky_by_group(readings, "kind", CHANNELS)).where(
        is_valid_fit
    )
    return with_squared_distance(
        lookup_join(readings, type_stats, ["kind"], "reading_id"), CHANNELS, "score"
    ).select(
        "reading_id",
        "machine_id",
        "kind.machine_type",
        "score",
        coalesce(col("score") > threshold, lit(False)).alias("is_outlier"),
    )


def defect_rate_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of daily defect rate on daily mean sensor readings for each machine type."""
    fleet = Fleet(spark, folder)
    daily_metrics = (
        dated_readings(fleet.readings)
        .groupBy("machine_id", to_date("timestamp").alias("date"))
        .agg(*[avg(channel).alias(channel) for channel in THRESHOLD_CHANNELS])
        .where(all_not_null(*THRESHOLD_CHANNELS))
        .join(valid_production_days(fleet.production), ["machine_id", "date"])
        .join(fleet.machines, "machine_id")
        .withColumn("defect_rate", expr("100D * defect_count / units_produced"))
    )
    fit = least_squares(
        daily_metrics, "machine_type", THRESHOLD_CHANNELS, "defect_rate"
    )
    return fit.where(col("row_count") >= MIN_DAYS_PER_TYPE).withColumnRenamed(
        "row_count", "machine_days"
    )
