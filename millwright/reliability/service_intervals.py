"""Optimal service intervals per machine type, minimising the combined downtime from services and repairs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exp,
    expm1,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from millwright.fleet import Fleet
from millwright.operators.joins import with_machine
from millwright.reliability.lifetimes import fit_weibull, build_survival_spells
from millwright.settings import REPORTING_DAY

ROUTINE_SERVICE = "routine_service"
BISECTION_STEPS = 60
# Survival probability is below 1e-17 past this cumulative hazard; up to it, the series needs SERIES_TERMS terms.
MAX_CUMULATIVE_HAZARD = 40.0
SERIES_TERMS = 140


def with_optimal_interval(df: DataFrame, max_interval_days: float) -> DataFrame:
    """Add `interval_days` and `downtime_hours_per_day` from `shape`, `scale_days`, `service_hours` and `repair_hours`.

    The downtime rate decreases while the marginal expected downtime of delaying service is below the rate itself.
    It has at most one turning point, so bisection finds the minimum or converges to `max_interval_days`.
    """
    shape = col("shape")
    service = col("service_hours")
    repair = col("repair_hours")

    def cum_hazard(days: Column) -> Column:
        return F.pow(days / col("scale_days"), shape)

    def downtime_rate(days: Column) -> Column:
        days = least(days, col("scale_days") * F.pow(MAX_CUMULATIVE_HAZARD, 1 / shape))
        term_indices = sequence(lit(SERIES_TERMS), lit(1))
        series_sum = aggregate(
            term_indices,
            lit(1.0),
            lambda acc, n: 1 + acc * cum_hazard(days) / (1 / shape + n),
        )
        expected_days = days * exp(-cum_hazard(days)) * series_sum
        return try_divide(
            service - (repair - service) * expm1(-cum_hazard(days)), expected_days
        )

    def bisect(low: Column, step: Column) -> Column:
        mid = low + max_interval_days * F.pow(0.5, step)
        return when(
            (repair - service) * shape * cum_hazard(mid) / mid > downtime_rate(mid), low
        ).otherwise(mid)

    optimal_days = aggregate(sequence(lit(1), lit(BISECTION_STEPS)), lit(0.0), bisect)
    interval = when(repair > service, optimal_days).when(
        repair <= service, float(max_interval_days)
    )
    daily_downtime = when(
        isnotnull("interval_days"), downtime_rate(col("interval_days"))
    )
    return df.withColumn("interval_days", interval).withColumn(
        "downtime_hours_per_day", daily_downtime
    )


def service_interval_plan(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DAY,
    max_interval_days: float = 365.0,
) -> DataFrame:
    """Find the service interval that minimises downtime per machine type, from its Weibull fit and mean downtimes.

    A routine service renews a machine before it fails, so a spell that ends in one is censored.
    """
    fleet = Fleet(spark, folder)
    fits = fit_weibull(
        build_survival_spells(
            fleet.machines, fleet.logs, as_of, planned_issues=[ROUTINE_SERVICE]
        )
    )
    downtime = with_machine(
        fleet.logs.where("downtime_hours > 0"),
        fleet.machines,
        ["machine_type"],
        "log_id",
        "inner",
    )
    is_service = col("issue_type").eqNullSafe(ROUTINE_SERVICE)
    hours = col("downtime_hours")
    mean_downtime = downtime.groupBy(col("machine_type").alias("kind")).agg(
        avg(when(is_service, hours)).alias("service_hours"),
        avg(when(~is_service, hours)).alias("repair_hours"),
    )
    model_params = fits.join(
        mean_downtime, col("machine_type").eqNullSafe(col("kind")), "left"
    )
    return with_optimal_interval(
        model_params.drop("events", "censored", "kind"), max_interval_days
    )
