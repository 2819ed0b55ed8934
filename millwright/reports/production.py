"""Output and defect reports: daily machine summaries, plant rollups and control charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    lit,
    median,
    sqrt,
    to_date,
    trunc,
    try_sum,
)

from millwright.fleet import Fleet
from millwright.functions.measures import (
    all_not_null,
    channel_averages,
    is_flagged,
    total,
)
from millwright.operators.joins import union_by_name
from millwright.reports.machine_measures import daily_production, production_analytics
from millwright.settings import Limits

ROLLUP_LEVELS = ["month", "type", "plant", "all"]


def valid_production_days(production: DataFrame) -> DataFrame:
    """Return machine-days with positive output and a defect count between 0 and the units produced."""
    has_valid_counts = expr(
        "units_produced > 0 AND defect_count BETWEEN 0 AND units_produced"
    )
    return daily_production(production).where(
        all_not_null("machine_id", "date") & has_valid_counts
    )


def median_daily_output(production: DataFrame) -> DataFrame:
    """Return each machine's median daily output as `usual_units`. Group size is bounded at one row per day."""
    return (
        valid_production_days(production)
        .groupBy("machine_id")
        .agg(median("units_produced").alias("usual_units"))
    )


def machine_day_summary(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Summarize sensor, production and maintenance data in one row per machine and day.

    The three feeds are unioned and aggregated once, which takes one shuffle where outer joins take four.
    """
    fleet = Fleet(spark, folder)
    facts = union_by_name(
        [
            fleet.readings.withColumn("day", to_date("timestamp")),
            fleet.logs.withColumn("day", to_date("maintenance_date")),
            daily_production(fleet.production).withColumnRenamed("date", "day"),
        ]
    )
    return (
        facts.where(all_not_null("machine_id", "day"))
        .groupBy("machine_id", "day")
        .agg(
            count("reading_id").alias("readings"),
            count_if(is_flagged(limits)).alias("flagged"),
            *channel_averages(),
            F.max("units_produced").alias("units_produced"),
            F.max("defect_count").alias("defect_count"),
            count("log_id").alias("maintenance_events"),
            total("downtime_hours").alias("downtime_hours"),
        )
    )


def plant_production_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up units and defects by plant, machine type and month. `level` distinguishes subtotals from null keys."""
    fleet = Fleet(spark, folder)
    daily = production_analytics(fleet.machines, fleet.production).withColumn(
        "month_start", trunc("date", "month")
    )
    totals = daily.rollup("plant_location", "machine_type", "month_start").agg(
        get(lit(ROLLUP_LEVELS), bit_count(grouping_id())).alias("level"),
        count("*").alias("machine_days"),
        try_sum("units_produced").alias("units_produced"),
        try_sum("defect_count").alias("defect_count"),
    )
    defect_rate = expr(
        "IF(units_produced = 0, 0D, 100D * defect_count / units_produced)"
    )
    return totals.select(
        "level", *totals.drop("level").columns, defect_rate.alias("defect_rate")
    )


def defect_control_chart(
    spark: SparkSession, folder: str, sigmas: float = 3.0
) -> DataFrame:
    """Return the days on which a machine's defect share exceeds the upper control limit of its p-chart.

    Each machine has one row per day here, so window partition size is bounded by the number of days.
    """
    units = col("units_produced").cast("double")
    defects = col("defect_count").cast("double")
    machine_window = Window.partitionBy("machine_id")
    baseline = col("usual_share")
    return (
        valid_production_days(Fleet(spark, folder).production)
        .withColumn("defect_share", defects / units)
        .withColumn(
            "usual_share",
            F.sum(defects).over(machine_window) / F.sum(units).over(machine_window),
        )
        .withColumn(
            "upper_limit", baseline + sigmas * sqrt(baseline * (1 - baseline) / units)
        )
        .where("defect_share - upper_limit > 1e-9")
    )
