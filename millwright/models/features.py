"""Point-in-time features per machine and day for the maintenance models. No feature uses data after that day."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    lag,
    to_date,
    try_divide,
    when,
)

from millwright.functions.measures import all_not_null
from millwright.operators.joins import union_by_name
from millwright.reports.production import valid_production_days
from millwright.signals.wear import day_aggregates, history_window, with_wear

# Approximate fractional increase of each channel over its healthy baseline at the time of failure.
FAILURE_WEAR = {"temperature": 0.3, "vibration": 1.0, "pressure": 0.3}


def wear_features(column: str, channel: str) -> dict[str, str]:
    """Return SQL for wear as a fraction of failure wear, plus an onset term that allows a piecewise linear fit."""
    progress = f"nanvl(coalesce({column}, 0D), 0D) / {FAILURE_WEAR[channel]}D"
    return {
        f"{column}_progress": _clip_sql(progress, -0.3, 1.5),
        f"{column}_onset": _clip_sql(progress, 0.1, 0.4),
    }


def feature_columns(features: Mapping[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in features.items()]


def _clip_sql(expr: str, lower: float, upper: float) -> str:
    return f"least(greatest({expr}, {lower}D), {upper}D)"


# Maps each technician-facing signal (a column of `machine_days`) to the SQL expressions for its features.
SIGNALS = {
    **{
        f"{channel}_wear": wear_features(f"{channel}_wear", channel)
        | wear_features(f"{channel}_wear_before", channel)
        for channel in FAILURE_WEAR
    },
    "days_since_repair": {
        "running_weeks": "least(coalesce(days_since_repair, 10), 21) / 7",
        "log_running_days": "log1p(least(coalesce(days_since_repair, 10), 21))",
        "never_repaired": "double(days_since_repair IS NULL)",
    },
    "defect_ratio": {
        "log_defect_ratio": _clip_sql("coalesce(ln(defect_ratio), 0D)", -1.5, 1.5)
    },
}
FEATURES = {
    name: sql for features in SIGNALS.values() for name, sql in features.items()
}


def machine_days(
    readings: DataFrame, logs: DataFrame, production: DataFrame
) -> DataFrame:
    """Return one row per machine and day with readings, containing SIGNALS, FEATURES and the target `days_to_repair`.

    A repair resets wear measured on or before the repair day to zero. `defect_ratio` compares the
    day's defects with the count expected from the machine's cumulative defect rate.
    """
    facts_df = union_by_name(
        [
            readings.withColumn("day", to_date("timestamp")),
            logs.withColumn("day", to_date("maintenance_date")),
            valid_production_days(production).withColumnRenamed("date", "day"),
        ]
    )
    daily_df = (
        facts_df.where(all_not_null("machine_id", "day"))
        .groupBy("machine_id", "day")
        .agg(
            count("reading_id").alias("readings"),
            count("log_id").alias("repairs"),
            F.max("units_produced").cast("double").alias("units"),
            F.max("defect_count").cast("double").alias("defects"),
            *day_aggregates(),
        )
    )
    lookback = history_window()
    day_window = Window.partitionBy("machine_id").orderBy("day")
    lookahead = (
        Window.partitionBy("machine_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repair_day = when(col("repairs") > 0, col("day"))
    last_repair_day = F.max(repair_day).over(lookback)
    expected_defects = col("units") * try_divide(
        F.sum("defects").over(lookback), F.sum("units").over(lookback)
    )
    signals = {
        "days_since_repair": datediff("day", last_repair_day),
        "defect_ratio": (col("defects") + 1) / (expected_defects + 1),
    }
    for wear_col in (f"{channel}_wear" for channel in FAILURE_WEAR):
        signals[wear_col] = when(last_repair_day == col("day"), 0.0).otherwise(
            col(wear_col)
        )
        repaired_since_prev = last_repair_day >= lag("day").over(day_window)
        signals[f"{wear_col}_before"] = when(repaired_since_prev, 0.0).otherwise(
            lag(wear_col).over(day_window)
        )
    return (
        with_wear(daily_df, lookback)
        .withColumns(signals)
        .withColumn(
            "days_to_repair", datediff(F.min(repair_day).over(lookahead), "day")
        )
        .where("readings > 0")
        .select(
            "machine_id", "day", "days_to_repair", *SIGNALS, *feature_columns(FEATURES)
        )
    )
