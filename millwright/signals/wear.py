"""Wear signals: how far a machine's load-adjusted sensor levels exceed its own healthy baseline.

Temperature, vibration and pressure all rise with load (measured by rpm), so high load can be mistaken
for wear. Within a day, load varies while wear is nearly constant. Regressing a channel on rpm within
days therefore isolates the load effect, and the residual between days is attributed to wear.

Readings are aggregated per machine and day before any window, so window size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    least,
    lit,
    nanvl,
    stddev,
    struct,
    to_date,
    try_divide,
    when,
)

from millwright.fleet import Fleet, dated_readings
from millwright.settings import THRESHOLD_CHANNELS

# Lower bound on a channel's day-to-day noise, as a fraction of its level.
MIN_NOISE = 0.005
MAX_GAP_DAYS = 3


def day_aggregates() -> list[Column]:
    """Return the machine-day aggregates that `with_wear` needs: each channel's mean level, mean load and co-moments.

    These use plain sums because a dozen `regr_*` aggregation buffers are too wide for code generation.
    """
    aggregates = []
    for channel in THRESHOLD_CHANNELS:
        level = f"IF(rpm IS NULL, NULL, {channel})"
        load = f"IF({channel} IS NULL, NULL, rpm)"
        pair_count = f"nullif(count({load}), 0)"
        aggregates += [
            f"coalesce(sum({level}) / {pair_count}, avg({channel})) AS {channel}_level",
            f"sum({load}) / {pair_count} AS {channel}_load",
            f"sum({load} * rpm) - pow(sum({load}), 2) / {pair_count} AS {channel}_load_squares",
            f"sum({channel} * rpm) - sum({level}) * sum({load}) / {pair_count} AS {channel}_load_products",
        ]
    return [expr(aggregate) for aggregate in aggregates]


def sensor_days(readings: DataFrame) -> DataFrame:
    by_machine_day = dated_readings(readings).groupBy(
        "machine_id", to_date("timestamp").alias("day")
    )
    return by_machine_day.agg(count("*").alias("readings"), *day_aggregates())


def history_window() -> WindowSpec:
    """Return a per-machine expanding window ending at the current day, so predictions never see future data."""
    return (
        Window.partitionBy("machine_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_wear(daily_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `<channel>_wear`: the fraction by which the daily level exceeds the machine's healthy baseline at that load.

    The expected level over `window` includes days with wear, so the healthy baseline is estimated
    from the days below that level.
    """
    excess_cols, wear_cols = {}, {}
    for channel in THRESHOLD_CHANNELS:
        level = col(f"{channel}_level")
        load = col(f"{channel}_load")
        sum_xy, sum_xx = (
            F.sum(f"{channel}_load_{suffix}").over(window)
            for suffix in ("products", "squares")
        )
        # Adding 1 to the denominator gives a slope of 0 when a machine's rpm is constant.
        slope = try_divide(sum_xy, sum_xx + 1)
        expected = avg(level).over(window) + coalesce(
            slope * (load - avg(load).over(window)), lit(0.0)
        )
        excess_cols[f"{channel}_excess"] = nanvl(
            try_divide(level - expected, F.abs(expected)), lit(None)
        )
        # Weight by distance below the expected level; a hard cutoff at 0 would be unstable for days at that level.
        weight = least(greatest(-col(f"{channel}_excess"), lit(0.0)), lit(MIN_NOISE))
        baseline = F.sum(weight * col(f"{channel}_excess")).over(window) / (
            F.sum(weight).over(window) + 1e-9
        )
        wear_cols[f"{channel}_wear"] = col(f"{channel}_excess") - baseline
    return daily_df.withColumns(excess_cols).withColumns(wear_cols)


def wear_phases(
    readings: DataFrame,
    onset_sigmas: float = 3.0,
    confirm_sigmas: float = 8.0,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Segment each machine's days with readings into steady and degrading phases.

    Wear is normalized by each channel's noise on healthy days. A run of days above `onset_sigmas` is
    degrading if it lasts at least two days and peaks above `confirm_sigmas`. The higher threshold
    filters out noise and single spikes, while the lower one detects the onset early. Runs and phases
    end at any gap of more than `max_gap_days` without a reading, e.g. after a clock jumps backwards.
    """
    machine_window = Window.partitionBy("machine_id")
    ordered_window = machine_window.orderBy("day")

    def compute_severity(name: str) -> Column:
        noise = stddev(when(col(f"{name}_excess") < 0, col(f"{name}_excess"))).over(
            machine_window
        )
        sigmas = col(f"{name}_wear") / greatest(noise, lit(MIN_NOISE))
        return struct(
            sigmas.alias("sigmas"),
            lit(name).alias("channel"),
            col(f"{name}_wear").alias("wear"),
        )

    def assign_run_ids(df: DataFrame, flag_col: str, id_col: str) -> DataFrame:
        gap_days = datediff("day", lag("day").over(ordered_window)) - 1
        is_run_start = ~col(flag_col).eqNullSafe(lag(flag_col).over(ordered_window)) | (
            gap_days > max_gap_days
        )
        return df.withColumn(
            id_col, count_if(is_run_start).over(ordered_window).cast("int")
        )

    daily_df = (
        with_wear(sensor_days(readings), machine_window)
        .withColumn("worst", greatest(*map(compute_severity, THRESHOLD_CHANNELS)))
        .withColumn("raised", coalesce(col("worst.sigmas") > onset_sigmas, lit(False)))
    )
    run_window = Window.partitionBy("machine_id", "run")
    is_confirmed = (F.max("worst.sigmas").over(run_window) > confirm_sigmas) & (
        count("*").over(run_window) >= 2
    )
    daily_df = assign_run_ids(daily_df, "raised", "run").withColumn(
        "degrading", col("raised") & is_confirmed
    )
    state = when(col("degrading"), "degrading").otherwise("steady")
    peak = F.max(when(col("degrading"), col("worst")))
    return (
        assign_run_ids(daily_df, "degrading", "phase")
        .groupBy("machine_id", "phase", state.alias("state"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("readings").alias("readings"),
            peak["channel"].alias("leading_channel"),
            peak["wear"].alias("peak_wear"),
        )
    )


def sensor_change_points(
    spark: SparkSession, folder: str, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return each machine's steady and degrading phases. A degrading phase's first day is the onset of wear."""
    return wear_phases(Fleet(spark, folder).readings, max_gap_days=max_gap_days)
