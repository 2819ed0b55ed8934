"""Analysis of sensor readings before and after repairs, and backtesting of alert thresholds.

These queries avoid joining each of a machine's readings to each of its logs, which would be quadratic for a hot key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from millwright.fleet import Fleet, dated_logs, dated_readings
from millwright.functions.calendar import seconds_between
from millwright.functions.measures import is_flagged
from millwright.operators.as_of import as_of_join
from millwright.operators.joins import union_by_name
from millwright.operators.series import Series
from millwright.operators.trailing import (
    SECOND_COLUMN,
    count_of,
    min_of,
    sum_of,
    trailing_totals_for_probes,
)
from millwright.settings import HOUR, THRESHOLD_CHANNELS, Limits
from millwright.sources.scratch import stage

# Each channel's current threshold and the alternatives to backtest it against.
CANDIDATE_THRESHOLDS = {
    "temperature": (80.0, 85.0, 90.0, 95.0),
    "vibration": (3.0, 3.5, 4.0, 4.5),
    "pressure": (130.0, 140.0, 150.0, 160.0),
}


def readings_since_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each reading to its machine's latest maintenance at or before it, and add the elapsed hours."""
    fleet = Fleet(spark, folder)
    joined_df = as_of_join(
        fleet.rescannable(
            fleet.readings.select("reading_id", "machine_id", "timestamp")
        ),
        fleet.rescannable(
            dated_logs(fleet.logs).select(
                "log_id", "machine_id", "maintenance_date", "issue_type"
            )
        ),
        "machine_id",
        row_order=("timestamp", "reading_id"),
        mark_order=("maintenance_date", "log_id"),
        value=struct("log_id", "issue_type", "maintenance_date"),
        name="log",
    )
    return joined_df.withColumns(
        {
            "last_log_id": col("log.log_id"),
            "last_issue_type": col("log.issue_type"),
            "hours_since": seconds_between("log.maintenance_date", "timestamp") / HOUR,
        }
    ).drop("log")


def warnings_before_maintenance(
    spark: SparkSession, folder: str, hours: int = 72, limits: Limits = Limits()
) -> DataFrame:
    """Count the flagged readings in the `hours` before each repair and compute the first warning's lead time."""
    fleet = Fleet(spark, folder)
    logs = dated_logs(fleet.logs).select(
        "log_id", "machine_id", "maintenance_date", "issue_type"
    )
    aggregates = {
        "readings": count_of(lit(True)),
        "warnings": count_of(is_flagged(limits)),
        "first_warning_at": min_of(when(is_flagged(limits), col("timestamp"))),
    }
    probes = logs.withColumn(SECOND_COLUMN, unix_seconds("maintenance_date"))
    totals = trailing_totals_for_probes(
        probes, _as_events(fleet.readings), "machine_id", hours * HOUR, aggregates
    )
    lead_hours = seconds_between("first_warning_at", "maintenance_date") / HOUR
    return totals.select(*logs.columns, *aggregates, lead_hours.alias("lead_hours"))


def maintenance_effect(spark: SparkSession, folder: str, hours: int = 48) -> DataFrame:
    """Compute mean sensor values in the `hours` before and after each repair to measure its effect."""
    fleet = Fleet(spark, folder)
    window_seconds = hours * HOUR
    repair_time = unix_seconds("maintenance_date")
    # Both windows exclude the second of the repair, so the "after" window ends one second later.
    window_ends = create_map(
        lit("before"), repair_time, lit("after"), repair_time + window_seconds + 1
    )
    id_columns = ["log_id", "machine_id", "issue_type"]
    probes = dated_logs(fleet.logs).select(
        *id_columns, explode(window_ends).alias("side", SECOND_COLUMN)
    )

    aggregates = {"readings": count_of(lit(True))}
    metrics = {"readings": col("readings")}
    for channel in THRESHOLD_CHANNELS:
        aggregates |= {
            f"sum_{channel}": sum_of(col(channel)),
            f"count_{channel}": count_of(isnotnull(channel)),
        }
        metrics[channel] = try_divide(f"sum_{channel}", f"count_{channel}")
    totals = trailing_totals_for_probes(
        probes, _as_events(fleet.readings), "machine_id", window_seconds, aggregates
    )
    return totals.groupBy(*id_columns).agg(
        *[
            F.max(when(col("side") == side, metric)).alias(f"{name}_{side}")
            for name, metric in metrics.items()
            for side in ("before", "after")
        ]
    )


def threshold_backtest(
    spark: SparkSession,
    folder: str,
    thresholds: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS,
    hours: int = 72,
) -> DataFrame:
    """Compute each candidate threshold's precision and recall in predicting a repair within `hours`.

    An alert is confirmed if the next log is within `hours`, and a log counts as warned if the previous
    alert is. One series of alerts and logs, scanned in both directions, evaluates all thresholds.
    """
    fleet = Fleet(spark, folder)
    candidates = [
        (channel, float(limit))
        for channel, limits in thresholds.items()
        for limit in limits
    ]
    alert_conditions = [col(channel) > limit for channel, limit in candidates]
    any_alert = " OR ".join(
        f"{channel} > {min(limits)}" for channel, limits in thresholds.items()
    )
    events = union_by_name(
        [
            _as_events(fleet.readings)
            .where(any_alert)
            .select("machine_id", SECOND_COLUMN, "reading_id", *thresholds),
            dated_logs(fleet.logs).select(
                "machine_id",
                unix_seconds("maintenance_date").alias(SECOND_COLUMN),
                "log_id",
            ),
        ]
    )
    event_time = col(SECOND_COLUMN)
    is_log = isnotnull("log_id")
    # Logs have a null reading_id, so they sort before readings in the same second, which must not match them.
    series = (
        Series.of(stage(events), "machine_id", [SECOND_COLUMN, "reading_id", "log_id"])
        .previous(
            **{
                f"alert_{index}": when(is_alert, event_time)
                for index, is_alert in enumerate(alert_conditions)
            }
        )
        .reversed()
        .previous(next_log=when(is_log, event_time))
    )
    outcomes = [
        struct(
            lit(channel).alias("channel"),
            lit(limit).alias("threshold"),
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & (col("next_log") - event_time <= hours * HOUR)).alias(
                "confirmed_alerts"
            ),
            count_if(
                is_log & (event_time - col(f"alert_{index}") <= hours * HOUR)
            ).alias("warned_logs"),
        )
        for index, ((channel, limit), is_alert) in enumerate(
            zip(candidates, alert_conditions)
        )
    ]
    return (
        series.rows.agg(
            array(*outcomes).alias("outcomes"), count("log_id").alias("logs")
        )
        .select(inline("outcomes"), "logs")
        .withColumn("alert_precision", try_divide("confirmed_alerts", "alerts"))
        .withColumn("log_recall", try_divide("warned_logs", "logs"))
        .drop("logs")
    )


def _as_events(readings: DataFrame) -> DataFrame:
    return dated_readings(readings).withColumn(SECOND_COLUMN, unix_seconds("timestamp"))
