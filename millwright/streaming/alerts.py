"""Streaming alerts: deduplicate alerts, sessionize them into incidents and join them to later repairs.

These jobs store their state in partitioned lake tables and read only the partitions that a batch
can affect. Spark's streaming deduplication, session windows and stream joins would each send all
of a key's rows to one task; as batch steps they get map-side aggregation and skew handling.
"""

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millwright.fleet import Fleet
from millwright.functions.calendar import (
    arrived_within,
    seconds_between,
    time_bucket,
    week_start,
)
from millwright.functions.measures import is_flagged
from millwright.operators.cleaning import standardise
from millwright.operators.joins import lookup_join, union_by_name
from millwright.operators.upserts import append_new_rows
from millwright.reports.machine_measures import sensor_anomalies
from millwright.schemas import MAINTENANCE, SENSOR, Feed
from millwright.settings import DAY, HOUR, THRESHOLD_CHANNELS, WEEK, Limits
from millwright.sources.lake import Lake
from millwright.sources.scratch import briefly_staged
from millwright.sources.tables import Batch, Partitioning, Table
from millwright.streaming.runner import Streams

# More slots spread a skewed machine over more tasks and produce fewer non-matching pairs, but replicate each log more.
SLOTS_PER_LEAD = 6


def alerts_table(lake: Lake) -> Table:
    return lake.id_table("gold", "sensor_alerts", "reading_id")


def start_sensor_alerts(
    streams: Streams, machines: DataFrame, limits: Limits = Limits()
) -> list[StreamingQuery]:
    """Append an alert for each incoming reading above a limit. Duplicates are dropped however late they arrive."""
    dedup_keys = ["reading_id", "machine_id", "timestamp", *THRESHOLD_CHANNELS]
    flagged = (
        standardise(streams.read_feed(SENSOR), SENSOR)
        .where(is_flagged(limits))
        .select(dedup_keys)
    )

    def write_alerts(batch_df: DataFrame, _) -> None:
        append_new_rows(
            alerts_table(streams.lake),
            sensor_anomalies(machines, batch_df, limits),
            dedup_keys,
        )

    return [streams.start("sensor_alerts", flagged, write_alerts)]


def incidents_table(lake: Lake) -> Table:
    return lake.table(
        "gold", "alert_incidents", partitioning=Partitioning.by_week("last_alert_at")
    )


def start_alert_incidents(
    streams: Streams,
    limits: Limits = Limits(),
    gap_hours: int = 8,
    tolerance_hours: int = 72,
) -> list[StreamingQuery]:
    """Sessionize each machine's alerts into incidents, with at most `gap_hours` between consecutive alerts."""
    alerts = (
        _read_valid_stream(streams, SENSOR, tolerance_hours * HOUR)
        .where(is_flagged(limits))
        .select("machine_id", "time")
    )
    merge_alerts = partial(
        _merge_into_incidents, incidents_table(streams.lake), gap_hours * HOUR
    )
    return [streams.start("alert_incidents", alerts, merge_alerts)]


def matches_table(lake: Lake) -> Table:
    return lake.id_table("gold", "alert_repair_matches", "reading_id")


def start_alert_repair_match(
    streams: Streams,
    limits: Limits = Limits(),
    lead_hours: int = 72,
    tolerance_days: int = 14,
) -> list[StreamingQuery]:
    """Join each alert to its machine's repairs in the next `lead_hours`, regardless of arrival order."""
    alerts = _read_valid_stream(streams, SENSOR, tolerance_days * DAY).where(
        is_flagged(limits)
    )
    logs = _read_valid_stream(streams, MAINTENANCE, tolerance_days * DAY)
    common_columns = ["machine_id", "time", "received_at"]
    events = union_by_name(
        [
            alerts.select(*common_columns, "reading_id"),
            logs.select(*common_columns, "log_id"),
        ]
    )
    add_matches = partial(
        _add_matches, streams.lake, lead_hours * HOUR, tolerance_days * DAY
    )
    return [streams.start("alert_repair_match", events, add_matches)]


def stream_sensor_anomalies(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the sensor feed with checkpoint restarts and return the stored alerts."""
    fleet = Fleet(spark, folder)
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay(
        {SENSOR.name: fleet.raw(SENSOR)},
        partial(start_sensor_alerts, machines=fleet.machines),
    )
    return alerts_table(streams.lake).read()


def stream_alert_incidents(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the sensor feed with checkpoint restarts and return the stored incidents, including open ones."""
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay(
        {SENSOR.name: Fleet(spark, folder).raw(SENSOR)}, start_alert_incidents
    )
    return incidents_table(streams.lake).read()


def stream_alert_repair_match(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the sensor and maintenance feeds with checkpoint restarts and return the stored matches."""
    fleet = Fleet(spark, folder)
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay(
        {feed.name: fleet.raw(feed) for feed in (SENSOR, MAINTENANCE)},
        start_alert_repair_match,
    )
    return matches_table(streams.lake).read()


def _read_valid_stream(streams: Streams, feed: Feed, tolerance: int) -> DataFrame:
    """Stream a feed's rows that have a machine ID and an event `time` within `tolerance` seconds of arrival."""
    df = standardise(streams.read_feed(feed), feed).withColumnRenamed(
        feed.time_column, "time"
    )
    return df.where(isnotnull("machine_id") & arrived_within("time", tolerance))


def _merge_into_incidents(
    table: Table, gap: int, alerts: DataFrame, batch: Batch
) -> None:
    """Merge new alerts into the stored incidents, rewriting only the partitions they can affect.

    Alerts in the same `gap`-second time bucket always belong to the same incident. They are pre-aggregated
    to one interval per bucket, so each machine's window partition is bounded by the time range.
    """
    intervals = alerts.groupBy(
        "machine_id", time_bucket("time", gap).alias("slot")
    ).agg(
        F.min("time").alias("started_at"),
        F.max("time").alias("last_alert_at"),
        count("*").alias("alerts"),
    )
    if not table.exists():
        table.append(_sessionize_intervals(intervals, gap), batch)
        return
    first_week_expr = week_start(
        timestamp_seconds(unix_seconds(F.min("started_at")) - gap)
    ).cast("string")
    with briefly_staged(intervals.drop("slot"), first_week_expr) as (
        new_intervals,
        first_week,
    ):
        if first_week:
            affected_weeks = {week for week in table.partitions() if week >= first_week}
            incidents = _sessionize_intervals(
                new_intervals.unionByName(table.read(partitions=affected_weeks)), gap
            )
            table.replace_partitions(affected_weeks, incidents, batch)


def _sessionize_intervals(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge a machine's intervals into one incident wherever they overlap or are at most `gap` seconds apart."""
    window = Window.partitionBy("machine_id").orderBy("started_at")
    max_previous_end = F.max("last_alert_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", seconds_between(max_previous_end, "started_at") > gap
        )
        .withColumn("incident", count_if("opens").over(window))
        .groupBy("machine_id", "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
        )
        .drop("incident")
    )


def _add_matches(
    lake: Lake, lead: int, tolerance: int, events: DataFrame, batch: Batch
) -> None:
    """Join new alerts and logs to each other and to stored events from nearby weeks, then add them to the state table.

    Each feed is read in arrival order, so weekly partitions that neither feed can still match are evicted.
    """
    state_table = lake.table(
        "state", "alerts_and_repairs", partitioning=Partitioning.by_week("time")
    )
    lead_weeks = math.ceil(lead / WEEK)
    week_offsets = [
        timedelta(weeks=offset) for offset in range(-lead_weeks, lead_weeks + 1)
    ]
    cutoff_time = timestamp_seconds(
        unix_seconds(F.min("received_at")) - tolerance - lead
    )
    cutoff_expr = when(
        (count("reading_id") > 0) & (count("log_id") > 0),
        week_start(cutoff_time).cast("string"),
    )
    with briefly_staged(
        events.distinct(), state_table.partitioning.touched(), cutoff_expr
    ) as (new_df, weeks, cutoff_week):
        nearby_weeks = {
            str(date.fromisoformat(week) + offset)
            for week in weeks
            for offset in week_offsets
        }
        state_df = (
            state_table.read(partitions=nearby_weeks)
            if state_table.exists()
            else new_df.limit(0)
        )
        matches = match_alerts(new_df, state_df.unionByName(new_df), lead).unionByName(
            match_alerts(state_df, new_df, lead)
        )
        append_new_rows(matches_table(lake), matches, matches.columns)
        state_table.replace_partitions(
            [week for week in state_table.partitions() if week < (cutoff_week or "")],
            new_df,
            batch,
        )


def match_alerts(
    alert_events: DataFrame, log_events: DataFrame, lead: int
) -> DataFrame:
    """Range-join alerts to logs, replicating each log to the time buckets in its lead window and salting skewed ones."""
    bucket_seconds = math.ceil(lead / SLOTS_PER_LEAD)
    bucket = time_bucket("time", bucket_seconds)
    alerts = alert_events.where("reading_id IS NOT NULL").select(
        "machine_id", bucket.alias("slot"), "reading_id", "time"
    )
    logs = log_events.where("log_id IS NOT NULL").select(
        "machine_id",
        explode(sequence(bucket - SLOTS_PER_LEAD, bucket)).alias("slot"),
        "log_id",
        col("time").alias("repaired_at"),
    )
    return (
        lookup_join(
            alerts, logs, ["machine_id", "slot"], struct("reading_id", "time"), "inner"
        )
        .select(
            "reading_id",
            "log_id",
            "machine_id",
            seconds_between("time", "repaired_at").alias("lead_seconds"),
        )
        .where(col("lead_seconds").between(1, lead))
    )
