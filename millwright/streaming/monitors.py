"""Streaming aggregations for live dashboards: hourly metrics per plant and the status of each machine.

Each micro-batch is aggregated map-side before it reaches the state store, so a skewed machine or
plant contributes one row per task. Only updated rows are written to the table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from millwright.fleet import Fleet, dated_readings
from millwright.functions.calendar import arrived_within
from millwright.functions.measures import is_flagged
from millwright.operators.cleaning import standardise
from millwright.operators.joins import with_machine
from millwright.operators.upserts import overwrite_keys
from millwright.schemas import SENSOR
from millwright.settings import HOUR, THRESHOLD_CHANNELS, Limits
from millwright.sources.lake import Lake
from millwright.sources.tables import Batch, Partitioning, Table
from millwright.streaming.runner import Streams


def plant_hourly_table(lake: Lake) -> Table:
    return lake.table(
        "gold", "plant_hourly", partitioning=Partitioning.by_week("hour_start")
    )


def untimely_readings_table(lake: Lake) -> Table:
    return lake.table("quarantine", "untimely_readings")


def start_plant_hourly(
    streams: Streams,
    machines: DataFrame,
    limits: Limits = Limits(),
    tolerance_hours: int = 72,
) -> list[StreamingQuery]:
    """Count delivered readings and anomalies per plant and event-time hour.

    Rows whose event time is null or differs from their arrival time by more than the tolerance are
    quarantined. One accepted row can be early by the full tolerance and the next equally late, so a
    watermark of twice the tolerance closes old windows without dropping any rows.
    """
    readings = standardise(streams.read_feed(SENSOR), SENSOR)
    is_on_time = arrived_within("timestamp", tolerance_hours * HOUR)
    hourly_metrics = (
        with_machine(
            readings.where(is_on_time),
            machines,
            ["plant_location"],
            struct("reading_id", "source_file"),
        )
        .withWatermark("timestamp", f"{2 * tolerance_hours} hours")
        .groupBy("plant_location", window("timestamp", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(is_flagged(limits)).alias("flagged"),
            avg("temperature").alias("avg_temperature"),
            F.max("vibration").alias("max_vibration"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )

    def upsert_hourly_metrics(batch_df: DataFrame, batch: Batch) -> None:
        overwrite_keys(
            plant_hourly_table(streams.lake),
            batch_df,
            ["plant_location", "hour_start"],
            batch,
        )

    return [
        streams.start(
            "plant_hourly", hourly_metrics, upsert_hourly_metrics, mode="update"
        ),
        streams.start(
            "untimely_readings",
            readings.where(~is_on_time),
            untimely_readings_table(streams.lake).append,
        ),
    ]


def machine_status_table(lake: Lake) -> Table:
    return lake.id_table("gold", "machine_status", "machine_id")


def start_machine_status(streams: Streams) -> list[StreamingQuery]:
    """Track each machine's latest reading, delivery count and last arrival time."""
    status = (
        dated_readings(standardise(streams.read_feed(SENSOR), SENSOR))
        .groupBy("machine_id")
        .agg(
            F.max(
                struct("timestamp", "reading_id", "received_at", *THRESHOLD_CHANNELS)
            ).alias("newest"),
            count("*").alias("deliveries"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(
            "machine_id",
            *[
                f"newest.{name}"
                for name in ("reading_id", "timestamp", *THRESHOLD_CHANNELS)
            ],
            "deliveries",
            "last_received_at",
        )
    )

    def upsert_status(batch_df: DataFrame, batch: Batch) -> None:
        overwrite_keys(
            machine_status_table(streams.lake), batch_df, ["machine_id"], batch
        )

    return [streams.start("machine_status", status, upsert_status, mode="update")]


def status_board(lake: Lake, silent_hours: int = 12) -> DataFrame:
    """Return the stored statuses with `is_silent`, computed at read time because a silent machine emits no updates."""
    table = machine_status_table(lake)
    version = table.version().number
    latest_arrival = table.read(version).agg(F.max("last_received_at")).scalar()
    silence_cutoff = latest_arrival - make_dt_interval(hours=lit(silent_hours))
    return table.read(version).withColumn(
        "is_silent", col("last_received_at") < silence_cutoff
    )


def stream_plant_hourly(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the sensor feed with checkpoint restarts and return the stored hourly metrics per plant."""
    fleet = Fleet(spark, folder)
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay(
        {SENSOR.name: fleet.raw(SENSOR)},
        partial(start_plant_hourly, machines=fleet.machines),
    )
    return plant_hourly_table(streams.lake).read()


def stream_machine_status(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the sensor feed with checkpoint restarts and return the status of each machine."""
    streams = Streams.with_own_inbox(spark, lake)
    streams.replay(
        {SENSOR.name: Fleet(spark, folder).raw(SENSOR)}, start_machine_status
    )
    return status_board(streams.lake)
