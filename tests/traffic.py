"""Helpers and synthetic data for measuring shuffle, spill and output bytes from Spark task metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millwright.schemas import SENSOR
from millwright.settings import CHANNELS


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the bytes `shuffled`, `spilled` and `written` in the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
            metrics.update(spilled=stage.diskBytesSpilled())


@contextmanager
def short_of_memory(spark: SparkSession, rows: int) -> Iterator[None]:
    """Force sorts within the block to spill whenever they have buffered `rows` records."""
    conf = spark.sparkContext._jsc.sc().env().conf()
    config_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(config_key, str(rows))
    try:
        yield
    finally:
        conf.remove(config_key)


def single_shuffle_bytes(rows: DataFrame) -> int:
    """Return the shuffle write bytes from repartitioning `rows` once."""
    with traffic(rows.sparkSession) as metrics:
        rows.repartition(8, rows.columns[0]).write.save(format="noop", mode="overwrite")
    return metrics["shuffled"]


def make_noisy_readings(spark: SparkSession, ids: range) -> DataFrame:
    """Generate raw readings for 50 machines, with values that compress poorly.

    Readings with consecutive IDs are 20 seconds apart.
    """
    channel_exprs = [
        f"string(hash(id, '{channel}') / 1e7) AS {channel}" for channel in CHANNELS
    ]
    time_expr = "timestamp_seconds(1709251200 + 20 * id)"
    base_exprs = [
        "id AS reading_id",
        "id % 50 AS machine_id",
        f"string({time_expr}) AS timestamp",
        f"{time_expr} AS received_at",
    ]
    return (
        spark.range(ids.start, ids.stop, ids.step, 2)
        .selectExpr(*base_exprs, *channel_exprs)
        .select(SENSOR.raw.names)
    )


def make_two_day_readings(spark: SparkSession, count: int) -> DataFrame:
    """Generate two days of readings with `make_noisy_readings`.

    One in a hundred is days late, and a few have unparseable timestamps.
    """
    days_late_expr = "IF(reading_id % 100 = 0, 1 + reading_id % 7, 0)"
    time_expr = f"timestamp_seconds(1709251200 + reading_id * 172800 DIV {count} - 86400 * {days_late_expr})"
    raw_timestamp = expr(f"IF(reading_id % 1001 = 0, 'ERR', string({time_expr}))")
    return make_noisy_readings(spark, range(count)).withColumn(
        "timestamp", raw_timestamp
    )


def copy_archive_with_readings(archive_dir: str, readings_df: DataFrame) -> str:
    """Copy the archive's core tables to a subdirectory, replacing the sensor readings, and return its path."""
    spark = readings_df.sparkSession
    output_dir = f"{archive_dir}/larger"
    for name in ("machines", "maintenance_logs", "production_output"):
        spark.read.parquet(f"{archive_dir}/{name}.parquet").write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    readings_df.write.parquet(f"{output_dir}/{SENSOR.name}.parquet")
    return output_dir
