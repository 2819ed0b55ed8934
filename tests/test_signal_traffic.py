"""Test that per-machine lookback queries shuffle the readings once and stay exact under skew."""

import pytest
from pyspark.sql.functions import expr, lit

from millwright.plans.silver import silver_sensor
from millwright.signals import coverage, drift
from tests.comparing import assert_same_rows, run_reference_sql
from tests.traffic import (
    make_noisy_readings,
    single_shuffle_bytes,
    traffic,
    copy_archive_with_readings,
)

CHANNELS_READ = {
    drift.sensor_rolling_baseline: ["temperature"],
    coverage.sensor_hourly_grid: ["temperature", "vibration", "pressure"],
}


@pytest.mark.parametrize("query", CHANNELS_READ)
def test_stored_readings_are_shuffled_once(spark, spark_at_scale, archive, lake, query):
    readings_df = make_noisy_readings(spark, range(0, 220_000, 11))
    silver_df = silver_sensor(
        spark, copy_archive_with_readings(archive(), readings_df), lake
    )
    with traffic(spark) as metrics:
        query(spark_at_scale, lake.base).write.save(format="noop", mode="overwrite")
    projected_df = silver_df.select(
        "reading_id", "machine_id", "timestamp", *CHANNELS_READ[query]
    )
    assert 0 < metrics["shuffled"] < 1.7 * single_shuffle_bytes(projected_df)


@pytest.mark.parametrize("query", CHANNELS_READ)
def test_matches_reference_sql_with_skew_on_one_machine_and_timestamp(
    spark, archive, query
):
    hot_key_df = make_noisy_readings(spark, range(-2000, 0)).withColumns(
        {"machine_id": lit(7).cast("bigint"), "timestamp": lit("2024-03-05 23:00:00")}
    )
    readings_df = make_noisy_readings(spark, range(0, 62_000, 31)).union(hot_key_df)
    with_nulls_df = readings_df.withColumn(
        "temperature", expr("IF(reading_id % 3 = 0, NULL, temperature)")
    )
    archive_dir = copy_archive_with_readings(archive(), with_nulls_df)
    assert_same_rows(
        query(spark, archive_dir), run_reference_sql(archive_dir, query.__name__)
    )
