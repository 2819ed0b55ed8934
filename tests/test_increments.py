"""Landing loads, merges and incremental loads give the same tables regardless of batching, order, replays or crashes."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, xxhash64

from millwright import Fleet
from millwright.plans import incremental, landing, merges
from millwright.plans.bronze import add_lineage
from millwright.plans.silver import (
    get_bronze_rows,
    silver_sensor,
    silver_table,
    write_silver_table,
)
from millwright.schemas import SENSOR
from millwright.sources.archive import read_landing_files
from tests.archives import NOON, SENSOR_HEADER, make_landing_file, make_reading
from tests.comparing import assert_same_rows, run_reference_sql
from tests.failures import stopped_before_publishing


def out_of_order_batches(df) -> list:
    """Split rows into two batches by hash, independent of arrival order, and replay the first batch at the end."""
    in_first_batch = xxhash64("*") < 0
    return [
        df.where(in_first_batch),
        df.where(~in_first_batch),
        df.where(in_first_batch),
    ]


def test_rejected_records_are_quarantined_with_line_and_reason(spark, archive, lake):
    # The malformed lines are synthetic test data.
    lines = [
        SENSOR_HEADER,
        "",
        "1,,t,1,2,3,4",
        '2,1,"t,1,2,3,4',
        "3,1,t",
        "x,1,t,1,2,3,4",
    ]
    files = [
        make_landing_file(1, "\r\n".join(lines)),
        make_landing_file(2, "a,b\n1,2"),
        make_landing_file(3, "a\n1", feed="weather"),
    ]
    landing.landing_file_load(spark, archive(landing_files=files), lake)
    assert_same_rows(
        landing.quarantine_table(lake)
        .read()
        .select("file_id", "line_no", "text", "reason"),
        [
            (1, 4, lines[3], "bad_quoting"),
            (1, 5, lines[4], "wrong_field_count"),
            (1, 6, lines[5], "unsound_id"),
            (2, 2, "1,2", "mismatch"),
            (3, 2, "1", "unknown_feed"),
        ],
    )
    landed_df = landing.landed_table(lake, SENSOR).read()
    assert_same_rows(
        landed_df.select("source_file", "line_no", "reading_id", "machine_id"),
        [("file_1.csv", 3, 1, None)],
    )


@pytest.mark.parametrize("table", ["bronze/landed_sensor", "audit/loaded_files"])
def test_files_are_loaded_exactly_once_after_crash(spark, awkward_fleet, lake, table):
    files_df = read_landing_files(spark, awkward_fleet)
    with stopped_before_publishing(table):
        landing.load_files(lake, out_of_order_batches(files_df)[0])
    landing.load_files(lake, files_df)
    landed_df = landing.landed_table(lake, SENSOR).read().drop("ingestion_timestamp")
    assert_same_rows(
        landed_df, run_reference_sql(awkward_fleet, "landing_sensor_records")
    )
    assert_same_rows(
        landing.loaded_files_table(lake).read(),
        run_reference_sql(awkward_fleet, "landing_file_load"),
    )


def test_readings_merge_in_any_order(spark, awkward_fleet, lake):
    for batch_df in out_of_order_batches(Fleet(spark, awkward_fleet).raw(SENSOR)):
        merges.upsert_to_silver(lake, add_lineage(batch_df, SENSOR.file_name), SENSOR)
    merged_df = silver_table(lake, SENSOR).read().select(SENSOR.clean.names)
    assert_same_rows(merged_df, run_reference_sql(awkward_fleet, "silver_sensor"))


def test_sensor_files_merge_after_full_load(spark, awkward_fleet, lake):
    silver_sensor(spark, awkward_fleet, lake)
    for files_df in out_of_order_batches(read_landing_files(spark, awkward_fleet)):
        merges.merge_sensor_files(lake, files_df)
    assert_same_rows(
        Fleet(spark, lake.base).readings,
        run_reference_sql(awkward_fleet, "silver_sensor_merge"),
    )
    quarantined_df = lake.table("quarantine", "sensor_merge").read()
    assert 0 < quarantined_df.count() == quarantined_df.distinct().count()


def test_production_corrections_apply_in_any_order(spark, awkward_fleet, lake):
    for batch_df in out_of_order_batches(Fleet(spark, awkward_fleet).production):
        merges.upsert_production_records(lake, batch_df)
    expected = run_reference_sql(awkward_fleet, "production_corrections_upsert")
    assert_same_rows(merges.current_production_table(lake).read(), expected)


def test_merge_after_rebuild_rewrites_only_changed_partitions(spark, archive, lake):
    one_day = timedelta(days=1)
    existing = [make_reading(1), make_reading(9, time=NOON + one_day)]
    incoming = [
        make_reading(1, received=NOON + one_day),
        make_reading(2, received=NOON + one_day),
        make_reading(9, received=NOON - one_day),
    ]
    bronze_df = get_bronze_rows(
        Fleet(spark, archive(sensor_readings=existing + incoming)), SENSOR
    )
    table = silver_table(lake, SENSOR)
    write_silver_table(table, bronze_df.where(col("received_at") == NOON), SENSOR)
    unchanged_dir, stale_dir = sorted(table.version().folders)
    merges.upsert_to_silver(lake, bronze_df.where(col("received_at") != NOON), SENSOR)
    assert (
        unchanged_dir in table.version().folders
        and stale_dir not in table.version().folders
    )
    assert_same_rows(
        table.read().select("reading_id", "received_at"),
        [(1, NOON), (2, NOON + one_day), (9, NOON - one_day)],
    )


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(
    spark, archive, lake
):
    late_readings = [
        make_reading(3, temperature=90, received=NOON + timedelta(days=40))
    ]
    archive_dir = archive(
        sensor_readings=[
            make_reading(1),
            make_reading(2, time=NOON + timedelta(days=1)),
            *late_readings,
        ]
    )
    for _ in range(2):
        daily_df = incremental.sensor_daily_backfill(spark, archive_dir, lake)
    assert_same_rows(
        daily_df.select("readings", "added_readings", "avg_temperature"),
        [(2, 1, 80.0), (1, 0, 70.0)],
    )
    table = incremental.daily_sensor_table(lake)
    (unchanged_dir,) = set(table.version(1).folders) & set(table.version().folders)
    assert unchanged_dir.endswith("2024-03-02")
