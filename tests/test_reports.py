"""Test the cleaning rules and reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from millwright import Fleet, Limits
from millwright.operators.cleaning import clean, deduplicate
from millwright.plans.gold import compute_gold_rows
from millwright.quality.column_types import schema_check
from millwright.reliability.downtime import (
    downtime_reconciliation,
    machine_availability,
)
from millwright.reliability.effectiveness import (
    equipment_effectiveness,
    lost_output_by_cause,
    planned_effectiveness,
)
from millwright.reliability.workshop import repair_crew_load
from millwright.schemas import SENSOR
from millwright.signals.drift import sensor_rolling_baseline
from millwright.signals.runs import stuck_sensor_runs
from tests.archives import NOON, log, machine, make_reading, record
from tests.comparing import assert_same_rows

HOUR = timedelta(hours=1)
MONDAY = date(2024, 3, 4)


def test_deduplication_keeps_first_record_without_merging_fields(spark, archive):
    readings = [
        make_reading(1, temperature=60, received=NOON + HOUR),
        make_reading(1, temperature="ERR", vibration=1),
        make_reading(1, temperature=80, vibration=None),
        make_reading(2, machine_id=None, time="junk"),
    ]
    deduplicated_df = Fleet(spark, archive(sensor_readings=readings)).readings.drop(
        "pressure", "rpm", "received_at"
    )
    assert_same_rows(
        deduplicated_df, [(1, 1, NOON, 80.0, None), (2, None, None, 70.0, 2.0)]
    )


def test_cleaning_ignores_input_order_and_is_idempotent(spark, awkward_fleet):
    fleet = Fleet(spark, awkward_fleet)
    shuffled_df = (
        fleet.raw(SENSOR)
        .repartition(5)
        .sortWithinPartitions(xxhash64(*SENSOR.raw.names))
    )
    assert_same_rows(deduplicate(clean(shuffled_df, SENSOR), SENSOR), fleet.readings)


def test_machine_health(spark, archive):
    archive_dir = archive(
        machines=[machine(1, manufacturer=""), machine(2)],
        sensor_readings=[
            make_reading(1, temperature=60),
            make_reading(2, temperature=80),
            make_reading(3, temperature="NaN"),
        ],
        maintenance_logs=[
            log(1, time="31/01/2024 08:00", issue="latest only as text"),
            log(2, time="03-01-2024 12:00:00", issue="tied"),
            log(3, time=NOON, issue="tied with a greater id"),
            log(4, time=None, issue="undated"),
        ],
        production_output=[
            record(1, units=100),
            record(2, units=None),
            record(3, units=0),
            record(4, machine_id=9),
        ],
    )
    assert_same_rows(
        compute_gold_rows(Fleet(spark, archive_dir), "machine_health").drop(
            "machine_type", "plant_location"
        ),
        [
            (
                1,
                "Unknown",
                NOON,
                "tied with a greater id",
                100,
                1,
                Decimal("33.33"),
                70.0,
                2.0,
                100.0,
            ),
            (2, "Acme", *[None] * 8),
        ],
    )


def test_null_downtime_counts_as_zero_and_duplicate_logs_count_once(spark, archive):
    logs = [log(1, hours=6), log(1, hours=6), log(2, hours=None)]
    fleet = Fleet(
        spark, archive(machines=[machine(1), machine(2)], maintenance_logs=logs)
    )
    result_df = compute_gold_rows(fleet, "maintenance_analytics").drop(
        "machine_type", "plant_location"
    )
    assert_same_rows(result_df, [(1, 2, 3.0, NOON), (2, None, None, None)])


def test_defect_rate_is_rounded_and_handles_edge_cases(spark, archive):
    rates = {
        (160, 23): "14.37",
        (32, 1): "3.13",
        (0, 5): "0.00",
        (None, 5): "0.00",
        (1, 10): None,
    }
    records = [
        record(i, i, units=units, defects=defects)
        for i, (units, defects) in enumerate(rates)
    ]
    result_df = compute_gold_rows(
        Fleet(spark, archive(production_output=records)), "production_analytics"
    )
    expected = [(i, rate and Decimal(rate)) for i, rate in enumerate(rates.values())]
    assert_same_rows(result_df.select("machine_id", "defect_rate"), expected)


def test_only_values_strictly_above_threshold_are_flagged(spark, archive):
    readings = [
        make_reading(1, temperature=90, vibration=4.0, pressure=150),
        make_reading(2, temperature=None, vibration=4.01),
        make_reading(3, machine_id=9, pressure=151),
        make_reading(4, temperature="NaN", vibration=None, pressure=None),
    ]
    fleet = Fleet(spark, archive(machines=[machine(1)], sensor_readings=readings))

    def get_anomalies(limits):
        return compute_gold_rows(fleet, "sensor_anomalies", limits).select(
            "reading_id", "machine_type"
        )

    assert_same_rows(get_anomalies(Limits()), [(2, "lathe"), (3, None)])
    assert_same_rows(
        get_anomalies(Limits(temperature=89, vibration=5)), [(1, "lathe"), (3, None)]
    )


def test_overlapping_downtime_is_merged_and_split_by_week(spark, archive):
    sunday_night = datetime(2024, 3, 3, 22)
    logs = [
        log(1, time=sunday_night, hours=5),
        log(2, time=sunday_night + HOUR, hours=2),
        log(3, hours=-4),
    ]
    weekly_df = machine_availability(
        spark, archive(machines=[machine(1)], maintenance_logs=logs)
    )
    result_df = weekly_df.where("down_seconds > 0").select("week_start", "down_seconds")
    assert_same_rows(result_df, [(date(2024, 2, 26), 2 * 3600), (MONDAY, 3 * 3600)])


def test_effectiveness_is_product_of_availability_performance_and_quality(
    spark, archive
):
    archive_dir = archive(
        machines=[machine(1)],
        maintenance_logs=[log(1, time=datetime(2024, 3, 6), hours=84)],
        production_output=[
            record(1, 1, MONDAY, 100, 14),
            record(2, 1, date(2024, 3, 5), 40, 0),
        ],
    )
    assert_same_rows(
        equipment_effectiveness(spark, archive_dir),
        [(1, MONDAY, 0.5, 0.4, 0.9, 0.5 * 0.4 * 0.9)],
    )


def test_planned_effectiveness_counts_only_downtime_within_shifts(spark, archive):
    start = datetime(2024, 3, 4, 6)
    archive_dir = archive(
        planned_shifts=[
            (1, 1, start, start + 8 * HOUR),
            (2, 1, start + 4 * HOUR, start + 12 * HOUR),
        ],
        maintenance_logs=[log(1, time=start + 9 * HOUR, hours=10)],
        production_output=[record(1, 1, MONDAY, 45, 9)],
        machine_ratings=[(1, 240)],
    )
    assert_same_rows(
        planned_effectiveness(spark, archive_dir),
        [(1, MONDAY, 12 * 3600, 9 * 3600, 0.75, 0.5, 0.8, 0.3)],
    )


def test_downtime_days_are_reconciled_with_maintenance_logs(spark, archive):
    units_by_day = {1: None, 2: 50, 3: 50, 4: None}
    records = [
        record(day, 1, date(2024, 3, day), units) for day, units in units_by_day.items()
    ]
    result_df = downtime_reconciliation(
        spark, archive(maintenance_logs=[log(1, hours=48)], production_output=records)
    )
    expected = [(1, "explained"), (2, "made_while_down"), (4, "unlogged_stop")]
    assert_same_rows(result_df.select(F.day("date"), "finding"), expected)


def test_back_to_back_repairs_are_not_counted_as_concurrent(spark, archive):
    logs = [
        log(1, 1, NOON, hours=3),
        log(2, 2, NOON + HOUR, hours=1),
        log(3, 2, NOON + 2 * HOUR, hours=5),
    ]
    result_df = repair_crew_load(
        spark, archive(machines=[machine(1), machine(2)], maintenance_logs=logs)
    )
    assert_same_rows(result_df, [("North", NOON.date(), 3, 2)])


def test_multi_day_repair_counts_toward_crew_load_each_day(spark, archive):
    logs = [log(log_id, 1, datetime(2024, 3, 1, 22), hours=30) for log_id in range(3)]
    logs += [log(3, 1, datetime(2024, 3, 3, 12), hours=12)]
    result_df = repair_crew_load(
        spark, archive(machines=[machine(1)], maintenance_logs=logs)
    )
    expected = [(1, 3, 3), (2, 0, 3), (3, 1, 3)]
    assert_same_rows(
        result_df.select(F.day("day"), "repairs_begun", "peak_open_repairs"), expected
    )


def test_overlapping_downtime_is_attributed_only_to_earliest_stop(spark, archive):
    logs = [
        log(1, issue="a", hours=24),
        log(2, issue="b", hours=24),
        log(3, 1, NOON + 23 * HOUR, "c", hours=3),
    ]
    archive_dir = archive(
        machines=[machine(1)],
        maintenance_logs=logs,
        production_output=[record(1, units=240)],
    )
    lost_output_df = lost_output_by_cause(spark, archive_dir).select(
        "issue_type", "downtime_hours", "lost_units"
    )
    assert_same_rows(
        lost_output_df, [("a", 24.0, 240.0), ("b", 0.0, 0.0), ("c", 2.0, 20.0)]
    )


def test_reconciliation_reports_missing_production_records_and_null_units(
    spark, archive
):
    records = [record(1, 1, MONDAY, None), record(2, 1, MONDAY, 50)]
    result_df = downtime_reconciliation(
        spark, archive(maintenance_logs=[log(1, hours=48)], production_output=records)
    )
    expected = [
        (1, date(2024, 3, 2), None, 0, 86_400, "uncounted_stop"),
        (1, MONDAY, 50, 1, 0, "unlogged_stop"),
    ]
    assert_same_rows(result_df, expected)


def test_baseline_variance_is_numerically_stable_for_large_values(spark, archive):
    offsets_by_hour = {-30: -1e15, 0: 0, 1: 2, 13: 4, 14: 6, 15: 8, 16: 10}
    rows = [
        make_reading(hours, 1, NOON + hours * HOUR, 1e9 + offset)
        for hours, offset in offsets_by_hour.items()
    ]
    latest_df = sensor_rolling_baseline(spark, archive(sensor_readings=rows)).where(
        "reading_id = 16"
    )
    result_df = latest_df.selectExpr(
        "baseline_count", "baseline_mean - 1e9", "upper_limit - 1e9", "is_spike"
    )
    assert_same_rows(result_df, [(5, 4.0, 4 + 3 * 10**0.5, False)], tolerance=1e-6)


def test_schema_check_validates_each_column_with_its_parser(spark, archive):
    rows = [
        make_reading(1, time="01/03/2024 10:00", temperature=70),
        make_reading(2, vibration="ERR", pressure=" "),
    ]
    result_df = schema_check(
        spark, archive(machines=[machine(1)], sensor_readings=rows)
    )
    assert_same_rows(
        result_df.where("NOT agrees"),
        [("sensor", "vibration", "double", 2, 1, 0.5, False)],
    )


def test_stuck_sensor_run_is_merged_across_slices_and_nulls(spark_at_scale, archive):
    values = [1, *[2] * 20, *[None] * 30, *["2.0"] * 20, 3, *[2] * 4, *[4] * 5]
    rows = [
        make_reading(reading_id, 1, NOON, value, None, None, None)
        for reading_id, value in enumerate(values)
    ]
    result_df = stuck_sensor_runs(spark_at_scale, archive(sensor_readings=rows))
    assert_same_rows(
        result_df.select("first_reading_id", "stuck_value", "readings"),
        [(1, 2.0, 40), (76, 4.0, 5)],
    )
