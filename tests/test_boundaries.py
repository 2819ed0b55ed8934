"""Test the time-series reports with rows on and just past each boundary, against hand-calculated results."""

from datetime import datetime, timedelta

from millwright.plans.history import machine_history
from millwright.reliability.around_repairs import (
    maintenance_effect,
    threshold_backtest,
    warnings_before_maintenance,
)
from millwright.reliability.downtime import downtime_pareto, machine_reliability
from millwright.reliability.lifetimes import maintenance_survival_curve
from millwright.signals.coverage import sensor_hourly_grid, sensor_silences
from millwright.signals.runs import anomaly_episodes
from tests.archives import NOON, log, machine, make_reading
from tests.comparing import assert_same_rows

REPORTING_TIME = datetime(2024, 4, 8)


def at(hours: int, seconds: int = 0, start: datetime = NOON) -> datetime:
    return start + timedelta(hours=hours, seconds=seconds)


def test_episode_spans_gaps_but_ends_on_null_or_at_threshold_reading(spark, archive):
    samples = [(0, 90.01), (500, 95), (500, 90), (501, 91), (502, None), (503, 92)]
    rows = [
        make_reading(reading_id, 1, at(hours), temperature, None, None)
        for reading_id, (hours, temperature) in enumerate(samples)
    ]
    episodes_df = anomaly_episodes(spark, archive(sensor_readings=rows))
    assert_same_rows(
        episodes_df.select(
            "first_reading_id",
            "ended_at",
            "readings",
            "max_temperature",
            "recovered_at",
        ),
        [
            (0, at(500), 2, 95.0, at(500)),
            (3, at(501), 1, 91.0, at(502)),
            (5, at(503), 1, 92.0, None),
        ],
    )


def test_forward_fill_starts_at_reading_time_and_lasts_under_six_hours(spark, archive):
    rows = [
        make_reading(1, 1, at(0), 70, 1),
        make_reading(2, 1, at(0), 71, 2),
        make_reading(3, 1, at(0, 1), None, 3),
    ]
    grid_df = sensor_hourly_grid(spark, archive(sensor_readings=rows))
    filled_rows = [(at(hours), 71.0, 3.0, 3600 * hours - 1) for hours in range(1, 6)]
    expected = [(at(0), 71.0, 2.0, 0), *filled_rows, (at(6), None, 3.0, 6 * 3600 - 1)]
    assert_same_rows(
        grid_df.select("grid_time", "temperature", "vibration", "age_seconds"), expected
    )


def test_reports_gaps_over_twelve_hours_using_readings_before_reporting_time(
    spark, archive
):
    times = [
        at(*offset, REPORTING_TIME)
        for offset in ((-36, -2), (-24, -2), (-12, -1), (0, 0))
    ]
    gaps_df = sensor_silences(
        spark,
        archive(
            sensor_readings=[make_reading(n, 1, time) for n, time in enumerate(times)]
        ),
    )
    assert_same_rows(
        gaps_df,
        [(1, times[1], times[2], 12 * 3600 + 1), (1, times[2], None, 12 * 3600 + 1)],
    )


def test_alert_is_confirmed_by_later_repair_within_72_hours(spark, archive):
    alerts = [
        (at(-72, -1), 91),
        (at(-72), 91),
        (at(0, -1), 91),
        (at(0), 91),
        (at(-1), 90),
    ]
    rows = [
        make_reading(n, n, time, temperature)
        for n, (time, temperature) in enumerate(alerts)
    ]
    backtest_df = threshold_backtest(
        spark,
        archive(sensor_readings=rows, maintenance_logs=[log(n, n) for n in range(5)]),
    )
    assert_same_rows(
        backtest_df.where("threshold = 90"), [("temperature", 90.0, 4, 2, 2, 0.5, 0.4)]
    )


def test_maintenance_effect_windows_span_48_hours_and_exclude_repair_time(
    spark, archive
):
    times = [at(-48, -1), at(-48), at(0, -1), at(0), at(0, 1), at(48), at(48, 1)]
    rows = [make_reading(n, 1, time, 2**n) for n, time in enumerate(times)]
    effect_df = maintenance_effect(
        spark, archive(sensor_readings=rows, maintenance_logs=[log(1)])
    )
    before_after_df = effect_df.select(
        "readings_before", "readings_after", "temperature_before", "temperature_after"
    )
    assert_same_rows(before_after_df, [(2, 2, 3.0, 24.0)])


def test_warning_lookback_window_spans_72_hours_and_excludes_repair_time(
    spark, archive
):
    samples = [(at(-72, -1), 99), (at(-72), 99), (at(0, -1), 90), (at(0), 99)]
    rows = [
        make_reading(reading_id, 1, time, temperature)
        for reading_id, (time, temperature) in enumerate(samples)
    ]
    warnings_df = warnings_before_maintenance(
        spark, archive(sensor_readings=rows, maintenance_logs=[log(1), log(2, 2)])
    )
    metrics_df = warnings_df.select(
        "log_id", "readings", "warnings", "first_warning_at", "lead_hours"
    )
    assert_same_rows(metrics_df, [(1, 2, 1, at(-72), 72.0), (2, 0, 0, None, None)])


def test_history_keeps_last_update_per_timestamp_and_skips_no_op_updates(
    spark, archive
):
    changes = [
        (1, "East", at(0)),
        (2, "South", at(0)),
        (3, "South", at(1)),
        (0, "North", at(2)),
    ]
    updates = [
        (update_id, *machine(1, plant=plant), time)
        for update_id, plant, time in changes
    ]
    history_df = machine_history(
        spark, archive(machines=[machine(1)], machine_updates=updates)
    )
    expected = [
        (1, "North", None, at(0)),
        (2, "South", at(0), at(2)),
        (3, "North", at(2), None),
    ]
    assert_same_rows(
        history_df.select("version", "plant_location", "valid_from", "valid_to"),
        expected,
    )


def test_survival_durations_are_rounded_up_to_days_and_censored_at_reporting_time(
    spark, archive
):
    times = [
        at(*offset, REPORTING_TIME)
        for offset in ((-96, -1), (-72, -1), (-48, 0), (-48, 0), (0, 0))
    ]
    archive_dir = archive(
        machines=[machine(1)],
        maintenance_logs=[log(n, 1, time) for n, time in enumerate(times)],
    )
    expected = [("lathe", 1, 3, 1, 0, 2 / 3), ("lathe", 2, 2, 1, 1, 1 / 3)]
    assert_same_rows(maintenance_survival_curve(spark, archive_dir), expected)


def test_repeat_repair_requires_strictly_earlier_repair_within_168_hours(
    spark, archive
):
    repairs = [(at(0), 2), (at(0), 4), (at(168), 0), (at(336, 1), None)]
    logs = [
        log(log_id, 1, time, hours=hours)
        for log_id, (time, hours) in enumerate(repairs)
    ]
    assert_same_rows(
        machine_reliability(spark, archive(maintenance_logs=logs)),
        [(1, 4, 168 + 0.5 / 3600, 3.0, 1)],
    )


def test_downtime_pareto_rounds_minutes_half_up_and_breaks_ties_by_name(spark, archive):
    repairs = [
        ("b", 0.025),
        (None, 0.025),
        ("a", 0.024),
        ("a", 0.009),
        ("a", 0.008),
        ("c", 4 / 60),
    ]
    logs = [
        log(log_id, issue=issue, hours=hours)
        for log_id, (issue, hours) in enumerate(repairs)
    ]
    ranked_df = downtime_pareto(
        spark, archive(machines=[machine(1)], maintenance_logs=logs)
    ).drop("plant_location")
    expected = [
        ("c", 1, 4, 1, 0.4, 0.4),
        ("a", 2, 2, 2, 0.2, 0.6),
        ("b", 1, 2, 3, 0.2, 0.8),
        (None, 1, 2, 4, 0.2, 1.0),
    ]
    assert_same_rows(ranked_df, expected)
