"""Tests for the ML models: holdout accuracy, no leakage of future data, and robustness to edge-case input."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millwright.models.diagnosis import issue_type_model, get_canonical_labels
from millwright.models.features import SIGNALS
from millwright.models.forecasts import production_forecast
from millwright.models.maintenance import (
    RISK_MODEL,
    maintenance_risk_model,
    maintenance_risk_reasons,
    maintenance_worklist,
    remaining_life_model,
)
from millwright.models.modes import operating_modes
from millwright.models.registry import model_table, quality_table
from millwright.operators.iteration import NotConverged
from millwright.reliability.lifetimes import weibull_life_fit
from millwright.schemas import FACT_FEEDS
from millwright.settings import CHANNELS, HOLDOUT_START, LAST_WEEK_START, PERIOD_START
from millwright.signals.wear import sensor_change_points
from tests.archives import log, machine, make_reading, record, write_archive
from tests.comparing import as_tuples, assert_same_rows, run_reference_sql, run_sql

CUT_OFF = date(2024, 3, 24)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def run_queries_concurrently(spark, archive_dir: str, *queries) -> dict:
    with ThreadPoolExecutor(len(queries)) as pool:
        return dict(
            zip(
                queries,
                pool.map(
                    lambda query: query(spark, archive_dir).toArrow().to_pandas(),
                    queries,
                ),
            )
        )


@pytest.fixture(scope="module")
def results(spark, medium_fleet) -> dict:
    models = [
        maintenance_risk_model,
        maintenance_risk_reasons,
        remaining_life_model,
        issue_type_model,
    ]
    return run_queries_concurrently(
        spark,
        medium_fleet,
        *models,
        operating_modes,
        production_forecast,
        sensor_change_points,
    )


@pytest.fixture(scope="module")
def results_without_the_future(spark, medium_fleet, tmp_path_factory) -> dict:
    """Run the models on a copy of the fleet that excludes all fact rows dated on or after CUT_OFF."""
    tables = {"machines": as_tuples(run_sql(medium_fleet, "FROM machines"))}
    for feed in FACT_FEEDS:
        silver = run_reference_sql(medium_fleet, f"silver_{feed.table}")
        event_dates = silver[feed.time_column].cast(pa.date32()).to_pylist()
        future_keys = {
            key
            for key, day in zip(silver[feed.key].to_pylist(), event_dates)
            if day and day >= CUT_OFF
        }
        raw_rows = as_tuples(run_sql(medium_fleet, f"FROM {feed.name}"))
        tables[feed.name] = [row for row in raw_rows if row[0] not in future_keys]
    archive_dir = write_archive(tmp_path_factory.mktemp("past"), **tables)
    return run_queries_concurrently(
        spark,
        archive_dir,
        maintenance_risk_model,
        remaining_life_model,
        issue_type_model,
    )


def test_risk_model_meets_minimum_auc_on_holdout(results):
    predictions = results[maintenance_risk_model]
    assert len(predictions) >= 1000
    assert area_under_roc(predictions.label, predictions.risk) >= 0.75


def test_remaining_life_model_beats_median_baseline(results):
    predictions = results[remaining_life_model]
    baseline_mae = (
        (predictions.actual_days - predictions.actual_days.median()).abs().mean()
    )
    assert (
        predictions.actual_days - predictions.predicted_days
    ).abs().mean() <= 0.9 * baseline_mae


def test_labels_match_maintenance_logs(results, medium_fleet):
    summary = run_reference_sql(medium_fleet, "machine_day_summary").to_pylist()
    repair_keys = {
        (row["machine_id"], row["day"]) for row in summary if row["maintenance_events"]
    }
    holdout_keys = [
        (row["machine_id"], row["day"])
        for row in summary
        if row["readings"] and row["day"] >= HOLDOUT_START
    ]

    def get_days_to_repair(machine_id, day):
        return next(
            (
                offset
                for offset in range(1, 10)
                if (machine_id, day + timedelta(offset)) in repair_keys
            ),
            10,
        )

    expected_labels = [
        (*key, get_days_to_repair(*key) <= 3)
        for key in holdout_keys
        if key[1] <= date(2024, 4, 4)
    ]
    assert_same_rows(
        results[maintenance_risk_model].drop(columns="risk").values, expected_labels
    )
    expected_remaining_life = [
        (*key, get_days_to_repair(*key))
        for key in holdout_keys
        if key[1] <= date(2024, 3, 28)
    ]
    assert_same_rows(
        results[remaining_life_model].drop(columns="predicted_days").values,
        expected_remaining_life,
    )


def test_issue_type_model_meets_minimum_accuracy(results):
    predictions = results[issue_type_model].dropna(subset="issue_type")
    assert len(predictions) >= 200
    assert (predictions.issue_type == predictions.predicted_issue).mean() >= 0.55


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (maintenance_risk_model, ["machine_id", "day", "risk"]),
        (remaining_life_model, ["machine_id", "day", "predicted_days"]),
        (issue_type_model, ["log_id", "predicted_issue"]),
    ],
)
def test_predictions_have_no_future_data_leakage(
    results, results_without_the_future, query, columns
):
    pre_cutoff = results_without_the_future[query][columns]
    assert len(pre_cutoff) > 50
    assert_same_rows(
        pre_cutoff.values,
        results[query].merge(pre_cutoff[columns[:-1]])[columns].values,
        tolerance=1e-6,
    )


def test_risk_contributions_are_ranked_and_additive_in_log_odds(results):
    by_machine = (
        results[maintenance_risk_reasons]
        .sort_values("reason_rank")
        .groupby("machine_id")
    )
    assert by_machine.signal.agg(set).tolist() == [set(SIGNALS)] * by_machine.ngroups
    assert by_machine.contribution.is_monotonic_decreasing.all()
    risk = by_machine.risk.first()
    assert np.ptp(np.log(risk / (1 - risk)) - by_machine.contribution.sum()) < 1e-9


def test_mode_clusters_have_low_variance_and_are_ordered_by_rpm(results, medium_fleet):
    readings = (
        run_reference_sql(medium_fleet, "silver_sensor")
        .to_pandas()
        .dropna(subset=["machine_id", *CHANNELS])
    )
    readings = readings.set_index("reading_id")[["machine_id", *CHANNELS]]
    z_scores = readings.groupby("machine_id").transform(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    modes = results[operating_modes].set_index("reading_id").operating_mode
    assert sorted(modes.index) == sorted(z_scores.index)
    clusters = z_scores.fillna(0).groupby(modes)
    assert clusters.rpm.mean().sort_values().index.tolist() == [0, 1, 2]
    assert ((z_scores - clusters.transform("mean")) ** 2).sum().sum() <= 0.5 * (
        z_scores**2
    ).sum().sum()


def test_production_forecast_beats_per_machine_mean_baseline(results, medium_fleet):
    daily_production = (
        run_reference_sql(medium_fleet, "daily_production")
        .to_pandas()
        .dropna()
        .query("units_produced > 0")
    )
    machine_means = (
        daily_production[daily_production.date < LAST_WEEK_START]
        .groupby("machine_id")
        .units_produced.mean()
    )
    assert len(results[production_forecast]) == 7 * len(machine_means)
    with_actuals = results[production_forecast].dropna(subset="actual_units")
    baseline_mae = (
        (with_actuals.actual_units - with_actuals.machine_id.map(machine_means))
        .abs()
        .mean()
    )
    assert (
        with_actuals.actual_units - with_actuals.forecast_units
    ).abs().mean() <= 0.6 * baseline_mae


def test_phases_cover_all_readings_and_degrading_phases_end_in_repairs(
    results, medium_fleet
):
    phases = results[sensor_change_points]
    assert (
        phases.readings.sum()
        == run_reference_sql(medium_fleet, "dated_readings").num_rows
    )
    logs = run_reference_sql(medium_fleet, "dated_logs").to_pylist()
    repair_keys = {(row["machine_id"], row["maintenance_date"].date()) for row in logs}
    phase_ends = phases.query("state == 'degrading'")[["machine_id", "last_day"]].values
    ends_in_repair = [
        any((machine_id, day + timedelta(offset)) in repair_keys for offset in (0, 1))
        for machine_id, day in phase_ends
    ]
    assert len(ends_in_repair) > 100 and np.mean(ends_in_repair) > 0.75


def test_change_points_distinguish_wear_from_load_changes_and_spikes(spark, archive):
    def simulate_reading(reading_id: int) -> tuple:
        day = reading_id // 6
        rpm = 600 + 100 * (reading_id % 6) + (300 if 5 <= reading_id // 6 < 9 else 0)
        vibration = rpm / 500 + 0.3 * max(day - 24, 0) + (3 if reading_id == 80 else 0)
        return make_reading(
            reading_id,
            time=datetime(2024, 3, 1) + timedelta(hours=4 * reading_id),
            vibration=vibration,
            rpm=rpm,
        )

    phases_df = sensor_change_points(
        spark,
        archive(
            sensor_readings=[simulate_reading(reading_id) for reading_id in range(180)]
        ),
    )
    expected = [
        ("steady", date(2024, 3, 1), None),
        ("degrading", date(2024, 3, 26), "vibration"),
    ]
    assert_same_rows(
        phases_df.select("state", "first_day", "leading_channel"), expected
    )


@pytest.fixture(scope="module")
def clockwork_fleet(tmp_path_factory) -> str:
    """Build an archive of ten machines that are repaired every tenth day, after three days of wear.

    Wear raises temperature for odd machine IDs and vibration for even ones. Machine n produces 100 + n units
    a day at weekends and twice as many on weekdays. The invalid values are synthetic.
    """
    readings = [make_reading(-1, None), make_reading(-2, 1, "junk", "ERR")]
    logs = [log(-1, 1, None)]
    records = [record(-1, None)]
    for row_id, (machine_id, day_offset) in enumerate(product(range(10), range(63))):
        day = datetime.combine(PERIOD_START + timedelta(days=day_offset), time())
        days_to_repair = (machine_id - day_offset) % 10
        wear = max(4 - days_to_repair, 0) if days_to_repair else 0
        channel_values = (
            {"temperature": 70 + 6 * wear}
            if machine_id % 2
            else {"vibration": 2 + 0.6 * wear}
        )
        readings += [
            make_reading(
                row_id, machine_id, day + timedelta(hours=12), **channel_values
            )
        ] * 2
        records.append(
            record(
                row_id,
                machine_id,
                day,
                (100 + machine_id) * (2 if day.weekday() < 5 else 1),
                0,
            )
        )
        if not days_to_repair:
            logs.append(
                log(
                    row_id,
                    machine_id,
                    day,
                    "overheating" if machine_id % 2 else "bearing_wear",
                )
            )
    tables = {
        "sensor_readings": readings,
        "maintenance_logs": logs,
        "production_output": records,
    }
    return write_archive(
        tmp_path_factory.mktemp("clockwork"),
        machines=list(map(machine, range(10))),
        **tables,
    )


def test_periodic_fleet_is_predicted_exactly(spark, clockwork_fleet):
    outputs = run_queries_concurrently(
        spark,
        clockwork_fleet,
        issue_type_model,
        remaining_life_model,
        production_forecast,
    )
    issues, remaining_life, forecast = outputs.values()
    assert len(issues) == 21 and issues.issue_type.equals(issues.predicted_issue)
    assert (remaining_life.actual_days == remaining_life.predicted_days)[
        remaining_life.actual_days <= 3
    ].all()
    assert len(forecast) == 70 and np.allclose(
        forecast.actual_units, forecast.forecast_units
    )


def test_saved_model_is_evaluated_and_reused_for_worklist(spark, clockwork_fleet, lake):
    predictions_df = maintenance_risk_model(spark, clockwork_fleet, lake)
    assert_same_rows(
        quality_table(lake, RISK_MODEL).read().select("rows", "area_under_roc"),
        [(predictions_df.count(), 1.0)],
    )
    worklist = (
        maintenance_worklist(spark, clockwork_fleet, lake, top=3)
        .orderBy("priority")
        .collect()
    )
    assert {row.machine_id for row in worklist} == {3, 4, 5}
    assert worklist == sorted(
        worklist, key=lambda row: -row.risk * 2 * (100 + row.machine_id)
    )
    assert {row.machine_id: row.main_signal for row in worklist}[
        3
    ] == "temperature_wear"
    assert model_table(lake, RISK_MODEL).version().number == 1


def test_canonical_label_is_most_frequent_spelling(spark):
    logs_df = spark.range(200).selectExpr(
        "decode(id, 0, 'WEAR ', 1, 'heat', 2, NULL, 'Wear')"
    )
    assert get_canonical_labels(logs_df.toDF("issue_type")) == {
        "heat": "heat",
        "wear": "Wear",
    }


def test_issue_type_model_predicts_rare_separable_class(spark, archive):
    readings, logs = [], []
    for machine_id in range(1002):
        repair_date = datetime(2024, 3, 10 if machine_id < 1000 else 25)
        is_rare = machine_id % 200 == 0
        logs.append(
            log(machine_id, machine_id, repair_date, "leak" if is_rare else "wear")
        )
        for days_before in range(1, 6):
            fault_values = {"pressure": 130} if is_rare else {"vibration": 3}
            overrides = fault_values if days_before < 3 else {}
            readings.append(
                make_reading(
                    10 * machine_id + days_before,
                    machine_id,
                    repair_date - timedelta(days_before),
                    **overrides,
                )
            )
    predictions_df = issue_type_model(
        spark, archive(sensor_readings=readings, maintenance_logs=logs)
    )
    assert_same_rows(
        predictions_df.select("log_id", "predicted_issue"),
        [(1000, "leak"), (1001, "wear")],
    )


@pytest.mark.parametrize("fit", [operating_modes, weibull_life_fit])
def test_fit_warns_if_not_converged_within_max_steps(spark, small_fleet, fit):
    with pytest.warns(NotConverged):
        fit(spark, small_fleet, max_steps=1)


def test_no_phase_spans_a_long_gap(spark, archive):
    days = [datetime(2000, 1, 1), *[datetime(2024, 3, day) for day in (1, 5, 10)]]
    phases_df = sensor_change_points(
        spark,
        archive(
            sensor_readings=[make_reading(n, time=day) for n, day in enumerate(days)]
        ),
    )
    expected_spans = [
        (first.date(), last.date())
        for first, last in ((days[0], days[0]), days[1:3], (days[3], days[3]))
    ]
    assert_same_rows(phases_df.select("first_day", "last_day"), expected_spans)


def test_modes_are_relative_to_each_machine(spark, archive):
    cases = list(enumerate(product([1, 10], range(3), range(4))))
    rows = [
        make_reading(row_id, scale, None, *[scale * (20 * load + noise)] * 4)
        for row_id, (scale, load, noise) in cases
    ]
    modes_df = operating_modes(
        spark,
        archive(
            sensor_readings=[*rows, make_reading(-1, None), make_reading(-2, rpm="ERR")]
        ),
    )
    assert_same_rows(
        modes_df, [(row_id, scale, load) for row_id, (scale, load, _) in cases]
    )


@pytest.fixture
def fleet_without_history(archive) -> str:
    day = datetime(2024, 3, 20)
    return archive(
        sensor_readings=[make_reading(1, 1, day, None, None, None, None)],
        maintenance_logs=[log(1, 2, day)],
    )


@pytest.mark.parametrize(
    "fleet", ["awkward_fleet", "fleet_without_history", "empty_fleet"]
)
def test_predictions_stay_in_range_on_any_input(request, spark_at_scale, fleet):
    valid_ranges = {
        maintenance_risk_model: ("risk", 0, 1),
        maintenance_risk_reasons: ("contribution", -100, 100),
        maintenance_worklist: ("priority", 1, 10),
        remaining_life_model: ("predicted_days", 1, 10),
        operating_modes: ("operating_mode", 0, 2),
        production_forecast: ("forecast_units", 0, 1e9),
        sensor_change_points: ("phase", 1, 100),
    }
    outputs = run_queries_concurrently(
        spark_at_scale, request.getfixturevalue(fleet), *valid_ranges, issue_type_model
    )
    for query, (column, low, high) in valid_ranges.items():
        assert outputs[query][column].between(low, high).all(), query.__name__
    assert (
        outputs[maintenance_risk_model].empty
        == outputs[issue_type_model].empty
        == (fleet == "empty_fleet")
    )
    assert (
        outputs[issue_type_model].predicted_issue.notna() == (fleet == "awkward_fleet")
    ).all()
