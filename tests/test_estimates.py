"""Compare approximate aggregates with exact results, and fitted parameters with NumPy references."""

from datetime import datetime

import numpy as np
import pytest

from millwright.models.by_machine_type import (
    defect_rate_regression,
    multivariate_anomaly_scores,
)
from millwright.quality.arrivals import approx_reporting_machines
from millwright.reliability.lifetimes import fit_weibull, weibull_life_fit
from millwright.reliability.service_intervals import (
    ROUTINE_SERVICE,
    service_interval_plan,
    with_optimal_interval,
)
from millwright.settings import DAY
from millwright.signals.levels import approx_sensor_quantiles
from tests.archives import log, machine, make_reading
from tests.comparing import as_tuples, assert_same_rows, run_reference_sql, run_sql

SESSION_FIXTURES = {
    "small_fleet": "spark",
    "awkward_fleet": "spark_at_scale",
    "empty_fleet": "spark",
}


@pytest.fixture(params=SESSION_FIXTURES)
def inputs(request):
    return request.getfixturevalue(
        SESSION_FIXTURES[request.param]
    ), request.getfixturevalue(request.param)


def reference_rows_by_machine_type(archive_dir: str, query_name: str):
    """Yield each registered machine type with its rows from the reference SQL result."""
    reference_pdf = run_reference_sql(archive_dir, query_name).to_pandas()
    if "machine_type" not in reference_pdf:
        reference_pdf = reference_pdf.merge(
            run_reference_sql(archive_dir, "silver_machines").to_pandas(),
            on="machine_id",
        )
    for machine_type, group in reference_pdf.groupby("machine_type", dropna=False):
        yield (machine_type if isinstance(machine_type, str) else None), group


def weibull_by_bisection(
    durations: np.ndarray, uncensored: np.ndarray
) -> tuple[float, float]:
    log_durations = np.log(durations / durations.max())
    low = 1e-3
    high = 1e9
    for _ in range(200):
        shape = np.sqrt(low * high)
        powers = np.exp(shape * log_durations)
        shape_too_small = (
            np.average(log_durations, weights=powers) - log_durations[uncensored].mean()
            < 1 / shape
        )
        low, high = (shape, high) if shape_too_small else (low, shape)
    return shape, durations.max() * (powers.sum() / uncensored.sum()) ** (1 / shape)


def test_approx_distinct_counts_are_within_five_percent(inputs):
    exact_counts_sql = """
        SELECT level, IF(level = 'all', NULL, date_trunc(replace(level, 'all', 'day'), received_at)::DATE),
               count(*), count(DISTINCT machine_id), count(DISTINCT reading_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS level FROM sensor_readings)
        GROUP BY ALL"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in as_tuples(run_sql(inputs[1], exact_counts_sql))
    }
    assert {
        row[:3]: row[3:] for row in as_tuples(approx_reporting_machines(*inputs))
    } == expected


def test_weibull_fit_converges_for_low_and_high_variance_durations(spark):
    seconds_by_type = {
        "clockwork": [604_800, 604_801, 604_800],
        "erratic": [1, 2, 700_000_000],
    }
    durations_df = spark.createDataFrame(
        [
            (machine_type, duration, True)
            for machine_type, durations in seconds_by_type.items()
            for duration in durations
        ],
        "machine_type string, seconds long, ended boolean",
    )
    fits = {
        machine_type: weibull_by_bisection(np.array(durations) / DAY, np.full(3, True))
        for machine_type, durations in seconds_by_type.items()
    }
    assert_same_rows(
        fit_weibull(durations_df),
        [(machine_type, 3, 0, *fit) for machine_type, fit in fits.items()],
        tolerance=1e-7,
    )


def test_anomaly_score_is_null_for_types_with_few_readings_or_redundant_channels(
    spark, archive
):
    values_by_type = {
        "few": [(n, n * n % 7, n**3 % 11, n**4 % 13) for n in range(9)],
        "constant": [(n, n * n % 7, n**3 % 11, 0.1) for n in range(20)],
        "collinear": [(n, n * n % 7, n**3 % 11, 0.3 * n) for n in range(20)],
    }
    machines = [
        machine(machine_id, machine_type)
        for machine_id, machine_type in enumerate(values_by_type)
    ]
    rows = [
        make_reading(100 * machine_id + index, machine_id, None, *values)
        for machine_id, readings in enumerate(values_by_type.values())
        for index, values in enumerate(readings)
    ]
    scores_df = multivariate_anomaly_scores(
        spark, archive(machines=machines, sensor_readings=rows)
    )
    assert_same_rows(
        scores_df.select("score", "is_outlier"), [(None, False)] * len(rows)
    )


def test_service_interval_minimises_downtime_rate(spark):
    cases = [(2.5, 20.0, 1.0, 8.0), (1.3, 9.0, 2.0, 9.0), (40.0, 7.0, 1.0, 2.0)]
    cases += [(0.8, 20.0, 1.0, 8.0), (3.0, 5.0, 4.0, 4.0)]
    columns = ["shape", "scale_days", "service_hours", "repair_hours"]
    params_df = spark.createDataFrame([*cases, (2.0, 9.0, None, 1.0)], columns)
    actual = {
        row[:4]: row[4:] for row in as_tuples(with_optimal_interval(params_df, 365))
    }
    assert actual[2.0, 9.0, None, 1.0] == (None, None)
    step, days = 1e-4, np.arange(1, 3_650_001) * 1e-4
    for shape, scale, service_hours, repair_hours in cases:
        survival = np.exp(-((days / scale) ** shape))
        midpoint_survival = np.exp(-(((days - step / 2) / scale) ** shape))
        rates = (service_hours * survival + repair_hours * (1 - survival)) / (
            np.cumsum(midpoint_survival) * step
        )
        expected_interval = days[rates.argmin()] if rates.min() < rates[-1] else 365
        interval, rate = actual[shape, scale, service_hours, repair_hours]
        assert (interval, rate) == (
            pytest.approx(expected_interval, abs=1e-3),
            pytest.approx(rates.min(), rel=1e-7),
        )


def test_interval_ended_only_by_routine_service_is_censored(spark, archive):
    events = [
        (1, "wear", 9),
        (4, None, 3),
        (9, ROUTINE_SERVICE, 1),
        (16, ROUTINE_SERVICE, 0),
        (16, "wear", 6),
    ]
    logs = [
        log(log_id, 1, datetime(2024, 3, day), *details)
        for log_id, (day, *details) in enumerate(events)
    ]
    plan_df = service_interval_plan(
        spark, archive(machines=[machine(1, None)], maintenance_logs=logs)
    )
    expected_fit = weibull_by_bisection(
        np.array([3.0, 5, 7, 23]), np.array([True, False, True, False])
    )
    assert_same_rows(
        plan_df.select(plan_df.columns[:5]),
        [(None, *expected_fit, 1.0, 6.0)],
        tolerance=1e-7,
    )
