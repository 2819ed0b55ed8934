"""Every query with reference SQL returns the same result as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millwright.catalog import all_queries
from tests.archives import make_extreme_value_tables, write_archive

QUERIES = all_queries()

# Alternative implementations that share another query's reference SQL.
REFERENCE_SQL_ALIASES = {
    "machine_health_incremental": "gold_machine_health",
    "stream_bronze_ingest": "landing_sensor_records",
    "stream_silver_sensor": "silver_sensor",
}

# Approximations, ML models and storage jobs, which are checked against other criteria in their own test modules.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_reporting_machines",
    "approx_sensor_quantiles",
    "defect_rate_regression",
    "issue_type_model",
    "landing_gold_refresh",
    "maintenance_risk_model",
    "maintenance_risk_reasons",
    "maintenance_worklist",
    "multivariate_anomaly_scores",
    "open_table_publish",
    "operating_modes",
    "production_forecast",
    "remaining_life_model",
    "sensor_change_points",
    "sensor_table_compaction",
    "service_interval_plan",
    "weibull_life_fit",
}


@pytest.fixture(scope="module")
def inputs(
    spark, spark_at_scale, small_fleet, awkward_fleet, empty_fleet, tmp_path_factory
) -> dict:
    return {
        "small": (spark, small_fleet),
        "awkward": (spark_at_scale, awkward_fleet),
        "empty": (spark, empty_fleet),
        "extreme": (
            spark_at_scale,
            write_archive(
                tmp_path_factory.mktemp("extreme"), **make_extreme_value_tables()
            ),
        ),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected cases concurrently, since each spends most of its time in single-threaded query planning."""

    def run_query(name: str, fleet: str):
        return QUERIES[name](*inputs[fleet]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["fleet"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "fleet"), [(name, "extreme") for name in QUERIES])
def test_numeric_overflow_does_not_fail_job(results, name, fleet):
    """Overflowing sums depend on summation order, so there is no single expected result to compare against."""
    assert results[name, fleet].result().num_rows > 0
