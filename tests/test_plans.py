"""Test the physical plan properties that let jobs scale to large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from millwright import Fleet, Lake
from millwright.operators.joins import lookup_join
from millwright.operators.trailing import (
    count_of,
    with_trailing_aggregates,
    trailing_totals_for_probes,
)
from millwright.plans.gold import compute_gold_rows
from millwright.plans.incremental import sensor_daily_backfill
from millwright.plans.landing import landing_sensor_records
from millwright.plans.silver import silver_layer_run
from millwright.reliability import around_repairs, downtime
from millwright.reports.anomalies import top_risk_machines
from millwright.signals import coverage, drift, runs
from millwright.streaming.alerts import match_alerts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def silver_lake(spark, awkward_fleet) -> str:
    lake = Lake.temporary(spark)
    silver_layer_run(spark, awkward_fleet, lake)
    return lake.base


def test_partial_deduplication_runs_before_single_shuffle(
    spark, awkward_fleet, plan_of
):
    plan = plan_of(Fleet(spark, awkward_fleet).readings)
    assert plan.count(") Exchange") == 1
    assert plan.index("row_number(), 1, Partial") < plan.index(") Exchange")


def test_threshold_filters_are_pushed_down_and_unused_columns_pruned(
    spark, silver_lake, plan_of
):
    plan = plan_of(compute_gold_rows(Fleet(spark, silver_lake), "sensor_anomalies"))
    assert (
        "PushedFilters: [Or(Or(GreaterThan(temperature,90.0),GreaterThan(vibration,4.0))"
        in plan
    )
    assert "rpm" not in plan and ") Exchange" not in plan


def test_machines_table_is_broadcast_only_when_small_enough(
    spark, spark_at_scale, silver_lake, plan_of
):
    assert "BroadcastHashJoin" in plan_of(
        compute_gold_rows(Fleet(spark, silver_lake), "sensor_anomalies")
    )
    plan_at_scale = plan_of(
        compute_gold_rows(Fleet(spark_at_scale, silver_lake), "sensor_anomalies")
    )
    assert "Broadcast" not in plan_at_scale and "_salt" in plan_at_scale


@pytest.fixture
def skew_session(spark):
    """Return a session with auto-broadcast disabled and 8 KB AQE partition size and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_lookup_join_distributes_hot_key_with_large_dimension(skew_session):
    fact_df = skew_session.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    dimension_df = skew_session.range(50_000).selectExpr("id AS key", "id AS found")
    rows = (
        lookup_join(fact_df, dimension_df, ["key"], "id")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(rows) == 60_000 and all(
        row.found == (row.key if row.key < 50_000 else None) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 60_000 / 16


def task_skew_ratio(df) -> float:
    """Return the ratio of the largest partition's row count to the mean, assuming 32 partitions."""
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return 32 * max(partition_sizes.values()) / partition_sizes.total()


def test_salting_scales_with_partition_count_to_balance_extreme_skew(skew_session):
    fact_df = skew_session.range(0, 300_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id % 997, 0) AS key"
    )
    joined_df = lookup_join(fact_df, skew_session.range(997).toDF("key"), ["key"], "id")
    assert joined_df.count() == 300_000 and task_skew_ratio(joined_df) < 2


def test_partitions_stay_balanced_with_skew_on_one_machine_and_timestamp(skew_session):
    skewed_columns = [
        "IF(id % 3 = 0, 0, id % 4000 + 1) AS machine_id",
        "IF(id % 3 = 0, 7, id) AS second",
    ]
    readings_df = skew_session.range(0, 60_000, 1, 8).selectExpr(
        "id AS reading_id", *skewed_columns, "timestamp(second) AS time"
    )
    logs_df = skew_session.range(4001).selectExpr(
        "id AS log_id", "id AS machine_id", "timestamp(70000) AS time"
    )
    aggregates = {"count": count_of(lit(True))}
    for joined_df in (
        with_trailing_aggregates(readings_df, "machine_id", 60, aggregates),
        trailing_totals_for_probes(
            readings_df, readings_df, "machine_id", 60, aggregates
        ),
        match_alerts(readings_df, logs_df, lead=72 * 3600),
    ):
        assert joined_df.count() == 60_000 and task_skew_ratio(joined_df) < 2


def test_health_snapshot_shuffles_each_table_once(spark_at_scale, silver_lake, plan_of):
    assert (
        plan_of(
            compute_gold_rows(Fleet(spark_at_scale, silver_lake), "machine_health")
        ).count(") Exchange")
        == 4
    )


def test_landing_files_are_split_without_a_shuffle(spark, awkward_fleet, plan_of):
    plan = plan_of(landing_sensor_records(spark, awkward_fleet))
    assert "Exchange" not in plan and "EqualTo(feed,sensor_readings)" in plan


@pytest.mark.parametrize(
    "query",
    [
        around_repairs.readings_since_maintenance,
        around_repairs.warnings_before_maintenance,
        around_repairs.maintenance_effect,
        around_repairs.threshold_backtest,
        downtime.machine_availability,
        coverage.sensor_hourly_grid,
        drift.sensor_rolling_baseline,
        drift.vibration_smoothing,
        runs.stuck_sensor_runs,
    ],
)
def test_time_series_plans_avoid_quadratic_joins_and_python_udfs(
    spark_at_scale, silver_lake, plan_of, query
):
    plan = plan_of(query(spark_at_scale, silver_lake))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python", "InPandas")
        if node in plan
    ]
