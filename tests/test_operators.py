"""Test the skew-safe operators against plain Python implementations, on data with one hot key."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, row_number

from millwright.operators.as_of import as_of_join
from millwright.operators.iteration import NotConverged, iterate_until_converged
from millwright.operators.joins import lookup_join
from millwright.operators.recurrences import exponential_average, floored_running_sum
from millwright.operators.series import MIN_SLICE_ROWS_SETTING, Series
from millwright.operators.trailing import (
    count_of,
    min_of,
    sum_of,
    with_trailing_aggregates,
    trailing_totals_for_probes,
)
from tests.comparing import assert_same_rows


def make_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate (key, second, id, value) tuples sorted by second and id.

    Most rows have key 1, and about a third of all rows share the same second.
    """
    rng = random.Random(seed)

    def make_row(row_id: int) -> tuple:
        second = rng.choice([7, rng.randrange(-60, 60), rng.randrange(-60, 60)])
        value = rng.choice([None, *[float(rng.randrange(-9, 10))] * 3])
        return (
            rng.choice([1] * 12 + [2] * 3 + [None] * 4 + [rng.randrange(3, 20)]),
            second,
            row_id,
            value,
        )

    return sorted(map(make_row, range(count)), key=lambda row: row[1:3])


ROWS = make_skewed_rows(1500, seed=1)
MARKS = make_skewed_rows(60, seed=2)


def make_dataframe(spark, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["key", "second", "id", "value"])
    )


def make_series(spark, rows) -> Series:
    return Series.of(make_dataframe(spark, rows), "key", ["second", "id"])


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def test_hot_key_is_split_within_a_single_second(spark_at_scale):
    series = make_series(spark_at_scale, ROWS)
    ranked_df = series.with_columns(place=row_number().over(series.window)).rows
    assert ranked_df.agg(F.max("place")).first()[0] < len(ROWS) / 16


def test_slice_boundaries_support_any_string_key_and_timestamp(spark_at_scale):
    times = ["0001-01-01", "1582-10-10", "2024-03-01", "9999-12-31"]
    df = spark_at_scale.range(200).select(
        "id",
        explode(lit(['a"b', "", "😀", "\uffee", None])).alias("key"),
        expr(
            f"timestamp_micros(unix_micros(timestamp(array{tuple(times)}[id DIV 50])) + id) AS time"
        ),
    )
    series = (
        Series.of(df, "key", ["time"])
        .running_sum(place=lit(1))
        .overall(size=F.count("*"))
    )
    assert series.slice_count > 20
    assert_same_rows(series.rows.selectExpr("place - id", "size"), [(1, 200)] * 1000)


def test_planning_scales_to_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    series = Series.of(
        session.range(40_000).selectExpr("id", "1 AS key", "double(id) AS value"),
        "key",
        ["id"],
    )
    assert series.slice_count > 15_000
    averaged_df = exponential_average(series, "value", 0.001, "average").rows.select(
        "id", "average"
    )
    assert_same_rows(
        averaged_df,
        [(row_id, row_id - 999 * (1 - 0.999**row_id)) for row_id in range(40_000)],
    )


def test_running_values_carry_across_slices(session):
    series = (
        make_series(session, ROWS)
        .running_sum(total=coalesce("value", lit(0.0)))
        .overall(size=F.count("*"))
        .reversed()
        .previous(upcoming=col("value"))
    )
    rows_by_key = defaultdict(list)
    for key, _, row_id, value in ROWS:
        rows_by_key[key].append((row_id, value))
    expected = [
        (
            row_id,
            sum(value or 0.0 for _, value in rows[: index + 1]),
            len(rows),
            next((value for _, value in rows[index + 1 :] if value is not None), None),
        )
        for rows in rows_by_key.values()
        for index, (row_id, _) in enumerate(rows)
    ]
    assert_same_rows(series.rows.select("id", "total", "size", "upcoming"), expected)


@pytest.mark.parametrize("weight", [0.01, 0.2, 1.0])
def test_exponential_average(session, weight):
    rows = [row for row in ROWS if row[3] is not None]
    state = {}
    expected = []
    for key, _, row_id, value in rows:
        state[key] = weight * value + (1 - weight) * state.get(key, value)
        expected.append((row_id, state[key]))
    averaged = exponential_average(
        make_series(session, rows), "value", weight, "average"
    )
    assert_same_rows(averaged.rows.select("id", "average"), expected)


def test_floored_running_sum(session):
    rows = [row for row in ROWS if row[3] is not None]
    state = defaultdict(float)
    expected = []
    for key, _, row_id, value in rows:
        state[key] = max(state[key] + value, 0.0)
        expected.append((row_id, state[key]))
    assert_same_rows(
        floored_running_sum(
            make_series(session, rows), col("value"), "sum"
        ).rows.select("id", "sum"),
        expected,
    )


def test_as_of_join_returns_latest_match_even_if_value_is_null(session):
    def get_latest_value(key, second):
        values = [
            row[3]
            for row in MARKS
            if key is not None and row[0] == key and row[1] <= second
        ]
        return values[-1] if values else None

    order_by = ("second", "id")
    joined_df = as_of_join(
        make_dataframe(session, ROWS),
        make_dataframe(session, MARKS),
        "key",
        order_by,
        order_by,
        col("value"),
        "found",
    )
    assert_same_rows(
        joined_df.select("id", "found"),
        [(row_id, get_latest_value(key, second)) for key, second, row_id, _ in ROWS],
    )


@pytest.mark.parametrize("period", [1, 7, 500])
def test_trailing_aggregates(spark, period):
    events, probes = (
        [row for row in rows if row[0] is not None] for rows in (ROWS, MARKS)
    )
    aggregates = {
        "count": count_of(lit(True)),
        "sum": sum_of(col("value")),
        "least": min_of(col("value")),
    }

    def compute_expected(key, second, row_id, _):
        window_values = [
            event[3]
            for event in events
            if event[0] == key and second - period <= event[1] < second
        ]
        non_null_values = [value for value in window_values if value is not None]
        return (
            row_id,
            len(window_values),
            float(sum(non_null_values)),
            min(non_null_values, default=None),
        )

    event_agg_df = with_trailing_aggregates(
        make_dataframe(spark, events), "key", period, aggregates
    )
    assert_same_rows(
        event_agg_df.select("id", *aggregates),
        [compute_expected(*event) for event in events],
    )
    probe_agg_df = trailing_totals_for_probes(
        make_dataframe(spark, probes),
        make_dataframe(spark, events),
        "key",
        period,
        aggregates,
    )
    assert_same_rows(
        probe_agg_df.select("id", *aggregates),
        [compute_expected(*probe) for probe in probes],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_plain_join(session, how):
    fact_df = make_dataframe(session, ROWS)
    dimension_df = session.range(1, 9).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        lookup_join(fact_df, dimension_df, ["key"], "id", how),
        fact_df.join(dimension_df, "key", how),
    )


@pytest.mark.parametrize(("max_steps", "expected"), [(1, [1, 1, 4]), (3, [1, 1, 1])])
def test_iteration_stops_at_convergence_or_max_steps(
    spark, recwarn, max_steps, expected
):
    initial_df = spark.sql("SELECT explode(array(1L, 2L, 8L)) AS n")
    halved_df = iterate_until_converged(
        initial_df, lambda df: df.selectExpr("n DIV 2 AS n"), col("n") == 1, max_steps
    )
    assert_same_rows(halved_df, zip(expected))
    assert any(warning.category is NotConverged for warning in recwarn) == (
        max_steps == 1
    )
