"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.definitions import build_sql_query


def run_sql(archive: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(archive).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(archive: str, name: str) -> pa.Table:
    """Run the named reference SQL query against an archive."""
    return run_sql(archive, build_sql_query(name))


def as_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to tuples, with timestamps as naive UTC regardless of the local time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, pa.Table):
        return [tuple(row) for row in table]
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def _rows_close(actual_row: tuple, expected_row: tuple, tolerance: float) -> bool:
    return all(
        (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(actual, float) and isinstance(expected, float)
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row, strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not determine the row order."""
    exact_key = [
        (
            (1, value)
            if value is not None and not isinstance(value, float)
            else (0, value is None)
        )
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
