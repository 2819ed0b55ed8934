"""Test plain table publishing, schema evolution, compaction and the quality gate."""

import csv
import io
from datetime import timedelta
from pathlib import Path

import pytest

from millwright import PlainLake
from millwright.plans.compaction import sensor_table_compaction
from millwright.plans.open_landing import bronze_schema_evolution, delivered_table
from millwright.plans.publication import PUBLISHED_COLUMNS, open_table_publish
from millwright.plans.refresh import landing_gold_refresh
from millwright.quality.gate import passed_table, silver_quality_gate
from millwright.schemas import MACHINES, SENSOR
from millwright.sources.tables import SchemaMismatch
from tests.archives import NOON, make_landing_file, log, machine, make_reading, record
from tests.comparing import as_tuples, assert_same_rows

DAY = timedelta(days=1)


def test_empty_tables_are_published_with_their_schema(spark, archive):
    column_metadata = as_tuples(
        open_table_publish(spark, archive(maintenance_logs=[log(1, time=None)]))
    )
    assert len(column_metadata) == sum(map(len, PUBLISHED_COLUMNS.values()))
    assert {
        (name, row_count)
        for _, name, _, _, row_count, _ in column_metadata
        if row_count
    } == {("maintenance", 1)}


def test_plain_table_cannot_overwrite_versioned_table(spark, lake):
    lake.table("gold", "numbers").replace(spark.range(1))
    with pytest.raises(SchemaMismatch, match="versioned"):
        PlainLake(spark, lake.base).table("gold", "numbers").replace(spark.range(2))


def test_schema_evolution_adds_columns_with_arbitrary_names(spark, archive, lake):
    contents = [
        "machine_id\nM1\nmachine_id",
        "A.`b c,machine_id,file_id,_file_id\nx,,7,8",
        "machine_id,,a\n1,2,3",
    ]
    files = [
        make_landing_file(file_id, text, "machines", NOON + file_id * DAY)
        for file_id, text in enumerate(contents)
    ]
    cells_df = bronze_schema_evolution(
        spark, archive(landing_files=files), lake
    ).select("column_name", "cell_value")
    assert_same_rows(
        cells_df,
        [("machine_id", "M1"), ("a.`b c", "x"), ("file_id", "7"), ("_file_id", "8")],
    )
    assert_same_rows(
        delivered_table(lake, MACHINES).read().select("file_id", "_file_id"),
        [(0, None), (1, "7")],
    )
    quarantined_df = (
        lake.table("quarantine", "as_delivered")
        .read()
        .select("file_id", "line_no", "reason")
    )
    assert_same_rows(
        quarantined_df, [(0, 3, "repeated_header"), (2, 2, "unusable_names")]
    )


def test_compaction_rewrites_only_fragmented_partitions_and_removes_old_files(
    spark, archive, lake
):
    rows = [
        make_reading(n, time=NOON if n % 2 else None, received=NOON + n * DAY)
        for n in range(10)
    ]
    report_df = sensor_table_compaction(
        spark, archive(sensor_readings=[*rows, make_reading(10, 2, NOON + DAY)]), lake
    )
    expected = [
        (None, 5, 1, True),
        (NOON.date(), 5, 1, True),
        ((NOON + DAY).date(), 1, 1, False),
    ]
    assert_same_rows(
        report_df.select("day", "readings", "files_after", "rewritten"), expected
    )
    assert len(list(Path(lake.base).rglob("*.parquet"))) == 3


def test_quality_gate_reports_all_violations_and_passes_valid_rows(
    spark, archive, lake
):
    one_second = timedelta(seconds=1)
    rows = [
        make_reading(1, temperature=-5, vibration=0),
        make_reading(2, 9, NOON + one_second, rpm=-1),
        make_reading(3, None, None),
    ]
    records = [
        record(4, units=5, defects=5),
        record(5, units=None),
        record(6, day="2019-12-31", units=0),
    ]
    archive_dir = archive(
        machines=[machine(1)], sensor_readings=rows, production_output=records
    )
    violations = [
        (2, "future,negative,unknown_machine"),
        (3, "undated,unknown_machine"),
    ]
    violations += [(6, "before_install,excess_defects")]
    assert_same_rows(
        silver_quality_gate(spark, archive_dir, lake).select("row_id", "faults"),
        violations,
    )
    assert_same_rows(passed_table(lake, SENSOR).read().select("reading_id"), [(1,)])
    assert ("sensor", "unknown_machine", 2) in as_tuples(
        lake.table("audit", "quality_gate").read()
    )
