"""Test the CLI usage documented in the README. All file contents are synthetic."""

import pytest

from millwright import Lake
from millwright.catalog import all_queries
from millwright.cli import main
from millwright.schemas import FEEDS, SENSOR
from tests.archives import SENSOR_HEADER
from tests.comparing import assert_same_rows

RECORDS = {
    "machines": ["1,lathe,North,,2020-01-01"],
    "sensor_readings": [
        "1,1,01/03/2024 10:00,85,2,100,900",
        "2,1,2024-03-01T11:00:00,95,ERR,100,900",
    ],
    "maintenance_logs": ['1,1,03-02-2024 08:00:00,overheating,2.5,"fan\nreplaced"'],
    "production_output": ["1,1,2024-03-01,400,4", "2,1,2024-03-02,,"],
}


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("csv")
    for feed in FEEDS:
        (source_dir / feed.file_name).write_text(
            "\n".join([",".join(feed.source_columns), *RECORDS[feed.name]])
        )
    return source_dir


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory) -> Lake:
    base_dir = tmp_path_factory.mktemp("lake")
    run(
        "run",
        "--source",
        source,
        "--unstamped",
        "--base",
        base_dir,
        "--format",
        "orc",
        "--temperature",
        80,
    )
    return Lake(spark, str(base_dir))


@pytest.fixture
def arrived(tmp_path):
    (tmp_path / "arrived" / SENSOR.name).mkdir(parents=True)
    (tmp_path / "arrived" / SENSOR.name / "new.csv").write_text(
        f"{SENSOR_HEADER}\n3,1,,70,2,100,900\nbroken\n"
    )
    return tmp_path / "arrived"


def test_list_describes_every_query(capsys):
    run("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_preview_shows_inferred_types(spark, source, capsys):
    run("preview", "sensor_readings", "--source", source)
    stdout = capsys.readouterr().out
    assert "temperature: integer" in stdout and "vibration: string" in stdout


def test_run_applies_format_and_threshold_options(built):
    anomalies = built.table("gold", "sensor_anomalies")
    assert (anomalies.read().count(), anomalies.version().table_format) == (2, "orc")


def test_layers_run_individually(lake, source, capsys):
    run("bronze", "--source", source, "--unstamped", "--base", lake.base)
    for command in ("silver", "gold", "inventory"):
        run(command, "--base", lake.base)
    run("show", "gold/machine_health", "--base", lake.base)
    assert "overheating" in capsys.readouterr().out


def test_sql_queries_stored_tables(built, capsys):
    run(
        "sql",
        "SELECT manufacturer || downtime_percentage FROM gold_machine_health",
        "--base",
        built.base,
    )
    assert "Unknown50.00" in capsys.readouterr().out


def test_query_accepts_parameters_and_stores_result(built):
    run(
        "query",
        "days_since_maintenance",
        "--base",
        built.base,
        "--set",
        "as_of=2024-03-12",
    )
    assert (
        built.table("reports", "days_since_maintenance")
        .read()
        .first()
        .days_since_maintenance
        == 10
    )
    with pytest.raises(SystemExit, match="it takes: as_of"):
        run(
            "query",
            "days_since_maintenance",
            "--base",
            built.base,
            "--set",
            "day=2024-03-12",
        )


def test_export_never_overwrites(spark, built, tmp_path):
    args = [
        "export",
        "gold/machine_health",
        "--base",
        built.base,
        "--to",
        tmp_path / "copy",
    ]
    run(*args)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*args)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "copy")),
        built.table("gold", "machine_health").read(),
    )


def test_incoming_files_are_ingested_once_across_batch_and_streaming(lake, arrived):
    run("land", "--files", arrived, "--base", lake.base)
    run("stream", "csv_ingest", "--inbox", arrived, "--base", lake.base)
    run("compact", "audit/loaded_files", "--base", lake.base)
    assert_same_rows(
        lake.table("audit", "loaded_files").read().select("accepted", "quarantined"),
        [(1, 1)],
    )


def test_incoming_files_merge_into_silver(lake, arrived):
    run("merge", "--files", arrived, "--base", lake.base)
    assert_same_rows(
        lake.table("silver", "sensor").read().select("reading_id", "source_file"),
        [(3, "new.csv")],
    )
