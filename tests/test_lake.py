"""Tests for the read and write guarantees of lake tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millwright import Lake
from millwright.plans.compaction import compact
from millwright.quality.checks import QualityError, validate_constraints
from millwright.schemas import TEXT, schema
from millwright.sources.lake import IDS_PER_TASK
from millwright.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    briefly_staged,
    create_scratch_folder,
    stage,
)
from millwright.sources.tables import (
    RETAINED_VERSIONS,
    Batch,
    Partitioning,
    SchemaMismatch,
)

ID_RANGE_PARTITIONING = Partitioning.by_id_range("id", ids_per_range=10)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_earlier_versions_stay_readable(spark, tmp_path, table_format):
    table = Lake(spark, str(tmp_path), table_format).table("gold", "numbers")
    table.replace(spark.range(2))
    first_snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert [ids(first_snapshot_df), ids(table.read(version=2)), ids(table.read())] == [
        [0, 1],
        [10, 11],
        [0, 10, 11],
    ]
    assert all(path.endswith(table_format) for path in table.read().inputFiles())


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("gold", "numbers").read()


def test_failed_write_preserves_previous_version(spark, lake):
    table = lake.table("gold", "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk on fire'), id) AS id"
            )
        )
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize(
    ("values", "complaint"),
    [("1L, NULL", "1 null values"), ("1L, 1L, 1L", "2 repeated values")],
)
def test_failed_audit_blocks_publish(spark, lake, values, complaint):
    table = lake.table("silver", "numbers")
    invalid_df = spark.sql(f"SELECT explode(array({values})) AS id")
    with pytest.raises(QualityError, match=complaint):
        table.replace(
            invalid_df,
            audit=lambda written_df: validate_constraints(
                written_df, "numbers", ["id"], unique="id"
            ),
        )
    assert not table.exists()


def test_writes_must_match_declared_and_stored_schemas(spark, lake):
    with pytest.raises(SchemaMismatch, match="declared"):
        lake.table("gold", "numbers", schema(id=TEXT)).replace(spark.range(1))
    lake.table("gold", "numbers").replace(spark.range(1))
    with pytest.raises(SchemaMismatch, match="stored"):
        lake.table("gold", "numbers").replace(
            spark.range(1).withColumn("extra", lit(1))
        )


def test_append_is_idempotent_per_writer_and_batch(spark, lake):
    table = lake.table("gold", "numbers")
    for batch in (
        Batch("one", 0),
        Batch("one", 0),
        Batch("other", 0),
        Batch("one", 1),
        Batch("one", 0),
    ):
        table.append(spark.range(1), batch)
    assert table.read().count() == 3


def test_partition_overwrite_preserves_files_of_other_partitions(spark, lake):
    table = lake.table("gold", "numbers", partitioning=ID_RANGE_PARTITIONING)
    table.replace(spark.range(8, 12))
    unchanged_files = {
        file
        for file in table.read().inputFiles()
        if f"{ID_RANGE_PARTITIONING.label}=0/" in file
    }
    table.replace_partitions(["1"], spark.range(15, 16))
    assert ids(table.read()) == [8, 9, 15]
    assert set() < unchanged_files < set(table.read().inputFiles())


def test_id_ranges_scale_with_shuffle_partitions_for_new_tables_only(spark, lake):
    existing_table = lake.id_table("gold", "numbers", "id")
    existing_table.replace(spark.range(1))
    scaled_lake = Lake(spark.newSession(), lake.base)
    scaled_lake.spark.conf.set("spark.sql.shuffle.partitions", "50000")
    assert (
        scaled_lake.id_table("gold", "numbers", "id").partitioning
        == existing_table.partitioning
    )
    assert scaled_lake.id_table(
        "gold", "others", "id"
    ).partitioning == Partitioning.by_id_range("id", 50000 * IDS_PER_TASK)


@pytest.mark.parametrize("partitioning", [None, ID_RANGE_PARTITIONING])
def test_compaction_preserves_rows_and_applied_batches(spark, lake, partitioning):
    table = lake.table("gold", "numbers", partitioning=partitioning)
    for batch_id in range(3):
        table.append(
            spark.range(4 * batch_id, 4 * batch_id + 4), Batch("load", batch_id)
        )
    compact(lake.open("gold", "numbers"))
    assert (
        len(list(Path(lake.base).rglob("*.parquet")))
        == len(table.partitions())
        == (2 if partitioning else 1)
    )
    assert ids(table.read()) == list(range(12))
    assert table.has_applied(Batch("load", 2))


def test_version_expiry_removes_only_directories_written_by_this_application(
    spark, lake
):
    table = lake.table("gold", "numbers", partitioning=ID_RANGE_PARTITIONING)
    (other_app_dir := Path(table.path, "data", "write=v000000000-foreign")).mkdir(
        parents=True
    )
    table.replace(spark.range(9, 11))
    for _ in range(RETAINED_VERSIONS + 1):
        table.replace_partitions(["1"], spark.range(10, 11))
    assert (
        len(list(Path(table.path).rglob("*.parquet"))) == RETAINED_VERSIONS + 1
        and other_app_dir.exists()
    )
    assert ids(table.read(version=3)) == ids(table.read()) == [9, 10]


def test_append_must_match_existing_partitioning(spark, lake):
    lake.table("gold", "numbers").replace(spark.range(1))
    with pytest.raises(SchemaMismatch, match="partitioned"):
        lake.table("gold", "numbers", partitioning=ID_RANGE_PARTITIONING).append(
            spark.range(1)
        )


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    staged_df = stage(session.range(3))
    with briefly_staged(session.range(5), F.max("id")) as (_, max_id):
        assert (max_id, len(list(tmp_path.iterdir()))) == (4, 2)
    assert len(list(tmp_path.iterdir())) == 1
    assert all(
        Path(path.removeprefix("file://")).is_relative_to(tmp_path)
        for path in staged_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(cluster_session, "stage")
