"""Large layers are built in small tasks and shuffle only the rows that need repartitioning."""

import pytest
from pyspark.sql.functions import expr, lit

from millwright import Fleet, Lake, PlainLake
from millwright.operators.sifting import find_candidate_duplicate_ids
from millwright.plans.bronze import add_lineage, bronze_table
from millwright.plans.publication import publish_layers
from millwright.plans.silver import get_bronze_rows, silver_table, write_silver_table
from millwright.quality.checks import QualityError, validate_constraints
from millwright.schemas import SENSOR
from millwright.settings import THRESHOLD_CHANNELS
from tests.comparing import assert_same_rows, run_reference_sql
from tests.traffic import (
    make_two_day_readings,
    make_noisy_readings,
    single_shuffle_bytes,
    short_of_memory,
    traffic,
    copy_archive_with_readings,
)


@pytest.mark.parametrize(
    ("kind", "table_format"), [(Lake, "parquet"), (PlainLake, "orc")]
)
def test_rows_clustered_by_day_are_written_without_full_shuffle(
    spark_at_scale, archive, tmp_path, kind, table_format
):
    lake = kind(spark_at_scale, str(tmp_path / "lake"), table_format)
    readings_df = make_two_day_readings(spark_at_scale, 80_000)
    duplicates_df = readings_df.where("reading_id % 333 = 0").withColumn(
        "temperature", lit("0")
    )
    fleet = Fleet(
        lake.spark,
        copy_archive_with_readings(archive(), readings_df.union(duplicates_df)),
    )
    bronze = bronze_table(lake, SENSOR)
    silver = silver_table(lake, SENSOR)
    bronze.replace(get_bronze_rows(fleet, SENSOR))
    with traffic(lake.spark) as metrics:
        write_silver_table(silver, bronze.read(), SENSOR)
    silver_df = silver.read().select(SENSOR.clean.names)
    assert metrics["shuffled"] < single_shuffle_bytes(silver_df) / 2
    assert_same_rows(silver_df, run_reference_sql(fleet.folder, "silver_sensor"))


def test_unclustered_input_produces_one_file_per_day_partition(
    spark_at_scale, tmp_path
):
    lake = Lake(spark_at_scale, str(tmp_path))
    bronze = bronze_table(lake, SENSOR)
    silver = silver_table(lake, SENSOR)
    bronze.replace(
        add_lineage(make_two_day_readings(lake.spark, 80_000), "mixed").repartition(8)
    )
    write_silver_table(silver, bronze.read(), SENSOR)
    assert silver.read().count() == 80_000 and len(silver.read().inputFiles()) == len(
        silver.partitions()
    )


@pytest.mark.parametrize(("days", "spills"), [(2, False), (40, True)])
def test_task_sorts_readings_only_if_they_span_many_days(
    spark_at_scale, archive, tmp_path, days, spills
):
    lake = Lake(spark_at_scale, str(tmp_path / "lake"))
    epoch_seconds_expr = f"1709251200 + 86400 * (reading_id % {days})"
    readings_df = make_noisy_readings(lake.spark, range(8000)).coalesce(1)
    readings_df = readings_df.withColumn(
        "timestamp", expr(f"string(timestamp_seconds({epoch_seconds_expr}))")
    )
    fleet = Fleet(lake.spark, copy_archive_with_readings(archive(), readings_df))
    silver = silver_table(lake, SENSOR)
    with short_of_memory(lake.spark, 1000), traffic(lake.spark) as metrics:
        write_silver_table(silver, get_bronze_rows(fleet, SENSOR), SENSOR)
    assert (metrics["spilled"] > 0) == spills and len(
        silver.read().inputFiles()
    ) == days
    assert_same_rows(
        silver.read().select(SENSOR.clean.names),
        run_reference_sql(fleet.folder, "silver_sensor"),
    )


def test_large_bronze_load_is_split_into_task_sized_files(spark, lake):
    bronze = bronze_table(lake, SENSOR)
    readings_df = make_noisy_readings(spark, range(1)).withColumn(
        "reading_id", expr("explode(sequence(0L, 1000000L))")
    )
    bronze.replace(add_lineage(readings_df, "large"))
    assert_same_rows(
        bronze.read().groupBy("_metadata.file_path").count().select("count"),
        [(1_000_000,), (1,)],
    )


def test_publish_shuffles_fewer_bytes_than_id_column(spark_at_scale, archive, tmp_path):
    target = PlainLake(spark_at_scale, str(tmp_path / "published"), "orc")
    # Flagged readings would need a shuffle to join the machines table, which this session cannot broadcast.
    healthy_df = make_two_day_readings(target.spark, 80_000).withColumns(
        dict.fromkeys(THRESHOLD_CHANNELS, lit("1"))
    )
    fleet = Fleet(target.spark, copy_archive_with_readings(archive(), healthy_df))
    with traffic(target.spark) as metrics:
        publish_layers(fleet, target)
    ids_df = silver_table(target, SENSOR).read().select("reading_id")
    assert ids_df.count() == 80_000 and metrics["shuffled"] < single_shuffle_bytes(
        ids_df
    )


def test_block_based_duplicate_detection_has_no_false_negatives(spark):
    duplicate_ids = [None, -(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    triplicate_ids = [1000]
    unique_ids = [-64, -2, 1, 62, 2**40]
    ids = [*duplicate_ids * 2, *triplicate_ids * 3, 1001, *[5000] * 4, *unique_ids]
    ids_df = spark.createDataFrame([(value,) for value in ids], "id bigint")
    assert_same_rows(
        find_candidate_duplicate_ids(ids_df, "id"),
        [(value,) for value in (*duplicate_ids, *triplicate_ids, 1001, 5000)],
    )
    for typed_df in (ids_df, ids_df.selectExpr("string(id) AS id")):
        with pytest.raises(
            QualityError,
            match="^ids has 2 null values in id, 12 repeated values of id$",
        ):
            validate_constraints(typed_df, "ids", ["id"], unique="id")
    validate_constraints(
        ids_df.distinct().union(ids_df.where("id IS NULL")), "ids", [], unique="id"
    )
