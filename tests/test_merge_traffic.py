"""A merge shuffles keys, and shuffles full rows only for duplicate keys."""

import pytest

from millwright import Lake
from millwright.operators.sifting import FILTER_WORDS, split_by_candidate_keys
from millwright.plans.bronze import add_lineage
from millwright.plans.merges import upsert_to_silver
from millwright.plans.silver import silver_table, write_silver_table
from millwright.schemas import SENSOR
from tests.comparing import assert_same_rows
from tests.traffic import make_noisy_readings, single_shuffle_bytes, traffic


@pytest.mark.parametrize("words", [1, FILTER_WORDS])
def test_key_filter_preserves_rows_and_has_no_false_negatives_even_when_saturated(
    spark, words
):
    df = spark.range(600).selectExpr("id", "nullif(id DIV 2 - 100, 7) AS key")
    key_predicate = "key IS NULL OR key % 5 = 0"
    candidates_df, unmatched_df = split_by_candidate_keys(
        df, df.where(key_predicate), "key", words
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.where(key_predicate).isEmpty()


def test_batch_too_large_to_broadcast_does_not_shuffle_existing_rows(
    spark_at_scale, tmp_path
):
    lake = Lake(spark_at_scale, str(tmp_path))
    table = silver_table(lake, SENSOR)
    write_silver_table(
        table,
        add_lineage(make_noisy_readings(lake.spark, range(0, 40_000, 2)), "stored"),
        SENSOR,
    )
    with traffic(lake.spark) as metrics:
        upsert_to_silver(
            lake,
            add_lineage(
                make_noisy_readings(lake.spark, range(0, 40_000, 201)), "arriving"
            ),
            SENSOR,
        )
    assert 0 < metrics["shuffled"] < single_shuffle_bytes(table.read()) / 3
    assert_same_rows(
        table.read().groupBy("source_file").count(),
        [("stored", 20_000), ("arriving", 100)],
    )


def test_duplicate_and_unique_rows_in_batch_share_ingestion_timestamp(spark, lake):
    upsert_to_silver(
        lake, add_lineage(make_noisy_readings(spark, range(1)), "first"), SENSOR
    )
    batch_df = make_noisy_readings(spark, range(4)).union(
        make_noisy_readings(spark, range(2))
    )
    upsert_to_silver(lake, add_lineage(batch_df, "second"), SENSOR)
    load_counts_df = (
        silver_table(lake, SENSOR)
        .read()
        .groupBy("source_file", "ingestion_timestamp")
        .count()
    )
    assert_same_rows(
        load_counts_df.drop("ingestion_timestamp"), [("first", 1), ("second", 3)]
    )


def test_initial_and_incremental_batches_shuffle_rows_once(spark_at_scale, tmp_path):
    lake = Lake(spark_at_scale, str(tmp_path))
    with traffic(lake.spark) as metrics:
        for ids in (range(10_010), range(10_000, 20_000)):
            upsert_to_silver(
                lake,
                add_lineage(make_noisy_readings(lake.spark, ids), "arriving"),
                SENSOR,
            )
    silver_df = silver_table(lake, SENSOR).read()
    assert silver_df.count() == 20_000 and metrics[
        "shuffled"
    ] < 1.5 * single_shuffle_bytes(silver_df)
