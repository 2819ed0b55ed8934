"""Building the layers shuffles each reading once, to partition it by day."""

import pytest

from millwright import Fleet
from millwright.plans import publication, silver
from millwright.sources.lake import PlainLake
from tests.comparing import assert_same_rows, run_reference_sql
from tests.traffic import (
    make_noisy_readings,
    single_shuffle_bytes,
    traffic,
    copy_archive_with_readings,
)


@pytest.fixture
def fleet(spark, archive) -> Fleet:
    readings_df = make_noisy_readings(spark, range(20_000)).union(
        make_noisy_readings(spark, range(0, 20_000, 200))
    )
    return Fleet(spark, copy_archive_with_readings(archive(), readings_df))


def test_silver_deduplication_shuffles_only_rows_with_duplicate_ids(spark, fleet):
    with traffic(spark) as metrics:
        silver_df = silver.silver_sensor(spark, fleet.folder)
    assert metrics["shuffled"] < 1.6 * single_shuffle_bytes(silver_df)
    assert_same_rows(silver_df, run_reference_sql(fleet.folder, "silver_sensor"))


def test_publish_shuffles_readings_once(spark, fleet, tmp_path):
    target = PlainLake(spark, str(tmp_path / "published"), "orc")
    with traffic(spark) as metrics:
        publication.publish_layers(fleet, target)
    published_df = Fleet(spark, target).readings
    assert published_df.count() == 20_000 and metrics[
        "shuffled"
    ] < 1.6 * single_shuffle_bytes(published_df)
