"""Tests for the pipeline from CSV files through the bronze, silver and gold layers."""

import pytest

from millwright import Fleet
from millwright.plans.bronze import bronze_table, load_feed
from millwright.reliability.around_repairs import readings_since_maintenance
from millwright.schemas import FEEDS, PRODUCTION
from millwright.signals.runs import anomaly_episodes
from millwright.sources.csv_feeds import CsvSource
from tests.comparing import assert_same_rows

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)


@pytest.fixture(scope="module")
def source(spark, awkward_fleet, tmp_path_factory) -> CsvSource:
    csv_source = CsvSource(str(tmp_path_factory.mktemp("csv")))
    for feed in FEEDS:
        csv_source.write(Fleet(spark, awkward_fleet).raw(feed).repartition(3), feed)
    return csv_source


def test_missing_received_at_defaults_to_ingestion_timestamp(lake, tmp_path):
    (tmp_path / PRODUCTION.file_name).write_text(
        ",".join(PRODUCTION.source_columns) + "\r\n1,2,2024-03-01,412.0,\r\n"
    )
    load_feed(lake, CsvSource(str(tmp_path), stamped=False), PRODUCTION)
    bronze_df = (
        bronze_table(lake, PRODUCTION).read().where("received_at = ingestion_timestamp")
    )
    assert_same_rows(
        bronze_df.select(PRODUCTION.source_columns),
        [(1, 2, "2024-03-01", "412.0", None)],
    )
