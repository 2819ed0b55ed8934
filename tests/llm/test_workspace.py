from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col, count, count_if, spark_partition_id

from millwright.llm.workspace import STEP_SETTINGS, workspace
from tests.comparing import as_tuples


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with workspace(session) as ws:
        joined_df = ws.summarise(skewed_df, "key").attach(skewed_df, "id")
        partition_stats = as_tuples(
            joined_df.groupBy(spark_partition_id()).agg(
                count("*"), count_if(col("group_size") > 1)
            )
        )
    _, partition_sizes, hot_key_counts = zip(*partition_stats)
    assert (sum(partition_sizes), sum(hot_key_counts)) == (30_000, 10_000)
    assert max(partition_sizes) < 1.5 * 30_000 / 8


def test_deletes_staged_tables_and_restores_config_on_exit(spark):
    original_settings = [spark.conf.get(name) for name in STEP_SETTINGS]
    with workspace(spark) as ws:
        files = [
            Path(urlparse(file).path) for file in ws.stage(spark.range(5)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert [spark.conf.get(name) for name in STEP_SETTINGS] == original_settings
