"""Test that Spark config overrides are scoped to the job that needs them."""

import pytest

from millwright.session import (
    CONCURRENT_WRITERS_SETTING,
    SMALL_TASK_SIZE_LIMITS,
    small_tasks,
    with_concurrent_writers,
)

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("own", "held"),
    [(None, 16 * 2**20), ("1GB", 16 * 2**20), ("2k", 2048), ("4096", 4096)],
)
def test_small_tasks_restores_config_when_outermost_context_exits(spark, own, held):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_PARTITION_BYTES_SETTING, own)
    original_values = [session.conf.get(key, None) for key in SMALL_TASK_SIZE_LIMITS]
    with pytest.raises(InterruptedError), small_tasks(session):
        with small_tasks(session):
            pass
        assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == str(held)
        raise InterruptedError
    assert [
        session.conf.get(key, None) for key in SMALL_TASK_SIZE_LIMITS
    ] == original_values


@pytest.mark.parametrize(("own", "held"), [(None, "16"), ("0", "0"), ("40", "40")])
def test_concurrent_writers_setting_does_not_leak_into_original_session(
    spark, own, held
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_SETTING, "2k")
    if own:
        session.conf.set(CONCURRENT_WRITERS_SETTING, own)
    df = with_concurrent_writers(session.range(3))
    assert [
        df.sparkSession.conf.get(key)
        for key in (CONCURRENT_WRITERS_SETTING, MAX_PARTITION_BYTES_SETTING)
    ] == [held, "2k"]
    assert df.count() == 3 and session.conf.get(CONCURRENT_WRITERS_SETTING, None) == own
