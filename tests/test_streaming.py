"""Test streaming jobs with failures, late data and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from millwright import Fleet
from millwright.plans.landing import landed_table
from millwright.plans.silver import silver_table
from millwright.schemas import MAINTENANCE, SENSOR
from millwright.sources.archive import read_landing_files
from millwright.streaming import alerts, ingest, monitors
from millwright.streaming.runner import Streams, await_queries
from tests.archives import NOON, SENSOR_HEADER, log, machine, make_reading
from tests.comparing import assert_same_rows

HOUR = timedelta(hours=1)

# Maps each reference SQL query to a factory for the equivalent streaming job and a reader for its output.
JOBS = {
    "landing_sensor_records": (
        lambda _: ingest.start_bronze_ingest,
        lambda lake: landed_table(lake, SENSOR).read(),
    ),
    "silver_sensor": (
        lambda _: ingest.start_silver_sensor,
        lambda lake: silver_table(lake, SENSOR).read(),
    ),
    "stream_sensor_anomalies": (
        lambda machines: partial(alerts.start_sensor_alerts, machines=machines),
        lambda lake: alerts.alerts_table(lake).read(),
    ),
    "stream_plant_hourly": (
        lambda machines: partial(monitors.start_plant_hourly, machines=machines),
        lambda lake: monitors.plant_hourly_table(lake).read(),
    ),
    "stream_machine_status": (
        lambda _: monitors.start_machine_status,
        monitors.status_board,
    ),
    "stream_alert_incidents": (
        lambda _: alerts.start_alert_incidents,
        lambda lake: alerts.incidents_table(lake).read(),
    ),
    "stream_alert_repair_match": (
        lambda _: alerts.start_alert_repair_match,
        lambda lake: alerts.matches_table(lake).read(),
    ),
}


class FailAfterWriteStreams(Streams):
    """Inject a failure after a batch is written to the table but before Spark commits it to the checkpoint."""

    def start(self, name, stream, write_batch, mode="append"):
        def write_and_fail(batch_df, batch):
            write_batch(batch_df, batch)
            raise OSError("stopped by the test")

        return super().start(name, stream, write_and_fail, mode)


@pytest.fixture
def streams(lake, tmp_path) -> Streams:
    return Streams(lake, str(tmp_path / "inbox"))


@pytest.fixture(scope="module")
def results_after_failures(spark, awkward_fleet):
    """Run all jobs concurrently and return their result futures, keyed by name.

    Each input batch is written twice: once before an injected failure and again after the restart.
    """
    fleet = Fleet(spark, awkward_fleet)
    history = {feed.name: fleet.raw(feed) for feed in (SENSOR, MAINTENANCE)}
    history["landing_files"] = read_landing_files(spark, awkward_fleet)

    def run_job(make_job, read_result):
        job = make_job(fleet.machines)
        streams = Streams.with_own_inbox(spark)

        def fail_and_restart(_):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                await_queries(job(FailAfterWriteStreams(streams.lake, streams.inbox)))
            return job(streams)

        streams.replay(history, fail_and_restart, deliveries=2)
        return read_result(streams.lake)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_job, *job_spec) for name, job_spec in JOBS.items()
        }


def test_late_alert_merges_two_incidents(spark, archive, streams):
    rows = [
        make_reading(hours, time=NOON + hours * HOUR, vibration=5)
        for hours in (0, 8, 16)
    ]
    readings_df = Fleet(spark, archive(sensor_readings=rows)).raw(SENSOR)
    for batch_filter, expected_count in (("reading_id <> 8", 2), ("reading_id = 8", 1)):
        streams.deliver(SENSOR.name, readings_df.where(batch_filter))
        await_queries(alerts.start_alert_incidents(streams))
        assert alerts.incidents_table(streams.lake).read().count() == expected_count
    assert_same_rows(
        alerts.incidents_table(streams.lake).read(), [(1, NOON, NOON + 16 * HOUR, 3)]
    )


def test_alert_matches_repair_from_earlier_batch(spark, archive, streams):
    rows = [
        make_reading(hours, time=NOON - hours * HOUR, vibration=5)
        for hours in (0, 72, 73)
    ]
    fleet = Fleet(spark, archive(sensor_readings=rows, maintenance_logs=[log(5)]))
    for feed in (MAINTENANCE, SENSOR):
        streams.deliver(feed.name, fleet.raw(feed))
        await_queries(alerts.start_alert_repair_match(streams))
    assert_same_rows(alerts.matches_table(streams.lake).read(), [(72, 5, 1, 72 * 3600)])


def test_expired_alerts_and_repairs_are_evicted_from_state(spark, archive, streams):
    times = [NOON, NOON + 1000 * HOUR]
    rows = [
        make_reading(reading_id, time=time, vibration=5, received=time)
        for reading_id, time in enumerate(times)
    ]
    logs = [
        log(log_id, time=time + HOUR, received=time)
        for log_id, time in enumerate(times)
    ]
    fleet = Fleet(spark, archive(sensor_readings=rows, maintenance_logs=logs))
    for row_id in range(2):
        for feed in (SENSOR, MAINTENANCE):
            streams.deliver(feed.name, fleet.raw(feed).where(f"{feed.key} = {row_id}"))
        await_queries(alerts.start_alert_repair_match(streams))
    assert alerts.matches_table(streams.lake).read().count() == 2
    state_df = streams.lake.table("state", "alerts_and_repairs").read()
    assert_same_rows(state_df.select("received_at"), [(times[1],)] * 2)


def test_watermark_keeps_on_time_rows_and_others_are_quarantined(
    spark, archive, streams
):
    times = [NOON + 72 * HOUR, NOON - 72 * HOUR, NOON - 73 * HOUR, None]
    rows = [
        make_reading(reading_id, time=event_time)
        for reading_id, event_time in enumerate(times)
    ]
    fleet = Fleet(spark, archive(machines=[machine(1)], sensor_readings=rows))
    for batch_filter in ("reading_id = 0", "reading_id > 0"):
        streams.deliver(SENSOR.name, fleet.raw(SENSOR).where(batch_filter))
        await_queries(monitors.start_plant_hourly(streams, fleet.machines))
    assert_same_rows(
        monitors.plant_hourly_table(streams.lake).read().select("hour_start"),
        zip(times[:2]),
    )
    assert_same_rows(
        monitors.untimely_readings_table(streams.lake).read().select("reading_id"),
        [(2,), (3,)],
    )


def test_running_query_ingests_new_csv_files(lake, tmp_path):
    input_dir = tmp_path / "inbox" / SENSOR.name
    input_dir.mkdir(parents=True)
    (query,) = ingest.start_csv_ingest(
        Streams(lake, str(input_dir.parent), interval="100 milliseconds")
    )
    try:
        for reading_id in (1, 2):
            temp_file = input_dir / "upload.part"
            temp_file.write_text(f"{SENSOR_HEADER}\n{reading_id},1,t,1,2,3,4\n")
            temp_file.rename(input_dir / f"{reading_id}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    ingested_df = landed_table(lake, SENSOR).read().select("reading_id", "source_file")
    assert_same_rows(ingested_df, [(1, "1.csv"), (2, "2.csv")])
