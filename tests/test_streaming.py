"""Test streaming job recovery from mid-batch failures, and the weather polling source."""

import itertools
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    timestamp_at_minute,
    make_df,
    make_poll,
    make_raw_table,
    stop_at,
    to_tuples,
    write_tables,
)
from weirhouse import storage
from weirhouse.sinks.table import Table
from weirhouse.sources.weather import LiveWeatherSource, read_landed_polls
from weirhouse.sources.web import HttpService
from weirhouse.streaming import laboratory, outages, polling, queries, weather
from weirhouse.streaming.schedule import TriggerSchedule


@pytest.fixture
def schedule(warehouse) -> TriggerSchedule:
    return TriggerSchedule(warehouse.checkpoint("test"), seconds=None)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes polls to a new Parquet file in the stream's source directory."""
    file_counter = itertools.count()
    return lambda *polls: pq.write_table(
        make_raw_table("weather_polls", polls),
        tmp_path / f"{next(file_counter)}.parquet",
    )


@pytest.fixture
def run(spark, warehouse, schedule, tmp_path):
    """Return a function that runs a streaming job on all available input files and reads its target table."""

    def run_stream(job):
        target = warehouse.mart("target")
        job(
            read_landed_polls(spark.readStream, str(tmp_path)), target, schedule
        ).awaitTermination()
        return target.read()

    return run_stream


def test_default_trigger_interval_is_five_minutes():
    assert TriggerSchedule("anywhere").seconds == 300


@pytest.mark.parametrize(
    ("job", "write", "column", "expected"),
    [
        (weather.start_live_load, "append", "poll_id", [1, 2, 3]),
        (weather.start_new_observations, "append", "poll_id", [1, 3]),
        (weather.start_hourly_rollup, "replace_partitions", "polls", [4]),
        (weather.start_current_conditions, "replace", "poll_id", [3]),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    land, run, job, write, column, expected
):
    land(make_poll(1, 0))
    run(job)
    land(
        make_poll(2, 5, observed=0),
        make_poll(3, 10),
        make_poll(4, 15, extracted=0, observed=0),
    )
    with stop_at(Table, write, afterwards=True):
        run(job)
    assert sorted(value for (value,) in to_tuples(run(job).select(column))) == expected


def test_outage_spanning_restarts_is_reported_once_when_it_ends(land, run):
    land(
        make_poll(1, -30, status=500),
        make_poll(2, 0),
        make_poll(3, 15),
        make_poll(4, 15, status=500),
        make_poll(5, 20, status=None),
    )
    assert run(outages.start_outage_log).isEmpty()
    land(make_poll(6, 25, body="{"), make_poll(7, 25, body="{"))
    assert run(outages.start_outage_log).isEmpty()
    land(make_poll(8, 35), make_poll(9, 35, status=500), make_poll(10, 90, status=500))
    for write_method in ("append", "replace"):
        with stop_at(Table, write_method, afterwards=True):
            run(outages.start_outage_log)
    for _ in range(2):
        assert to_tuples(run(outages.start_outage_log)) == [
            ("01234", timestamp_at_minute(15), timestamp_at_minute(35), 3)
        ]


@pytest.mark.parametrize("write", ["replace_partitions", "replace"])
def test_upload_stream_loads_and_aggregates_each_file_exactly_once(
    warehouse, schedule, tmp_path: Path, write
):
    raw_table = warehouse.raw("uploads")
    totals_table = warehouse.mart("totals")
    (tmp_path / "first, 100%.csv").write_text(
        "parameter,sample date\npH,1/2/2020\n,1/3/2020\n"
    )
    (tmp_path / "second.csv").write_text(
        "sample_date,parameter\n1965-01-01,pH\nsoon,pH\n"
    )

    def run_stream() -> None:
        laboratory.start_upload_stream(
            str(tmp_path), raw_table, totals_table, schedule, files_per_batch=1
        ).awaitTermination()

    with stop_at(Table, write, call=2, afterwards=True):
        run_stream()
    run_stream()

    assert raw_table.read().count() == 4
    assert_same_rows(
        totals_table.read().select("parameter", "records", "uploads", "first_sample"),
        [("pH", 3, 2, datetime(1965, 1, 1)), (None, 1, 1, datetime(2020, 1, 3))],
    )


@pytest.fixture
def poll_at(spark, warehouse, schedule, tmp_path):
    """Return a function that runs the poller at a given minute. The stub geocodes "late" once a marker file exists."""

    def stub_transport(url: str, timeout: float) -> tuple[int | None, str | None]:
        responses = {
            "geocode?up": '{"lat":1,"lon":2}',
            "geocode?down": '{"lat":3,"lon":4}',
            "1.000000": '{"id": 7}',
        }
        url = (
            "geocode?up"
            if url == "geocode?late" and (tmp_path / "recovered").exists()
            else url
        )
        return (200, responses[url]) if url in responses else (None, None)

    def run_poller(minute: int, *postal_codes: str):
        source = LiveWeatherSource(
            "geocode?{zip}", "{lat}", HttpService(transport=stub_transport, tasks=1)
        )
        postal_codes_df = make_df(
            spark, [(code,) for code in postal_codes], "zip string"
        )
        landing_dir = warehouse.landing("weather")
        polling.start_polling(
            postal_codes_df,
            source,
            landing_dir,
            schedule,
            lambda: timestamp_at_minute(minute),
        ).awaitTermination()
        return read_landed_polls(spark.read, landing_dir).select(
            "run_at", "zip", "status"
        )

    return run_poller


def test_polling_runs_once_per_interval_and_retries_geocoding(
    spark, warehouse, poll_at, tmp_path
):
    for minute in (1, 4):
        poll_at(minute, "up", "down", "late")
    (tmp_path / "recovered").touch()
    expected = [
        (timestamp_at_minute(minute), *outcome)
        for minute in (0, 20)
        for outcome in (("up", 200), ("down", None))
    ]
    assert_same_rows(
        poll_at(22, "up", "down", "late"),
        [*expected, (timestamp_at_minute(20), "late", 200)],
    )

    target = warehouse.raw("weather_5min")
    load_schedule = TriggerSchedule(warehouse.checkpoint("load"), seconds=None)
    landed_df = read_landed_polls(spark.readStream, warehouse.landing("weather"))
    weather.start_live_load(landed_df, target, load_schedule).awaitTermination()
    assert_same_rows(
        target.read().groupBy("zip", "lat", "id").count(),
        [("up", 1.0, 7, 2), ("late", 1.0, 7, 1)],
    )


def test_polling_skips_stale_tick_after_crash_and_fails_without_responses(poll_at):
    with stop_at(storage, "move"):
        poll_at(1, "up")
    assert to_tuples(poll_at(22, "up")) == [(timestamp_at_minute(20), "up", 200)]
    with pytest.raises(StreamingQueryException, match="No location got its weather"):
        poll_at(25, "down")


def test_recorded_responses_are_replayed_with_one_retry(spark, tmp_path):
    statuses_by_minute = {0: [500, 200, 200], 5: [None, 503, 200], 10: [200, 200]}
    requests = [
        (minute, status)
        for minute, statuses in statuses_by_minute.items()
        for status in statuses
    ]
    responses = [
        {
            "response_id": n,
            "tick_at": timestamp_at_minute(minute),
            "lat": 1.0,
            "lon": 2.0,
            "status": status,
            "body": str(n),
        }
        for n, (minute, status) in enumerate(requests)
    ]
    lookups = [
        {"zip": "a", "status": 200, "body": '{"lat": 1, "lon": 2}'},
        {"zip": "b", "status": 404},
    ]
    input_dir = write_tables(
        tmp_path, weather_responses=responses, postal_lookups=lookups
    )
    landed_df = queries.poll_weather_service(spark, input_dir).selectExpr(
        "zip", "minute(run_at)", "status", "body"
    )
    assert_same_rows(
        landed_df, [("a", 0, 200, "1"), ("a", 5, 503, "4"), ("a", 10, 200, "6")]
    )
