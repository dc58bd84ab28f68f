"""Test the catalog and weather jobs against stub services. All URLs, API keys and responses are fake."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    make_poll,
    make_raw_df,
    to_tuples,
)
from weirhouse.jobs import catalog, live_weather
from weirhouse.sources import weather
from weirhouse.sources.fetch import fetch
from weirhouse.sources.web import HttpService, http_get


def answers(spark, **records_by_dataset: list[dict]):
    rows = [
        (dataset, f"{dataset}?page=1", 200, json.dumps(records))
        for dataset, records in records_by_dataset.items()
    ]
    return make_df(spark, rows, "dataset string, url string, status int, body string")


def test_http_get_returns_failure_instead_of_raising(tmp_path):
    (tmp_path / "page.json").write_text('["Peña"]', encoding="utf-8")
    assert http_get((tmp_path / "page.json").as_uri(), 1) == (200, '["Peña"]')
    assert http_get((tmp_path / "absent.json").as_uri(), 1) == (None, None)


def test_fetch_retries_only_failures_and_does_not_refetch_on_read(spark, tmp_path):
    request_log = tmp_path / "requests.log"

    def flaky_transport(url: str, timeout: float) -> tuple[int | None, str | None]:
        with request_log.open("a") as file:
            file.write(f"{url}\n")
        if url == "dead" or (
            url == "flaky" and request_log.read_text().count(url) == 1
        ):
            return 503, "try later"
        return 200, f"{url} within {timeout} s"

    requests_df = make_df(
        spark, [("sound",), ("sound",), ("flaky",), ("dead",)], "url string"
    )
    result = fetch(
        requests_df,
        HttpService(transport=flaky_transport, tasks=2),
        str(tmp_path / "landing"),
    )

    expected = [("sound", 1, "sound within 10 s"), ("flaky", 2, "flaky within 10 s")]
    assert_same_rows(result.answers().select("url", "attempts", "body"), expected)
    assert to_tuples(result.failures()) == [("dead", 2, 503, False)]
    assert sorted(request_log.read_text().split()) == [
        "dead",
        "dead",
        "flaky",
        "flaky",
        "sound",
    ]


def test_api_key_is_sent_but_not_leaked_in_output_or_query_plan(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "MADE_UP_KEY", "not/a+real-key")

    def echo_transport(url: str, timeout: float) -> tuple[int, str]:
        return 200 if url.endswith("&appid=not%2Fa%2Breal-key") else 401, url

    service = HttpService(key_variable="MADE_UP_KEY", transport=echo_transport, tasks=1)
    responses_df = service.answer(make_df(spark, [("here?zip=1",)], "url string"))
    assert to_tuples(responses_df.drop("extracted_at")) == [
        ("here?zip=1", 200, "here?zip=1&appid=[key]")
    ]
    assert "real-key" not in get_query_plan(responses_df, "extended")


def test_fetch_catalog_raises_when_page_exhausts_retries(spark, warehouse, tmp_path):
    pages_df = make_df(
        spark,
        [("utility_usage", (tmp_path / "absent.json").as_uri())],
        "dataset string, url string",
    )
    with pytest.raises(ConnectionError, match="absent.json"):
        catalog.fetch_catalog(pages_df, HttpService(tasks=1), warehouse)


def test_refresh_replaces_rows_and_schema_and_skips_empty_datasets(spark, warehouse):
    for dataset in ("utility_usage", "single_family"):
        warehouse.raw(dataset).replace(spark.range(3))
    responses_df = answers(
        spark,
        utility_usage=[{":@zone": "007", "note": "N/A"}, {"paid?": "TRUE"}],
        single_family=[],
    )

    for _ in range(2):
        assert catalog.refresh_catalog(responses_df, warehouse) == ["utility_usage"]
        assert warehouse.raw("utility_usage").columns() == {
            "_zone": "bigint",
            "note": "double",
            "paid_": "boolean",
        }
        assert_same_rows(
            warehouse.raw("utility_usage").read(), [(7, None, None), (None, None, True)]
        )
    assert warehouse.raw("single_family").read().count() == 3


def test_refresh_fails_on_column_name_collision_before_any_write(spark, warehouse):
    responses_df = answers(
        spark, single_family=[{"a": "1"}], utility_usage=[{"a b": "1"}, {"a-b": "2"}]
    )
    with pytest.raises(ValueError, match="both become a_b"):
        catalog.refresh_catalog(responses_df, warehouse)
    assert not warehouse.raw("single_family").exists()


def test_valid_poll_requires_single_json_object_with_integer_id(spark):
    valid = ['{"id": 7}', ' {"main": "mistyped", "id": 7, "unknown": [{}]}\n']
    malformed = [
        '{"id": 7',
        '{"id": 7}}',
        '{"id": 7} {}',
        '{"id": 7},{}',
        '{"id": 7, "main": x}',
        "{'id': 7}",
        "",
        None,
    ]
    invalid_id = [
        '[{"id": 7}]',
        '{"id": "7"}',
        '{"id": 7.5}',
        '{"id": null}',
        '{"sys": {"id": 7}}',
        "null",
    ]
    polls_df = make_raw_df(
        spark,
        "weather_polls",
        [
            make_poll(n, 0, body=body)
            for n, body in enumerate(valid + malformed + invalid_id)
        ],
    )
    assert_same_rows(
        weather.filter_valid_polls(polls_df, "main struct<temp double>").select(
            "poll_id"
        ),
        [(0,), (1,)],
    )


def test_live_ingest_geocodes_polls_lands_and_loads(spark, warehouse):
    def stub_transport(url: str, timeout: float) -> tuple[int, str | None]:
        responses = {
            "geocode?zip=01234": '{"lat": 37.5, "lon": -120.25}',
            "current?lat=37.500000&lon=-120.250000": '{"id": 7, "main": {"temp": 290.5, "spare": null}, "rain": {}}',
        }
        return (
            (200, responses[url]) if url in responses and timeout == 5 else (404, None)
        )

    http = HttpService(
        timeout=weather.TIMEOUT_SECONDS, transport=stub_transport, tasks=1
    )
    source = weather.LiveWeatherSource(
        "geocode?zip={zip}", "current?lat={lat}&lon={lon}", http
    )
    postal_codes_df = make_df(spark, [("01234",), ("01234",), ("1234",)], "zip string")
    target = warehouse.raw("live")

    stats, increment = live_weather.ingest(
        postal_codes_df, source, target, warehouse.landing("weather")
    )
    assert (stats, increment.rows) == (
        live_weather.PollRunStats(postal_codes=2, unresolved=1, polls=1, failed=0),
        1,
    )
    (stored_row,) = target.read().collect()
    assert (stored_row.zip, stored_row.lat, stored_row.id, stored_row.wind) == (
        "01234",
        37.5,
        7,
        None,
    )
    assert json.loads(stored_row.main) == {"temp": 290.5, "spare": None}
    (landed_row,) = weather.read_landed_polls(
        spark.read, warehouse.landing("weather")
    ).collect()
    assert landed_row.extracted_at == stored_row.extracted_at > datetime(2025, 1, 1)


@pytest.mark.parametrize("refused", ["geocode", "current"])
def test_live_ingest_fails_if_either_endpoint_rejects_all_requests(
    spark, warehouse, refused
):
    http = HttpService(
        transport=lambda url, _: (
            (401, None) if url == refused else (200, '{"lat":1,"lon":2}')
        ),
        tasks=1,
    )
    source = weather.LiveWeatherSource("geocode", "current", http)
    postal_codes_df = make_df(spark, [("01234",)], "zip string")
    with pytest.raises(ConnectionError, match="No location got its weather"):
        live_weather.ingest(
            postal_codes_df, source, warehouse.raw("live"), warehouse.landing("weather")
        )


def test_flatten_polls_keeps_other_conditions_when_one_has_wrong_type(spark):
    polls_df = make_raw_df(
        spark,
        "weather_polls",
        [make_poll(1, 0, body='{"id":1,"weather":[5,{"id":2,"main":"Fog"}]}')],
    )
    conditions_df = weather.flatten_polls(polls_df).select(
        "condition_no", "condition_id", "condition_main"
    )
    assert to_tuples(conditions_df) == [(1, None, None), (2, 2, "Fog")]


def test_bulk_and_incremental_loads_match_and_backfill_adds_skipped_polls(
    spark, warehouse
):
    extraction_minutes = {0: [0, 7], 5: [5, 5, 7, 8, 8], 10: [3], 15: [8, 15]}
    poll_times = [
        (run_minute, minute)
        for run_minute, minutes in extraction_minutes.items()
        for minute in minutes
    ]
    polls_df = make_raw_df(
        spark,
        "weather_polls",
        [make_poll(n, *times) for n, times in enumerate(poll_times)],
    ).coalesce(1)
    bulk_table = warehouse.raw("together")
    incremental_table = warehouse.raw("one_by_one")

    live_weather.load_polls(polls_df, bulk_table)
    for run_minute in extraction_minutes:
        live_weather.load_polls(
            polls_df.filter(f"minute(run_at) = {run_minute}"), incremental_table
        )
    assert_same_rows(
        bulk_table.read().select("poll_id"), [(0,), (1,), (5,), (6,), (9,)]
    )
    assert_same_rows(incremental_table.read(), bulk_table.read())

    files_before = {Path(file).name for file in bulk_table.read().inputFiles()}
    assert live_weather.load_polls(polls_df, bulk_table).rows == 0
    assert {Path(file).name for file in bulk_table.read().inputFiles()} == files_before

    assert_same_rows(
        live_weather.backfill(polls_df, bulk_table).select("poll_id"), [(2,), (7,)]
    )
    assert live_weather.backfill(polls_df, bulk_table).isEmpty()
