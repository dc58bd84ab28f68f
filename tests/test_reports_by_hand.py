"""Test each report and reconciliation on small synthetic inputs against hand-calculated results."""

import hashlib
import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from tests.support import assert_same_rows, make_poll, write_tables
from weirhouse.reports import REPORTS

CASES: dict[str, tuple[str, list[tuple], dict[str, list[dict]]]] = {}
NEW_YEAR, HOUR = datetime(2020, 1, 1), 3600


def register_case(
    query: str, columns: str, expected: list[tuple], **tables: list[dict]
) -> None:
    """Register a query's input tables and the rows expected in the given output columns."""
    CASES[query] = columns, expected, tables


def lab(
    result, sample_date: str | None = "1/1/2020", station: int | None = 1, **overrides
) -> dict:
    defaults = {
        "county_name": "North",
        "sample_code": "A",
        "parameter": "Nitrate",
        "units": "mg/L",
    }
    return defaults | {
        "result": str(result),
        "sample_date": sample_date,
        "station_id": station,
        **overrides,
    }


def field(result: float, sample_date: str = "1/1/2020", **overrides) -> dict:
    defaults = {
        "station_id": 1,
        "sample_code": "A",
        "parameter": "Nitrate",
        "uns_name": "mg/L",
    }
    return defaults | {
        "fdr_result": result,
        "sample_date": sample_date,
        "latitude": 1.0,
        "longitude": 2.0,
        **overrides,
    }


def hour(dt: int, **overrides) -> dict:
    return {"lat": 1.0, "lon": 2.0, "dt": dt, **overrides}


def utc_epoch_seconds(*datetime_parts: int) -> int:
    return int(datetime(*datetime_parts, tzinfo=UTC).timestamp())


def named(month: str, year: str | None, mgd: float) -> dict:
    return {
        "sector": "Homes",
        "month": month,
        "year": year,
        "water_consumption_mgd": mgd,
    }


def dated(month: str, mgd: float) -> dict:
    return {
        "sector": "Homes",
        "month_and_year_date": month,
        "water_consumption_mgd": mgd,
    }


def station(station_id: int, latitude: float | None = None) -> dict:
    return {"station_id": station_id, "latitude": latitude, "longitude": 0.0}


register_case(
    "extract_parameter",
    "result",
    [("1",), ("1",)],
    lab_results=[lab(1), lab(1), lab(2, parameter="NITRATE")],
)
register_case(
    "surrogate_key",
    "_pk row_count",
    [(hashlib.md5(b"1-A-Nitrate-M").hexdigest(), 2)],
    lab_results=[lab(1, method_name="M"), lab(2, method_name="M")],
)
register_case(
    "unified_measurements",
    "origin qualifier amount units",
    [
        ("lab", "<", 0.005, "mg/L"),
        ("lab", ">", 20.0, "mg/L"),
        ("lab", None, None, "mg/L"),
        ("field", "=", 7.0, "mg/L"),
    ],
    lab_results=[
        lab("nd", units="µg/L", reporting_limit=5.0),
        lab(">20", units="mg/l"),
        lab("4d"),
    ],
    field_results=[field(7)],
)
register_case(
    "latest_lab_results",
    "sample_time result",
    [(NEW_YEAR, "9")],
    lab_results=[
        lab(99, "12/31/2019"),
        lab(10, "2020-01-01"),
        lab(9),
        lab(99, "2/30/2020"),
    ],
)
register_case(
    "sample_mineral_table",
    "calcium sodium minerals",
    [(2.5, None, 1)],
    lab_results=[
        *(lab(result, parameter="Calcium") for result in (1, "1.0", 4)),
        lab("<1", parameter="Sodium"),
    ],
)
register_case(
    "field_lab_agreement",
    "lab_value field_value field_to_lab",
    [(3.0, 6.0, 2.0)],
    lab_results=[lab(2), lab(2), lab(4), lab(0)],
    field_results=[field(6), field(-9999), field(1, uns_name="ug/L")],
)
register_case(
    "county_parameter_yearly",
    "sample_year results stations non_detects measured min_value mean_value median_value max_value",
    [
        (2020, 5, 2, 1, 4, 1.0, 4.0, 2.5, 10.0),
        (2021, 1, 1, 1, 0, None, None, None, None),
    ],
    lab_results=[
        lab(1),
        lab(1),
        lab(4, station=2),
        lab(10, station=None),
        lab("ND"),
        lab("< 1", "1/1/2021"),
    ],
)
register_case(
    "top_stations_by_county",
    "station_rank station_id median_value",
    [(1, 7, 6.0), (2, 1, 5.0), (3, 2, 5.0), (4, 3, 5.0), (5, 4, 5.0)],
    lab_results=[
        *(lab(5, station=station_id) for station_id in range(1, 7)),
        lab(6, station=7),
        lab(90, station=7),
    ],
)
register_case(
    # The ten pairwise slopes are -2, -1/2, 0, 1/3, 2/3, 1, 1, 2, 2 and 3.
    "station_trends",
    "years slope_per_year kendall_s",
    [(5, 2 / 3, 5)],
    lab_results=[
        lab(result, f"1/1/{2000 + year}") for year, result in enumerate([1, 3, 1, 2, 5])
    ],
)
register_case(
    "lab_result_outliers",
    "amount series_median series_mad score",
    [(105.0, 5.0, 2.0, 33.725)],
    lab_results=[lab(result) for result in (*range(1, 10), 105)],
)
register_case(
    "exceedance_episodes",
    "first_day sampled_days peak_value cleared_on",
    [(date(2020, 1, 2), 2, 30.0, date(2020, 1, 4)), (date(2020, 1, 5), 1, 12.0, None)],
    lab_results=[
        lab(result, f"1/{day}/2020")
        for day, result in enumerate([10, 11, 30, "ND", 12], start=1)
    ],
)
register_case(
    "sampling_calendar_rollup",
    "grain days sampled_days results stations",
    [("month", 31, 1, 2, 2), ("month", 28, 0, 0, 0), ("month", 2, 1, 1, 1)]
    + [(grain, 61, 2, 3, 2) for grain in ("quarter", "year", "all")],
    lab_results=[
        lab(1, "1/5/2010"),
        lab(1, "1/5/2010", 2),
        lab(1, "3/2/2010"),
        lab(1, "12/31/2009"),
    ],
)
register_case(
    "station_name_history",
    "version_no station_name valid_to sample_times",
    [
        (1, "Ford", datetime(2020, 1, 3), 2),
        (2, "Weir", datetime(2020, 1, 4), 1),
        (3, "Ford", None, 1),
    ],
    lab_results=[lab(1, f"1/{day}/2020", station_name="Ford") for day in range(1, 5)],
    field_results=[field(1, "1/3/2020", station_name="Weir")],
)
register_case(
    # 0.0008 degrees of latitude is about 89 metres; 0.001 degrees is about 111 metres.
    "station_site_groups",
    "station_id site_id site_size",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    stations=[
        station(3, 10.0),
        station(1, 10.0008),
        station(2, 10.0016),
        station(4, 10.0026),
        station(5),
    ],
)
register_case(
    "weather_daily",
    "local_date hours rain_mm heating_degrees cooling_degrees",
    [(date(2024, 3, 10), 23, 23.0, 4.0, 0.0), (date(2024, 11, 3), 25, 0.0, 0.0, 5.0)],
    weather_history=[
        hour(utc_epoch_seconds(2024, 3, 10, 8) + n * HOUR, temp=50 + n, rain_1h=1)
        for n in range(23)
    ]
    + [hour(utc_epoch_seconds(2024, 11, 3, 7) + n * HOUR, temp=70) for n in range(25)],
)
register_case(
    "rolling_weather_24h",
    "dt hours rain_24h_mm",
    [(0, 1, 1.0), (23 * HOUR, 2, 3.0), (24 * HOUR, 2, 2.0)],
    weather_history=[
        hour(0, rain_1h=1),
        hour(0, rain_1h=0.5),
        hour(23 * HOUR, rain_1h=2),
        hour(24 * HOUR),
    ],
)
register_case(
    "rain_events",
    "ended_at wet_hours rain_mm peak_mm",
    [(datetime(1970, 1, 1, 6), 2, 3.0, 2.0), (datetime(1970, 1, 1, 13), 1, 4.0, 4.0)],
    weather_history=[
        hour(n * HOUR, rain_1h=rain) for n, rain in ((0, 1), (6, 2), (9, 0), (13, 4))
    ],
)
register_case(
    "weather_missing_hours",
    "last_seen missing_hours",
    [(datetime(1970, 1, 1, 1), 2), (datetime(1970, 1, 1, 4), 1)],
    weather_history=[hour(0), hour(HOUR), hour(4 * HOUR), hour(5 * HOUR + 1)],
)
register_case(
    "fill_temperature_gaps",
    "temp_f origin",
    [
        (float(temp), "interpolated" if 0 < temp < 6 else "observed")
        for temp in (*range(7), 13)
    ]
    + [(None, "missing")] * 6,
    weather_history=[hour(n * HOUR, temp=n) for n in (0, 6, 13)],
)
register_case(
    "temperature_anomalies",
    "local_date normal_f anomaly_f",
    [(date(2023, 1, 31), 50.0, -5.0), (date(2024, 1, 1), 50.0, 5.0)],
    weather_history=[
        hour(utc_epoch_seconds(2023, 2, 1, 6), temp=40),
        hour(utc_epoch_seconds(2023, 2, 1, 7), temp=50),
        hour(utc_epoch_seconds(2024, 1, 2), temp=55),
    ],
)
register_case(
    "nearest_weather_place",
    "lon distance_km",
    [(-1.0, 2 * 6371 * math.asin(math.sin(math.radians(0.5)) / 2))],
    stations=[station(1, 60.0), station(2, 0.0)],
    weather_history=[hour(0, lat=60.0, lon=lon) for lon in (1.0, -1.0, 5.0)],
)
register_case(
    # 20:00 UTC is noon in Los Angeles.
    "samples_with_weather",
    "sample_time temp",
    [
        (datetime(2020, 1, 1, *time), temp)
        for time, temp in (((11, 59), None), ((15, 0), 50.0), ((15, 1), None))
    ],
    field_results=[
        field(1, f"1/1/2020 {time}") for time in ("11:59", "15:00", "15:01")
    ],
    weather_history=[hour(utc_epoch_seconds(2020, 1, 1, 20), temp=50)],
)
register_case(
    "turbidity_after_rain",
    "after_rain readings median_ntu mean_prior_rain_mm",
    [(True, 2, 3.0, 8.0), (False, 1, 5.0, 0.0)],
    field_results=[
        field(day, f"1/{day}/2020", parameter="Turbidity") for day in (1, 2, 4, 5, 6)
    ],
    weather_history=[
        hour(utc_epoch_seconds(2020, 1, 1, 20), rain_1h=8),
        hour(utc_epoch_seconds(2020, 1, 2, 20)),
    ],
)
register_case(
    "consumption_year_over_year",
    "million_gallons year_ratio",
    [(58.0, None), (84.0, 1.5)] + [(None, None)] * 11,
    sector_feed_named=[
        named("February", "6/1/2020", 1),
        named("february", "6/1/2020", 9),
    ],
    sector_feed_dated=[
        dated("2/1/2020", 1),
        dated("2/1/2020", 3),
        dated("2/1/2021", 3),
    ],
)
register_case(
    "consumption_weather_response",
    "months mean_mgd mgd_per_degree correlation",
    [(3, 2.0, 0.05, 0.5)],
    sector_feed_dated=[
        dated("1/1/2020", 1),
        dated("2/1/2020", 3),
        dated("3/1/2020", 2),
        dated("4/1/2020", 9),
    ],
    weather_history=[
        hour(utc_epoch_seconds(2020, month, 15), temp=10 * month) for month in (1, 2, 3)
    ],
)
register_case(
    "residential_use_comparison",
    "month_date single_records multi_records single_share",
    [(date(2020, 1, 1), 3, 1, 0.75)],
    catalog_responses=[
        {
            "dataset": dataset,
            "status": 200,
            "body": json.dumps([{usage_key: "2", "full_date": "1/9/2020"}] * count),
        }
        for dataset, usage_key, count in (
            ("single_family", "quantity_avg_mm_gal_day", 3),
            ("multi_family", "avg_mm_gal_water_day", 1),
        )
    ],
)
register_case(
    "utility_costs_yearly",
    "utility bills total_use total_cost unit_cost",
    [
        ("water", 1, 2, 4, 2.0),
        ("electricity", 0, 0, 0, None),
        ("natural_gas", 0, 0, 0, None),
    ],
    utility_usage=[
        {
            "month": "1/1/2020",
            "water_use_ccf": 2.5,
            "water_cost": 3.5,
            "electricity_cost": 9.0,
        }
    ],
)
register_case(
    "orphan_station_results",
    "table_name station_id row_count",
    [("lab_results", 2, 2), ("lab_results", None, 1)],
    stations=[station(1), {}],
    lab_results=[lab(1), lab(1, station=2), lab(1, station=2), lab(1, station=None)],
)
COVERAGE_DEFAULTS = {
    "sample_count": 1,
    "sample_date_min": "2020-01-01",
    "sample_date_max": "2020-01-01",
}
register_case(
    "reconcile_period_of_record",
    "station_id issue found_count listed_count",
    [(2, "differs", 1, 1), (3, "no_results", None, 1), (4, "not_listed", 1, None)],
    period_of_record=[
        {"station_id": station_id, "parameter": "Nitrate", **COVERAGE_DEFAULTS}
        for station_id in (1, 2, 3)
    ],
    lab_results=[lab(1), lab(2), lab(1, "1/2/2020", 2), lab(1, station=4)],
)
register_case(
    "reconcile_station_register",
    "station_id issue found_count",
    [(1, "differs", 2)],
    stations=[{"station_id": station_id, **COVERAGE_DEFAULTS} for station_id in (1, 2)],
    lab_results=[lab(1), lab(1, station=2)],
    field_results=[field(1, sample_code="B"), field(1, station_id=2)],
)
register_case(
    "conflicting_lab_results",
    "station_id kind",
    [(1, "repeat"), (2, "conflict"), (3, "variant")],
    lab_results=[
        *(lab(7, station=n) for n in (1, 1, 2, 3, 4)),
        lab("7.0", station=2),
        lab(7, "1/2/2020", 3),
    ],
)
register_case(
    "consumption_feed_conflicts",
    "month_date distinct_values named_max dated_min dated_max",
    [(date(2020, 5, 1), 2, 1.0, 1.0, 2.0)],
    sector_feed_named=[named("May", "1/1/2020", 1), named("June", "1/1/2020", 1)],
    sector_feed_dated=[
        dated("5/1/2020", 1),
        dated("5/1/2020", 2),
        dated("6/1/2020", 1),
    ],
)
register_case(
    "undated_consumption",
    "month reason row_count",
    [("Jan", "month_name", 2), ("May", "year", 1)],
    sector_feed_named=[named("Jan", "1/1/2020", 1)] * 2
    + [named("May", None, 1), named("May", "1/1/2020", 1)],
)
EQUIVALENT_WEIGHTS = {
    "Calcium": 20.04,
    "Magnesium": 12.15,
    "Sodium": 22.99,
    "Potassium": 39.1,
}
EQUIVALENT_WEIGHTS |= {"Chloride": 35.45, "Sulfate": 48.03, "Alkalinity": 50.04}
register_case(
    "sample_ion_balance",
    "cations anions error_percent balanced",
    [(4.0, 3.0, 100 / 7, False)],
    lab_results=[
        lab(amount, parameter=ion) for ion, amount in EQUIVALENT_WEIGHTS.items()
    ],
)
register_case(
    "source_freshness",
    "row_count undated_rows unreadable_rows earliest latest",
    [(4, 1, 1, datetime(1999, 12, 31), NEW_YEAR)] + [(0, 0, 0, None, None)] * 6,
    lab_results=[lab(1), lab(1, "12/31/1999"), lab(1, "2/30/2020"), lab(1, None)],
)
register_case(
    "poll_health_daily",
    "deliveries good bad_answers timeouts http_errors late runs observations",
    [(5, 2, 1, 1, 1, 1, 2, 1)],
    weather_polls=[
        make_poll(1, 0),
        make_poll(2, 5, 0, 0),
        make_poll(3, 5, body="{"),
        make_poll(4, 5, status=None),
        make_poll(5, 5, status=500),
    ],
)
SAMPLE_UPLOAD = {
    "upload_id": 1,
    "dataset": "visits",
    "content": '\ufeffa b,"a,b",año (ft)\r\n\r\n"two\nlines"\r\nlast',
}
register_case(
    "sanitize_columns",
    "position raw_name clean_name collides",
    [
        (1, "a b", "a_b", True),
        (2, "a,b", "a_b", True),
        (3, "año (ft)", "año_ft_", False),
    ],
    csv_uploads=[SAMPLE_UPLOAD],
)
register_case(
    "load_manifest",
    "records batches dataset_records dataset_batches",
    [(2, 1, 25_003, 3), (25_001, 2, 25_003, 3), (0, 0, 25_003, 3)],
    csv_uploads=[
        SAMPLE_UPLOAD,
        SAMPLE_UPLOAD | {"upload_id": 2, "content": "a\n" * 25_002},
        SAMPLE_UPLOAD | {"upload_id": 3, "content": "a"},
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Return a result future per selected case. Each is only a few small Spark jobs, so they run concurrently."""

    def run_report(query: str, input_dir: str):
        return (
            REPORTS[query](spark, input_dir).select(*CASES[query][0].split()).toArrow()
        )

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        query: write_tables(tmp_path_factory.mktemp(query), **CASES[query][2])
        for query in selected
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(run_report, query, input_dir)
            for query, input_dir in input_dirs.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_report_matches_expected_rows(results, query):
    assert_same_rows(results[query].result(), CASES[query][1])
