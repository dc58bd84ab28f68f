"""Test staging views, marts and the builds that publish them."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    make_poll,
    make_raw_df,
    run_sql,
    stop_at,
    to_tuples,
    write_tables,
)
from weirhouse.plans import build, quality_by_year, queries, refresh, staging
from weirhouse.quality import checks
from weirhouse.sinks.table import Table
from weirhouse.sources.expected_sql import GOOD_POLLS


@pytest.fixture
def load(spark, warehouse):
    """Overwrite a raw table with rows given as dictionaries."""
    return lambda name, rows: warehouse.raw(name).replace(
        make_raw_df(spark, name, rows).coalesce(1)
    )


def test_build_is_idempotent(spark, warehouse, small_dir):
    build.register_sources(warehouse, small_dir)
    first_report = to_tuples(build.build_all(warehouse, date(2025, 3, 31)))
    assert_same_rows(build.build_all(warehouse, date(2025, 3, 31)), first_report)
    for layer, table_types in {
        "staging": ["VIEW"] * 11,
        "marts": ["EXTERNAL"] * 5,
    }.items():
        assert [
            relation.tableType
            for relation in spark.catalog.listTables(warehouse.schema(layer))
        ] == table_types


def test_staging_view_reflects_raw_table_changes(warehouse, load):
    load("stations", [{"station_id": 1}])
    staging.publish(warehouse, "stg_quality_stations")
    load("stations", [{"station_id": 2, "sample_date_min": "3/10/2024 2:30"}])
    staged_df = warehouse.staged("stg_quality_stations").select(
        "station_id", "sample_date_min"
    )
    assert to_tuples(staged_df) == [("2", datetime(2024, 3, 10, 2, 30))]


def test_staging_casts_inferred_types_and_rejects_missing_columns(spark, warehouse):
    columns = "'May' AS month, 5.0D AS month_number, '2015' AS year, 3L AS quantity_avg_mm_gal_day"
    warehouse.raw("single_family").replace(
        spark.sql(f"SELECT {columns}, double(NULL) AS full_date, 0 AS spare")
    )
    assert to_tuples(staging.publish(warehouse, "stg_single_family_consumption")) == [
        ("May", 5, 2015, 3.0, None)
    ]

    warehouse.raw("single_family").replace(spark.sql(f"SELECT {columns}"))
    with pytest.raises(ValueError, match="has no column full_date"):
        staging.publish(warehouse, "stg_single_family_consumption")


@pytest.mark.parametrize("fault", [{"month": "2/30/2021"}, {"water_cost": 3e9}])
def test_cast_failure_preserves_previous_mart(warehouse, load, fault):
    load("utility_usage", [{"month": "1/1/2021", "water_cost": 2.5}])
    rows_before = to_tuples(
        build.build_mart(warehouse, "municipal_family_utility_usage")
    )
    load("utility_usage", [fault])
    with pytest.raises(PySparkException, match="unfit"):
        build.build_mart(warehouse, "municipal_family_utility_usage")
    assert (
        to_tuples(warehouse.mart("municipal_family_utility_usage").read())
        == rows_before
    )


def test_hourly_join_fans_out_within_location_and_hour(warehouse, load):
    def make_rows(
        copies: int, dt: int | None, lat: float | None, utc_hour: int = 9
    ) -> list[dict]:
        return [
            {
                "dt": dt,
                "lat": lat,
                "dt_iso": f"2024-03-10 {utc_hour:02}:00:00 +0000 UTC",
            }
        ] * copies

    load(
        "weather_history",
        make_rows(120, 1, 37.5)
        + make_rows(1, 1, None)
        + make_rows(2, 1, None, 10)
        + make_rows(3, None, 37.5),
    )
    mart_df = build.build_mart(warehouse, "weather_hourly", city="Ely", state="Nv")
    one_am = datetime(2024, 3, 10, 1)
    three_am = datetime(2024, 3, 10, 3)
    assert_same_rows(
        mart_df.groupBy("city_name", "state_name", "latitude", "date_pst").count(),
        [
            ("Ely", "Nv", "37.5", one_am, 120**2),
            ("Ely", "Nv", None, one_am, 3),
            ("Ely", "Nv", None, three_am, 6),
        ],
    )
    assert staging.publish(warehouse, "stg_weather_hourly_row_for_row").count() == 126


def test_invalid_timestamp_raises_even_if_join_drops_row(warehouse, load):
    load("weather_history", [{"dt": None, "dt_iso": "some time UTC"}])
    with pytest.raises(
        PySparkException, match="unfit for timestamp_ntz: some time UTC"
    ):
        build.build_mart(warehouse, "weather_hourly")


def test_json_parsing_nulls_strings_in_nested_fields_and_keeps_last_duplicate_key(
    spark, tmp_path
):
    bodies = [
        '{"id":1,"weather":"[unavailable]","main":"{}"}',
        '{"id":2,"cod":"mistyped","main":{"temp":1,"temp":2},"weather":[{"id":1,"id":"2"}]}',
        '{"id":3,"name":"[odd]","main":{"deep":{"a":1,"a":2}},"weather":[]}',
    ]
    data_dir = write_tables(
        tmp_path,
        weather_polls=[make_poll(n, 0, body=body) for n, body in enumerate(bodies)],
    )
    expected = [
        ("1", None, None),
        ("2", '{"temp":2}', '[{"id":"2"}]'),
        ("3", '{"deep":{"a":2}}', "[]"),
    ]
    assert_same_rows(
        queries.stg_weather_5min(spark, data_dir).select("id", "main", "weather"),
        expected,
    )


def test_interrupted_daily_refresh_reruns_without_duplicates(warehouse, tmp_path):
    build.register_sources(warehouse, write_tables(tmp_path / "sources"))
    build.build_all(warehouse, date(2010, 1, 1))
    (tmp_path / "in" / "lab_results").mkdir(parents=True)
    (tmp_path / "in" / "lab_results" / "new.csv").write_text("station_id\n1\n")
    with stop_at(Table, "append", afterwards=True):
        refresh.refresh(warehouse, str(tmp_path / "in"), date(2010, 1, 1))
    report_df = refresh.refresh(warehouse, str(tmp_path / "in"), date(2010, 1, 1))
    assert to_tuples(report_df.filter("rebuilt")) == [
        ("marts", "water_quality_lab_results", 1, 1, True)
    ]


def test_multi_batch_refresh_resumes_after_failure_and_reads_existing_rows_once(
    warehouse, tmp_path, monkeypatch
):
    run_date = date(2010, 1, 1)
    landing_dir = tmp_path / "in" / "field_results"
    build.register_sources(warehouse, write_tables(tmp_path / "sources"))
    build.build_all(warehouse, run_date)
    landing_dir.mkdir(parents=True)
    for i in range(12):
        (landing_dir / f"visit {i}.csv").write_text(
            f"station_id,fdr_result\n{i},7.4\n{i},high\n"
        )
    monkeypatch.setattr(refresh, "_FILES_PER_LOAD", 4)
    with stop_at(Table, "append", call=2, afterwards=True):
        refresh.refresh(warehouse, str(landing_dir.parent), run_date)

    raw_table = warehouse.raw("field_results")
    original_read = Table.read
    tables_read = []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(table.name) or original_read(table),
    )
    refresh.refresh(warehouse, str(landing_dir.parent), run_date)
    assert (
        tables_read.count(raw_table.name)
        == tables_read.count(raw_table.companion("deliveries").name)
        == 1
    )
    for table in (raw_table, raw_table.companion("quarantine")):
        assert_same_rows(
            table.read().selectExpr("int(station_id)"), [(i,) for i in range(12)]
        )
    assert raw_table.companion("deliveries").read().count() == 12


def test_staged_observations_match_source_json(spark, warehouse, small_dir):
    nested_fields = {
        "coordinates": "coord",
        **{name: name for name in ("weather", "main", "wind", "clouds", "sys")},
    }
    string_fields = {
        "city_name": "name",
        **{name: name for name in ("id", "timezone", "base", "visibility", "dt")},
    }

    def build_expected_row(key: str, extracted_at: datetime, body: str) -> dict:
        document = json.loads(body)
        row = {
            "_pk": key,
            "extracted_at_local": extracted_at,
            "state_name": "Ca",
            "cod": document.get("cod"),
        }
        row |= {
            column: document.get(name)
            for column, name in (nested_fields | string_fields).items()
        }
        return row | {
            column: str(row[column])
            for column in string_fields
            if row[column] is not None
        }

    valid_polls = run_sql(
        f"SELECT _pk, extracted_at, body FROM {GOOD_POLLS} ORDER BY _pk", small_dir
    )
    staged_rows = (
        queries.stg_weather_5min(spark, small_dir).orderBy("_pk").toArrow().to_pylist()
    )
    parsed_rows = [
        row | {column: json.loads(row[column] or "null") for column in nested_fields}
        for row in staged_rows
    ]
    assert parsed_rows and parsed_rows == [
        build_expected_row(*row) for row in to_tuples(valid_polls)
    ]

    build.register_sources(warehouse, small_dir, ["stg_weather_5min"])
    view_df = staging.publish(warehouse, "stg_weather_5min")
    assert [
        name for name, data_type in view_df.dtypes if data_type == "variant"
    ] == list(nested_fields)


def test_refresh_overwrites_only_affected_year_partitions_even_if_interrupted(
    spark, warehouse, load
):
    raw_table = warehouse.raw("lab_results")
    mart = warehouse.mart("by_year")
    load(
        "lab_results",
        [
            {"station_id": 1, "sample_date": day}
            for day in ("1/1/2020", "1/1/2021", None)
        ],
    )
    quality_by_year.rebuild(raw_table, mart)
    files_before = set(mart.read().inputFiles())

    upload = {
        "upload_id": 1,
        "file_name": "late.csv",
        "content": "station id,sample date\n2,6/1/2021\n2,1/1/2022\n2,",
    }
    uploads_df = make_raw_df(spark, "csv_uploads", [upload])
    assert [
        quality_by_year.append_uploads(uploads_df, raw_table) for _ in range(2)
    ] == [3, 0]
    with stop_at(Table, "replace_partitions", afterwards=True):
        quality_by_year.refresh(raw_table, mart)

    summary_df = quality_by_year.refresh(raw_table, mart).select(
        "sample_year", "rows_added", "row_count"
    )
    assert_same_rows(
        summary_df, [(2020, 0, 1), (2021, 1, 2), (2022, 1, 1), (None, 1, 2)]
    )
    files_after = set(mart.read().inputFiles())
    assert files_after & files_before == {
        file for file in files_before if "sample_year=2020" in file
    }

    assert quality_by_year.refresh(raw_table, mart).filter("rewritten").isEmpty()
    assert set(mart.read().inputFiles()) == files_after


def test_checks_count_null_rows_and_duplicate_values(spark):
    model_df = spark.sql("SELECT explode(array(1, 1, 1, 2, NULL, NULL)) AS id")
    id_checks = [
        checks.Check("ids", "id", "not_null"),
        checks.Check("ids", "id", "unique"),
    ]
    results = checks.run_checks(id_checks, {"ids": model_df}.get)
    assert_same_rows(
        results,
        [("ids", "id", "not_null", 2, False), ("ids", "id", "unique", 1, False)],
    )
    assert to_tuples(checks.null_rows(model_df, "id")) == [(None,), (None,)]
    assert to_tuples(checks.find_duplicate_values(model_df, "id")) == [(1, 3)]
    with pytest.raises(ValueError, match="Unknown check"):
        checks.Check("ids", "id", "positive")
