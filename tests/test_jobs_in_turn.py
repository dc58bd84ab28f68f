"""Integration tests for different jobs that write sequentially to the same warehouse tables."""

from datetime import date

from tests.support import make_poll, make_raw_df, to_tuples, write_tables
from weirhouse.jobs import csv_load, live_weather
from weirhouse.plans import build, refresh, staging
from weirhouse.quality import uploads
from weirhouse.schemas import RAW_TABLES
from weirhouse.sinks.compaction import compact
from weirhouse.sources.csv import CsvFiles


def test_live_weather_jobs_run_incrementally_after_build(spark, warehouse, tmp_path):
    build.register_sources(
        warehouse,
        write_tables(tmp_path, weather_polls=[make_poll(1, 10)]),
        ["stg_weather_5min"],
    )
    staging.publish(warehouse, "stg_weather_5min")
    raw_table = warehouse.raw("weather_5min")
    polls_df = make_raw_df(
        spark,
        "weather_polls",
        [make_poll(1, 10), make_poll(2, 15), make_poll(3, 15, extracted=5)],
    ).coalesce(1)
    assert live_weather.load_polls(polls_df, raw_table).rows == 1
    assert to_tuples(live_weather.backfill(polls_df, raw_table).select("poll_id")) == [
        (3,)
    ]
    assert to_tuples(
        compact(raw_table, "extracted_on", date.max).select("row_count", "files_after")
    ) == [(3, 1)]
    assert warehouse.staged("stg_weather_5min").count() == 3


def test_manual_loads_and_daily_refresh_share_tables(spark, warehouse, tmp_path):
    def write_csv(folder: str, content: str) -> str:
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "new.csv").write_text(content)
        return str(tmp_path / folder)

    run_date = date(2010, 1, 1)
    build.register_sources(warehouse, write_tables(tmp_path / "sources"))
    build.build_all(warehouse, run_date)
    csv_load.load_folder(
        write_csv("lab", "station_id\n1\n"),
        warehouse.raw("lab_results"),
        RAW_TABLES["lab_results"],
    )
    readings = warehouse.raw("field_results")
    quarantine = warehouse.raw("field_results_quarantine")
    files = CsvFiles.from_folder(
        spark, write_csv("field", "station_id,fdr_result\n1,7.4\n2,high\n")
    )
    uploads.load_or_quarantine(
        files,
        uploads.with_time_types(RAW_TABLES["field_results"]),
        readings,
        quarantine,
    )

    write_csv("daily/field_results", "station_id,fdr_result\n3,7.1\n4,low\n")
    report_df = refresh.refresh(warehouse, str(tmp_path / "daily"), run_date)
    assert sorted(to_tuples(readings.read().select("station_id"))) == [(1,), (3,)]
    assert sorted(row.fields for row in quarantine.read().collect()) == [
        ["2", "high"],
        ["4", "low"],
    ]
    assert to_tuples(report_df.filter("rebuilt")) == [
        ("marts", "water_quality_lab_results", 1, 1, True)
    ]
