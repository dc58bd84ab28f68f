"""End-to-end CLI tests, from input files and stubbed services to published tables. All inputs are synthetic."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import weirhouse
from tests.support import make_raw_table, to_tuples, write_tables
from weirhouse.cli import main
from weirhouse.sources.weather import API_KEY_ENV_VAR


@pytest.fixture
def command(warehouse, capsys):
    """Return a function that runs a subcommand on the test warehouse, checks its exit status and parses its JSON output."""

    def run_command(*args, status: int = 0) -> list[dict]:
        assert (
            main(
                [
                    *map(str, args),
                    "--warehouse",
                    warehouse.folder,
                    "--prefix",
                    warehouse.prefix,
                ]
            )
            == status
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def file(tmp_path):
    def write_file(name: str, content: str) -> Path:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(content)
        return path

    return write_file


def test_loads_validates_upserts_and_exports_stations(command, file, tmp_path):
    (report,) = command(
        "load-csv",
        file("stations.csv", "station id,station name\n1,Mill Race\n2,NA\n"),
        "stations",
    )
    assert (report["files"], report["rows"]) == (1, 2)
    assert [
        check_result["failures"] for check_result in command("check", status=1)
    ] == [0, 1]

    corrections_path = file(
        "corrections.csv", "station_id,station_name\n2,Weir Pool\n3,Low Ford\n"
    )
    assert command("merge-stations", corrections_path) == [
        {"kept": 1, "updated": 1, "inserted": 1}
    ]
    assert all(check_result["passed"] for check_result in command("check"))
    assert len(command("list-superseded", "raw", "stations")[0]["superseded"]) == 1

    (manifest,) = command(
        "export-csv",
        "staging",
        "stg_quality_stations",
        tmp_path / "export",
        "--batch-size",
        1,
    )
    assert manifest["batch_count"] == 3
    assert command("load-csv", tmp_path / "export", "undeclared")[0]["rows"] == 3


def test_quarantines_invalid_records_and_builds_mart_from_valid_records(
    command, file, warehouse
):
    results_path = file(
        "results.csv",
        'station_id,sample_date,latitude\n1,1/2/2020,37.5\n2,2/30/2020,"7,4"\n',
    )
    assert command("load-checked-csv", results_path, "lab_results") == [
        {"rows": 1, "quarantined": 1, "hidden_files": []}
    ]
    assert command("build", "--mart", "water_quality_lab_results") == [
        {"water_quality_lab_results": 1}
    ]
    (record,) = warehouse.raw("lab_results_quarantine").read().collect()
    assert (record.record_no, record.station_id) == (2, "2")
    assert record.faults == [
        ("latitude", "7,4", "double"),
        ("sample_date", "2/30/2020", "timestamp_ntz"),
    ]


def test_inbox_load_is_idempotent_and_yearly_mart_includes_manual_loads(
    command, file, tmp_path
):
    upload = {
        "upload_id": 1,
        "dataset": "lab_results",
        "file_name": "a.csv",
        "content": "sample_date\n1/2/2020\n",
    }
    inbox_args = ["--data", write_tables(tmp_path / "inbox", csv_uploads=[upload])]
    assert [command("load-inbox", "lab_results", *inbox_args) for _ in range(2)] == [
        [{"batches": 1}],
        [{"batches": 0}],
    ]

    assert command("refresh-quality-years", *inbox_args) == [
        {"rows": 1, "years": [2020]}
    ]
    assert command("refresh-quality-years", *inbox_args) == [{"rows": 0, "years": []}]
    command("load-csv", file("by_hand.csv", "sample_date\n1/2/1999\n"), "lab_results")
    assert command("refresh-quality-years", *inbox_args) == [
        {"rows": 0, "years": [1999, 2020]}
    ]


def test_rerun_does_not_duplicate_alerts(command, file, warehouse, tmp_path):
    command(
        "load-csv",
        file("stations.csv", "station_id,county_name\n1,North\n"),
        "stations",
    )
    lab_result = {"station_id": 1, "parameter": "Lead", "result": "16", "units": "ug/L"}
    pq.write_to_dataset(
        make_raw_table("lab_results", [lab_result, {**lab_result, "result": "15"}]),
        tmp_path / "results",
    )
    for _ in range(2):
        command("alert-on-results", tmp_path / "results", "--once")
    assert to_tuples(warehouse.mart("lab_alerts").read()) == [
        (1, None, "Lead", 0.016, 0.015, True, "North")
    ]


def test_polls_streams_ingests_and_backfills_weather(
    spark, command, file, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setitem(spark.sparkContext.environment, API_KEY_ENV_VAR, "")
    file("01234.json", '{"lat": 37.5, "lon": 120}')
    file(
        "37.500000_120.000000.json",
        '{"id": 7, "dt": 1741031581, "main": {"temp": 290.5}}',
    )
    service_args = [
        file("codes.csv", "zip\n01234\n99999\n"),
        "--geocoder-url",
        f"{tmp_path.as_uri()}/{{zip}}.json",
    ]
    service_args += ["--weather-url", f"{tmp_path.as_uri()}/{{lat}}_{{lon}}.json"]

    command("poll-weather", *service_args, "--once")
    command("follow-weather", "current_conditions", "--once")
    assert warehouse.mart("current_conditions").read().first().temp_k == 290.5

    expected_counts = {"postal_codes": 2, "unresolved": 1, "polls": 1, "failed": 0}
    assert command("ingest-weather", *service_args) == [
        expected_counts | {"mark": None, "rows": 1}
    ]
    assert command("backfill-weather") == [{"rows": 1}]


def test_builds_calendar_mart_independently(command):
    assert command("build", "--mart", "calendar", "--last-day", "2010-01-31") == [
        {"calendar": 31}
    ]


def test_watch_lab_uploads_aggregates_record_counts(command, file, warehouse):
    command(
        "watch-lab-uploads", file("inbox/a.csv", "parameter\npH\npH\n").parent, "--once"
    )
    assert warehouse.mart("lab_upload_totals").read().first().records == 2


def test_writes_report_as_parquet(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "report",
                "source_freshness",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_warehouse_persists_across_processes(small_dir, tmp_path):
    def run_in_subprocess(*args: str) -> dict:
        submit_args = (
            "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=8"
        )
        env = {
            **os.environ,
            "PYTHONPATH": str(Path(weirhouse.__file__).parents[1]),
            "PYSPARK_SUBMIT_ARGS": f"{submit_args} --driver-java-options -XX:TieredStopAtLevel=1 pyspark-shell",
        }
        cmd = [
            sys.executable,
            "-m",
            "weirhouse",
            *args,
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
        result = subprocess.run(
            cmd, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
        )
        assert result.returncode == 0, result.stderr[-3000:]
        return json.loads(result.stdout.splitlines()[-1])

    row_counts = run_in_subprocess(
        "build", "--sources", small_dir, "--last-day", "2025-03-31"
    )
    assert len(row_counts) == 16 and row_counts["calendar"] == 5_569
    assert run_in_subprocess("build", "--last-day", "2025-03-31") == row_counts
