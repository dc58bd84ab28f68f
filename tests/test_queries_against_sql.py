"""Test that each query with reference SQL returns the same columns, types and rows as that SQL does in DuckDB."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    QUERIES_WITH_SQL,
    assert_matches_sql,
    expected_sql,
    write_tables,
)
from weirhouse import settings
from weirhouse.reports import REPORTS

# Queries that switch execution strategy when a group, lookup table or spatial area exceeds its size threshold.
SIZE_DEPENDENT_QUERIES = (
    "county_parameter_yearly",
    "top_stations_by_county",
    "station_trends",
    "lab_result_outliers",
    "conflicting_lab_results",
    "field_lab_agreement",
    "turbidity_after_rain",
    "nearest_weather_place",
    "samples_with_weather",
    "station_site_groups",
    "json_records_scan",
    "backfill_late_polls",
    "upsert_stations",
    "ingest_any_csv",
)

# Queries that enable case sensitivity for the whole session while they run.
CASE_SENSITIVE_QUERIES = ("ingest_any_csv", "ingest_catalog")


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), seed=1, unreadable_times=True
    )


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_dir, awkward_dir, tmp_path_factory
) -> dict[tuple[str, str], Future]:
    """Run the comparisons for all selected tests, concurrently where possible since each is only a few tiny jobs."""
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "stageable": write_edge_case_tables(
            tmp_path_factory.mktemp("stageable"), seed=2, unreadable_times=False
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(case["name"], case["tables"]) for case in selected_params]

    def run_batch(
        max_workers: int, batch: list[tuple[str, str]]
    ) -> dict[tuple[str, str], Future]:
        with ThreadPoolExecutor(max_workers) as pool:
            return {
                (name, tables): pool.submit(compare, spark, name, data_dirs[tables])
                for name, tables in batch
            }

    serial_cases = [case for case in cases if case[0] in CASE_SENSITIVE_QUERIES]
    return run_batch(
        6, [case for case in cases if case not in serial_cases]
    ) | run_batch(1, serial_cases)


def compare(spark, name: str, data_dir: str) -> int:
    """Run a query, compare it with its reference SQL if it has any, and return its row count."""
    result_df = REPORTS[name](spark, data_dir)
    sql = expected_sql(REPORTS[name])
    return (
        assert_matches_sql(result_df, sql, data_dir)
        if sql
        else len(result_df.collect())
    )


def get_edge_case_data_dir(name: str) -> str:
    """Return the key of the edge-case dataset to use for a query.

    Views and marts reject the unparseable timestamps that all other queries must tolerate.
    """
    return (
        "stageable"
        if REPORTS[name].__module__ == "weirhouse.plans.queries"
        else "awkward"
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (name, tables)
        for name in QUERIES_WITH_SQL
        for tables in ("sample", get_edge_case_data_dir(name))
    ],
)
def test_query_matches_sql_on_populated_tables(outcomes, name, tables):
    assert outcomes[name, tables].result() > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_on_large_data_code_paths(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.MAX_GROUP_ROWS, 24)
    configure(settings.MAX_BROADCAST_ROWS, 2)
    configure(settings.MAX_CANDIDATES, 2)
    configure(settings.MAX_TASK_EDGES, 3)
    assert compare(spark, name, awkward_dir) > 0


def test_data_dir_accepts_relative_path_with_special_characters(spark, tmp_path):
    data_dir = write_tables(tmp_path / "it's 100% odd", stations=[{"station_id": 1}])
    assert compare(spark, "stg_quality_stations", os.path.relpath(data_dir)) == 1
