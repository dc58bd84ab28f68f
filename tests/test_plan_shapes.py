"""Test query plan properties that affect performance at scale."""

import re

import pytest

from tests.support import make_df, get_query_plan, make_poll, make_raw_df
from weirhouse import settings
from weirhouse.plans import staging
from weirhouse.reports import REPORTS
from weirhouse.streaming import outages

ANALYTICS_QUERIES = [
    name
    for name, query in REPORTS.items()
    if query.__module__ == "weirhouse.analytics.queries"
]


@pytest.fixture
def plan(spark, configure, small_dir):
    """Return a function that gets a query's formatted plan, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_query_plan(REPORTS[name](spark, small_dir), "formatted")


@pytest.mark.parametrize(
    "view", [view for view in staging.ALL_MODELS if view != "stg_weather_hourly"]
)
def test_staging_has_no_shuffles_or_python_udfs(plan, view):
    assert not re.search("Exchange|Python|Pandas|Arrow", plan(view))


@pytest.mark.parametrize("name", ANALYTICS_QUERIES)
def test_reports_avoid_cross_joins_python_udfs_and_unpartitioned_windows(plan, name):
    plan_text = plan(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert not ("SinglePartition" in plan_text and "Window" in plan_text)


def nodes(plan_text: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_type}", plan_text, re.MULTILINE))


def test_hourly_view_has_two_scans_and_one_join(plan):
    plan_text = plan("stg_weather_hourly")
    assert (nodes(plan_text, "Scan"), nodes(plan_text, "Join")) == (2, 1) and nodes(
        plan_text, "Exchange"
    ) <= 4


def test_upload_parsing_has_one_scan_and_no_shuffle(plan):
    plan_text = plan("csv_scan")
    assert (nodes(plan_text, "Scan"), nodes(plan_text, "Exchange")) == (1, 0)


def test_large_county_year_groups_do_not_rescan_lab_results(plan, configure):
    configure(settings.MAX_GROUP_ROWS, 8)
    plan_text = plan("county_parameter_yearly")
    assert "Union" in plan_text and "lab_results" not in plan_text


def test_uptime_intervals_use_two_shuffles_and_no_python_udfs(spark):
    state_df = make_df(
        spark,
        [],
        "zip string, last_up timestamp_ntz, seen_through timestamp_ntz, failed_polls bigint",
    )
    plan_text = get_query_plan(
        outages.build_uptime_intervals(
            make_raw_df(spark, "weather_polls", [make_poll(1, 0)]), state_df
        ),
        "formatted",
    )
    assert nodes(plan_text, "Exchange") == 2 and not re.search(
        "Python|Pandas|Arrow", plan_text
    )


def test_parameter_filter_is_pushed_down_and_columns_are_pruned(plan):
    for name in ("extract_parameter", "exceedance_episodes"):
        plan_text = plan(name)
        assert re.search(r"PushedFilters: .*EqualTo\(parameter,Nitrate\)", plan_text)
        assert "station_name" not in plan_text


def test_reused_timestamp_is_parsed_once(spark, small_dir):
    assert (
        get_query_plan(REPORTS["latest_lab_results"](spark, small_dir)).count(
            "as timestamp_ntz"
        )
        == 1
    )


def test_top_stations_applies_partial_window_group_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("top_stations_by_county"))
