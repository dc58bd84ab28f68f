"""Test the generic operators against brute force, including with low thresholds that force large-data code paths."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, get_query_plan, to_tuples
from weirhouse import settings
from weirhouse.operators.components import connected_components
from weirhouse.operators.groups import split_by_group_size, drop_singleton_groups
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.operators.medians import aggregate_with_median_bounds
from weirhouse.operators.nearest import with_nearest_place
from weirhouse.operators.proximity import build_proximity_edges
from weirhouse.operators.sequences import (
    TimeSeriesSpec,
    collapse_consecutive_runs,
    with_preceding_aggregate,
    with_next_row,
)
from weirhouse.tuning import default_options

TIMELINE = TimeSeriesSpec(["key"], "time", block="floor(time / 10)")


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    dlat = math.radians(b[0] - a[0])
    dlon = math.radians(b[1] - a[1])
    cos_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                min(1, math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2)
            )
        )
    )


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = [
        ("single", 4, "a", 1.0),
        *(("steady", time, None, 1.0) for time in range(-25, 45)),
    ]
    for key, count in (("dense", 180), (None, 25)):
        rows += [
            (key, time, rng.choice("aaab"), rng.random())
            for time in rng.sample(range(-100, 100), count)
        ]
    return make_df(spark, rows, "key string, time bigint, state string, value double")


@pytest.mark.parametrize("limit", [1, 300, 100_000])
def test_median_bounds_are_exact_for_any_group_size(
    spark, configure, many_partitions, limit
):
    configure(settings.MAX_GROUP_ROWS, limit)
    rng = random.Random(0)
    groups = {
        f"size {size}": [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 4, 1000, 1001)
    }
    groups |= {
        None: [float(rng.randrange(4)) for _ in range(900)],
        "halves": [1.0, 2.0] * 400,
        "same": [7.0] * 500,
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no values", None)] * 400

    split = split_by_group_size(
        make_df(spark, rows, "key string, value double"), ["key"]
    )
    result_df = aggregate_with_median_bounds(
        split, ["key"], "value", distinct_counts={"kinds": "value"}
    )

    expected = [
        (
            key,
            len(set(values)),
            statistics.median_low(values),
            statistics.median_high(values),
            len(values),
        )
        for key, values in groups.items()
    ]
    result_df = result_df.select(
        "key", "kinds", "middle.lower", "middle.upper", F.zeroifnull("middle.count")
    )
    assert (split.large is None) == (limit == 100_000)
    assert_same_rows(
        result_df, [*expected, ("no values", 0, None, None, 0)], tolerance=0
    )


def test_split_by_group_size_isolates_hot_key(spark, configure):
    configure(settings.MAX_GROUP_ROWS, 2_000)
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, NULL, id DIV 4) AS key")
    split = split_by_group_size(df, ["key"])
    assert to_tuples(split.large.groupBy("key").count()) == [(None, 10_000)]
    assert split.small.count() == 20_000


@pytest.mark.parametrize("limit", [1, 6, 1_000])
def test_drops_only_singleton_groups(spark, configure, limit):
    configure(settings.MAX_GROUP_ROWS, limit)
    duplicates = [(None,)] * 2 + [(1,)] * 9
    assert_same_rows(
        drop_singleton_groups(
            make_df(spark, [*duplicates, (2,), (3,)], "key int"), ["key"]
        ),
        duplicates,
    )


def test_lookup_join_matches_null_keys_and_signed_zeros(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = make_df(
        spark, [(None, 1.0), (1.0, None), (-0.0, 2.0), (5.0, 5.0)], "a double, b double"
    )
    lookup_df = make_df(
        spark,
        [(None, 1.0, "x"), (1.0, None, "y"), (0.0, 2.0, "z")],
        "a double, b double, label string",
    )
    joined_df = join_lookup(df, lookup_df, ["a", "b"], "left")
    assert_same_rows(
        joined_df.select("b", "label"),
        [(1.0, "x"), (None, "y"), (2.0, "z"), (5.0, None)],
    )


def test_aqe_skew_join_applies_when_lookup_is_an_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 5 > 0, 0, id % 1000) AS key", "xxhash64(id) AS x"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.min("x").alias("least")), ["key"]
    )
    result_df = joined_df.groupBy("key").agg(F.count_if(F.col("x") > F.col("least")))
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_broadcasts_lookup_only_within_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.MAX_BROADCAST_ROWS, 5)
    for size in (5, 6):
        joined_df = spark.range(100).join(broadcast_if_small(spark.range(size)), "id")
        assert ("Broadcast" in get_query_plan(joined_df)) == (size == 5)
        assert joined_df.count() == size


def test_next_row_matches_lead_across_blocks(series):
    expected = series.withColumn(
        "next", F.lead("time").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        with_next_row(series, TIMELINE, "time").withColumn("next", F.col("next.time")),
        expected,
    )


def test_running_totals_carry_across_blocks(series):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = series.withColumn("total", F.sum("value").over(preceding_window))
    assert_same_rows(
        with_preceding_aggregate(series, TIMELINE, "total", F.sum, F.col("value")),
        expected,
    )


@pytest.mark.parametrize("max_step", [None, 1, 14])
def test_consecutive_runs_are_merged_across_blocks(series, max_step):
    runs = defaultdict(list)
    for key, time, state, _ in sorted(to_tuples(series), key=lambda row: row[1]):
        current = runs[key][-1] if runs[key] else None
        if (
            current
            and current["state"] == state
            and time - current["times"][-1] <= (max_step or math.inf)
        ):
            current["times"].append(time)
        else:
            runs[key].append({"state": state, "times": [time]})
    expected = [
        (
            key,
            run["state"],
            run["times"][0],
            run["times"][-1],
            len(run["times"]),
            next_run and next_run["times"][0],
        )
        for key, key_runs in runs.items()
        for run, next_run in zip(key_runs, [*key_runs[1:], None])
    ]
    result_df = collapse_consecutive_runs(
        series, TIMELINE, ["state"], max_step, {"length": (F.sum, F.lit(1))}
    )
    assert_same_rows(
        result_df.select(
            "key", "state", "first_time", "last_time", "length", "next_time"
        ),
        expected,
    )


@pytest.mark.parametrize("limit", [4, 1_000])
def test_nearest_place_matches_brute_force_worldwide(spark, configure, limit):
    configure(settings.MAX_CANDIDATES, limit)
    rng = random.Random(5)

    def generate_points(count: int) -> list[tuple[float, float]]:
        worldwide = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return worldwide + [
            (rng.gauss(37, 0.05), rng.gauss(-120, 0.05)) for _ in range(count)
        ]

    places = [*generate_points(60), (10.0, 20.25), (10.0, 19.75), (-5.0, 179.9)]
    points = [
        *generate_points(100),
        (10.0, 20.0),
        (-5.0, -179.9),
        (90.0, 0.0),
        places[0],
        places[0],
    ]
    result_df = with_nearest_place(
        make_df(spark, points, "latitude double, longitude double"),
        make_df(spark, [*places, *places, (None, 1.0)], "lat double, lon double"),
    )
    expected = [
        (*point, *min(places, key=lambda place: (haversine_km(point, place), place)))
        for point in points
    ]
    assert_same_rows(result_df, expected, tolerance=0)


@pytest.mark.parametrize("limit", [3, 1_000])
def test_proximity_edges_yield_same_components_as_all_close_pairs(
    spark, configure, limit
):
    configure(settings.MAX_CANDIDATES, limit)
    rng = random.Random(8)
    points = [
        (37 + rng.random() * 0.02, -120 + rng.random() * 0.02) for _ in range(300)
    ]
    for offset in (0, 0.00112, 0.00235):
        points += [
            (40 + offset + rng.random() * 0.0003, -120 + rng.random() * 0.0003)
            for _ in range(60)
        ]
    points += [
        (-10.0, 179.9999),
        (-10.0, -179.9999),
        (90.0, 0.0),
        (90.0, 120.0),
        *[(1.0, 1.0)] * 50,
    ]

    points_df = make_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id bigint, latitude double, longitude double",
    )
    edges = to_tuples(build_proximity_edges(points_df, 0.1).distinct())

    pairs = itertools.combinations(range(len(points)), 2)
    close_pairs = [
        (a, b) for a, b in pairs if haversine_km(points[a], points[b]) <= 0.1
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        close_pairs
    )
    assert len(edges) < len(close_pairs) / 4


@pytest.mark.parametrize("limit", [100, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, configure, limit):
    configure(settings.MAX_TASK_EDGES, limit)
    chain = random.Random(2).sample(range(600), 600)
    edges = [
        *itertools.pairwise(chain),
        *((-1, leaf) for leaf in range(1000, 1300)),
        (2000, 2001),
        (3000, 3000),
    ]
    labels = to_tuples(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    )
    assert len({component for _, component in labels}) == 3
    assert reference_connected_components(labels) == reference_connected_components(
        edges
    )


def test_default_options_are_reentrant_and_do_not_override_session_config(
    spark, configure
):
    configure("spark.weirhouse.chosen", "theirs")
    options = {"spark.weirhouse.chosen": "ours", "spark.weirhouse.unset": "ours"}
    with default_options(spark, options):
        with default_options(spark, options):
            pass
        assert [spark.conf.get(key) for key in options] == ["theirs", "ours"]
    assert [spark.conf.get(key, None) for key in options] == ["theirs", None]
