"""Reconciliation checks that find inconsistencies within and between raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.analytics.consumption import parse_dated_feed, parse_named_feed
from weirhouse.analytics.measurements import filter_not_null
from weirhouse.functions.times import (
    MONTH_NAMES,
    parse_named_month_start,
    parse_date,
    wall_time,
)
from weirhouse.operators.execution import union_all, with_columns_evaluated_once
from weirhouse.operators.groups import drop_singleton_groups


def find_orphan_stations(
    stations_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's station IDs missing from ``stations_df``, including null, with row and parameter counts."""
    references_df = union_all(
        df.select(F.lit(name).alias("table_name"), "station_id", "parameter")
        for name, df in tables.items()
    )
    # Aggregate before joining so that a high-volume station contributes only one row per table to the join.
    counts_df = references_df.groupBy("table_name", "station_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("parameter").alias("parameters"),
    )
    return counts_df.join(
        stations_df.select("station_id").distinct(), "station_id", "left_anti"
    ).select(*counts_df.columns)


def find_coverage_differences(
    results_df: DataFrame, published_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose published sample count or date range differs from that computed from ``results_df``.

    ``issue`` is ``not_listed`` or ``no_results`` if the key is missing from one side, and ``differs`` otherwise.
    """
    actual_df = (
        with_columns_evaluated_once(
            filter_not_null(results_df, keys), sample_time=wall_time("sample_date")
        )
        .groupBy(*keys)
        .agg(
            F.count_distinct("sample_code").alias("found_count"),
            F.min("sample_time").alias("found_first"),
            F.max("sample_time").alias("found_last"),
        )
    )
    expected_df = (
        filter_not_null(published_df, keys)
        .groupBy(*keys)
        .agg(
            F.max("sample_count").alias("listed_count"),
            F.min(F.expr(wall_time("sample_date_min"))).alias("listed_first"),
            F.max(F.expr(wall_time("sample_date_max"))).alias("listed_last"),
            F.lit(True).alias("is_listed"),
        )
    )
    metrics = ("count", "first", "last")
    match_condition = " AND ".join(
        f"found_{metric} <=> listed_{metric}" for metric in metrics
    )
    issue_expr = (
        "CASE WHEN is_listed IS NULL THEN 'not_listed' WHEN found_count IS NULL THEN 'no_results' "
        f"WHEN NOT ({match_condition}) THEN 'differs' END"
    )
    metric_cols = (
        f"{side}_{metric}" for side in ("found", "listed") for metric in metrics
    )
    joined_df = actual_df.join(expected_df, list(keys), "full").selectExpr(
        *keys, f"{issue_expr} AS issue", *metric_cols
    )
    return joined_df.filter("issue IS NOT NULL")


def find_duplicate_lab_results(results_df: DataFrame) -> DataFrame:
    """Return the lab tests that have multiple rows, classified by ``kind``.

    A ``repeat`` has exact duplicate rows, as left by a retried load; a ``conflict`` has different results or units; a
    ``variant`` differs only in other columns.
    """
    keys = ["station_id", "sample_code", "parameter"]
    result_cols = ["result", "units"]
    duplicates_df = drop_singleton_groups(filter_not_null(results_df, keys), keys)
    by_row_df = duplicates_df.groupBy(*duplicates_df.columns).agg(
        F.count("*").alias("copies")
    )
    by_result_df = by_row_df.groupBy(*keys, *result_cols).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
    kind_expr = "CASE WHEN distinct_rows = 1 THEN 'repeat' WHEN distinct_results > 1 THEN 'conflict' ELSE 'variant' END"
    by_test_df = by_result_df.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.count("*").alias("distinct_results"),
    )
    return by_test_df.withColumn("kind", F.expr(kind_expr))


def find_feed_conflicts(
    named_feed_df: DataFrame, dated_feed_df: DataFrame
) -> DataFrame:
    """Return sector-month pairs with multiple distinct values across both feeds, with each feed's min and max."""
    feeds = {
        "named": parse_named_feed(named_feed_df),
        "dated": parse_dated_feed(dated_feed_df),
    }
    values_df = union_all(
        df.withColumn("feed", F.lit(feed)) for feed, df in feeds.items()
    )
    range_aggs = [
        F.expr(f"{agg_func}(IF(feed = '{feed}', mgd, NULL)) AS {feed}_{agg_func}")
        for feed in feeds
        for agg_func in ("min", "max")
    ]
    monthly_df = values_df.groupBy("sector", "month_date").agg(
        F.count_distinct("mgd").alias("distinct_values"), *range_aggs
    )
    return monthly_df.filter("distinct_values > 1")


def undated_consumption(named_feed_df: DataFrame) -> DataFrame:
    """Count the rows of the month-name feed whose ``month_date`` is null, grouped by the raw ``month`` value.

    These rows reach the mart without a date, so monthly reports exclude them. ``reason`` is ``month_name`` if the
    month name is invalid, and ``year`` if only the year is missing or unparseable.
    """
    reason = F.when(F.col("month").isin(*MONTH_NAMES), "year").otherwise("month_name")
    return (
        with_columns_evaluated_once(
            named_feed_df,
            month_date=parse_named_month_start("month", parse_date("year")),
        )
        .filter("month_date IS NULL")
        .groupBy("month", reason.alias("reason"))
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("sector").alias("sectors")
        )
    )
