"""Exact medians for groups of any size.

A small group is collected into an array and sorted. A large group is never collected: its distinct values are
range-partitioned across the cluster, and only the partitions that contain the median are searched.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.operators.groups import SizedGroups
from weirhouse.operators.joins import broadcast_if_small, join_lookup

MEDIAN_EXPR = "middle.lower / 2 + middle.upper / 2"
"""SQL expression for the conventional median, computed from the ``middle`` column that these operators produce."""


def aggregate_with_median_bounds(
    groups: SizedGroups,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each group's median bounds. ``keys`` must include the keys that ``groups`` was split on.

    ``middle`` holds the ``lower`` and ``upper`` median of the group's non-null values, which are equal if their
    ``count`` is odd. ``aggregates`` and ``distinct_counts`` (output name to input column) add further metrics, at the
    cost of a second scan of the large groups. Groups with only null values are included only if either is given.
    """
    distinct_count_items = (distinct_counts or {}).items()
    extra_aggs = [
        *aggregates,
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_count_items
        ),
    ]
    if not extra_aggs:
        groups = groups.map(lambda df: df.filter(F.col(value_col).isNotNull()))

    small_df = groups.small.groupBy(*keys).agg(
        *aggregates,
        *(
            F.size(F.collect_set(column)).cast("bigint").alias(name)
            for name, column in distinct_count_items
        ),
        F.sort_array(F.collect_list(value_col)).alias("middle"),
    )
    small_df = small_df.withColumn("middle", F.expr(median_bounds_of_sorted("middle")))
    if groups.large is None:
        return small_df

    large_df = distributed_median_bounds(groups.large, keys, value_col)
    if extra_aggs:
        large_df = join_lookup(
            groups.large.groupBy(*keys).agg(*extra_aggs), large_df, keys, "left"
        )
    return small_df.unionByName(large_df)


def median_bounds_of_sorted(array_expr: str) -> str:
    """Return SQL for a struct of a sorted array's ``lower`` and ``upper`` median and its element ``count``."""
    return (
        f"struct(get({array_expr}, int((size({array_expr}) - 1) DIV 2)) AS lower, "
        f"get({array_expr}, int(size({array_expr}) DIV 2)) AS upper, bigint(size({array_expr})) AS count)"
    )


def distributed_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1L"
) -> DataFrame:
    """Return the keys and ``middle`` of each group with a non-null value, distributing groups across the cluster.

    ``weight`` is a SQL expression for the number of times each row is counted.
    """
    grouped_by_value = df.filter(F.col(value_col).isNotNull()).groupBy(
        *keys, F.col(value_col).alias("_value")
    )
    value_counts = storage.materialize(
        grouped_by_value.agg(F.expr(f"sum({weight}) AS _rows"))
    )

    group_window = Window.partitionBy(*keys)
    total = F.sum("_rows").over(group_window)
    running_total = F.sum("_rows").over(group_window.orderBy("_least"))
    median_partitions = (
        value_counts.repartitionByRange(*keys, "_value")
        .withColumn("_slice", F.spark_partition_id())
        .groupBy(*keys, "_slice")
        .agg(
            F.min("_value").alias("_least"),
            F.max("_value").alias("_greatest"),
            F.sum("_rows").alias("_rows"),
        )
        .withColumns({"_total": total, "_before": running_total - F.col("_rows")})
        .filter("2 * _before <= _total AND 2 * (_before + _rows) >= _total")
        .drop("_rows")
    )

    partition_window = Window.partitionBy(*keys, "_slice").orderBy("_value")
    return (
        join_lookup(value_counts, broadcast_if_small(median_partitions), keys)
        .filter("_value BETWEEN _least AND _greatest")
        .withColumn(
            "_through", F.col("_before") + F.sum("_rows").over(partition_window)
        )
        .groupBy(*keys)
        .agg(
            F.struct(
                F.expr("min(_value) FILTER (WHERE 2 * _through >= _total)").alias(
                    "lower"
                ),
                F.expr("min(_value) FILTER (WHERE 2 * _through > _total)").alias(
                    "upper"
                ),
                F.max("_total").alias("count"),
            ).alias("middle")
        )
    )
