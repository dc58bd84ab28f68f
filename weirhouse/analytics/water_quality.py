"""Summary statistics, trends, outliers and limit exceedances for laboratory results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.analytics.measurements import (
    dated,
    filter_not_null,
    numeric,
    filter_by_parameter,
)
from weirhouse.functions.lab import is_non_detect
from weirhouse.functions.sql import to_select_list
from weirhouse.functions.text import number
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.groups import split_by_group_size
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.operators.medians import (
    MEDIAN_EXPR,
    aggregate_with_median_bounds,
    median_bounds_of_sorted,
    distributed_median_bounds,
)
from weirhouse.operators.sequences import TimeSeriesSpec, collapse_consecutive_runs
from weirhouse.plans.calendar import FIRST_DAY

SERIES_KEY = ("station_id", "parameter", "units")

# The median absolute deviation (MAD) of the standard normal distribution; it makes scores comparable to z-scores.
_MODIFIED_Z_SCORE_FACTOR = 0.6745


def aggregate_by_county_year(results: DataFrame) -> DataFrame:
    """Compute counts and the min, mean, median and max value by county, parameter, units and year.

    The input is scanned once: grouping sets pre-aggregate each group by raw result and by station, and all metrics
    are derived from those rows.
    """
    keys = ["county_name", "parameter", "units", "sample_year"]
    df = dated(filter_not_null(results, ["parameter"])).withColumn(
        "sample_year", F.year("sample_time")
    )
    counts = df.groupingSets(
        [[*keys, "result"], [*keys, "station_id"]], *keys, "result", "station_id"
    )
    counts = counts.agg(F.expr("IF(grouping(result) = 0, count(*), 0) AS times"))
    parse_exprs = (
        f"{number('result')} AS amount",
        f"{is_non_detect('result')} AS non_detect",
    )
    groups = split_by_group_size(
        storage.materialize(
            counts.selectExpr(*keys, "station_id", "times", *parse_exprs)
        ),
        keys,
    )

    numeric_count_expr = "sum(IF(amount IS NULL, 0, times))"
    metrics = {
        "results": "sum(times)",
        "stations": "count(station_id)",
        "non_detects": "sum(IF(non_detect, times, 0))",
        "measured": numeric_count_expr,
        "min_value": "min(amount)",
        "mean_value": f"try_divide(sum(amount * times), {numeric_count_expr})",
        "median_value": "percentile(amount, 0.5, times)",
        "max_value": "max(amount)",
    }
    small_summary_df = groups.small.groupBy(*keys).agg(
        *map(F.expr, to_select_list(metrics))
    )
    if groups.large is None:
        return small_summary_df
    large_metrics_df = (
        groups.large.groupBy(*keys)
        .agg(*map(F.expr, to_select_list(metrics)))
        .drop("median_value")
    )
    large_summary_df = join_lookup(
        large_metrics_df,
        distributed_median_bounds(groups.large, keys, "amount", weight="times"),
        keys,
        "left",
    )
    return small_summary_df.unionByName(
        large_summary_df.selectExpr(
            "* EXCEPT (middle)", f"{MEDIAN_EXPR} AS median_value"
        )
    )


def rank_top_stations(results: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` stations by lower median per county, parameter and units, breaking ties by smallest id."""
    partition_keys = ["county_name", "parameter", "units"]
    keys = [*partition_keys, "station_id"]
    groups = split_by_group_size(filter_not_null(results, keys), keys).map(numeric)
    medians_df = aggregate_with_median_bounds(groups, keys, "amount")
    rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(
            F.desc("median_value"), "station_id"
        )
    )
    return (
        medians_df.selectExpr(
            *keys, "middle.count AS measured", "middle.lower AS median_value"
        )
        .select(
            *partition_keys,
            rank.alias("station_rank"),
            "station_id",
            "measured",
            "median_value",
        )
        .filter(F.col("station_rank") <= top_n)
    )


def compute_trends(results: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute Sen's slope and Kendall's S over each series' yearly lower medians. Both are robust to outliers.

    Both statistics compare every pair of years in a series. The number of years is small, so the pairs are computed
    with array functions on a single row per series.
    """
    groups = split_by_group_size(filter_not_null(results, SERIES_KEY), SERIES_KEY)
    groups = groups.map(
        lambda df: dated(numeric(df)).withColumn("year", F.year("sample_time"))
    )
    series_df = (
        aggregate_with_median_bounds(groups, [*SERIES_KEY, "year"], "amount")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("year", F.col("middle.lower").alias("value")))
            ).alias("points")
        )
        .filter(F.size("points") >= min_years)
    )
    slope_expr = "(later.value - earlier.value) / (later.year - earlier.year)"
    pairwise_slopes_expr = f"flatten(transform(points, (later, before) -> transform(slice(points, 1, before), earlier -> {slope_expr})))"
    return with_columns_evaluated_once(
        series_df, slopes=f"sort_array({pairwise_slopes_expr})"
    ).selectExpr(
        *SERIES_KEY,
        "size(points) AS years",
        "points[0].year AS first_year",
        "element_at(points, -1).year AS last_year",
        f"{median_bounds_of_sorted('slopes')}.lower AS slope_per_year",
        "aggregate(slopes, 0, (total, slope) -> total + int(sign(slope))) AS kendall_s",
    )


def detect_outliers(
    results: DataFrame, min_rows: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Return results whose absolute modified z-score, based on their series' median and MAD, exceeds ``threshold``."""
    groups = split_by_group_size(filter_not_null(results, SERIES_KEY), SERIES_KEY)
    groups = groups.map(
        lambda df: numeric(df).select(*SERIES_KEY, "sample_code", "amount")
    )
    with_stats_df = _add_median_mad_via_arrays(groups.small, min_rows)
    if groups.large is not None:
        with_stats_df = with_stats_df.unionByName(
            _add_median_mad_via_slices(storage.materialize(groups.large), min_rows)
        )
    score = F.try_divide(
        _MODIFIED_Z_SCORE_FACTOR * (F.col("amount") - F.col("series_median")),
        F.col("series_mad"),
    )
    return with_stats_df.withColumn("score", score).filter(F.abs("score") > threshold)


def _add_median_mad_via_arrays(df: DataFrame, min_rows: int) -> DataFrame:
    series_df = df.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct("sample_code", "amount")).alias("members")
    )
    lower_median_index = "int((size(members) - 1) DIV 2)"
    series_df = series_df.filter(F.size("members") >= min_rows)
    series_df = with_columns_evaluated_once(
        series_df, series_median=f"sort_array(members.amount)[{lower_median_index}]"
    )
    deviations_expr = "transform(members.amount, amount -> abs(amount - series_median))"
    series_df = with_columns_evaluated_once(
        series_df, series_mad=f"sort_array({deviations_expr})[{lower_median_index}]"
    )
    return series_df.selectExpr(
        *SERIES_KEY, "inline(members)", "series_median", "series_mad"
    )


def _add_median_mad_via_slices(df: DataFrame, min_rows: int) -> DataFrame:
    medians_df = distributed_median_bounds(df, SERIES_KEY, "amount").filter(
        F.col("middle.count") >= min_rows
    )
    medians_df = broadcast_if_small(
        medians_df.selectExpr(*SERIES_KEY, "middle.lower AS series_median")
    )
    deviations_df = join_lookup(df, medians_df, SERIES_KEY).selectExpr(
        "*", "abs(amount - series_median) AS distance"
    )
    mad_df = distributed_median_bounds(deviations_df, SERIES_KEY, "distance")
    stats_df = medians_df.join(
        mad_df.selectExpr(*SERIES_KEY, "middle.lower AS series_mad"), list(SERIES_KEY)
    )
    return join_lookup(df, broadcast_if_small(stats_df), SERIES_KEY)


def find_exceedance_episodes(
    results: DataFrame,
    parameter: str = "Nitrate",
    units: str = "mg/L",
    limit: float = 10,
) -> DataFrame:
    """Find each station's runs of consecutive sampled days whose daily maximum exceeds ``limit``.

    Non-detects count as zero. ``cleared_on`` is the first sampled day after the episode, or null if it is ongoing.
    """
    value_expr = (
        f"coalesce({number('result')}, IF({is_non_detect('result')}, 0D, NULL))"
    )
    values_df = with_columns_evaluated_once(
        dated(
            filter_not_null(
                filter_by_parameter(results, parameter, units), ["station_id"]
            )
        ),
        value=value_expr,
    )
    daily_max_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("station_id", F.col("sample_time").cast("date").alias("day"))
        .agg(F.max("value").alias("value"))
        .withColumn("above", F.col("value") > limit)
    )
    episodes_df = collapse_consecutive_runs(
        daily_max_df,
        TimeSeriesSpec(["station_id"], "day", block="year(day)"),
        same=["above"],
        measures={"sampled_days": (F.sum, F.lit(1)), "peak_value": (F.max, "value")},
    )
    return episodes_df.filter("above").selectExpr(
        "station_id",
        "first_time AS first_day",
        "last_time AS last_day",
        "sampled_days",
        "peak_value",
        "next_time AS cleared_on",
    )


def roll_up_sampling_effort(results: DataFrame) -> DataFrame:
    """Count calendar days, sampled days, results and stations by month, quarter, year and overall.

    The calendar runs through the latest sample date, and periods with no samples are zero-filled.
    """
    first_day_expr = f"DATE '{FIRST_DAY}'"
    station_days_df = (
        dated(results)
        .groupBy("station_id", F.col("sample_time").cast("date").alias("day"))
        .agg(F.count("*").alias("results"))
        .filter(f"day >= {first_day_expr}")
    )
    station_days_df = storage.materialize(station_days_df)

    # Calendar days, sampled days and stations each appear once per period, so summing gives their distinct counts.
    calendar_df = station_days_df.agg(
        F.expr(
            f"sequence({first_day_expr}, coalesce(max(day), {first_day_expr})) AS days"
        )
    )
    calendar_df = calendar_df.selectExpr("explode(days) AS day", "1 AS days")
    sampled_days_df = station_days_df.groupBy("day").agg(
        F.lit(1).alias("sampled_days"), F.sum("results").alias("results")
    )
    station_periods_df = _explode_periods(
        filter_not_null(station_days_df, ["station_id"]).select("station_id", "day"),
        first_day_expr,
    ).distinct()

    counts_df = _explode_periods(
        calendar_df.unionByName(sampled_days_df, allowMissingColumns=True),
        first_day_expr,
    ).unionByName(
        station_periods_df.selectExpr("grain", "period_start", "1 AS stations"),
        allowMissingColumns=True,
    )
    metrics = ("days", "sampled_days", "results", "stations")
    return counts_df.groupBy("grain", "period_start").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )


def _explode_periods(df: DataFrame, first_day_expr: str) -> DataFrame:
    period_structs = ", ".join(
        f"struct('{grain}', trunc(day, '{grain}'))"
        for grain in ("month", "quarter", "year")
    )
    return df.selectExpr(
        "* EXCEPT (day)",
        f"inline(array({period_structs}, struct('all', {first_day_expr}))) AS (grain, period_start)",
    )
