"""Approximate distinct counts and quantiles from sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.analytics.measurements import dated, filter_not_null, numeric
from weirhouse.operators.execution import union_all

# 2**14 registers give a standard error of 0.8%, in at most 16 kB per sketch.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def sample_summaries(*measurement_dfs: DataFrame) -> DataFrame:
    """Aggregate a measurement count and mergeable HyperLogLog sketches of samples and stations by county and year."""

    def build_sketch(column: str) -> Column:
        # Hash first so that the sketch counts the empty string as a value.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    combined_df = union_all(
        df.select("county_name", "sample_date", "sample_code", "station_id")
        for df in measurement_dfs
    )
    return (
        dated(filter_not_null(combined_df, ["county_name"]))
        .groupBy("county_name", F.year("sample_time").alias("sample_year"))
        .agg(
            F.count("*").alias("measurements"),
            build_sketch("sample_code").alias("samples"),
            build_sketch("station_id").alias("stations"),
        )
    )


def estimate_sample_counts(summaries_df: DataFrame) -> DataFrame:
    """Roll up ``sample_summaries`` into approximate distinct counts per county and year, per county and overall."""
    grain_expr = "CASE WHEN county_name IS NULL THEN 'all' WHEN sample_year IS NULL THEN 'county' ELSE 'county_year' END"
    return (
        summaries_df.rollup("county_name", "sample_year")
        .agg(
            F.sum("measurements").alias("measurements"),
            F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("approx_samples"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        )
        .filter("measurements > 0")
        .selectExpr(f"{grain_expr} AS grain", "*")
    )


def estimate_result_quantiles(results_df: DataFrame) -> DataFrame:
    """Return the exact count, min and max, and the approximate p50, p90 and p99, for each parameter and unit."""
    group_cols = ["parameter", "units"]
    summary_df = (
        numeric(filter_not_null(results_df, group_cols))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("measured"),
            F.min("amount").alias("min_value"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("amount").alias("max_value"),
        )
    )
    return summary_df.selectExpr(
        *group_cols,
        "measured",
        "min_value",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
        "max_value",
    )
