"""Transformations for laboratory results and field readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions import lab
from weirhouse.functions.keys import surrogate_key
from weirhouse.functions.text import number
from weirhouse.functions.times import wall_time
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup

SAMPLE_KEY = ("station_id", "sample_code")
MINERALS = (
    "Calcium",
    "Magnesium",
    "Sodium",
    "Potassium",
    "Chloride",
    "Sulfate",
    "Alkalinity",
)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def numeric(results: DataFrame) -> DataFrame:
    """Parse ``result`` into ``amount`` and drop laboratory results that are not plain numbers."""
    return with_columns_evaluated_once(results, amount=number("result")).filter(
        "amount IS NOT NULL"
    )


def dated(df: DataFrame) -> DataFrame:
    """Parse ``sample_date`` into ``sample_time`` and drop rows that cannot be parsed."""
    return with_columns_evaluated_once(df, sample_time=wall_time("sample_date")).filter(
        "sample_time IS NOT NULL"
    )


def filter_by_parameter(
    results: DataFrame, parameter: str, units: str | None = None
) -> DataFrame:
    """Filter results by an exact match on ``parameter`` and, if given, ``units``."""
    results = results.filter(F.col("parameter") == parameter)
    return results if units is None else results.filter(F.col("units") == units)


def add_surrogate_key(results: DataFrame) -> DataFrame:
    """Return one row per laboratory test, with a surrogate key ``_pk`` hashed from its natural key only."""
    natural_key = (*SAMPLE_KEY, "parameter", "method_name")
    counts_df = results.groupBy(*natural_key).agg(F.count("*").alias("row_count"))
    return counts_df.selectExpr(
        *natural_key, f"{surrogate_key(*natural_key)} AS _pk", "row_count"
    )


def unify_measurements(lab_results: DataFrame, field_results: DataFrame) -> DataFrame:
    """Union laboratory and field measurements into one typed table, converting micrograms to milligrams.

    ``qualifier`` indicates how the true value relates to ``amount``: ``=``, ``<`` or ``>``. A bare ``ND`` is treated
    as below its reporting limit, and a free-text result has a null qualifier and amount.
    """
    has_qualifier = "left(ltrim(result), 1) IN ('<', '>')"
    not_detected = lab.is_nd_marker("result")
    stripped_df = with_columns_evaluated_once(
        lab_results, digits=f"IF({has_qualifier}, substr(ltrim(result), 2), result)"
    )
    lab_df = with_columns_evaluated_once(
        stripped_df, stated=number("digits")
    ).selectExpr(
        "'lab' AS origin",
        *SAMPLE_KEY,
        "sample_date",
        "parameter",
        f"CASE WHEN stated IS NOT NULL THEN IF({has_qualifier}, left(ltrim(result), 1), '=') "
        f"WHEN {not_detected} THEN '<' END AS qualifier",
        f"coalesce(stated, IF({not_detected}, reporting_limit, NULL)) AS amount",
        "units",
    )
    field_df = field_results.selectExpr(
        "'field' AS origin",
        *SAMPLE_KEY,
        "sample_date",
        "parameter",
        "IF(fdr_result IS NOT NULL, '=', NULL) AS qualifier",
        "fdr_result AS amount",
        "uns_name AS units",
    )
    return lab_df.unionByName(field_df).selectExpr(
        "origin",
        *SAMPLE_KEY,
        f"{wall_time('sample_date')} AS sample_time",
        "parameter",
        "qualifier",
        f"{lab.normalize_amount('amount', 'units')} AS amount",
        f"{lab.normalize_units('units')} AS units",
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result per station and parameter, breaking ties by greatest result, units and sample code."""
    latest = F.max(F.struct("sample_time", "result", "units", "sample_code")).alias(
        "latest"
    )
    grouped = dated(
        filter_not_null(results, ["station_id", "parameter", "result"])
    ).groupBy("station_id", "parameter")
    return grouped.agg(latest).select("station_id", "parameter", "latest.*")


def pivot_minerals(results: DataFrame) -> DataFrame:
    """Pivot to one row per sample, with the mean of each major mineral's distinct numeric mg/L values as a column."""
    minerals_df = filter_not_null(results, SAMPLE_KEY).filter(
        F.col("parameter").isin(*MINERALS) & F.col("units").ilike("mg/L")
    )
    distinct_values_df = (
        numeric(minerals_df)
        .groupBy(*SAMPLE_KEY, "parameter", "amount")
        .agg(F.min(F.expr(wall_time("sample_date"))).alias("sample_time"))
    )
    mean_exprs = [
        F.avg(F.when(F.col("parameter") == name, F.col("amount"))).alias(name.lower())
        for name in MINERALS
    ]
    mineral_count_expr = " + ".join(
        f"int({name.lower()} IS NOT NULL)" for name in MINERALS
    )
    pivoted_df = distinct_values_df.groupBy(*SAMPLE_KEY).agg(
        F.min("sample_time").alias("sample_time"), *mean_exprs
    )
    return pivoted_df.withColumn("minerals", F.expr(mineral_count_expr))


def compare_field_to_lab(lab_results: DataFrame, field_results: DataFrame) -> DataFrame:
    """Return the field mean, laboratory mean and their ratio for each sample, parameter and units in both sources.

    Means are taken over distinct positive values. The sources are unioned and aggregated rather than joined, so
    reruns and duplicate rows cannot cause join fan-out.
    """
    keys = (*SAMPLE_KEY, "parameter", "units")
    field_df = field_results.withColumnRenamed("uns_name", "units")
    field_df = field_df.selectExpr(*keys, "fdr_result AS amount", "false AS from_lab")

    # Few parameters can be measured in the field, so a semi join avoids parsing and shuffling most laboratory results.
    field_parameters_df = broadcast_if_small(
        field_df.select("parameter", "units").distinct()
    )
    matched_lab_df = join_lookup(
        lab_results, field_parameters_df, field_parameters_df.columns, "left_semi"
    )
    lab_df = numeric(matched_lab_df).selectExpr(*keys, "amount", "true AS from_lab")
    return (
        filter_not_null(lab_df.unionByName(field_df), keys)
        .filter("amount > 0")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.expr("avg(amount) FILTER (WHERE from_lab) AS lab_value"),
            F.expr("avg(amount) FILTER (WHERE NOT from_lab) AS field_value"),
        )
        .filter("lab_value IS NOT NULL AND field_value IS NOT NULL")
        .withColumn("field_to_lab", F.col("field_value") / F.col("lab_value"))
    )
