"""Reports on water consumption by sector and housing type, and on municipal utility bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.analytics import weather
from weirhouse.analytics.measurements import filter_not_null
from weirhouse.functions import times
from weirhouse.functions.text import number
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.sources import json_records

# Maps each utility to its (usage column, cost column).
UTILITY_COLUMNS = {
    "electricity": ("electricity_use_kwh", "electricity_cost"),
    "natural_gas": ("natural_gas_use_therms", "natural_gas_cost"),
    "water": ("water_use_ccf", "water_cost"),
}


def parse_named_feed(feed_df: DataFrame) -> DataFrame:
    """Parse the month-name feed into ``sector``, ``month_date`` and ``mgd``, dropping invalid rows."""
    return _select_feed_values(
        feed_df, times.parse_named_month_start("month", times.parse_date("year"))
    )


def parse_dated_feed(feed_df: DataFrame) -> DataFrame:
    """Parse the month-date feed into ``sector``, ``month_date`` and ``mgd``, dropping invalid rows."""
    return _select_feed_values(feed_df, times.parse_month_start("month_and_year_date"))


def _select_feed_values(feed_df: DataFrame, month_date_expr: str) -> DataFrame:
    df = with_columns_evaluated_once(
        filter_not_null(feed_df, ["sector", "water_consumption_mgd"]),
        month_date=month_date_expr,
    )
    return df.filter("month_date IS NOT NULL").selectExpr(
        "sector", "month_date", "water_consumption_mgd AS mgd"
    )


def aggregate_monthly_usage(usage_df: DataFrame) -> DataFrame:
    """Average the distinct ``mgd`` values per sector and month, leaving at most twelve rows per sector and year."""
    return (
        usage_df.distinct()
        .groupBy("sector", "month_date")
        .agg(F.avg("mgd").alias("mgd"))
    )


def compute_year_over_year(
    named_feed_df: DataFrame, dated_feed_df: DataFrame
) -> DataFrame:
    """Return a continuous monthly series per sector with total volume and the year-over-year usage ratio."""
    sector_window = Window.partitionBy("sector").orderBy("month_date")
    monthly_df = aggregate_monthly_usage(
        parse_named_feed(named_feed_df).unionByName(parse_dated_feed(dated_feed_df))
    )
    monthly_df = monthly_df.withColumn(
        "next_month", F.lead("month_date").over(sector_window)
    )

    # Fill gaps by generating a row with null usage for each missing month before the next reported one.
    month_span_expr = "coalesce(12 * (year(next_month) - year(month_date)) + month(next_month) - month(month_date), 1)"
    filled_df = monthly_df.selectExpr(
        "*", f"explode(sequence(0, {month_span_expr} - 1)) AS step"
    ).selectExpr(
        "sector",
        "add_months(month_date, step) AS month_date",
        "IF(step = 0, mgd, NULL) AS mgd",
    )
    return filled_df.select(
        "*",
        (F.col("mgd") * F.day(F.last_day("month_date"))).alias("million_gallons"),
        F.lag("mgd", 12).over(sector_window).alias("prior_year_mgd"),
    ).withColumn("year_ratio", F.try_divide("mgd", "prior_year_mgd"))


def regress_usage_on_temperature(
    dated_feed_df: DataFrame, history_df: DataFrame, min_months: int = 3
) -> DataFrame:
    """Compute each sector's least-squares slope and correlation of monthly usage against regional mean temperature."""
    month_col = F.trunc(F.expr(times.local_date("dt")), "month").alias("month_date")
    monthly_temps_df = (
        weather.get_hourly_temperatures(history_df)
        .groupBy(month_col)
        .agg(F.avg("temp").alias("temp"))
    )
    joined_df = join_lookup(
        aggregate_monthly_usage(parse_dated_feed(dated_feed_df)),
        broadcast_if_small(monthly_temps_df),
        ["month_date"],
    )

    # Use a relative tolerance: floating-point error in the means of equal values must not count as variation.
    temp_varies, usage_varies = (
        f"max({column}) - min({column}) > 1e-11 * max(abs({column}))"
        for column in ("temp", "mgd")
    )
    slope = "try_divide(covar_pop(mgd, temp), var_pop(temp))"
    correlation = "try_divide(covar_pop(mgd, temp), sqrt(var_pop(temp) * var_pop(mgd)))"
    regression_df = joined_df.groupBy("sector").agg(
        F.count("*").cast("int").alias("months"),
        F.avg("mgd").alias("mean_mgd"),
        F.expr(f"IF({temp_varies}, {slope}, NULL) AS mgd_per_degree"),
        F.expr(
            f"IF({temp_varies} AND {usage_varies}, {correlation}, NULL) AS correlation"
        ),
    )
    return regression_df.filter(F.col("months") >= min_months)


def compare_residential_usage(responses_df: DataFrame) -> DataFrame:
    """Sum single-family and multi-family usage by month from catalog records and compute the single-family share."""
    records_df = json_records.records(
        responses_df.filter("dataset IN ('single_family', 'multi_family')")
    )
    extracted_df = with_columns_evaluated_once(
        records_df.withColumn("is_single", F.col("dataset") == "single_family"),
        use_text="try_element_at(record, IF(is_single, 'quantity_avg_mm_gal_day', 'avg_mm_gal_water_day'))",
        date_text="try_element_at(record, 'full_date')",
    )
    parsed_df = with_columns_evaluated_once(
        extracted_df,
        mgd=number("use_text"),
        month_date=times.parse_month_start("date_text"),
    )
    return (
        filter_not_null(parsed_df, ["mgd", "month_date"])
        .groupBy("month_date")
        .agg(
            F.expr("count_if(is_single) AS single_records"),
            F.expr("count_if(NOT is_single) AS multi_records"),
            F.expr("sum(mgd) FILTER (WHERE is_single) AS single_mgd"),
            F.expr("sum(mgd) FILTER (WHERE NOT is_single) AS multi_mgd"),
        )
        .withColumn(
            "single_share", F.expr("try_divide(single_mgd, single_mgd + multi_mgd)")
        )
    )


def aggregate_yearly_utility_costs(bills_df: DataFrame) -> DataFrame:
    """Aggregate usage, cost and unit cost by year and utility.

    Only bills with both usage and cost are included. Values are rounded before summing to match the mart.
    """
    struct_exprs = []
    for utility, (usage_col, cost_col) in UTILITY_COLUMNS.items():
        has_usage_and_cost = f"{usage_col} IS NOT NULL AND {cost_col} IS NOT NULL"
        total_usage, total_cost = (
            f"sum(IF({has_usage_and_cost}, bigint(rint({column})), 0))"
            for column in (usage_col, cost_col)
        )
        struct_exprs.append(
            f"struct('{utility}' AS utility, count_if({has_usage_and_cost}) AS bills, "
            f"{total_usage} AS total_use, {total_cost} AS total_cost)"
        )
    return (
        with_columns_evaluated_once(
            bills_df, bill_year=f"year({times.parse_date('month')})"
        )
        .filter("bill_year IS NOT NULL")
        .groupBy("bill_year")
        .agg(F.expr(f"array({', '.join(struct_exprs)}) AS totals"))
        .selectExpr("bill_year", "inline(totals)")
        .withColumn("unit_cost", F.try_divide("total_cost", "total_use"))
    )
