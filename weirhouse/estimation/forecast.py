"""Forecast each sector's monthly water usage from its own history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.analytics.consumption import parse_dated_feed, aggregate_monthly_usage
from weirhouse.operators.medians import MEDIAN_EXPR, median_bounds_of_sorted

FORECAST_START_MONTH = date(2024, 4, 1)


def forecast_usage(
    feed_df: DataFrame,
    start_month: date = FORECAST_START_MONTH,
    horizon_months: int = 12,
    min_history_months: int = 24,
) -> DataFrame:
    """Return ``forecast_mgd`` and ``actual_mgd`` from ``start_month`` on, for each sector with enough prior history.

    Log usage is modeled as a linear trend plus a seasonal level for each calendar month. The trend is estimated
    within calendar months, so gaps cannot bias it, and each level is a median, so it is robust to a misreported month.
    """
    month_offset_expr = f"12 * (year(month_date) - {start_month.year}) + month(month_date) - {start_month.month}"
    positive_usage_df = parse_dated_feed(feed_df.filter("water_consumption_mgd > 0"))
    usage_df = aggregate_monthly_usage(positive_usage_df).selectExpr(
        "sector", f"{month_offset_expr} AS t", "mgd"
    )

    # A sector has at most twelve rows per year; one repartition by sector serves every step below.
    history_df = (
        usage_df.filter("t < 0")
        .selectExpr("sector", "t", "pmod(t, 12) AS season", "ln(mgd) AS log")
        .repartition("sector")
    )
    sector_window = Window.partitionBy("sector")
    season_window = Window.partitionBy("sector", "season")
    growth_rate = F.try_divide(
        F.sum(F.expr("shift * log")).over(sector_window),
        F.sum(F.expr("shift * shift")).over(sector_window),
    )
    models_df = (
        history_df.withColumn("shift", F.col("t") - F.avg("t").over(season_window))
        .withColumn("growth", F.zeroifnull(growth_rate))
        .groupBy("sector", "season")
        .agg(
            F.expr("sort_array(collect_list(log - growth * t)) AS levels"),
            F.expr("max(growth) AS growth"),
            F.expr("max(log) AS highest"),
        )
        .withColumn("middle", F.expr(median_bounds_of_sorted("levels")))
        .groupBy("sector")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(season, {MEDIAN_EXPR}))) AS level_by_season"
            ),
            F.expr(f"avg({MEDIAN_EXPR}) AS usual_level"),
            F.expr("max(growth) AS growth"),
            F.expr("max(highest) AS highest"),
            F.expr("sum(size(levels)) AS history"),
        )
        .filter(F.col("history") >= min_history_months)
    )

    # Smooth the twelve levels by keeping only the annual and semiannual harmonics; the rest is mostly noise.
    weight_expr = (
        "(1 + 2 * cos((t - season) * pi() / 6) + 2 * cos((t - season) * pi() / 3)) / 12"
    )
    seasonal_level_expr = (
        "coalesce(try_element_at(level_by_season, season), usual_level)"
    )
    smoothed_level_expr = f"aggregate(sequence(0, 11), 0D, (total, season) -> total + {weight_expr} * {seasonal_level_expr})"

    # Cap forecasts at e times the sector's historical maximum, regardless of the trend.
    return (
        models_df.selectExpr("*", f"explode(sequence(0, {horizon_months - 1})) AS t")
        .join(
            usage_df.filter(f"t BETWEEN 0 AND {horizon_months - 1}"),
            ["sector", "t"],
            "left",
        )
        .selectExpr(
            "sector",
            f"add_months(DATE '{start_month.replace(day=1)}', t) AS month_date",
            "mgd AS actual_mgd",
            f"exp(least({smoothed_level_expr} + growth * t, highest + 1, 709)) AS forecast_mgd",
        )
    )
