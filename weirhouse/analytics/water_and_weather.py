"""Enrich water samples with weather data from the nearest location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.analytics import stations, weather
from weirhouse.analytics.measurements import dated, filter_not_null, filter_by_parameter
from weirhouse.analytics.weather import LOCATION_KEY
from weirhouse.functions.geo import distance_km, has_coordinates
from weirhouse.functions.times import local_date, epoch_to_local
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.groups import split_by_group_size
from weirhouse.operators.joins import join_lookup
from weirhouse.operators.medians import MEDIAN_EXPR, aggregate_with_median_bounds
from weirhouse.operators.nearest import with_nearest_place

COORDINATE_COLUMNS = ("latitude", "longitude")


def find_nearest_weather_locations(
    stations_df: DataFrame, weather_history: DataFrame
) -> DataFrame:
    """Match each station's coordinates to the nearest location with weather history and add ``distance_km``."""
    matched_df = with_nearest_place(
        stations.get_station_coordinates(stations_df), weather_history, how="inner"
    )
    return matched_df.withColumn(
        "distance_km", F.expr(distance_km(*COORDINATE_COLUMNS, *LOCATION_KEY))
    )


def join_visits_to_weather(
    field_results: DataFrame, weather_history: DataFrame, lookback_hours: int = 3
) -> DataFrame:
    """As-of join each field visit to the latest weather reading at its nearest location, within ``lookback_hours``.

    Sample times are local wall-clock times, so they are compared with each reading's local time. Readings are
    collected into an array per location and half-day bucket, including earlier readings whose lookback window
    overlaps the bucket, so each visit only has to search one small array.
    """
    geolocated_df = filter_not_null(field_results, ["station_id"]).filter(
        has_coordinates(*COORDINATE_COLUMNS)
    )
    raw_visits_df = geolocated_df.select(
        "station_id", "sample_date", *COORDINATE_COLUMNS
    ).distinct()
    visits_df = (
        dated(raw_visits_df)
        .select("station_id", "sample_time", *COORDINATE_COLUMNS)
        .distinct()
    )
    visits_df = with_nearest_place(visits_df, filter_not_null(weather_history, ["dt"]))

    valid_until = f"local_time + INTERVAL {lookback_hours} HOURS"
    weather_buckets_df = (
        with_columns_evaluated_once(
            weather.hours(weather_history, "temp", "humidity", "rain_1h"),
            local_time=epoch_to_local("dt"),
        )
        .withColumn(
            "half_day",
            F.expr(
                f"explode(sequence({_half_day_bucket('local_time')}, {_half_day_bucket(valid_until)}))"
            ),
        )
        .groupBy(*LOCATION_KEY, "half_day")
        .agg(
            F.collect_list(
                F.struct("dt", "temp", "humidity", "rain_1h", "local_time")
            ).alias("hours")
        )
    )
    visits_df = visits_df.withColumn(
        "half_day", F.expr(_half_day_bucket("sample_time"))
    )
    latest_expr = f"array_max(filter(hours, hour -> sample_time >= hour.local_time AND sample_time <= hour.{valid_until}))"
    return with_columns_evaluated_once(
        join_lookup(visits_df, weather_buckets_df, [*LOCATION_KEY, "half_day"], "left"),
        latest=latest_expr,
    ).select(
        "station_id",
        "sample_time",
        *COORDINATE_COLUMNS,
        *LOCATION_KEY,
        "latest.dt",
        "latest.temp",
        "latest.humidity",
        "latest.rain_1h",
    )


def _half_day_bucket(timestamp_expr: str) -> str:
    return f"(2 * unix_date(CAST({timestamp_expr} AS DATE)) + int(hour({timestamp_expr}) >= 12))"


def aggregate_turbidity_by_prior_rain(
    field_results: DataFrame, weather_history: DataFrame, lookback_days: int = 3
) -> DataFrame:
    """Compute median turbidity by county and by whether it rained in the ``lookback_days`` before the sample.

    Readings are dropped if their nearest location has no weather data for those days.
    """
    turbidity_df = filter_by_parameter(field_results, "Turbidity").filter(
        f"fdr_result >= 0 AND {has_coordinates(*COORDINATE_COLUMNS)}"
    )
    prior_rain_df = (
        weather.hours(weather_history, "rain_1h")
        .withColumn("rain_day", F.expr(local_date("dt")))
        .withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(lookback_days))))
        .groupBy(*LOCATION_KEY, F.date_add("rain_day", "lag").alias("day"))
        .agg(F.zeroifnull(F.sum("rain_1h")).alias("prior_rain"))
    )
    matched_df = with_nearest_place(
        dated(turbidity_df), filter_not_null(weather_history, ["dt"])
    )
    joined_df = join_lookup(
        matched_df.withColumn("day", F.col("sample_time").cast("date")),
        prior_rain_df,
        [*LOCATION_KEY, "day"],
    )
    joined_df = storage.materialize(
        joined_df.selectExpr(
            "county_name", "prior_rain > 0 AS after_rain", "fdr_result", "prior_rain"
        )
    )
    keys = ["county_name", "after_rain"]
    agg_exprs = F.count("*").alias("readings"), F.avg("prior_rain").alias(
        "mean_prior_rain_mm"
    )
    summary_df = aggregate_with_median_bounds(
        split_by_group_size(joined_df, keys), keys, "fdr_result", *agg_exprs
    )
    return summary_df.selectExpr(
        "county_name",
        "after_rain",
        "readings",
        f"{MEDIAN_EXPR} AS median_ntu",
        "mean_prior_rain_mm",
    )
