"""Report entry points, each reading from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.analytics import (
    consumption,
    measurements,
    stations,
    water_and_weather,
    water_quality,
    weather,
)
from weirhouse.sources.tables import read_table, read_tables
from weirhouse.warehouse import Warehouse


def extract_parameter(
    spark: SparkSession, data_dir: str, parameter: str = "Nitrate"
) -> DataFrame:
    """Return all laboratory results for one parameter, selecting only the columns needed for analysis."""
    results_df = measurements.filter_by_parameter(
        read_table(spark, data_dir, "lab_results"), parameter
    )
    return results_df.select(
        "station_id",
        "county_name",
        "sample_code",
        "sample_date",
        "result",
        "reporting_limit",
        "units",
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic hashed surrogate key for each laboratory test."""
    return measurements.add_surrogate_key(read_table(spark, data_dir, "lab_results"))


def unified_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write laboratory and field measurements to one typed table and return its rows."""
    table = Warehouse.scratch(spark).mart("measurements")
    table.replace(
        measurements.unify_measurements(
            *read_tables(spark, data_dir, "lab_results", "field_results")
        )
    )
    return table.read()


def latest_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest laboratory result for each station and parameter."""
    return measurements.get_latest_results(read_table(spark, data_dir, "lab_results"))


def sample_mineral_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot laboratory results to one row per sample, with a column for each major mineral."""
    return measurements.pivot_minerals(read_table(spark, data_dir, "lab_results"))


def field_lab_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare field readings with laboratory results for the same sample and parameter."""
    return measurements.compare_field_to_lab(
        *read_tables(spark, data_dir, "lab_results", "field_results")
    )


def county_parameter_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate laboratory results by county, parameter and year."""
    return water_quality.aggregate_by_county_year(
        read_table(spark, data_dir, "lab_results")
    )


def top_stations_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations by median value for each county and parameter."""
    return water_quality.rank_top_stations(read_table(spark, data_dir, "lab_results"))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant long-term trend for each station and parameter."""
    return water_quality.compute_trends(read_table(spark, data_dir, "lab_results"))


def lab_result_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect results that are outliers for their station, such as those with a misplaced decimal point."""
    return water_quality.detect_outliers(read_table(spark, data_dir, "lab_results"))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a station's nitrate stayed above 10 mg/L."""
    return water_quality.find_exceedance_episodes(
        read_table(spark, data_dir, "lab_results")
    )


def sampling_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sampling effort by month, quarter, year and overall, including periods with no samples."""
    return water_quality.roll_up_sampling_effort(
        read_table(spark, data_dir, "lab_results")
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's name history, with validity periods."""
    return stations.build_name_history(
        *read_tables(spark, data_dir, "lab_results", "field_results")
    )


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a site by clustering stations within 100 metres of each other."""
    return stations.cluster_stations_into_sites(read_table(spark, data_dir, "stations"))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly weather by local date, with rain totals and degree days."""
    return weather.daily(read_table(spark, data_dir, "weather_history"))


def rolling_weather_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour weather aggregates for each location and hour."""
    return weather.compute_rolling_24h(read_table(spark, data_dir, "weather_history"))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's hourly rainfall into rain events."""
    return weather.sessionize_rain_events(
        read_table(spark, data_dir, "weather_history")
    )


def weather_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each location's hourly weather history."""
    return weather.find_gaps(read_table(spark, data_dir, "weather_history"))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete hourly temperature series for each location, interpolating short gaps."""
    return weather.fill_missing_temperatures(
        read_table(spark, data_dir, "weather_history")
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's deviation from the mean temperature for its location and calendar month."""
    return weather.compute_temperature_anomalies(
        read_table(spark, data_dir, "weather_history")
    )


def nearest_weather_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest location with weather history for each monitoring station."""
    return water_and_weather.find_nearest_weather_locations(
        *read_tables(spark, data_dir, "stations", "weather_history")
    )


def samples_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each field visit to the latest weather reading at the nearest location."""
    return water_and_weather.join_visits_to_weather(
        *read_tables(spark, data_dir, "field_results", "weather_history")
    )


def turbidity_after_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's turbidity after rain and after dry weather."""
    return water_and_weather.aggregate_turbidity_by_prior_rain(
        *read_tables(spark, data_dir, "field_results", "weather_history")
    )


def consumption_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's monthly water usage year over year, including months with no data."""
    return consumption.compute_year_over_year(
        *read_tables(spark, data_dir, "sector_feed_named", "sector_feed_dated")
    )


def consumption_weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each sector's monthly water usage on temperature."""
    return consumption.regress_usage_on_temperature(
        *read_tables(spark, data_dir, "sector_feed_dated", "weather_history")
    )


def residential_use_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-family and multi-family water usage by month."""
    return consumption.compare_residential_usage(
        read_table(spark, data_dir, "catalog_responses")
    )


def utility_costs_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly usage, cost and unit price for electricity, gas and water."""
    return consumption.aggregate_yearly_utility_costs(
        read_table(spark, data_dir, "utility_usage")
    )
