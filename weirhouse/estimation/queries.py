"""Entry points that run each estimate or model on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.estimation import (
    censored,
    forecast,
    network,
    rain,
    sketches,
    solids,
    water_types,
)
from weirhouse.sources.tables import read_table, read_tables
from weirhouse.warehouse import Warehouse


def approx_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per county and year, and use them to estimate distinct samples and stations at every grain."""
    summaries_table = Warehouse.scratch(spark).mart("sample_summaries")
    summaries_table.replace(
        sketches.sample_summaries(
            *read_tables(spark, data_dir, "lab_results", "field_results")
        )
    )
    return sketches.estimate_sample_counts(summaries_table.read())


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of every laboratory parameter."""
    return sketches.estimate_result_quantiles(
        read_table(spark, data_dir, "lab_results")
    )


def censored_result_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's geometric mean, treating non-detects as left-censored at their reporting limit."""
    return censored.fit_lognormal_distributions(
        read_table(spark, data_dir, "lab_results")
    )


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly salinity index, adjusted for which stations were sampled."""
    return network.compute_yearly_index(
        read_table(spark, data_dir, "lab_results")
    ).withColumnRenamed("index", "salinity_index")


def station_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four water types by mineral composition."""
    return water_types.cluster_water_types(read_table(spark, data_dir, "lab_results"))


def dissolved_solids_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dissolved solids from conductance for every sample, holding out samples from 2023 on."""
    return solids.predict_solids(read_table(spark, data_dir, "lab_results"))


def rain_next_hour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of rain in the next hour for every hour of the held-out days."""
    return rain.predict_rain(read_table(spark, data_dir, "weather_history"))


def consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's forecast and actual monthly water usage for the year starting April 2024."""
    return forecast.forecast_usage(read_table(spark, data_dir, "sector_feed_dated"))
