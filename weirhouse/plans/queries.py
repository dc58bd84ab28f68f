"""Entry points that build each warehouse model from a directory of raw tables, in its own scratch warehouse."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.jobs import live_weather
from weirhouse.operators.execution import union_all
from weirhouse.plans import build, quality_by_year, refresh, staging
from weirhouse.sources.json_records import json_number, json_string
from weirhouse.sources.tables import read_table
from weirhouse.sources.uploads import read_uploads, unpack_uploads
from weirhouse.warehouse import Warehouse

_COMPRESSED_ABOVE_BYTES = 8 << 10


def _prepare_warehouse(
    spark: SparkSession, data_dir: str, views: Iterable[str]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    build.register_sources(warehouse, data_dir, views)
    return warehouse


def _publish_staging_view(
    spark: SparkSession, data_dir: str, view: str, **labels: str
) -> DataFrame:
    return staging.publish(_prepare_warehouse(spark, data_dir, [view]), view, **labels)


def catalog_to_consumption_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both sector feeds from the catalog responses, then rebuild the water consumption mart."""
    return build.refresh_consumption_mart(
        read_table(spark, data_dir, "catalog_responses"), Warehouse.scratch(spark)
    )


def refresh_quality_mart_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the water quality mart partitioned by year, load pending lab uploads and rewrite the affected years."""
    warehouse = Warehouse.scratch(spark)
    raw_table = warehouse.raw("lab_results")
    mart = warehouse.mart("water_quality_lab_results")
    raw_table.replace(read_table(spark, data_dir, "lab_results"))
    quality_by_year.rebuild(raw_table, mart)
    quality_by_year.append_uploads(
        read_uploads(spark, data_dir, "lab_results"), raw_table
    )
    return quality_by_year.refresh(raw_table, mart)


def stg_weather_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of live observations, with its variant columns serialized as JSON strings."""
    staged_df = _publish_staging_view(spark, data_dir, "stg_weather_5min")
    return staged_df.withColumns(
        {
            name: F.to_json(name)
            for name, dtype in staged_df.dtypes
            if dtype == "variant"
        }
    )


def stg_weather_hourly(
    spark: SparkSession,
    data_dir: str,
    city: str = staging.CITY,
    state: str = staging.STATE,
) -> DataFrame:
    """Return the staging view that feeds the hourly weather mart."""
    return _publish_staging_view(
        spark, data_dir, "stg_weather_hourly", city=city, state=state
    )


def stg_weather_hourly_row_for_row(
    spark: SparkSession,
    data_dir: str,
    city: str = staging.CITY,
    state: str = staging.STATE,
) -> DataFrame:
    """Return the staging view of hourly weather that has exactly one row per raw row."""
    return _publish_staging_view(
        spark, data_dir, "stg_weather_hourly_row_for_row", city=city, state=state
    )


def stg_sector_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the sector feed whose month dates are derived from month names."""
    return _publish_staging_view(spark, data_dir, "stg_sector_consumption")


def stg_water_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the sector feed that already includes month dates."""
    return _publish_staging_view(spark, data_dir, "stg_water_consumption")


def stg_single_family_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of single-family water usage, loaded from the catalog responses."""
    return _publish_staging_view(spark, data_dir, "stg_single_family_consumption")


def stg_multi_family_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of multi-family water usage, loaded from the catalog responses."""
    return _publish_staging_view(spark, data_dir, "stg_multi_family_consumption")


def stg_municipal_utility_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of monthly utility bills."""
    return _publish_staging_view(spark, data_dir, "stg_municipal_utility_usage")


def stg_quality_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of monitoring stations."""
    return _publish_staging_view(spark, data_dir, "stg_quality_stations")


def stg_quality_field_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of field measurements."""
    return _publish_staging_view(spark, data_dir, "stg_quality_field_results")


def stg_quality_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of laboratory results."""
    return _publish_staging_view(spark, data_dir, "stg_quality_lab_results")


def stg_quality_period_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the published period of record for each station and parameter."""
    return _publish_staging_view(spark, data_dir, "stg_quality_period_of_record")
