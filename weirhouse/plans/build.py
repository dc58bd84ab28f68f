"""Build the full warehouse from its raw tables."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from weirhouse import schemas
from weirhouse.jobs import live_weather
from weirhouse.jobs.catalog import refresh_catalog
from weirhouse.operators.execution import map_concurrently
from weirhouse.plans import marts, staging
from weirhouse.plans.calendar import calendar
from weirhouse.sources.tables import read_table, table_path
from weirhouse.sources.weather import read_poll_log
from weirhouse.warehouse import Warehouse

CALENDAR = "calendar"
MART_NAMES = (CALENDAR, *marts.MARTS)


def register_sources(
    warehouse: Warehouse, data_dir: str, views: Iterable[str] = staging.MODELS
) -> None:
    """Register the raw tables that ``views`` depend on from a directory of Parquet tables.

    Existing table contents are replaced. Most sources are attached in place, without copying. Live weather is loaded
    from the poll log, and the two residential datasets from the catalog responses.
    """
    spark = warehouse.spark
    sources = set(map(staging.source_of, views))
    residential_sources = sorted(sources & {"single_family", "multi_family"})

    def load_live_weather() -> None:
        live_weather.reload_table(
            read_poll_log(spark, data_dir), warehouse.raw("weather_5min")
        )

    def load_residential_usage() -> None:
        refresh_catalog(
            read_table(spark, data_dir, "catalog_responses"),
            warehouse,
            residential_sources,
            schemas.RAW_TABLES,
        )

    load_tasks = [load_live_weather] if "weather_5min" in sources else []
    if residential_sources:
        load_tasks.append(load_residential_usage)
    for source in sources - {"weather_5min", *residential_sources}:
        load_tasks.append(
            partial(warehouse.raw(source).attach, table_path(data_dir, source))
        )
    map_concurrently(spark, call, load_tasks)


def rebuild_calendar(warehouse: Warehouse, last_day: date | None = None) -> DataFrame:
    """Overwrite the ``calendar`` mart with dates through ``last_day`` (default: today) and return the stored rows."""
    table = warehouse.mart(CALENDAR)
    table.replace(calendar(warehouse.spark, last_day))
    return table.read()


def build_mart(
    warehouse: Warehouse, name: str, last_day: date | None = None, **labels: str
) -> DataFrame:
    """Publish a mart's upstream views, rebuild it and return the stored rows. ``last_day`` is the calendar end date."""
    if name == CALENDAR:
        return rebuild_calendar(warehouse, last_day)
    for view in marts.MARTS[name].views:
        staging.publish(warehouse, view, **labels)
    return marts.rebuild(warehouse, name)


def refresh_consumption_mart(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the water consumption mart from catalog responses. Every step overwrites, so reruns are idempotent."""
    refresh_catalog(
        responses,
        warehouse,
        ["sector_feed_named", "sector_feed_dated"],
        schemas.RAW_TABLES,
    )
    return build_mart(warehouse, "general_water_consumption")


def build_all(warehouse: Warehouse, last_day: date | None = None) -> DataFrame:
    """Publish every staging view, then rebuild every mart, and return ``row_counts``."""
    map_concurrently(
        warehouse.spark, lambda view: staging.publish(warehouse, view), staging.MODELS
    )
    rebuild_tasks = [partial(marts.rebuild, warehouse, name) for name in marts.MARTS]
    map_concurrently(
        warehouse.spark,
        call,
        [*rebuild_tasks, partial(rebuild_calendar, warehouse, last_day)],
    )
    return row_counts(warehouse, up_to_date=True)


def row_counts(warehouse: Warehouse, up_to_date: bool = False) -> DataFrame:
    """Return one row per published relation, with ``layer``, ``relation_name`` and ``row_count``.

    If all marts are ``up_to_date``, a view materialized as a mart is counted from that mart to avoid recomputing it.
    """
    relations_by_layer = {"staging": staging.MODELS, "marts": MART_NAMES}
    sources = {
        (layer, name): f"{warehouse.schema(layer)}.{name}"
        for layer in relations_by_layer
        for name in relations_by_layer[layer]
    }
    if up_to_date:
        sources |= {
            ("staging", view): sources["marts", mart]
            for view, mart in marts.stored_views().items()
        }
    count_queries = (
        f"SELECT '{layer}' AS layer, '{name}' AS relation_name, count(*) AS row_count FROM {source}"
        for (layer, name), source in sources.items()
    )
    return warehouse.spark.sql(" UNION ALL ".join(count_queries))
