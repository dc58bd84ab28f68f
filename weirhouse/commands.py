"""CLI subcommand handlers. Each handler's docstring is used as its help text, and results are printed as JSON."""

import json
from argparse import Namespace
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from weirhouse import tuning
from weirhouse.functions.sql import to_ddl
from weirhouse.jobs import catalog, csv_load, live_weather
from weirhouse.jobs.resumable_load import ResumableLoader
from weirhouse.plans import build, marts, quality_by_year, refresh, staging
from weirhouse.quality import checks, uploads
from weirhouse.reports import REPORTS
from weirhouse.schemas import RAW_TABLES
from weirhouse.sinks.compaction import compact
from weirhouse.sinks.csv_batches import write_batches
from weirhouse.sinks.database import Database, DatabaseTable
from weirhouse.sinks.incremental import append_newer
from weirhouse.sources.csv import CsvFiles
from weirhouse.sources.uploads import read_uploads
from weirhouse.sources.weather import LiveWeatherSource, read_landed_polls
from weirhouse.sources.web import HttpService
from weirhouse.streaming import laboratory, outages, polling
from weirhouse.streaming import weather as weather_streams
from weirhouse.streaming.schedule import TriggerSchedule
from weirhouse.warehouse import Warehouse

# Maps each table downstream of the landed weather polls to its layer and the streaming job that maintains it.
POLL_CONSUMERS = {
    "weather_5min": ("raw", weather_streams.start_live_load),
    "weather_observations": ("marts", weather_streams.start_new_observations),
    "live_weather_hourly": ("marts", weather_streams.start_hourly_rollup),
    "current_conditions": ("marts", weather_streams.start_current_conditions),
    "poll_outages": ("marts", outages.start_outage_log),
}


def load_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Append CSV files to a raw table, using its declared schema or inferring one if it has none."""
    target = warehouse.raw(options.table)
    csv_options = {
        "clean_names": not options.keep_names,
        "multi_line": not options.single_line,
    }
    if options.table in RAW_TABLES:
        load_report = csv_load.load_folder(
            options.source, target, RAW_TABLES[options.table], **csv_options
        )
    else:
        load_report = csv_load.load_folder_with_inferred_schema(
            options.source, target, **csv_options
        )
    _print_json(asdict(load_report))


def load_checked_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Append valid CSV records to a raw table, and write invalid ones to TABLE_quarantine."""
    columns = RAW_TABLES[options.table]
    target = warehouse.raw(options.table)
    target.create_if_absent(columns)
    quarantine = warehouse.raw(f"{options.table}_quarantine")
    with tuning.tune_for_many_files(warehouse.spark):
        files = CsvFiles.from_folder(warehouse.spark, options.source)
        loaded_count, quarantined_count = uploads.load_or_quarantine(
            files, uploads.with_time_types(columns), target, quarantine
        )
    hidden_files = csv_load.hidden_files(warehouse.spark, options.source)
    _print_json(
        {
            "rows": loaded_count,
            "quarantined": quarantined_count,
            "hidden_files": hidden_files,
        }
    )


def load_inbox(warehouse: Warehouse, options: Namespace) -> None:
    """Load each of a dataset's uploads exactly once into DATASET_inbox as strings. Safe to stop and resume."""
    target = warehouse.raw(f"{options.dataset}_inbox")
    ledger = warehouse.raw(f"{options.dataset}_ledger")
    loader = ResumableLoader(
        target, ledger, dict.fromkeys(RAW_TABLES[options.dataset], "string")
    )
    _print_json(
        {
            "batches": loader.run(
                read_uploads(warehouse.spark, options.data, options.dataset)
            )
        }
    )


def merge_stations(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert station files into the raw stations table, keeping the latest record for each station."""
    stations_table = warehouse.raw("stations")
    csv_load.upsert_folder(
        options.source, stations_table, RAW_TABLES["stations"], key="station_id"
    )
    _print_json(dict(stations_table.read().groupBy("outcome").count().collect()))


def watch_lab_uploads(warehouse: Warehouse, options: Namespace) -> None:
    """Watch a folder, load each new laboratory file exactly once, and maintain running totals by parameter."""
    tables = warehouse.raw("lab_uploads"), warehouse.mart("lab_upload_totals")
    schedule = _build_schedule(warehouse, "lab_uploads", options)
    with tuning.tune_for_many_files(warehouse.spark):
        laboratory.start_upload_stream(
            options.source, *tables, schedule
        ).awaitTermination()


def alert_on_results(warehouse: Warehouse, options: Namespace) -> None:
    """Watch a folder of Parquet files and append an alert to the lab_alerts mart for each result above a limit."""
    reader = warehouse.spark.readStream.schema(
        to_ddl(RAW_TABLES["lab_results"])
    ).option("recursiveFileLookup", True)
    results_df = reader.parquet(options.source)
    stations_df = warehouse.raw("stations").read()
    schedule = _build_schedule(warehouse, "lab_alerts", options)
    laboratory.start_alert_stream(
        results_df, stations_df, warehouse.mart("lab_alerts"), schedule
    ).awaitTermination()


def refresh_catalog(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch the catalog pages and overwrite each dataset's raw table."""
    pages_df = warehouse.spark.read.csv(options.pages, header=True)
    datasets = sorted(
        row.dataset for row in pages_df.select("dataset").distinct().collect()
    )
    responses_df = catalog.fetch_catalog(
        pages_df, HttpService(tasks=options.tasks), warehouse
    )
    _print_json(
        {"replaced": catalog.refresh_catalog(responses_df, warehouse, datasets)}
    )


def ingest_weather(warehouse: Warehouse, options: Namespace) -> None:
    """Poll the current weather for each postal code once and append it to the raw live weather table."""
    postal_codes_df = warehouse.spark.read.csv(options.postal_codes, header=True)
    service = _build_weather_service(options)
    landing_dir = warehouse.landing("weather_runs")
    run, increment = live_weather.ingest(
        postal_codes_df, service, warehouse.raw("weather_5min"), landing_dir
    )
    _print_json(asdict(run) | asdict(increment))


def poll_weather(warehouse: Warehouse, options: Namespace) -> None:
    """Poll the current weather for each postal code every five minutes and write the responses to the landing zone."""
    postal_codes_df = warehouse.spark.read.csv(options.postal_codes, header=True)
    service = _build_weather_service(options)
    schedule = _build_schedule(warehouse, "polling", options)
    polling.start_polling(
        postal_codes_df, service, warehouse.landing("weather"), schedule
    ).awaitTermination()


def follow_weather(warehouse: Warehouse, options: Namespace) -> None:
    """Keep one table up to date from the answers that poll-weather lands."""
    layer, start_stream = POLL_CONSUMERS[options.table]
    polls_df = read_landed_polls(
        warehouse.spark.readStream, warehouse.landing("weather")
    )
    start_stream(
        polls_df,
        warehouse.table(layer, options.table),
        _build_schedule(warehouse, options.table, options),
    ).awaitTermination()


def backfill_weather(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill the raw live weather table with late-arriving observations from the landing zone."""
    polls_df = read_landed_polls(
        warehouse.spark.read, options.source or warehouse.landing("weather")
    )
    _print_json(
        {"rows": live_weather.backfill(polls_df, warehouse.raw("weather_5min")).count()}
    )


def build_models(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the staging views and rebuild all marts, or only one mart and the views it depends on."""
    if options.sources and options.mart != build.CALENDAR:
        views = marts.MARTS[options.mart].views if options.mart else staging.MODELS
        build.register_sources(warehouse, options.sources, views)
    if options.mart:
        _print_json(
            {
                options.mart: build.build_mart(
                    warehouse, options.mart, options.last_day
                ).count()
            }
        )
    else:
        _print_json(
            dict(build.build_all(warehouse, options.last_day).drop("layer").collect())
        )


def refresh_warehouse(warehouse: Warehouse, options: Namespace) -> None:
    """Append newly delivered CSV files, rebuild the affected marts and update the calendar."""
    for row in refresh.refresh(warehouse, options.source, options.day).collect():
        _print_json(row.asDict())


def compact_table(warehouse: Warehouse, options: Namespace) -> None:
    """Compact the small files in each completed partition of a date-partitioned table."""
    table = warehouse.table(options.layer, options.table)
    for partition in (
        compact(table, options.day_column, options.day, options.rows_per_file)
        .filter("rewritten")
        .collect()
    ):
        _print_json(partition.asDict())


def refresh_quality_years(warehouse: Warehouse, options: Namespace) -> None:
    """Append new laboratory uploads to the raw results and rewrite only the affected years in water_quality_by_year."""
    raw_table = warehouse.raw("lab_results")
    mart_table = warehouse.mart("water_quality_by_year")
    appended_count = quality_by_year.append_uploads(
        read_uploads(warehouse.spark, options.data, "lab_results"), raw_table
    )
    rewritten_years = (
        quality_by_year.refresh(raw_table, mart_table)
        .filter("rewritten")
        .orderBy("sample_year")
        .collect()
    )
    _print_json(
        {"rows": appended_count, "years": [row.sample_year for row in rewritten_years]}
    )


def check(warehouse: Warehouse, options: Namespace) -> int:
    """Run the declared data tests. The exit status is 1 if any fails."""
    results = checks.check_warehouse(
        warehouse, with_examples=options.with_examples
    ).collect()
    for result in results:
        _print_json(result.asDict())
    return int(not all(result.passed for result in results))


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Copy a table to the database configured by WEIRHOUSE_JDBC_URL, _USER and _PASSWORD."""
    database = Database.from_environment()
    if database is None:
        raise SystemExit("Set WEIRHOUSE_JDBC_URL to the database to publish to.")
    target = DatabaseTable(
        warehouse.spark, database, options.schema or options.layer, options.table
    )
    if options.newer:
        _print_json(
            asdict(
                append_newer(
                    _read_selected_table(warehouse, options), target, options.newer
                )
            )
        )
    else:
        (target.append if options.append else target.replace)(
            _read_selected_table(warehouse, options)
        )


def export_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Export a table to a new run folder as CSV batch files with headers, and print the manifest."""
    _print_json(
        write_batches(
            _read_selected_table(warehouse, options),
            options.destination,
            options.batch_size,
        ).manifest()
    )


def list_superseded(warehouse: Warehouse, options: Namespace) -> None:
    """List a table's superseded folders from earlier loads. Batch jobs never delete them."""
    _print_json(
        {
            "superseded": warehouse.table(
                options.layer, options.table
            ).superseded_folders()
        }
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and show or save the result."""
    result_df = REPORTS[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _build_weather_service(options: Namespace) -> LiveWeatherSource:
    return LiveWeatherSource(
        options.geocoder_url,
        options.weather_url,
        replace(LiveWeatherSource.http, tasks=options.tasks),
    )


def _read_selected_table(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return warehouse.table(options.layer, options.table).read()


def _build_schedule(
    warehouse: Warehouse, stream_name: str, options: Namespace
) -> TriggerSchedule:
    checkpoint = warehouse.checkpoint(stream_name)
    return (
        TriggerSchedule(checkpoint, seconds=None)
        if options.once
        else TriggerSchedule(checkpoint)
    )


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, default=str))
