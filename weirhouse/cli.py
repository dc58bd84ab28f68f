"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from weirhouse import commands
from weirhouse.plans.build import MART_NAMES
from weirhouse.reports import REPORTS
from weirhouse.schemas import RAW_TABLES
from weirhouse.session import get_session
from weirhouse.sinks.compaction import ROWS_PER_FILE
from weirhouse.sinks.csv_batches import BATCH_SIZE
from weirhouse.sources.web import HttpService
from weirhouse.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirhouse").setLevel(logging.INFO)
    spark = get_session()
    job_context = (
        Warehouse(spark, options.warehouse, options.prefix)
        if "warehouse" in options
        else spark
    )
    return options.job(job_context, options) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="weirhouse", description="A water and weather warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *argument_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    load_parser = add_command(
        "load-csv", commands.load_csv, _add_warehouse_args, _add_csv_source_args
    )
    load_parser.add_argument("table", help="raw table to append to")
    load_parser.add_argument(
        "--keep-names",
        action="store_true",
        help="use header names as written instead of cleaning them",
    )
    load_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so split large files",
    )

    load_checked_parser = add_command(
        "load-checked-csv",
        commands.load_checked_csv,
        _add_warehouse_args,
        _add_csv_source_args,
    )
    load_checked_parser.add_argument(
        "table", choices=RAW_TABLES, metavar="table", help="raw table to append to"
    )

    load_inbox_parser = add_command(
        "load-inbox", commands.load_inbox, _add_warehouse_args, _add_data_dir_args
    )
    load_inbox_parser.add_argument(
        "dataset",
        choices=RAW_TABLES,
        metavar="dataset",
        help="dataset whose uploads to load",
    )

    add_command(
        "merge-stations",
        commands.merge_stations,
        _add_warehouse_args,
        _add_csv_source_args,
    )
    add_command(
        "watch-lab-uploads",
        commands.watch_lab_uploads,
        _add_warehouse_args,
        _add_stream_args,
        _add_watch_dir_args,
    )
    add_command(
        "alert-on-results",
        commands.alert_on_results,
        _add_warehouse_args,
        _add_stream_args,
        _add_watch_dir_args,
    )

    catalog_parser = add_command(
        "refresh-catalog", commands.refresh_catalog, _add_warehouse_args, _add_http_args
    )
    catalog_parser.add_argument(
        "pages", help="CSV file with the columns dataset and url"
    )

    add_command(
        "ingest-weather",
        commands.ingest_weather,
        _add_warehouse_args,
        _add_http_args,
        _add_weather_service_args,
    )
    add_command(
        "poll-weather",
        commands.poll_weather,
        _add_warehouse_args,
        _add_http_args,
        _add_weather_service_args,
        _add_stream_args,
    )

    follow_parser = add_command(
        "follow-weather", commands.follow_weather, _add_warehouse_args, _add_stream_args
    )
    follow_parser.add_argument("table", choices=commands.POLL_CONSUMERS)

    backfill_parser = add_command(
        "backfill-weather", commands.backfill_weather, _add_warehouse_args
    )
    backfill_parser.add_argument(
        "--source", help="folder of landed polls, if not poll-weather's"
    )

    build_parser = add_command("build", commands.build_models, _add_warehouse_args)
    build_parser.add_argument(
        "--mart", choices=MART_NAMES, help="rebuild only this mart"
    )
    build_parser.add_argument(
        "--sources", help="folder of Parquet tables to register as the raw tables first"
    )
    build_parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="end of the calendar; today by default",
    )

    refresh_parser = add_command(
        "refresh", commands.refresh_warehouse, _add_warehouse_args, _day
    )
    refresh_parser.add_argument(
        "source", help="folder with one subfolder of CSV files per dataset"
    )

    compact_parser = add_command(
        "compact", commands.compact_table, _add_warehouse_args, _add_table_args, _day
    )
    compact_parser.add_argument(
        "day_column", help="the date column that the table is partitioned by"
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="most rows per file"
    )

    add_command(
        "refresh-quality-years",
        commands.refresh_quality_years,
        _add_warehouse_args,
        _add_data_dir_args,
    )

    check_parser = add_command("check", commands.check, _add_warehouse_args)
    check_parser.add_argument(
        "--with-examples",
        action="store_true",
        help="add the example models, one of which fails",
    )

    publish_parser = add_command(
        "publish", commands.publish, _add_warehouse_args, _add_table_args
    )
    publish_parser.add_argument(
        "--schema", help="database schema; the layer's name by default"
    )
    publish_parser.add_argument(
        "--append",
        action="store_true",
        help="add to the database table instead of replacing it",
    )
    publish_parser.add_argument(
        "--newer",
        metavar="COLUMN",
        help="add only the rows whose COLUMN is after all that are there",
    )

    export_parser = add_command(
        "export-csv", commands.export_csv, _add_warehouse_args, _add_table_args
    )
    export_parser.add_argument("destination", help="folder to create the run folder in")
    export_parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="most records per file"
    )

    add_command(
        "list-superseded",
        commands.list_superseded,
        _add_warehouse_args,
        _add_table_args,
    )

    report_parser = add_command("report", commands.report, _add_data_dir_args)
    report_parser.add_argument(
        "name",
        choices=REPORTS,
        metavar="NAME",
        help=f"one of {', '.join(sorted(REPORTS))}",
    )
    report_parser.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )
    return parser


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        help="shared folder that holds the warehouse's files",
    )
    parser.add_argument(
        "--prefix", default="", help="prefix of the schemas raw, staging and marts"
    )


def _day(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="day of the run; today by default",
    )


def _add_data_dir_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )


def _add_csv_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="CSV file, or folder of them")


def _add_watch_dir_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="folder to watch")


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--once", action="store_true", help="process what is waiting, then stop"
    )


def _add_http_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tasks",
        type=int,
        default=HttpService.tasks,
        help="number of tasks that make requests",
    )


def _add_weather_service_args(parser: ArgumentParser) -> None:
    parser.add_argument("postal_codes", help="CSV file with a column zip")
    parser.add_argument(
        "--geocoder-url", required=True, help="URL with the placeholder {zip}"
    )
    parser.add_argument(
        "--weather-url", required=True, help="URL with the placeholders {lat} and {lon}"
    )


def _add_table_args(parser: ArgumentParser) -> None:
    parser.add_argument("layer", choices=("raw", "staging", "marts"))
    parser.add_argument("table")
