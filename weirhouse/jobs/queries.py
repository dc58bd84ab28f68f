"""Ingestion jobs. Each reads a directory of raw tables and loads into its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse import schemas, storage, tuning
from weirhouse.functions.sql import timestamp_ntz_literal
from weirhouse.jobs import catalog, csv_load, inbox, live_weather
from weirhouse.jobs.resumable_load import ResumableLoader
from weirhouse.operators.execution import map_concurrently, union_all
from weirhouse.operators.profiling import describe_tables, describe_values
from weirhouse.sinks.compaction import compact
from weirhouse.sinks.csv_batches import BATCH_SIZE, write_batches
from weirhouse.sources import json_records, weather
from weirhouse.sources.csv import CsvFiles
from weirhouse.sources.fetch import fetch
from weirhouse.sources.tables import read_table, read_tables
from weirhouse.sources.uploads import read_uploads, unpack_uploads
from weirhouse.sources.web import RecordedService
from weirhouse.warehouse import Warehouse, table_name


def _unpack_uploads(warehouse: Warehouse, data_dir: str, dataset: str) -> str:
    landing_dir = warehouse.landing("uploads")
    unpack_uploads(read_uploads(warehouse.spark, data_dir, dataset), landing_dir)
    return landing_dir


def _ingest_csv(
    spark: SparkSession, data_dir: str, dataset: str, clean_names: bool = True
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    target = warehouse.raw(dataset)
    landing_dir = _unpack_uploads(warehouse, data_dir, dataset)
    csv_load.load_folder(landing_dir, target, schemas.RAW_TABLES[dataset], clean_names)
    return target.read()


def ingest_stations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded station files into a raw table."""
    return _ingest_csv(spark, data_dir, "stations")


def ingest_lab_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded lab result files into a raw table."""
    return _ingest_csv(spark, data_dir, "lab_results")


def ingest_weather_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded hourly weather files into a raw table without sanitizing column names."""
    return _ingest_csv(spark, data_dir, "weather_history", clean_names=False)


def ingest_any_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every uploaded dataset into a raw table with an inferred schema, and profile the loaded columns."""
    warehouse = Warehouse.scratch(spark)
    dataset_dirs = unpack_uploads(
        read_table(spark, data_dir, "csv_uploads"), warehouse.landing("uploads")
    )
    targets = {dataset: warehouse.raw(table_name(dataset)) for dataset in dataset_dirs}
    with tuning.tune_for_case_sensitive_columns(spark):
        map_concurrently(
            spark,
            lambda dataset: csv_load.load_folder_with_inferred_schema(
                dataset_dirs[dataset], targets[dataset]
            ),
            dataset_dirs,
        )
        loaded_dfs = {
            dataset: target.read()
            for dataset, target in targets.items()
            if target.exists()
        }
        profile_df = describe_tables(
            spark, loaded_dfs, ["row_count", "filled", "least_value", "greatest_value"]
        )
        return storage.materialize(
            profile_df.withColumnRenamed("table_name", "dataset")
        )


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded period-of-record files to a copy of the ``period_of_record`` table."""
    target = Warehouse.scratch(spark).raw("period_of_record")
    target.replace(read_table(spark, data_dir, "period_of_record"))
    csv_files = CsvFiles.from_uploads(read_uploads(spark, data_dir, "period_of_record"))
    csv_load.load_files(csv_files, target, schemas.PERIOD_OF_RECORD)
    return target.read()


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded station files into a copy of the ``stations`` table, keyed on ``station_id``."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.raw("stations")
    target.replace(read_table(spark, data_dir, "stations"))
    landing_dir = _unpack_uploads(warehouse, data_dir, "stations")
    csv_load.upsert_folder(landing_dir, target, schemas.STATIONS, key="station_id")
    return target.read()


def resume_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded field results in two runs, the second resuming from the ledger, and count rows per file."""
    warehouse = Warehouse.scratch(spark)
    uploads_df = read_uploads(spark, data_dir, "field_results")
    target = warehouse.raw("field_results")
    ledger = warehouse.raw("field_results_ledger")
    string_schema = dict.fromkeys(schemas.FIELD_RESULTS, "string")

    ResumableLoader(
        target, ledger, string_schema, files_per_batch=uploads_df.count() // 2 + 1
    ).run(uploads_df, max_batches=1)
    ResumableLoader(target, ledger, string_schema).run(uploads_df)

    by_file = target.read().groupBy("upload_id", "file_name")
    return by_file.agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("sample_code").alias("samples"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of every upload as an array of fields."""
    csv_files = CsvFiles.from_uploads(
        read_table(spark, data_dir, "csv_uploads"), clean_names=False
    )
    return csv_files.records().select("upload_id", "record_no", "fields")


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized column name for each header field of each upload, flagging name collisions."""
    return inbox.parse_headers(read_table(spark, data_dir, "csv_uploads"))


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and batch counts per upload and per dataset."""
    return inbox.manifest(read_table(spark, data_dir, "csv_uploads"))


def csv_rechunk(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Export all lab results as CSV batch files and read them back."""
    lab_results_df = read_table(spark, data_dir, "lab_results")
    return write_batches(
        lab_results_df, storage.new_scratch_path(spark, "export"), batch_size
    ).read()


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the five catalog tables from the recorded API responses, and profile the loaded columns."""
    warehouse = Warehouse.scratch(spark)
    with tuning.tune_for_case_sensitive_columns(spark):
        refreshed_datasets = catalog.refresh_catalog(
            read_table(spark, data_dir, "catalog_responses"), warehouse
        )
        loaded_dfs = {
            dataset: warehouse.raw(dataset).read() for dataset in refreshed_datasets
        }
        return storage.materialize(
            describe_values(spark, loaded_dfs).withColumnRenamed(
                "table_name", "dataset"
            )
        )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column name and type for each catalog key, for review before a refresh overwrites the tables."""
    responses_df = read_table(spark, data_dir, "catalog_responses")
    return catalog.infer_fields(json_records.records(responses_df)).withColumnRenamed(
        "key", "field_name"
    )


def replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the ``utility_usage`` table with newer catalog records, which add two columns."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.raw("utility_usage")
    target.replace(read_table(spark, data_dir, "utility_usage"))
    declared_schemas = {
        "utility_usage": {
            **schemas.UTILITY_USAGE,
            "_zone": "bigint",
            "billing_note": "string",
        }
    }
    catalog.refresh_catalog(
        read_table(spark, data_dir, "catalog_responses"),
        warehouse,
        ["utility_usage"],
        declared_schemas,
    )
    return target.read()


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog record in long format, with one row for each field in its dataset."""
    return json_records.record_fields(read_table(spark, data_dir, "catalog_responses"))


def json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each catalog dataset as CSV, and read back the header and fields of every record."""
    responses_df = read_table(spark, data_dir, "catalog_responses")
    exports = catalog.export_csv(
        responses_df, storage.new_scratch_path(spark, "export")
    )
    if not exports:
        return spark.createDataFrame(
            [], "dataset string, header array<string>, fields array<string>"
        )
    return union_all(
        export.fields().select(F.lit(name).alias("dataset"), "*")
        for name, export in exports.items()
    )


def rest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every catalog page from the recorded responses, with one retry, and return each request's outcome."""
    responses_df = read_table(spark, data_dir, "catalog_responses")
    fetch_result = fetch(
        responses_df.select("url"),
        RecordedService(responses_df),
        storage.new_scratch_path(spark, "landing"),
    )
    return fetch_result.outcomes.select(
        "url", "attempts", "status", "ok", F.md5("body").alias("body_md5")
    )


def _build_recorded_weather(
    spark: SparkSession, data_dir: str
) -> weather.RecordedWeatherSource:
    return weather.RecordedWeatherSource(
        *read_tables(spark, data_dir, "postal_lookups", "weather_polls")
    )


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled postal code, with its place name and coordinates where the geocoder has a match."""
    service = _build_recorded_weather(spark, data_dir)
    return weather.geocode(
        service.weather_polls.groupBy("zip").agg(F.count("*").alias("polls")), service
    )


def live_weather_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested weather documents into typed columns, with one row per reported weather condition."""
    return weather.flatten_polls(weather.read_poll_log(spark, data_dir))


def ingest_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded runs of the five-minute weather job, and return the loaded observations."""
    warehouse = Warehouse.scratch(spark)
    service = _build_recorded_weather(spark, data_dir)
    target = warehouse.raw("weather_5min")
    live_weather.ingest(
        service.postal_lookups, service, target, warehouse.landing("weather")
    )
    return target.read().select(
        "poll_id", "_pk", "zip", "lat", "lon", "id", "name", "dt", "extracted_at"
    )


def backfill_late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regular poll log load, then backfill and return the late-arriving observations it missed."""
    target = Warehouse.scratch(spark).raw("weather_5min")
    polls_df = weather.read_poll_log(spark, data_dir)
    live_weather.load_polls(polls_df, target)
    return live_weather.backfill(polls_df, target).select(
        "_pk", "poll_id", "zip", "extracted_at", "run_at"
    )


def compact_landed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write polls to daily partitions of hourly files, compact all but the latest day, and return each row's file."""
    polls_df = weather.read_poll_log(spark, data_dir)
    target = Warehouse.scratch(spark).raw("weather_polls")
    num_partitions = max(spark.sparkContext.defaultParallelism, 24)
    dated_df = polls_df.withColumn("run_on", F.expr("date(run_at)"))
    target.replace(
        dated_df.repartitionById(
            num_partitions, F.expr("24 * unix_date(run_on) + hour(run_at)")
        ),
        "run_on",
    )

    latest_date = dated_df.agg(F.max("run_on")).first()[0]
    if latest_date:
        compact(target, "run_on", latest_date)
    is_compacted = (
        (F.col("run_on") < F.lit(latest_date)).eqNullSafe(True).alias("compacted")
    )
    return target.read().select(
        *polls_df.columns, is_compacted, F.col("_metadata.file_path").alias("data_file")
    )
