"""Replay each streaming job over a folder of raw tables in several batches, restarting between batches."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse import storage
from weirhouse.functions.sql import timestamp_ntz_literal
from weirhouse.sinks.table import Table
from weirhouse.sources.tables import read_table, read_tables
from weirhouse.sources.uploads import read_uploads
from weirhouse.sources.weather import RecordedResponseSource, read_landed_polls
from weirhouse.streaming import laboratory, outages, polling, replay, weather
from weirhouse.streaming.schedule import TriggerSchedule
from weirhouse.warehouse import Warehouse

PollJob = Callable[[DataFrame, Table, TriggerSchedule], StreamingQuery]


def _replay_polls(
    spark: SparkSession, data_dir: str, job: PollJob, layer: str, table: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    polls = read_table(spark, data_dir, "weather_polls")
    target = warehouse.table(layer, table)

    def start_query(folder: str, schedule: TriggerSchedule) -> StreamingQuery:
        return job(read_landed_polls(spark.readStream, folder), target, schedule)

    replay.replay_rows(
        warehouse, polls, replay.assign_batches_by_time(polls, "run_at"), start_query
    )
    return target.read()


def poll_weather_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every resolved postal code at each recorded tick, and return the landed responses."""
    warehouse = Warehouse.scratch(spark)
    lookups, responses = read_tables(
        spark, data_dir, "postal_lookups", "weather_responses"
    )
    landing_folder = storage.ensure_folder(spark, warehouse.landing("weather"))
    schedule = TriggerSchedule(warehouse.checkpoint("polling"), seconds=None)

    def poll_at(tick: datetime) -> StreamingQuery:
        source = RecordedResponseSource(
            lookups, responses.filter(f"tick_at = {timestamp_ntz_literal(tick)}")
        )
        return polling.start_polling(
            lookups,
            source,
            landing_folder,
            schedule,
            lambda: tick,
            require_answers=False,
        )

    for (tick,) in sorted(responses.select("tick_at").dropna().distinct().collect()):
        poll_at(tick).awaitTermination()
    return read_landed_polls(spark.read, landing_folder)


def stream_live_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-minute load as a stream and return the stored observations."""
    result_df = _replay_polls(
        spark, data_dir, weather.start_live_load, "raw", "weather_5min"
    )
    return result_df.select(
        "poll_id", "_pk", "zip", "id", "dt", "extracted_at", "run_at"
    )


def stream_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather observations deduplicated across polls."""
    result_df = _replay_polls(
        spark, data_dir, weather.start_new_observations, "marts", "weather_observations"
    )
    return result_df.drop("observed_on")


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly aggregates of the live feed per postal code, including late-arriving data."""
    result_df = _replay_polls(
        spark, data_dir, weather.start_hourly_rollup, "marts", "live_weather_hourly"
    )
    return result_df.select(
        "zip",
        "hour_start",
        "polls",
        "min_temp_k",
        "mean_temp_k",
        "max_temp_k",
        "max_wind_speed",
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather observation for each postal code."""
    result_df = _replay_polls(
        spark, data_dir, weather.start_current_conditions, "marts", "current_conditions"
    )
    return result_df.select(
        "zip",
        "poll_id",
        "observed_at",
        "city_name",
        "temp_k",
        "humidity",
        "condition_main",
    )


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages in which a postal code had no valid weather polls."""
    return _replay_polls(
        spark, data_dir, outages.start_outage_log, "marts", "poll_outages"
    )


def stream_lab_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each laboratory result that exceeds a drinking water limit."""
    warehouse = Warehouse.scratch(spark)
    stations = read_table(spark, data_dir, "stations")
    results = read_table(spark, data_dir, "lab_results")
    results = results.select(
        "station_id", "sample_code", "parameter", "result", "units"
    )
    target = warehouse.mart("lab_alerts")

    def start_query(folder: str, schedule: TriggerSchedule) -> StreamingQuery:
        stream_df = (
            spark.readStream.schema(results.schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )
        return laboratory.start_alert_stream(stream_df, stations, target, schedule)

    replay.replay_rows(
        warehouse, results, replay.assign_batches_by_hash(results), start_query
    )
    return target.read()


def stream_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all laboratory uploads from a watched folder and return the running totals by parameter."""
    warehouse = Warehouse.scratch(spark)
    raw_table = warehouse.raw("lab_uploads")
    totals_table = warehouse.mart("lab_upload_totals")

    def start_query(folder: str, schedule: TriggerSchedule) -> StreamingQuery:
        return laboratory.start_upload_stream(folder, raw_table, totals_table, schedule)

    replay.replay_uploads(
        warehouse, read_uploads(spark, data_dir, "lab_results"), start_query
    )
    return totals_table.read().drop("last_batch")
