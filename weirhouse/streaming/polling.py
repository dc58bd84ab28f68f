"""Poll the weather API on a schedule driven by a rate stream."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirhouse import storage
from weirhouse.jobs.live_weather import land_polls
from weirhouse.sources.weather import WeatherSource
from weirhouse.sources.web import utc_now
from weirhouse.streaming.schedule import POLL_INTERVAL_SECONDS, TriggerSchedule


def floor_to_interval(
    timestamp: datetime, interval_seconds: int = POLL_INTERVAL_SECONDS
) -> datetime:
    """Round a timestamp down to the start of its polling interval."""
    return timestamp - (timestamp - datetime(1970, 1, 1)) % timedelta(
        seconds=interval_seconds
    )


def start_polling(
    postal_codes: DataFrame,
    source: WeatherSource,
    landing_folder: str,
    schedule: TriggerSchedule,
    clock: Callable[[], datetime] = utc_now,
    require_answers: bool = True,
) -> StreamingQuery:
    """Once per interval, geocode every ``zip``, poll its weather, and land the responses with their extraction times.

    The API only serves current weather, so each micro-batch reads ``clock`` at execution time, and intervals missed
    because of downtime or a crash are not backfilled. A run is written to a hidden staging folder and then renamed,
    so readers never see partial output. An interval whose run folder already exists is skipped.
    With ``require_answers``, a run with no successful weather responses is landed and then fails the stream.
    """
    spark = postal_codes.sparkSession
    landing_folder = storage.ensure_folder(spark, landing_folder)

    def poll_weather(batch_df: DataFrame, batch_id: int) -> None:
        run_at = floor_to_interval(clock(), schedule.seconds or POLL_INTERVAL_SECONDS)
        run_folder = f"{landing_folder}/run_{run_at:%Y%m%d%H%M%S}"
        if batch_df.isEmpty() or storage.exists(spark, run_folder):
            return
        staging_folder = f"{landing_folder}/_unfinished_{storage.new_run_id()}"
        run = land_polls(postal_codes, source, staging_folder, run_at)
        storage.move(spark, staging_folder, run_folder)
        if require_answers:
            run.require_answers()

    ticks_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return schedule.writer(ticks_df).foreachBatch(poll_weather).start()
