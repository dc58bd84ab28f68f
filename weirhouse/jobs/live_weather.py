"""Incremental load and backfill of the five-minute weather data."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weirhouse import schemas, storage
from weirhouse.functions.sql import timestamp_ntz_literal
from weirhouse.operators.execution import cached
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.operators.sequences import TimeSeriesSpec, with_preceding_aggregate
from weirhouse.sinks.database import DatabaseTable
from weirhouse.sinks.incremental import Increment, append_newer
from weirhouse.sinks.table import Table
from weirhouse.sources.weather import (
    WeatherSource,
    geocode,
    extract_observation_keys,
    build_observations,
    read_landed_polls,
)

log = logging.getLogger(__name__)

_RUN_TIMELINE = TimeSeriesSpec(keys=(), time="run_at", block="CAST(run_at AS DATE)")


@dataclass(frozen=True)
class PollRunStats:
    """Counts for one polling run: distinct and unresolved postal codes, and total and failed polls."""

    postal_codes: int
    unresolved: int
    polls: int
    failed: int

    @property
    def is_silent(self) -> bool:
        """Whether the geocoder or the weather service was called and none of its requests succeeded."""
        return 0 < self.postal_codes == self.unresolved or 0 < self.polls == self.failed

    def require_answers(self) -> None:
        """Raise if all geocoding or all weather requests failed, so the scheduler can retry or alert."""
        if self.is_silent:
            raise ConnectionError(f"No location got its weather: {self}")


def create_table(target: Table) -> None:
    """Create the raw live weather table, partitioned by extraction date, if it does not exist."""
    target.create_if_absent(schemas.WEATHER_5MIN, "extracted_on")


def reload_table(polls: DataFrame, target: Table) -> None:
    """Overwrite the raw live weather table with all valid polls, partitioned by date as incremental loads expect."""
    target.replace(build_observations(polls), "extracted_on")


def land_polls(
    postal_codes: DataFrame,
    service: WeatherSource,
    folder: str,
    run_at: datetime | None = None,
) -> PollRunStats:
    """Geocode each ``zip`` on every run, poll its weather, and write all polls, including failures, to a new folder."""
    geocode_metrics = Observation()
    poll_metrics = Observation()
    geocoded = geocode(postal_codes.select("zip").distinct(), service)
    geocoded = geocoded.observe(
        geocode_metrics,
        F.expr("count(*) AS postal_codes"),
        F.expr("count_if(NOT resolved) AS unresolved"),
    )
    locations = (
        storage.materialize(geocoded).filter("resolved").select("zip", "lat", "lon")
    )
    polls = service.observe(
        locations.withColumn("run_at", F.expr(timestamp_ntz_literal(run_at)))
        if run_at
        else locations
    )
    count_exprs = F.expr("count(*) AS polls"), F.expr(
        "count_if(NOT status <=> 200) AS failed"
    )
    storage.materialize_to_parquet(polls.observe(poll_metrics, *count_exprs), folder)
    stats = PollRunStats(**geocode_metrics.get, **poll_metrics.get)
    if stats.unresolved or stats.failed:
        log.warning("Some locations got no weather: %s", stats)
    return stats


def ingest(
    postal_codes: DataFrame, service: WeatherSource, target: Table, landing_folder: str
) -> tuple[PollRunStats, Increment]:
    """Land the polls of one run under a new run id and load them. Fails if no location got its weather."""
    run_folder = f"{landing_folder}/run_{storage.new_run_id()}"
    stats = land_polls(postal_codes, service, run_folder)
    stats.require_answers()
    return stats, load_polls(read_landed_polls(target.spark.read, run_folder), target)


def load_polls(polls: DataFrame, target: Table) -> Increment:
    """Append the valid polls from any number of runs, with the same result as loading the runs sequentially.

    Each run adds only observations extracted after the current high-water mark, which is shared by all postal codes.
    Late and tied observations are therefore dropped, and reloading a run is a no-op. Polls at or below the target's
    high-water mark are filtered out before parsing.
    """
    create_table(target)
    with ExitStack() as cache_stack:

        def prepare_observations(new_polls: DataFrame) -> DataFrame:
            return _filter_above_high_water_mark(
                cache_stack.enter_context(cached(build_observations(new_polls)))
            )

        return append_newer(
            polls,
            target,
            "extracted_at",
            day_partition="extracted_on",
            prepare=prepare_observations,
        )


def load_into_database(polls: DataFrame, target: DatabaseTable) -> Increment:
    """Append the valid polls extracted after the database table's high-water mark, as a single load."""
    return append_newer(build_observations(polls), target, "extracted_at")


def _filter_above_high_water_mark(observations: DataFrame) -> DataFrame:
    # Dropped rows never raise the maximum, so a run's high-water mark is the latest timestamp across all earlier runs.
    latest_per_run = observations.groupBy("run_at").agg(
        F.max("extracted_at").alias("newest")
    )
    high_water_marks = broadcast_if_small(
        with_preceding_aggregate(
            latest_per_run, _RUN_TIMELINE, "mark", F.max, F.col("newest")
        ).drop("newest")
    )
    return (
        join_lookup(observations, high_water_marks, ["run_at"], "left")
        .filter("mark IS NULL OR extracted_at > mark")
        .drop("mark")
    )


def backfill(polls: DataFrame, target: Table) -> DataFrame:
    """Insert the observations dropped by the high-water mark filter, and return the inserted rows.

    Each missing key is loaded from the poll with the lowest ID. Only keys are compared, and the full JSON document
    is parsed only for the selected polls.
    """
    create_table(target)
    target.recover_partitions()
    first_poll_per_key = (
        extract_observation_keys(polls)
        .groupBy("_pk")
        .agg(F.min("poll_id").alias("poll_id"))
    )
    missing_poll_ids = first_poll_per_key.join(
        target.read().select("_pk").distinct(), "_pk", "left_anti"
    ).select("poll_id")
    missing_observations = storage.materialize(
        build_observations(
            polls.join(broadcast_if_small(missing_poll_ids), "poll_id", "left_semi")
        )
    )
    target.append(missing_observations)
    return missing_observations
