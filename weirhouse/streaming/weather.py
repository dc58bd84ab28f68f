"""Streaming jobs that maintain tables from the weather polls in the landing zone.

Polls must arrive in run order, and each run must arrive in full. None of these jobs uses a watermark: it would
depend on the workers' clocks, and one clock running ahead would make Spark drop the other workers' polls as late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import utc_from_epoch
from weirhouse.jobs import live_weather
from weirhouse.sinks.table import Table
from weirhouse.sources.json_records import json_string
from weirhouse.sources.weather import filter_valid_polls, sky_condition_sql
from weirhouse.streaming.schedule import TriggerSchedule
from weirhouse.streaming.totals import RunningTotals

ALLOWED_LATENESS = "INTERVAL 2 HOURS"

_OBSERVATION_KEY_COLUMNS = ["zip", "observed_at"]


def start_live_load(
    polls: DataFrame, target: Table, schedule: TriggerSchedule
) -> StreamingQuery:
    """Assign a key to each valid poll and append those past the high-water mark to the raw live weather table."""
    live_weather.create_table(target)
    return (
        schedule.writer(polls)
        .foreachBatch(lambda batch_df, _: live_weather.load_polls(batch_df, target))
        .start()
    )


def deduplicate_observations(polls: DataFrame) -> DataFrame:
    """Return one row per ``zip`` and ``observed_at``, from the earliest poll within the allowed lateness."""
    return (
        _parse_on_time_observations(polls, "main struct<temp double>")
        .filter(f"run_at <= observed_at + {ALLOWED_LATENESS}")
        .groupBy(*_OBSERVATION_KEY_COLUMNS)
        .agg(
            F.expr(
                "min(struct(run_at, poll_id, document.main.temp AS temp_k)) AS first"
            )
        )
        .selectExpr(
            *_OBSERVATION_KEY_COLUMNS,
            "first.poll_id",
            "first.run_at",
            "first.temp_k",
            "date(observed_at) AS observed_on",
        )
    )


def start_new_observations(
    polls: DataFrame, target: Table, schedule: TriggerSchedule
) -> StreamingQuery:
    """Append each observation once, using the target table as the deduplication state across batches."""

    def append_new_observations(batch_df: DataFrame, _: int) -> None:
        # Older observations cannot be in this batch, so prune the scan to the last one or two daily partitions.
        min_date = batch_df.selectExpr(
            f"date(min(run_at) - {ALLOWED_LATENESS})"
        ).first()[0]
        recent_df = target.read().filter(F.col("observed_on") >= F.lit(min_date))
        target.append(
            deduplicate_observations(batch_df).join(
                recent_df, _OBSERVATION_KEY_COLUMNS, "left_anti"
            )
        )

    if target.exists():
        target.recover_partitions()
    else:
        target.create_if_absent(
            dict(deduplicate_observations(polls).dtypes), "observed_on"
        )
    return schedule.writer(polls).foreachBatch(append_new_observations).start()


def aggregate_hourly_totals(polls: DataFrame) -> DataFrame:
    """Compute partial aggregates per postal code and extraction hour over valid polls within the allowed lateness."""
    on_time_df = polls.filter(f"run_at <= extracted_at + {ALLOWED_LATENESS}")
    hour_start = "CAST(date(extracted_at) AS TIMESTAMP_NTZ) + hour(extracted_at) * INTERVAL 1 HOUR"
    return (
        filter_valid_polls(
            on_time_df, "main struct<temp double>", "wind struct<speed double>"
        )
        .groupBy(
            "zip",
            F.expr(f"{hour_start} AS hour_start"),
            F.expr("date(extracted_at) AS day"),
        )
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("count(document.main.temp) AS temp_readings"),
            F.expr("sum(document.main.temp) AS temp_total"),
            F.expr("min(document.main.temp) AS min_temp_k"),
            F.expr("max(document.main.temp) AS max_temp_k"),
            F.expr("max(document.wind.speed) AS max_wind_speed"),
        )
    )


def start_hourly_rollup(
    polls: DataFrame, target: Table, schedule: TriggerSchedule
) -> StreamingQuery:
    """Maintain ``aggregate_hourly_totals`` results and ``mean_temp_k``, overwriting only affected daily partitions."""
    totals = RunningTotals(
        target,
        keys=("zip", "hour_start", "day"),
        combine={
            "polls": "sum",
            "temp_readings": "sum",
            "temp_total": "sum",
            "min_temp_k": "min",
            "max_temp_k": "max",
            "max_wind_speed": "max",
        },
        derived={"mean_temp_k": "try_divide(temp_total, temp_readings)"},
        partition_by="day",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(aggregate_hourly_totals(batch_df), batch_id)

    if not target.exists():
        totals.create_if_absent(aggregate_hourly_totals(polls))
    return schedule.writer(polls).foreachBatch(merge_batch).start()


def start_current_conditions(
    polls: DataFrame, target: Table, schedule: TriggerSchedule
) -> StreamingQuery:
    """Upsert the latest observation for each postal code. Older observations that arrive late are ignored."""
    fields = (
        "name variant",
        "main struct<temp double, humidity int>",
        "weather array<string>",
    )
    first_condition = f"{sky_condition_sql('get(document.weather, 0)')}.main"
    conditions_df = _parse_on_time_observations(polls, *fields).selectExpr(
        "zip",
        "observed_at",
        "extracted_at",
        "poll_id",
        f"{json_string('document.name')} AS city_name",
        "document.main.temp AS temp_k",
        "document.main.humidity",
        f"{json_string(first_condition)} AS condition_main",
    )

    def upsert_latest(batch_df: DataFrame, _: int) -> None:
        latest = F.max(F.struct(*batch_df.columns[1:])).alias("newest")
        target.replace(
            batch_df.unionByName(target.read())
            .groupBy("zip")
            .agg(latest)
            .select("zip", "newest.*")
        )
        target.discard_own_superseded()

    target.create_if_absent(dict(conditions_df.dtypes))
    return schedule.writer(conditions_df).foreachBatch(upsert_latest).start()


def _parse_on_time_observations(polls: DataFrame, *fields: str) -> DataFrame:
    timestamped_df = filter_valid_polls(polls, "dt bigint", *fields).filter(
        "document.dt IS NOT NULL"
    )
    return timestamped_df.withColumn(
        "observed_at", F.expr(utc_from_epoch("document.dt"))
    )
