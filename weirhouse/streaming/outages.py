"""Detect outages: intervals in which a postal code had no valid weather polls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.sql import timestamp_ntz_literal
from weirhouse.operators.execution import cached
from weirhouse.sinks.table import Table
from weirhouse.sources.weather import parse_polls
from weirhouse.streaming.schedule import TriggerSchedule

_OUTAGE_COLUMNS = {
    "zip": "string",
    "last_up": "timestamp_ntz",
    "next_up": "timestamp_ntz",
    "failed_polls": "bigint",
}
_OPEN_INTERVAL_COLUMNS = {
    "zip": "string",
    "last_up": "timestamp_ntz",
    "seen_through": "timestamp_ntz",
    "failed_polls": "bigint",
}


def build_uptime_intervals(polls: DataFrame, open_intervals: DataFrame) -> DataFrame:
    """Return the intervals between a ``zip``'s successful runs (``last_up`` to ``next_up``), with ``failed_polls``.

    Each postal code's latest interval is open: ``next_up`` is null and ``seen_through`` is the last run processed.
    ``open_intervals`` is the state from earlier polls. Its intervals are extended, and runs they cover are ignored.
    """
    runs_df = (
        parse_polls(polls.filter("zip IS NOT NULL AND run_at IS NOT NULL"))
        .groupBy("zip", F.col("run_at").alias("seen_through"))
        .agg(
            F.expr("max(IF(good, run_at, NULL)) AS last_up"),
            F.expr("IF(bool_or(good), 0, count(*)) AS failed_polls"),
        )
    )
    state_df = open_intervals.withColumn("covered", F.col("seen_through"))
    zip_window = Window.partitionBy("zip")
    return (
        state_df.unionByName(runs_df, allowMissingColumns=True)
        .withColumn("horizon", F.max("covered").over(zip_window))
        .filter("covered IS NOT NULL OR horizon IS NULL OR seen_through > horizon")
        .withColumn(
            "last_up", F.max("last_up").over(zip_window.orderBy("seen_through"))
        )
        .filter("last_up IS NOT NULL")
        .groupBy("zip", "last_up")
        .agg(
            F.max("seen_through").alias("seen_through"),
            F.sum("failed_polls").alias("failed_polls"),
        )
        .withColumn("next_up", F.lead("last_up").over(zip_window.orderBy("last_up")))
    )


def start_outage_log(
    polls: DataFrame,
    target: Table,
    schedule: TriggerSchedule,
    longest_silence_minutes: int = 15,
) -> StreamingQuery:
    """Append each interval longer than ``longest_silence_minutes`` to the target exactly once, when it closes.

    Polls must arrive in run order, and a run must not span micro-batches. Open intervals, one per postal code, are
    stored in the state table ``<target>_open``. It is overwritten last, so a retried batch can finish missing writes.
    """
    state_table = target.companion("open")
    is_outage = f"next_up - last_up > INTERVAL {longest_silence_minutes} MINUTES"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            build_uptime_intervals(batch_df, state_table.read()).filter(
                f"next_up IS NULL OR {is_outage}"
            )
        ) as intervals_df:
            if min_next_up := intervals_df.agg(F.min("next_up")).first()[0]:
                existing_df = target.read().filter(
                    f"next_up >= {timestamp_ntz_literal(min_next_up)}"
                )
                target.append(
                    intervals_df.filter(is_outage)
                    .select(*_OUTAGE_COLUMNS)
                    .join(existing_df, ["zip", "last_up"], "left_anti")
                )
            state_table.replace(
                intervals_df.filter("next_up IS NULL").select(*_OPEN_INTERVAL_COLUMNS)
            )
        state_table.discard_own_superseded()

    target.create_if_absent(_OUTAGE_COLUMNS)
    state_table.create_if_absent(_OPEN_INTERVAL_COLUMNS)
    return schedule.writer(polls).foreachBatch(process_batch).start()
