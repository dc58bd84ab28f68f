"""Replay historical data through a streaming job to backfill its table or test a change to the job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse import storage, tuning
from weirhouse.functions.sql import timestamp_ntz_literal
from weirhouse.sources.uploads import unpack_uploads
from weirhouse.streaming.schedule import TriggerSchedule
from weirhouse.warehouse import Warehouse

NUM_BATCHES = 3

StartStream = Callable[[str, TriggerSchedule], StreamingQuery]
"""A callable that starts a streaming job on the given source directory."""


def assign_batches_by_time(
    df: DataFrame, time_column: str, num_batches: int = NUM_BATCHES
) -> Column:
    """Assign chronological batch numbers using equal time intervals. Rows with the same timestamp share a batch."""
    min_ts, max_ts = df.agg(F.min(time_column), F.max(time_column)).first()
    bounds = (
        [min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)]
        if min_ts
        else []
    )
    return F.expr(
        " + ".join(
            [
                "0",
                *(
                    f"int({time_column} > {timestamp_ntz_literal(bound)})"
                    for bound in bounds
                ),
            ]
        )
    )


def assign_batches_by_hash(df: DataFrame, num_batches: int = NUM_BATCHES) -> Column:
    """Assign batch numbers by row hash, for data whose order does not matter."""
    return F.pmod(F.hash(*df.columns), F.lit(num_batches))


def replay_rows(
    warehouse: Warehouse, df: DataFrame, batch_number: Column, start_stream: StartStream
) -> None:
    """Replay ``df`` through a streaming job as Parquet files, batched by ``batch_number``."""
    pending_dir = warehouse.landing(f"waiting_{storage.new_run_id()}")
    with tuning.tune_for_writing(warehouse.spark):
        df.withColumn("delivery", batch_number).write.parquet(
            pending_dir, partitionBy="delivery"
        )
    _replay_batches(warehouse, pending_dir, start_stream)


def replay_uploads(
    warehouse: Warehouse, uploads: DataFrame, start_stream: StartStream
) -> None:
    """Replay ``uploads`` through a streaming job as CSV files, in upload order."""
    pending_dir = warehouse.landing(f"waiting_{storage.new_run_id()}")
    unpack_uploads(
        uploads, pending_dir, by=assign_batches_by_time(uploads, "uploaded_at")
    )
    with tuning.tune_for_many_files(warehouse.spark):
        _replay_batches(warehouse, pending_dir, start_stream)


def _replay_batches(
    warehouse: Warehouse, pending_dir: str, start_stream: StartStream
) -> None:
    """Simulate scheduled runs: move each batch into the source directory in turn and run the job to completion."""
    spark = warehouse.spark
    stream_name = f"replay_{storage.new_run_id()}"
    source_dir = storage.ensure_folder(spark, warehouse.landing(stream_name))
    schedule = TriggerSchedule(warehouse.checkpoint(stream_name), seconds=None)
    batch_dirs = sorted(
        storage.list_subfolders(spark, pending_dir),
        key=lambda name: int(name.split("=")[1]),
    )
    for batch_number, batch_dir in enumerate(batch_dirs):
        storage.move(
            spark, f"{pending_dir}/{batch_dir}", f"{source_dir}/delivery_{batch_number}"
        )
        start_stream(source_dir, schedule).awaitTermination()
    if not batch_dirs:
        start_stream(source_dir, schedule).awaitTermination()
