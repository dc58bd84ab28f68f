"""Streaming jobs for laboratory results: file ingestion and threshold alerts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse import schemas
from weirhouse.analytics.measurements import filter_not_null, numeric
from weirhouse.functions import lab
from weirhouse.functions.sql import literal
from weirhouse.functions.times import wall_time
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import join_lookup
from weirhouse.sinks.table import Table
from weirhouse.sources.csv import CsvFiles
from weirhouse.streaming.schedule import TriggerSchedule
from weirhouse.streaming.totals import RunningTotals

# Drinking water limits in mg/L.
DRINKING_WATER_LIMITS = {
    "Nitrate": 10.0,
    "Arsenic": 0.01,
    "Lead": 0.015,
    "Selenium": 0.05,
}


def build_alerts(
    results: DataFrame,
    stations: DataFrame,
    limits: Mapping[str, float] = DRINKING_WATER_LIMITS,
) -> DataFrame:
    """Return the batch or streaming results that exceed their parameter's limit, enriched with the station's county."""
    limit_cases = " ".join(
        f"WHEN {literal(parameter)} THEN {float(limit)!r}D"
        for parameter, limit in limits.items()
    )
    monitored_df = results.filter(F.col("parameter").isin(*limits)).filter(
        lab.is_mass_per_litre("units")
    )
    measurements_df = numeric(monitored_df).selectExpr(
        "station_id",
        "sample_code",
        "parameter",
        f"{lab.normalize_amount('amount', 'units')} AS amount_mg_l",
        f"CASE parameter {limit_cases} END AS limit_mg_l",
    )
    grouped_stations = filter_not_null(stations, ["station_id"]).groupBy("station_id")
    counties_df = grouped_stations.agg(
        F.lit(True).alias("registered"), F.max("county_name").alias("register_county")
    )
    alerts_df = join_lookup(
        measurements_df.filter("amount_mg_l > limit_mg_l"),
        counties_df,
        ["station_id"],
        "left",
    )
    return alerts_df.fillna(False, "registered")


def start_alert_stream(
    results: DataFrame,
    stations: DataFrame,
    target: Table,
    schedule: TriggerSchedule,
    limits: Mapping[str, float] = DRINKING_WATER_LIMITS,
) -> StreamingQuery:
    """Append each alert from ``build_alerts`` to the target exactly once."""
    return target.append_stream(
        schedule.writer(build_alerts(results, stations, limits))
    )


def start_upload_stream(
    folder: str,
    raw_table: Table,
    totals_table: Table,
    schedule: TriggerSchedule,
    files_per_batch: int = 5_000,
) -> StreamingQuery:
    """Load each laboratory CSV file that arrives under ``folder`` exactly once, and maintain totals by parameter.

    The stream itself contains only file paths, so large files can still be split across tasks. Each micro-batch
    writes one partition of the raw table, which is overwritten if the batch is replayed. If most files are small, run
    the stream within ``tuning.tune_for_many_files``.
    """
    aggregations = {
        "records": "sum",
        "uploads": "sum",
        "first_sample": "min",
        "last_sample": "max",
    }
    running_totals = RunningTotals(totals_table, ["parameter"], aggregations)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [row.file_path for row in batch_df.collect()]
        if not paths:
            return
        records = CsvFiles.from_folder(raw_table.spark, folder, only=paths).select(
            schemas.LAB_RESULTS, keep=["file_name"]
        )
        raw_table.replace_partitions(
            records.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch_id"
        )
        running_totals.add(
            _aggregate_by_parameter(
                raw_table.read().filter(F.col("batch_id") == batch_id)
            ),
            batch_id,
        )

    if not totals_table.exists():
        raw_table.create_if_absent(
            {"file_name": "string", **schemas.LAB_RESULTS, "batch_id": "bigint"},
            "batch_id",
        )
        running_totals.create_if_absent(_aggregate_by_parameter(raw_table.read()))

    # By default Spark ignores files modified over a week before the newest file, which can skip copied files.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files_df = (
        raw_table.spark.readStream.format("binaryFile")
        .schema(file_schema)
        .options(**options)
        .load(folder)
    )
    return (
        schedule.writer(files_df.select("_metadata.file_path"))
        .foreachBatch(load_batch)
        .start()
    )


def _aggregate_by_parameter(records: DataFrame) -> DataFrame:
    return (
        with_columns_evaluated_once(records, sample_time=wall_time("sample_date"))
        .groupBy("parameter")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_name").alias("uploads"),
            F.min("sample_time").alias("first_sample"),
            F.max("sample_time").alias("last_sample"),
        )
    )
