"""Daily incremental refresh: load newly delivered files and rebuild only the affected marts."""

import math
from collections.abc import Iterator
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage, tuning
from weirhouse.jobs.csv_load import hidden_files
from weirhouse.operators.execution import map_concurrently
from weirhouse.operators.joins import broadcast_if_small
from weirhouse.plans import build, marts, staging
from weirhouse.plans.calendar import FIRST_DAY
from weirhouse.quality.uploads import screened, with_time_types
from weirhouse.schemas import RAW_TABLES
from weirhouse.sinks.table import Table
from weirhouse.sources.csv import FILE_NAME_EXPR, CsvFiles
from weirhouse.warehouse import Warehouse

DATASETS = (
    "stations",
    "lab_results",
    "field_results",
    "period_of_record",
    "weather_history",
)
SCREENED = ("field_results",)
"""Datasets whose invalid records are quarantined. In all other datasets, an invalid record fails the run."""

_FILES_PER_LOAD = 5_000


def refresh(warehouse: Warehouse, delivery_folder: str, day: date) -> DataFrame:
    """Refresh a built warehouse through ``day`` from CSV files in ``<dataset>`` or ``<any>=<dataset>`` subfolders.

    Each file is appended once. A mart is rebuilt if its raw table gained rows in this run or in any load since the mart
    was built. An interrupted run is safe to retry because each row records its source file name.
    Returns one row per published relation with its ``row_count``, ``rows_added`` and ``rebuilt`` flag.
    """
    spark = warehouse.spark
    tasks = partial(storage.materialize, build.row_counts(warehouse)), partial(
        hidden_files, spark, delivery_folder
    )
    counts_before = map_concurrently(spark, call, tasks)[0].withColumnRenamed(
        "row_count", "rows_before"
    )

    folders = {
        name.rpartition("=")[2]: name
        for name in storage.list_subfolders(spark, delivery_folder)
    }
    paths = {
        dataset: f"{delivery_folder}/{folders[dataset]}"
        for dataset in DATASETS
        if dataset in folders
    }
    with tuning.tune_for_compressed_files(spark), tuning.tune_for_many_files(spark):
        rows_added = map_concurrently(
            spark,
            lambda dataset: _load_new_files(warehouse, dataset, paths[dataset]),
            paths,
        )

    updated = {dataset for dataset, row_count in zip(paths, rows_added) if row_count}
    affected = {
        name
        for name, mart in marts.MARTS.items()
        if updated.intersection(map(staging.source_of, mart.views))
    }
    stale_marts = sorted(affected | _find_stale_marts(counts_before))
    if warehouse.mart(build.CALENDAR).read().agg(F.max("calendar_date")).first()[
        0
    ] != max(day, FIRST_DAY):
        stale_marts.append(build.CALENDAR)
    map_concurrently(
        spark, partial(build.build_mart, warehouse, last_day=day), stale_marts
    )

    counts = build.row_counts(warehouse, up_to_date=True).join(
        counts_before, ["layer", "relation_name"]
    )
    change_cols = {
        "rows_added": F.expr("row_count - rows_before"),
        "rebuilt": F.col("relation_name").isin(stale_marts),
    }
    return storage.materialize(counts.withColumns(change_cols).drop("rows_before"))


def _find_stale_marts(counts: DataFrame) -> set[str]:
    """Return the marts that materialize a view as is but no longer match its row count."""
    row_counts = dict(counts.select("relation_name", "rows_before").collect())
    return {
        mart
        for view, mart in marts.stored_views().items()
        if row_counts[view] != row_counts[mart]
    }


def _load_new_files(warehouse: Warehouse, dataset: str, folder: str) -> int:
    """Append files not yet in the ``<dataset>_deliveries`` load log, in batches, and return the number of rows added.

    The folder, the load log and the existing rows are each scanned once, so a batch's cost depends only on its files.
    """
    spark = warehouse.spark
    columns = RAW_TABLES[dataset]
    target = warehouse.raw(dataset)
    load_log = target.companion("deliveries")
    quarantine = target.companion("quarantine")
    load_log.create_if_absent({"file_path": "string"})
    target.add_column_if_absent("file_name", "string")
    all_files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).select("_metadata.file_path")
    pending_df = storage.materialize(
        all_files_df.join(load_log.read(), "file_path", "left_anti")
    )
    if pending_df.isEmpty():
        return 0

    loaded_df = _find_loaded_files(pending_df, target)
    quarantined_df = _find_loaded_files(pending_df, quarantine)
    rows_added = 0
    for batch_df in _split_into_batches(pending_df):
        files = CsvFiles.from_folder(
            spark, folder, only=batch_df.toArrow()["file_path"].to_pylist()
        )
        if dataset in SCREENED:
            lineage_cols = ["file_name", "record_no"]
            with screened(
                files, with_time_types(columns), target.columns(), lineage_cols
            ) as (valid_df, invalid_df):
                rows_added += target.append(
                    valid_df.drop("record_no").join(loaded_df, "file_name", "left_anti")
                )
                quarantine.append(
                    invalid_df.join(quarantined_df, "file_name", "left_anti")
                )
        else:
            rows_added += target.append(
                files.select(columns, keep=["file_name"]).join(
                    loaded_df, "file_name", "left_anti"
                )
            )
        load_log.append(batch_df.coalesce(1))
    return rows_added


def _split_into_batches(pending_df: DataFrame) -> Iterator[DataFrame]:
    """Hash-partition the pending files into batches of roughly equal size, each written to its own folder."""
    spark = pending_df.sparkSession
    num_batches = math.ceil(pending_df.count() / _FILES_PER_LOAD)
    if num_batches == 1:
        yield pending_df
        return
    scratch_path = storage.new_scratch_path(spark, "batches")
    batched_df = pending_df.withColumn(
        "batch", F.pmod(F.xxhash64("file_path"), F.lit(num_batches))
    )
    batched_df.repartition("batch").write.parquet(scratch_path, partitionBy="batch")
    for batch_folder in storage.list_subfolders(spark, scratch_path):
        yield spark.read.schema(pending_df.schema).parquet(
            f"{scratch_path}/{batch_folder}"
        )


def _find_loaded_files(pending_df: DataFrame, table: Table) -> DataFrame:
    """Return the ``file_name`` of each pending file that an interrupted run has already loaded into the table."""
    names_df = pending_df.selectExpr(FILE_NAME_EXPR)
    if not table.exists():
        return names_df.limit(0)
    return broadcast_if_small(
        table.read()
        .select("file_name")
        .dropna()
        .distinct()
        .join(names_df, "file_name", "semi")
    )
