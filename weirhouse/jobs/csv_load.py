"""Load CSV files into raw tables."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse import storage, tuning
from weirhouse.operators.profiling import type_mask_agg, narrowest_type
from weirhouse.schemas import Columns
from weirhouse.sinks.incremental import upsert
from weirhouse.sinks.table import Table
from weirhouse.sources.csv import CsvFiles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: loaded file and row counts, rejected file count, and the hidden files that Spark skipped."""

    table: str
    files: int
    rows: int
    rejected_files: int = 0
    hidden_files: tuple[str, ...] = ()


def load_folder(
    folder: str,
    target: Table,
    columns: Columns,
    clean_names: bool = True,
    multi_line: bool = True,
) -> LoadReport:
    """Append every file under ``folder`` to the target table, creating it with ``columns`` if it does not exist.

    All files are written in a single job, so nothing is written if any file is invalid. The load is not idempotent:
    loading the same folder again duplicates its rows.
    """
    with tuning.tune_for_many_files(target.spark):
        files = CsvFiles.from_folder(
            target.spark, folder, clean_names, multi_line=multi_line
        )
        return replace(
            load_files(files, target, columns),
            hidden_files=hidden_files(target.spark, folder),
        )


def load_files(
    files: CsvFiles, target: Table, columns: Columns, rejected_count: int = 0
) -> LoadReport:
    """Append records by column name, cast to the target schema. An unknown column or invalid value fails the load."""
    target.create_if_absent(columns)
    row_count = target.append(files.select(target.columns()))
    report = LoadReport(
        target.name, files.count() - rejected_count, row_count, rejected_count
    )
    log.info(
        "Loaded %d rows from %d files into %s", report.rows, report.files, report.table
    )
    return report


def load_folder_with_inferred_schema(
    folder: str, target: Table, clean_names: bool = True, multi_line: bool = True
) -> LoadReport:
    """Append files that have no declared schema. For a new table, the schema is inferred across all files.

    Files with colliding column names are recorded in the ``<target>_rejected`` table and do not fail the load.
    """
    with tuning.tune_for_many_files(target.spark):
        files = CsvFiles.from_folder(
            target.spark, folder, clean_names, multi_line=multi_line
        )
        rejected_count = (
            0
            if files.colliding().isEmpty()
            else target.companion("rejected").append(files.colliding())
        )
        if rejected_count:
            log.warning("Rejected %d files for colliding column names", rejected_count)

        valid_files = files.without_colliding()
        columns = target.columns() if target.exists() else infer_columns(valid_files)
        report = (
            load_files(valid_files, target, columns, rejected_count)
            if columns
            else LoadReport(target.name, 0, 0, rejected_count)
        )
    return replace(report, hidden_files=hidden_files(target.spark, folder))


def hidden_files(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Return the CSV files that Spark skips because their names start with ``_`` or ``.``, logging a warning for each."""
    hidden_paths = tuple(
        storage.find_files(spark, folder, "[_.]*.{csv,CSV,csv.gz,csv.bz2}")
    )
    for path in hidden_paths:
        log.warning("Not loaded, because of the first character of its name: %s", path)
    return hidden_paths


def infer_columns(files: CsvFiles) -> Columns:
    """Return the union of the files' columns, each with the narrowest type that fits all its values."""
    header_cells = files.files.selectExpr(
        "explode(names) AS column_name", "string(NULL) AS value"
    )
    cells = files.cells().select(*header_cells.columns).unionByName(header_cells)
    return dict(
        sorted(
            cells.groupBy("column_name")
            .agg(F.expr(narrowest_type(type_mask_agg("value"))))
            .collect()
        )
    )


def upsert_folder(folder: str, target: Table, columns: Columns, key: str) -> None:
    """Upsert files into the target by ``key``, keeping the last record per key by file name and record number.

    Records with a null key are skipped.
    """
    hidden_files(target.spark, folder)
    with tuning.tune_for_many_files(target.spark):
        records = CsvFiles.from_folder(target.spark, folder).select(
            columns, keep=["file_name", "record_no"]
        )
        # Materializing forces every cast, so an invalid value fails the job even if deduplication would drop its record.
        records = storage.materialize(records)
    upsert(_deduplicate_by_key(records, key), target, key)


def _deduplicate_by_key(records: DataFrame, key: str) -> DataFrame:
    # Spark also applies the rank filter before the shuffle, so each task shuffles only one record per key.
    latest_first = Window.partitionBy(key).orderBy(
        F.desc("file_name"), F.desc("record_no")
    )
    ranked = records.filter(F.col(key).isNotNull()).withColumn(
        "_rank", F.row_number().over(latest_first)
    )
    return ranked.filter("_rank = 1").drop("_rank", "file_name", "record_no")
