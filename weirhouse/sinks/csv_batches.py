"""Export DataFrames as CSV files with a header and a maximum number of records per file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirhouse import storage, tuning
from weirhouse.functions.sql import to_select_list, to_ddl, literal, literal_list
from weirhouse.functions.text import nullify_null_tokens
from weirhouse.schemas import Columns

log = logging.getLogger(__name__)

BATCH_SIZE = 25_000

# Standard CSV. By default, Spark would escape quotes with a backslash and trim surrounding whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvBatches:
    """The batch files written by a single export run."""

    spark: SparkSession
    run_id: str
    folder: str
    columns: Columns

    def read(self) -> DataFrame:
        """Read the exported rows with their original types and a ``batch_file`` column. Null tokens become null."""
        column_exprs = {
            name: (
                nullify_null_tokens(f"_c{position}")
                if dtype == "string"
                else f"_c{position}"
            )
            for position, (name, dtype) in enumerate(self.columns.items())
        }
        return self._scan().selectExpr(
            *to_select_list(column_exprs), "_metadata.file_name AS batch_file"
        )

    def fields(self) -> DataFrame:
        """Read the exported records as ``header`` and ``fields`` string arrays. Null tokens become null."""
        fields = ", ".join(
            nullify_null_tokens(f"string(_c{position})")
            for position in range(len(self.columns))
        )
        return self._scan().selectExpr(
            f"array({literal_list(self.columns)}) AS header",
            f"array({fields}) AS fields",
        )

    def manifest(self) -> dict:
        """Write ``batch_sizes`` as JSON Lines in the run folder. Return the run ID, manifest path and batch count."""
        manifest_path = f"{self.folder}/_manifest"
        self.batch_sizes().write.json(manifest_path, mode="ignore")
        return {
            "run_id": self.run_id,
            "batch_files": manifest_path,
            "batch_count": self.batch_count(),
        }

    def batch_count(self) -> int:
        """Return the number of batch files."""
        return storage.count_input_files(self._scan())

    def batch_sizes(self) -> DataFrame:
        """Return one row per non-empty batch file, with ``run_id``, ``batch_file`` and ``records``."""
        df = self._scan().selectExpr(
            f"{literal(self.run_id)} AS run_id", "_metadata.file_name AS batch_file"
        )
        return (
            df.groupBy("run_id", "batch_file")
            .count()
            .withColumnRenamed("count", "records")
        )

    def _scan(self) -> DataFrame:
        # Read columns by position, because exported names may differ only in case or be reserved by Spark.
        schema = to_ddl(
            {
                f"_c{position}": dtype
                for position, dtype in enumerate(self.columns.values())
            }
        )
        return self.spark.read.csv(
            self.folder, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )


def write_batches(
    df: DataFrame, parent_folder: str, batch_size: int = BATCH_SIZE
) -> CsvBatches:
    """Write ``df`` to a new run folder as files of at most ``batch_size`` records, without a shuffle."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    run_id = storage.new_run_id()
    folder = f"{parent_folder}/run_{run_id}"
    with tuning.tune_for_writing(df.sparkSession):
        # Quote single-column output; otherwise a null is written as an empty line, which readers skip.
        df.write.option("maxRecordsPerFile", batch_size).csv(
            folder, quoteAll=len(df.columns) == 1, **_CSV_OPTIONS
        )
    export = CsvBatches(df.sparkSession, run_id, folder, dict(df.dtypes))
    log.info("Run %s wrote %d batch files to %s", run_id, export.batch_count(), folder)
    return export
