"""Shared scratch storage, and file system operations that Spark's readers and writers don't provide."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse import tuning


def new_run_id() -> str:
    """Return a unique id that sorts by time and is safe in paths and table names."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's process, memory and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/weirhouse/{purpose}_{new_run_id()}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder inside the shared folder, and delete it recursively on exit."""
    folder = ensure_folder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder
    finally:
        delete_owned_folder(spark, folder)


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a folder that must not exist yet, and return a DataFrame that reads it back."""
    with tuning.tune_for_writing(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder to truncate lineage and survive executor loss."""
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is absolute and includes the file system scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_flat_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder with no subfolders."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getContentSummary(hadoop_path).getDirectoryCount() == 1
    )


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the folders directly inside ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        entry.getPath().getName()
        for entry in filesystem.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def find_files(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Recursively yield paths under ``folder`` whose names match a glob. Only matches are fetched from the JVM."""

    def list_matches(glob: str):
        filesystem, hadoop_path = _get_fs_and_path(spark, glob)
        return filesystem.globStatus(hadoop_path) or ()

    while len(list_matches(f"{folder}/*")):
        yield from (
            entry.getPath().toString() for entry in list_matches(f"{folder}/{pattern}")
        )
        folder += "/*"


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. The caller must have created it during the current run."""
    filesystem, hadoop_path = _get_fs_and_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    filesystem, source_path = _get_fs_and_path(spark, source)
    destination_path = _get_fs_and_path(spark, destination)[1]
    if filesystem.exists(destination_path) or not filesystem.rename(
        source_path, destination_path
    ):
        raise OSError(f"Could not move {source} to {destination}")


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows``. Avoids ``DataFrame.inputFiles``, which fetches each name separately."""
    return len(rows._jdf.inputFiles())
