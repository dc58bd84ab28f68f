"""Read and unpack the uploads table, which has one row per CSV file waiting to be loaded."""

import math
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse import storage, tuning
from weirhouse.sources.tables import read_table


def read_uploads(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the uploads for one dataset."""
    return read_table(spark, data_dir, "csv_uploads").filter(
        F.col("dataset") == dataset
    )


def unpack_uploads(
    uploads: DataFrame,
    folder: str,
    by: Column | str = "dataset",
    gzip_threshold_bytes: float = math.inf,
) -> dict[str, str]:
    """Write each upload to a file, partitioned by ``by``, and return a mapping of partition value to subfolder.

    Files are named after ``upload_id`` and sort in id order. Files larger than ``gzip_threshold_bytes`` are
    compressed with gzip. Writes are idempotent: a retried task writes the same files again.
    """
    spark = uploads.sparkSession
    root = storage.ensure_folder(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_path = _resolve_arrow_filesystem(root)
        for batch in batches:
            for group, upload_id, content in zip(*batch.columns):
                subfolder = f"{fs_path}/group={quote(group.as_py(), safe='')}"
                filesystem.create_dir(subfolder)
                # Spark's readers skip names that start with a dot, so a partially written file is never read.
                temp_path = f"{subfolder}/.{uuid.uuid4().hex}"
                codec, suffix = (
                    ("gzip", ".gz")
                    if content.as_buffer().size > gzip_threshold_bytes
                    else (None, "")
                )
                with filesystem.open_output_stream(
                    temp_path, compression=codec
                ) as file:
                    file.write(content.as_buffer())
                filesystem.move(
                    temp_path, f"{subfolder}/{_file_name(upload_id.as_py())}{suffix}"
                )
            yield batch.select(["upload_id"])

    group_col = (F.col(by) if isinstance(by, str) else by).cast("string").alias("group")
    written_df = uploads.select(group_col, "upload_id", "content").mapInArrow(
        write_files, "upload_id bigint"
    )
    with tuning.tune_for_writing(spark):
        written_df.write.format("noop").mode("append").save()
    return {
        unquote(name.removeprefix("group=")): f"{root}/{name}"
        for name in storage.list_subfolders(spark, root)
    }


def _file_name(upload_id: int) -> str:
    # To preserve sort order, negative ids are offset from the minimum 64-bit integer; "-" sorts before the digits.
    return (
        f"upload_{upload_id:019d}.csv"
        if upload_id >= 0
        else f"upload_-{upload_id + 2**63:019d}.csv"
    )


def _resolve_arrow_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), fs_path
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + fs_path
