"""Inspect pending uploads before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.functions.text import sanitize_column_name
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.sinks.csv_batches import BATCH_SIZE
from weirhouse.sources.csv import header_fields, split_records


def manifest(uploads: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the number of ``records`` and ``batches`` in each upload, along with the totals for its dataset."""
    record_counts = uploads.selectExpr(
        "upload_id",
        "dataset",
        "file_name",
        f"bigint(greatest(size({split_records('content')}) - 1, 0)) AS records",
    )
    # The counts are used twice, so materialize them to avoid rereading every file.
    file_counts = storage.materialize(record_counts).selectExpr(
        "*", f"(records + {batch_size - 1}) DIV {batch_size} AS batches"
    )
    dataset_totals = file_counts.groupBy("dataset").agg(
        F.sum("records").alias("dataset_records"),
        F.sum("batches").alias("dataset_batches"),
    )
    return join_lookup(file_counts, broadcast_if_small(dataset_totals), ["dataset"])


def parse_headers(uploads: DataFrame) -> DataFrame:
    """Return one row per header field: ``position``, ``raw_name``, ``clean_name`` and a ``collides`` flag for duplicates."""
    headers = with_columns_evaluated_once(uploads, raw_names=header_fields("content"))
    sanitized = with_columns_evaluated_once(
        headers,
        clean_names=f"transform(raw_names, name -> {sanitize_column_name('name')})",
    )
    return sanitized.selectExpr(
        "upload_id", "clean_names", "posexplode(raw_names) AS (index, raw_name)"
    ).selectExpr(
        "upload_id",
        "index + 1 AS position",
        "raw_name",
        "clean_names[index] AS clean_name",
        "size(array_remove(clean_names, clean_names[index])) < size(clean_names) - 1 AS collides",
    )
