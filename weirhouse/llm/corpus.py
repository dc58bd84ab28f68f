"""Spark helpers shared by all corpus operators: input columns and intermediate tables.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators select only the columns they need,
so other columns may have any name. IDs may be duplicated or null.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse import storage, tuning
from weirhouse.sources.tables import table_path

type Store = Callable[[DataFrame], DataFrame]

_STEP_SPARK_CONF = {
    # Send texts to Python in small Arrow batches to limit worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Each step is materialized to a table, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its ID. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased to ``label``, for labeled documents outside the holdout fold."""
    return labels_df.filter(~held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_cols``."""
    return docs_df.select(doc_id(), sanitized_text().alias("text"), *extra_cols)


def content_hash() -> Column:
    """Return the SHA-256 of a document's text, used in place of the text in shuffles and ledgers."""
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("address")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to a Parquet table in shared storage and reads it back.

    The tables truncate lineage and survive executor loss, but are deleted when the context exits. Use
    ``storage.materialize`` for results that are needed afterwards.
    """
    step_ids = count()
    with (
        storage.temporary_folder(spark, "corpus") as temp_dir,
        tuning.default_options(spark, _STEP_SPARK_CONF),
    ):
        yield lambda df: storage.materialize_to_parquet(
            df, f"{temp_dir}/{next(step_ids)}"
        )
