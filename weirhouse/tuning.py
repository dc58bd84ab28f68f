"""Temporary Spark configuration defaults for jobs. Values already set on the session always take precedence."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_options(
    spark: SparkSession, options: Mapping[str, int | str]
) -> Iterator[None]:
    """Set Spark options for the duration of a ``with`` block, skipping any already set on the session.

    Options are reference-counted, so blocks may nest or overlap across threads: the first to enter sets the value,
    and the last to exit unsets it.
    """
    with _lock:
        managed_keys = [
            key
            for key in options
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _ref_counts[spark, key]:
                spark.conf.set(key, str(options[key]))
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def tune_for_writing(spark: SparkSession) -> AbstractContextManager:
    """Apply defaults for jobs that transform and write rows."""
    options = {
        # The JVM never JIT-compiles methods over 8,000 bytes, and codegen for wide rows can exceed that limit.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # This is also the minimum split size. The 4 MB default can hold a million well-compressed rows.
        "spark.sql.files.openCostInBytes": "512k",
    }
    return default_options(spark, options)


def tune_for_many_files(spark: SparkSession) -> AbstractContextManager:
    """Apply defaults for jobs that parse a directory of many, mostly small, files.

    By default, Spark packs small files into partitions by count rather than by size, and launches a separate listing
    task for each new file in a stream.
    """
    options = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return default_options(spark, options)


def tune_for_compressed_files(spark: SparkSession) -> AbstractContextManager:
    """Apply defaults for jobs that parse many files, some of them compressed.

    Spark packs the largest files into the first task by on-disk size, which underestimates the cost of compressed
    files. Multiple partitions per core and a low file open cost reduce the resulting skew.
    """
    options = {
        "spark.sql.files.openCostInBytes": "2k",
        "spark.sql.files.minPartitionNum": 2 * spark.sparkContext.defaultParallelism,
    }
    return default_options(spark, options)


def tune_for_caching(spark: SparkSession) -> AbstractContextManager:
    """Let AQE coalesce small shuffle partitions for DataFrames cached within the block."""
    return default_options(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    )


def tune_for_views(spark: SparkSession) -> AbstractContextManager:
    """Allow duplicate JSON keys, keeping the last value. Views created in the block retain this for all readers."""
    return default_options(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def tune_for_case_sensitive_columns(spark: SparkSession) -> AbstractContextManager:
    """Enable case sensitivity to read and write tables whose data-derived column names may differ only in case."""
    return default_options(spark, {"spark.sql.caseSensitive": "true"})
