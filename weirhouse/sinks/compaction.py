"""Small-file compaction for date-partitioned tables that receive frequent appends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.operators.joins import broadcast_if_small
from weirhouse.sinks.table import Table

ROWS_PER_FILE = 1_000_000


def compact(
    table: Table, day_column: str, current_day: date, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite the partitions before ``current_day`` that have oversized files or too many small files.

    A partition has too many files if their count exceeds one plus the number needed at half of ``rows_per_file`` each.
    The data is unchanged. Each partition is swapped in a single catalog update, so an interrupted run is safe to
    retry. Returns one row per day with ``row_count``, ``files_before``, ``files_after`` and ``rewritten``.
    """
    size_condition = (
        f"largest > {rows_per_file} OR files > 1 + 2 * row_count / {rows_per_file}"
    )
    needs_compaction = F.expr(
        f"{day_column} < DATE '{current_day}' AND ({size_condition})"
    ).eqNullSafe(True)
    stats_before = storage.materialize(
        _file_counts(table, day_column).withColumn("rewritten", needs_compaction)
    )

    plan_df = stats_before.filter("rewritten").select(
        day_column, F.ceil(F.col("row_count") / rows_per_file).alias("_parts")
    )
    if days_to_compact := [day for day, _ in plan_df.collect()]:
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        df = (
            table.read()
            .filter(F.col(day_column).isin(days_to_compact))
            .withColumn("_place", row_hash)
        )
        repartitioned_df = df.join(broadcast_if_small(plan_df), day_column).repartition(
            day_column, F.pmod("_place", "_parts")
        )
        table.replace_partitions(
            repartitioned_df.drop("_place", "_parts"), day_column, rows_per_file
        )

    stats_after = _file_counts(table, day_column).select(
        F.col(day_column).alias("_day"), F.col("files").alias("files_after")
    )
    summary_df = stats_before.join(
        stats_after, F.col(day_column).eqNullSafe(F.col("_day"))
    )
    return summary_df.selectExpr(
        day_column, "row_count", "files AS files_before", "files_after", "rewritten"
    )


def _file_counts(table: Table, day_column: str) -> DataFrame:
    files_by_day = (
        table.read()
        .groupBy(day_column, F.col("_metadata.file_path"))
        .count()
        .groupBy(day_column)
    )
    return files_by_day.agg(
        F.count("*").alias("files"),
        F.sum("count").alias("row_count"),
        F.max("count").alias("largest"),
    )
