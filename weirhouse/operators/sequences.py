"""Time-series window operators that avoid sending all rows of a key to a single task.

Each operator runs in two phases. Rows are first partitioned into time blocks and processed per block; a second
window then combines results across blocks, reading at most two rows from each.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AggregateFunction = Callable[[Column | str], Column]
"""An aggregate function that can be reapplied to its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""


@dataclass(frozen=True)
class TimeSeriesSpec:
    """Partitioning and ordering of rows: one series per value of ``keys``, in which ``time`` is unique and non-null.

    ``block`` is a SQL expression that is monotonically non-decreasing in the ``time`` column, such as its month.
    """

    keys: Sequence[str]
    time: str
    block: str


def with_next_row(df: DataFrame, spec: TimeSeriesSpec, *columns: str) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the following row of the series; null on the last row."""
    next_row = F.lead(F.struct(*columns))
    block_window = Window.partitionBy(*spec.keys, F.expr(spec.block)).orderBy(spec.time)
    flagged_df = df.withColumns(
        {
            "next": next_row.over(block_window),
            "_opens": F.row_number().over(block_window) == 1,
        }
    )

    series_window = Window.partitionBy(*spec.keys).orderBy(spec.time)
    block_ends_df = (
        flagged_df.filter("_opens OR next IS NULL")
        .withColumn("_across", next_row.over(series_window))
        .filter("next IS NULL")
        .withColumn("next", F.col("_across"))
        .drop("_across")
    )
    return (
        flagged_df.filter("next IS NOT NULL").unionByName(block_ends_df).drop("_opens")
    )


def with_preceding_aggregate(
    df: DataFrame,
    spec: TimeSeriesSpec,
    output_col: str,
    agg_func: AggregateFunction,
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over all preceding rows of the series; null on the first row."""
    keys = spec.keys
    blocked_df = df.withColumns({"_block": F.expr(spec.block), "_value": value})

    # Carry the aggregate of preceding blocks into each block as one extra row, whose null time makes it sort first.
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = blocked_df.groupBy(*keys, "_block").agg(
        agg_func("_value").alias("_value")
    )
    carryover_df = carryover_df.withColumn(
        "_value", agg_func("_value").over(preceding_blocks)
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(spec.time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(preceding_rows))
        .filter(F.col(spec.time).isNotNull())
        .drop("_block", "_value")
    )


def collapse_consecutive_runs(
    df: DataFrame,
    spec: TimeSeriesSpec,
    same: Sequence[str] = (),
    max_step: int | None = None,
    measures: Mapping[str, tuple[AggregateFunction, Column | str]] | None = None,
) -> DataFrame:
    """Collapse each series into maximal runs of consecutive rows (gaps and islands).

    A run continues while the ``same`` columns are unchanged and the time advances by at most ``max_step``.
    Each output row has the keys, the ``same`` columns, the ``measures``, the run's ``first_time`` and
    ``last_time``, and ``next_time``, the start of the next run (null for the last run).
    """
    measures = {
        "first_time": (F.min, spec.time),
        "last_time": (F.max, spec.time),
        **(measures or {}),
    }
    agg_funcs = {name: agg_func for name, (agg_func, _) in measures.items()}
    keys = list(spec.keys)
    block_keys = [*spec.keys, "_block"]

    def merge_runs(
        runs: DataFrame, partition_cols: list[str], can_extend_run: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("first_time")
        previous_end = F.lag("last_time").over(window)
        extends_run = can_extend_run & previous_end.isNotNull()
        for column in same:
            extends_run &= F.lag(column).over(window).eqNullSafe(F.col(column))
        if max_step is not None:
            extends_run &= F.col("first_time") - previous_end <= max_step
        next_time = F.coalesce("next_time", F.lead("first_time").over(window))
        return (
            runs.withColumns(
                {"_starts": (~extends_run).cast("int"), "next_time": next_time}
            )
            .withColumn(
                "_stretch",
                F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(*partition_cols, "_stretch", *same)
            .agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
                F.max_by("next_time", "last_time").alias("next_time"),
            )
        )

    single_row_runs = df.select(
        *keys,
        *same,
        F.expr(spec.block).alias("_block"),
        F.lit(None).cast(df.schema[spec.time].dataType).alias("next_time"),
        *(
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, (_, value) in measures.items()
        ),
    )
    block_runs = merge_runs(single_row_runs, block_keys, F.lit(True))

    # Only a block's first and last runs can cross a block boundary, and only a first run can extend an earlier one.
    is_first_in_block = F.col("_stretch") == 1
    is_boundary_run = is_first_in_block | F.col("next_time").isNull()
    merged_boundary_runs = merge_runs(
        block_runs.filter(is_boundary_run), keys, is_first_in_block
    )
    return (
        block_runs.filter(~is_boundary_run)
        .drop("_block")
        .unionByName(merged_boundary_runs)
        .drop("_stretch")
    )
