"""Running aggregates stored in a table and updated incrementally with each micro-batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.sql import to_select_list
from weirhouse.operators.execution import cached
from weirhouse.sinks.table import Table


@dataclass(frozen=True)
class RunningTotals:
    """Maintain running aggregates in ``target``, with one row per combination of ``keys``.

    ``combine`` maps each column to the SQL aggregate (``sum``, ``min`` or ``max``) that merges it, and ``derived``
    defines additional columns as SQL expressions over those. Updates are idempotent: each row records the last batch
    ID merged into it, so a batch that Spark retries after a restart is not double-counted. If ``partition_by`` is one
    of the keys, a batch overwrites only the affected partitions.
    """

    target: Table
    keys: Sequence[str]
    combine: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    def create_if_absent(self, partial_df: DataFrame) -> None:
        """Create the empty table if it is missing, deriving its schema from ``partial_df`` without evaluating it."""
        self.target.create_if_absent(
            dict(self._finished(self._stamped(partial_df, 0)).dtypes), self.partition_by
        )

    def add(self, partial_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch's partial aggregates, which must contain the ``keys`` and ``combine`` columns."""
        partial_df = self._stamped(partial_df, batch_id)
        self.target.discard_own_superseded()
        if self.partition_by is None:
            self.target.replace(self._merged(self.target.read(), partial_df, batch_id))
            return
        with cached(partial_df):
            affected_partitions = [
                value
                for (value,) in partial_df.select(self.partition_by)
                .distinct()
                .collect()
            ]
            if affected_partitions:
                existing_df = self.target.read().filter(
                    F.col(self.partition_by).isin(affected_partitions)
                )
                self.target.replace_partitions(
                    self._merged(existing_df, partial_df, batch_id), self.partition_by
                )

    def _stamped(self, partial_df: DataFrame, batch_id: int) -> DataFrame:
        return partial_df.selectExpr(
            *self.keys, *self.combine, f"{batch_id}L AS last_batch"
        )

    def _merged(
        self, existing_df: DataFrame, partial_df: DataFrame, batch_id: int
    ) -> DataFrame:
        union_df = existing_df.select(
            *partial_df.columns, F.lit(True).alias("is_stored")
        )
        union_df = union_df.unionByName(
            partial_df.withColumn("is_stored", F.lit(False))
        )
        already_merged = f"bool_or(is_stored AND last_batch >= {batch_id})"
        agg_exprs = [
            f"IF({already_merged}, {agg_func}({column}) FILTER (WHERE is_stored), {agg_func}({column})) AS {column}"
            for column, agg_func in self.combine.items()
        ]
        merged_df = union_df.groupBy(*self.keys).agg(
            *map(F.expr, agg_exprs), F.max("last_batch").alias("last_batch")
        )
        return self._finished(merged_df)

    def _finished(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *to_select_list(self.derived))
