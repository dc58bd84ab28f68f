"""Split skewed groups (hot keys) from regular groups so that each can use a suitable execution strategy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse import settings
from weirhouse.operators.joins import broadcast_if_small, join_lookup

# Expected number of sampled rows for a group at the size limit. A group counts as large above half this number.
# The probability of missing a group at the limit is below 1e-14.
_LARGE_GROUP_SAMPLE_HITS = 200


@dataclass(frozen=True)
class SizedGroups:
    """Rows split by group size. ``small`` is partitioned by the group keys; ``large`` is None if it is empty."""

    small: DataFrame
    large: DataFrame | None

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "SizedGroups":
        """Apply a row-wise transformation to both DataFrames."""
        return SizedGroups(
            transform(self.small), None if self.large is None else transform(self.large)
        )


def split_by_group_size(df: DataFrame, keys: Sequence[str]) -> SizedGroups:
    """Split ``df`` into groups that fit in a single task and groups that do not.

    Group sizes are estimated from a random sample of the key columns. Sampling only affects routing: every row ends
    up on exactly one side. Split before any expensive parsing so that the sampling pass avoids that cost.
    """
    max_group_rows = settings.MAX_GROUP_ROWS.get(df.sparkSession)
    fraction = min(1.0, _LARGE_GROUP_SAMPLE_HITS / max_group_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    large_keys = broadcast_if_small(
        sample_counts.filter(
            F.col("count") > max(max_group_rows * fraction / 2, 1)
        ).drop("count")
    )
    if large_keys.isEmpty():
        return SizedGroups(df.repartition(*keys), None)
    small_df = join_lookup(df, large_keys, keys, "left_anti").repartition(*keys)
    return SizedGroups(small_df, join_lookup(df, large_keys, keys, "left_semi"))


def drop_singleton_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once, using a single shuffle that hot keys bypass."""
    groups = split_by_group_size(df, keys)
    counted_df = groups.small.withColumn(
        "_rows", F.count("*").over(Window.partitionBy(*keys))
    )
    duplicates_df = counted_df.filter("_rows > 1").drop("_rows")
    return (
        duplicates_df
        if groups.large is None
        else duplicates_df.unionByName(groups.large)
    )
