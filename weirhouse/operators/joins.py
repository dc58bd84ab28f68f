"""Skew-tolerant many-to-one lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import settings, storage
from weirhouse.operators.execution import cached

_MAX_BROADCAST_BYTES = 16 << 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key. The join is null-safe.

    No broadcast is forced. Spark broadcasts the lookup if it is under the size threshold, and otherwise splits skewed
    partitions across tasks. It skips that optimisation when the join shares a shuffle with an upstream or downstream
    aggregation, which is typical for a lookup; packing the join keys into a struct prevents the shuffle being shared.
    Structs are slow to sort, so their hashes are compared first.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_lookup_key", join_key).drop(*keys)
    join_condition = (F.xxhash64(join_key) == F.xxhash64("_lookup_key")) & (
        join_key == F.col("_lookup_key")
    )
    return df.join(keyed_lookup_df, join_condition, how).drop("_lookup_key")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Evaluate a lookup once, then broadcast it if it is small or materialize it for a regular join otherwise.

    Spark cannot predict that an aggregate of a large table will be small, and would start shuffling the other side.
    """
    spark = lookup_df.sparkSession
    max_rows = settings.MAX_BROADCAST_ROWS.get(spark)
    with cached(lookup_df):
        arrow_table = lookup_df.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows or arrow_table.nbytes > _MAX_BROADCAST_BYTES:
            return storage.materialize(lookup_df)
    return F.broadcast(spark.createDataFrame(arrow_table, lookup_df.schema))
