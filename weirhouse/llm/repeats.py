"""Single-shuffle duplicate detection for large key sets in which few keys repeat."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import Batches, is_duplicated, concat_ranges, splitmix64

KeyLists = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_SEEN_KEYS = 1 << 20


def find_repeated_keys(
    df: DataFrame, extract_keys: Callable[[Batches], KeyLists]
) -> DataFrame:
    """Return ``key``, ``owner`` and ``position`` for every occurrence of a key that occurs more than once.

    ``extract_keys`` maps a task's rows to 64-bit owner ids, their lists of 64-bit keys, and the list offsets. A
    duplicate owner must have the same key list. Its occurrences count once, but may be returned more than once.

    Occurrences are shuffled by key. To avoid skew, a task that sees a key twice in one batch marks it as a known
    duplicate, shuffles one representative occurrence by key, and salts the rest. A hot key's partition therefore
    receives about one row per task.
    """

    def assign_shuffle_keys(batches: Batches) -> Batches:
        seen_owners = set()
        duplicate_cache = np.arange(1, _MAX_SEEN_KEYS + 1)
        for owners, keys, offsets in extract_keys(batches):
            counts = np.diff(offsets) * _mark_first_occurrences(owners, seen_owners)
            keys = keys[concat_ranges(offsets[:-1], counts)]
            positions = concat_ranges(0, counts)
            owners = np.repeat(owners, counts)
            slots = keys % _MAX_SEEN_KEYS
            is_salted = duplicate_cache[slots] == keys
            duplicate_indices = np.flatnonzero(is_duplicated(keys))
            is_known_duplicate = is_salted.copy()
            is_known_duplicate[duplicate_indices] = True
            is_salted[
                np.delete(
                    duplicate_indices,
                    np.unique(keys[duplicate_indices], return_index=True)[1],
                )
            ] = True
            duplicate_cache[slots[duplicate_indices]] = keys[duplicate_indices]
            shuffle_keys = np.where(
                is_salted,
                splitmix64(splitmix64(owners).view(np.int64) + positions).view(
                    np.int64
                ),
                keys,
            )
            columns = [
                shuffle_keys,
                pa.array(keys, mask=~is_known_duplicate),
                owners,
                positions.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["route", "known_key", "owner", "position"])

    occurrences_df = df.mapInArrow(
        assign_shuffle_keys, "route long, known_key long, owner long, position int"
    )
    window = Window.partitionBy("route")
    flagged_df = occurrences_df.withColumn(
        "met", F.min("owner").over(window) != F.max("owner").over(window)
    )
    duplicates_df = flagged_df.filter("met OR known_key IS NOT NULL")
    return duplicates_df.select(
        F.coalesce("known_key", "route").alias("key"), "owner", "position"
    )


def _mark_first_occurrences(values: np.ndarray, seen: set[int]) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    for index, value in enumerate(values.tolist()):
        is_first[index] = value not in seen
        seen.add(value)
    return is_first
