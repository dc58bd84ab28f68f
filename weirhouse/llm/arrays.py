"""Vectorised helpers for the work inside tasks.

A list of lists is held as flat values and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]``, for each ``i`` in turn."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_lists(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    counts = np.diff(find_run_offsets(values[order]))
    repeated = np.empty(len(values), bool)
    repeated[order] = np.repeat(counts > 1, counts)
    return repeated


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges whose sizes pass ``limit`` by no more than their last item."""
    return pairwise(find_run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist())


def chunk_batches(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20) -> Batches:
    """Cut batches into pieces with about ``limit`` bytes of ``text``. No text is cut, and no piece is empty."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD, limit
        ):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Re-cut batches that are sorted by ``key`` so that no group straddles two. Groups must be of bounded size."""
    held = []
    for batch in (batch for batch in batches if batch.num_rows):
        rows = pa.concat_batches([*held, batch])
        last_group = find_run_offsets(rows[key].to_numpy())[-2]
        if last_group:
            yield rows.slice(0, last_group)
        held = [rows.slice(last_group)]
    yield from held


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of number lists without nulls."""
    return column.flatten().to_numpy(), counts_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def get_utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The eight bytes from each position up to and including the end, as one number. Zeros follow the data."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values: the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    owner = np.repeat(longer, further)
    skipped = 8 * concat_ranges(1, further)
    rest = (
        blocks[starts[owner] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
    )
    hashes[longer] += sum_lists(
        splitmix64(splitmix64(rest) + skipped.astype(np.uint64)),
        counts_to_offsets(further),
        np.uint64,
    )
    return splitmix64(hashes)


class WordSpans(NamedTuple):
    """The words of some texts as ranges of ``data``; ``offsets`` divides them among the texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """The fingerprint of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)


def split_words(column: pa.Array) -> WordSpans:
    """Find the runs of characters other than ASCII white space."""
    data, offsets = get_utf8_buffers(column)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def dictionary_encode_words(
    column: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and each text's words as numbers into them, with their offsets."""
    parts = pc.ascii_split_whitespace(column)
    filled = pc.binary_length(parts.flatten()).to_numpy() > 0
    coded = parts.flatten().filter(filled).dictionary_encode()
    offsets = counts_to_offsets(filled)[
        counts_to_offsets(pc.list_value_length(parts).to_numpy())
    ]
    return coded.dictionary, coded.indices.to_numpy(), offsets


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all ``width`` consecutive items within each list, with their offsets."""
    rolled = hashes
    for step in range(1, width):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return splitmix64(rolled[concat_ranges(offsets[:-1], counts)]), counts_to_offsets(
        counts
    )
