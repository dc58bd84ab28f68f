"""Prefix-free parsing and the corpus suffix ordering derived from it (Boucher et al., 2019).

A *trigger* is a window of text selected solely by its rolling hashes. A *phrase* spans from the start of one trigger
to the end of the next, so no phrase, and no phrase suffix containing the closing trigger, is a proper prefix of
another. Corpus suffixes can therefore be sorted by two keys: the rank of the phrase suffix in the dictionary, then the
rank of the parse suffix that follows it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import (
    sliding_uint64,
    from_list_array,
    counts_to_offsets,
    get_parent_indices,
    splitmix64,
    get_utf8_buffers,
)

_HASHED_BYTES = 8


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser that guarantees every substring of ``length`` bytes contains a complete phrase.

    A window is a trigger if its minimum rolling hash is at the first or last position (a closed syncmer). Unlike a
    hash-modulo test, this bounds the distance between triggers for any input.
    """

    length: int

    def __post_init__(self) -> None:
        if self.gap < 1:
            raise ValueError(f"Repeats must be at least {_HASHED_BYTES + 2} bytes long")

    @property
    def gap(self) -> int:
        """The maximum distance between the starts of two consecutive triggers."""
        return (self.length - _HASHED_BYTES + 1) // 3

    @property
    def width(self) -> int:
        """The length of a trigger in bytes."""
        return self.gap + _HASHED_BYTES

    def parse(
        self, column: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrases' start and end positions within each text, their fingerprints, and per-text list offsets."""
        data, offsets = get_utf8_buffers(column)
        rolling_hashes = splitmix64(sliding_uint64(data))
        triggers = self._triggers(rolling_hashes.astype(np.uint32)[:-1])
        text_indices = np.searchsorted(offsets, triggers[:-1], "right") - 1
        in_bounds = triggers[1:] + self.width <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = triggers[:-1][in_bounds]
        ends = triggers[1:][in_bounds] + self.width
        prefix_sums = np.cumsum(rolling_hashes)
        fingerprints = (
            prefix_sums[ends - _HASHED_BYTES]
            - prefix_sums[starts]
            + rolling_hashes[starts]
        )
        phrase_offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=len(column))
        )
        return (
            starts - offsets[text_indices],
            ends - offsets[text_indices],
            fingerprints.view(np.int64),
            phrase_offsets,
        )

    def _triggers(self, rolling_hashes: np.ndarray) -> np.ndarray:
        window_min, window_size = rolling_hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == rolling_hashes[: len(window_min)])
            | (window_min == rolling_hashes[self.gap :])
        )

    def repeated_depths(
        self, contexts: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's min and max depth at which its suffix shares a ``length``-byte prefix with another's.

        A context consists of the text ``before`` a trigger, back to the previous trigger, and the text ``after`` the
        trigger's start, with phrase boundaries at ``phrase_ends``. Its suffix at depth ``d`` starts ``d`` bytes before
        the trigger. Only suffixes at the same depth can share a trigger, so each depth is sorted separately into corpus
        suffix order and adjacent suffixes are compared. The max depth is -1 for contexts with no match.
        """
        parse_order = self._parse_suffix_array(contexts)
        lcp = _common_prefix_lengths(contexts["after"].take(parse_order), self.length)
        encoded_phrases = contexts["before"].take(parse_order).dictionary_encode()
        data, offsets = get_utf8_buffers(encoded_phrases.dictionary)
        phrase_ids = encoded_phrases.indices.to_numpy()
        phrase_lengths = np.diff(offsets)

        num_contexts = contexts.num_rows
        min_depths = np.full(num_contexts, self.gap)
        max_depths = np.full(num_contexts, -1)
        suffix_rank = np.zeros(len(phrase_lengths), np.int64)
        depth_limits = phrase_lengths[phrase_ids]
        max_neighbor_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
        for depth in range(phrase_lengths.max() + 1):
            if depth:
                active_phrases = np.flatnonzero(phrase_lengths >= depth)
                sort_keys = (
                    data[offsets[active_phrases + 1] - depth].astype(np.int64)
                    * num_contexts
                    + suffix_rank[active_phrases]
                )
                suffix_rank[active_phrases] = np.unique(sort_keys, return_inverse=True)[
                    1
                ]
            candidates = np.flatnonzero(
                (depth_limits >= depth) & (max_neighbor_lcp + depth >= self.length)
            )
            rank, parse_rank = np.divmod(
                np.sort(
                    suffix_rank[phrase_ids[candidates]] * num_contexts + candidates
                ),
                num_contexts,
            )
            lcp_group = np.cumsum(lcp + depth < self.length)[parse_rank]
            ties = np.flatnonzero(
                (rank[1:] == rank[:-1]) & (lcp_group[1:] == lcp_group[:-1])
            )
            matches = parse_order[parse_rank[np.concatenate([ties, ties + 1])]]
            min_depths[matches], max_depths[matches] = (
                np.minimum(min_depths[matches], depth),
                depth,
            )
        return min_depths, max_depths

    def _parse_suffix_array(self, contexts: pa.RecordBatch) -> np.ndarray:
        """Argsort contexts by the dictionary ranks of the phrases from their trigger onward.

        The last phrase of a context may be truncated.
        """
        (data, bounds), (ends, offsets) = get_utf8_buffers(
            contexts["after"]
        ), from_list_array(contexts["phrase_ends"])
        ends = ends + bounds[get_parent_indices(offsets)]
        starts, ends = np.insert(
            ends - self.width, offsets[:-1], bounds[:-1]
        ), np.insert(ends, offsets[1:], bounds[1:])
        text, dictionary = data.tobytes(), {}
        phrases = (
            text[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
        )
        phrase_ids = np.fromiter(
            (dictionary.setdefault(phrase, len(dictionary)) for phrase in phrases),
            np.int64,
        )
        ranks = np.argsort(
            [dictionary[phrase] for phrase in sorted(dictionary)]
        ).astype(">u4")[phrase_ids]
        offsets = ranks.itemsize * (offsets + np.arange(len(offsets)))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ranks.tobytes())]
        parses = pa.Array.from_buffers(pa.large_binary(), contexts.num_rows, buffers)
        return pc.sort_indices(parses).to_numpy().astype(np.int64)


def _common_prefix_lengths(column: pa.Array, max_length: int) -> np.ndarray:
    """Return each value's longest common prefix (LCP) length with the previous value, capped at ``max_length`` bytes."""
    data, offsets = get_utf8_buffers(column)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(max_length + 1, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, max_length + 1)[
        offsets[:-1]
    ]
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, max_length] = True
    return np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )
