"""Word shingling and a prefix-filtered set similarity self-join over one bounded tile (PPJoin+; Xiao et al., 2008)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import (
    sum_lists,
    hash_ngrams,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    split_words,
)

_CLASS_SHIFT = 57
_SUFFIX_PARTS = 8


def shingle_sets(
    texts: pa.Array, width: int, frequency_classes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``width`` lowercased words as sorted 57-bit fingerprints, with offsets.

    A text with fewer than ``width`` words is padded to a single shingle. If ``frequency_classes`` is given, each
    shingle's frequency class is stored in the bits above its fingerprint, so the rarest shingles sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles, offsets = hash_ngrams(
        padded, counts_to_offsets(word_counts + padding), width
    )
    shingles = (shingles >> (64 - _CLASS_SHIFT)).view(np.int64)
    if frequency_classes is not None:
        shingles |= (
            frequency_classes[shingles % len(frequency_classes)].astype(np.int64)
            << _CLASS_SHIFT
        )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], counts_to_offsets(is_first[:-1])[offsets]


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, as an integer ``percent``, and the filter bounds derived from it."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent")

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that sets of these sizes need to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the probe prefix length, which covers the first shingle shared with any similar set."""
        return np.minimum(size + (-self.percent * size // 100) + 1, size)

    def indexed_prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the index prefix length, which gives the ``prefix`` guarantee for sets of equal or greater size."""
        return size - self.overlap(size, size) + 1


class PrefixIndex:
    """An inverted index over the prefixes of shingle sets, which must be non-empty and sorted by ascending size."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, threshold: JaccardThreshold
    ):
        distinct, self.ranks = np.unique(shingles, return_inverse=True)
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self.threshold = threshold
        self.owner = get_parent_indices(offsets)
        self.marks = np.zeros(len(distinct), bool)
        self.searchable = self.owner * len(distinct) + self.ranks
        prefix_indices = concat_ranges(
            offsets[:-1], threshold.indexed_prefix(self.sizes)
        )
        self.postings = prefix_indices[np.argsort(self.ranks[prefix_indices])]
        self.lists = counts_to_offsets(
            np.bincount(self.ranks[prefix_indices], minlength=len(distinct))
        )

    def links(
        self, sides: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield similar pairs that form a spanning forest over the existing connected ``components``.

        ``sides`` gives each set's join side. Sets on the same side are not compared, except on side 0. Each pair is
        verified at most once, and pairs that are already connected are skipped.
        """
        components = components.copy()
        for probe in range(1, len(self.sizes)):
            eligible = self._eligible(probe, sides) & (components != components[probe])
            if not eligible.any():
                continue
            candidates = self._candidates(probe, eligible)
            first_per_component = np.unique(components[candidates], return_index=True)[
                1
            ]
            for batch in (
                candidates[first_per_component],
                np.delete(candidates, first_per_component),
            ):
                for neighbor in self._verified(
                    probe, batch[components[batch] != components[probe]]
                )[0]:
                    if components[neighbor] != components[probe]:
                        components[components == components[neighbor]] = components[
                            probe
                        ]
                        yield probe, neighbor

    def pairs(self, sides: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe set, all earlier sets that are similar to it, and its overlap with each of them.

        See ``links`` for the meaning of ``sides``.
        """
        for probe in range(1, len(self.sizes)):
            yield probe, *self._verified(
                probe, self._candidates(probe, self._eligible(probe, sides))
            )

    def _eligible(self, probe: int, sides: np.ndarray) -> np.ndarray:
        """Return a mask of the sets that precede the probe, are on a comparable side, and pass the length filter."""
        eligible = (sides != sides[probe]) | (sides == 0)
        eligible &= 100 * self.sizes >= self.threshold.percent * self.sizes[probe]
        eligible[probe:] = False
        return eligible

    def _shingles(self, row: int) -> np.ndarray:
        return self.ranks[self.offsets[row] : self.offsets[row + 1]]

    def _candidates(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets that pass the prefix, positional and suffix filters for the probe."""
        size = self.sizes[probe]
        prefix = self._shingles(probe)[: self.threshold.prefix(size)]
        lengths = self.lists[prefix + 1] - self.lists[prefix]
        hits = self.postings[concat_ranges(self.lists[prefix], lengths)]
        positions = np.repeat(np.arange(len(prefix)), lengths)
        is_eligible = eligible[self.owner[hits]]
        hits = hits[is_eligible]
        positions = positions[is_eligible]
        hit_sets = self.owner[hits]
        prefix_overlap = np.bincount(hit_sets)
        probe_starts, candidate_starts = np.zeros((2, len(prefix_overlap)), np.int64)
        np.maximum.at(probe_starts, hit_sets, positions + 1)
        np.maximum.at(candidate_starts, hit_sets, hits + 1)

        candidates = np.flatnonzero(prefix_overlap)
        required = (
            self.threshold.overlap(size, self.sizes[candidates])
            - prefix_overlap[candidates]
        )
        feasible = (
            np.minimum(
                size - probe_starts[candidates],
                self.offsets[candidates + 1] - candidate_starts[candidates],
            )
            >= required
        )
        candidates = candidates[feasible]
        required = required[feasible]
        return candidates[
            self._suffix_bound(
                probe,
                candidates,
                probe_starts[candidates],
                candidate_starts[candidates],
            )
            >= required
        ]

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_starts: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the suffix overlap between the probe and each candidate.

        Both suffixes are split at the same pivot shingles. Two aligned parts overlap by at most the shorter's length.
        """
        probe_shingles = self._shingles(probe)
        pivots = np.arange(_SUFFIX_PARTS + 1) * len(probe_shingles) // _SUFFIX_PARTS
        pivot_ranks = np.append(probe_shingles[pivots[:-1]], len(self.marks))
        candidate_splits = np.searchsorted(
            self.searchable, candidates[:, None] * len(self.marks) + pivot_ranks
        )
        probe_part_sizes = np.diff(np.maximum(pivots, probe_starts[:, None]))
        return np.minimum(
            probe_part_sizes,
            np.diff(np.maximum(candidate_splits, candidate_starts[:, None])),
        ).sum(axis=1)

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold, and their exact overlaps with the probe."""
        if not len(candidates):
            return candidates, candidates
        sizes = self.sizes[candidates]
        self.marks[self._shingles(probe)] = True
        overlaps = sum_lists(
            self.marks[self.ranks[concat_ranges(self.offsets[candidates], sizes)]],
            counts_to_offsets(sizes),
        )
        self.marks[self._shingles(probe)] = False
        is_similar = overlaps >= self.threshold.overlap(self.sizes[probe], sizes)
        return candidates[is_similar], overlaps[is_similar]
