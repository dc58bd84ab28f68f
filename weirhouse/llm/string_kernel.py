"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002), evaluated against a set of landmarks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from weirhouse.llm.arrays import (
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    split_by_size,
    get_utf8_buffers,
)

_BOUNDARY_BYTE = ord(" ")
_CHUNK_BYTES = 1 << 13


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their shared three-byte subsequences, after padding both ends with a boundary byte.

    A subsequence may cover up to ``span`` bytes, and each skipped byte multiplies its weight by ``decay``. The kernel
    is the cosine similarity of two words' weight vectors, raised to ``degree`` to suppress chance matches.
    """

    span: int = 5
    decay: float = 0.7
    degree: int = 4

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, subsequence and L2-normalized weight for each word's distinct subsequences."""
        data, offsets = get_utf8_buffers(words)
        padded = np.insert(data, np.repeat(offsets, 2)[1:-1], _BOUNDARY_BYTE).astype(
            np.int64
        )
        word_ids = get_parent_indices(offsets + 2 * np.arange(len(offsets)))
        keys = []
        for second, third in combinations(range(1, self.span), 2):
            starts = np.flatnonzero(word_ids[:-third] == word_ids[third:])
            subsequences = (
                padded[starts] << 16
                | padded[starts + second] << 8
                | padded[starts + third]
            )
            num_skipped = third - 2
            keys.append(word_ids[starts] << 32 | subsequences << 8 | num_skipped)
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
        word_ids = keys[run_starts] >> 32
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.span))[keys & 0xFF], run_starts
        )
        return (
            word_ids,
            keys[run_starts] >> 8 & 0xFFFFFF,
            weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
        )


class LandmarkIndex:
    """An inverted index from subsequences to the landmark words that other words are compared against."""

    def __init__(self, words: pa.Array, kernel: SubsequenceKernel):
        self.words, self.kernel = words, kernel
        landmark_ids, subsequences, weights = kernel.features(words)
        order = np.argsort(subsequences)
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        # Two-level lookup table keyed by two-byte prefix, then last byte. Row 0 is for prefixes that no landmark has.
        prefixes, rows = np.unique(subsequences >> 8, return_inverse=True)
        self._row = np.zeros(1 << 16, np.int32)
        self._row[prefixes] = np.arange(1, len(prefixes) + 1)
        self._lists = counts_to_offsets(
            np.bincount(
                (rows + 1) << 8 | subsequences & 0xFF,
                minlength=(len(prefixes) + 1) << 8,
            )
        )

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the dense kernel matrix between a small batch of words and the landmarks."""
        word_ids, subsequences, weights = self.kernel.features(words)
        slots = self._row[subsequences >> 8] << 8 | subsequences & 0xFF
        counts = self._lists[slots + 1] - self._lists[slots]
        hits = concat_ranges(self._lists[slots], counts)
        shape = (len(words), len(self.words))
        pair_indices = np.repeat(word_ids * shape[1], counts) + self._landmark[hits]
        cosines = np.bincount(
            pair_indices,
            np.repeat(weights, counts) * self._weight[hits],
            shape[0] * shape[1],
        )
        kernel_values = cosines.astype(np.float64)
        for _ in range(self.kernel.degree - 1):
            kernel_values *= cosines
        return kernel_values.reshape(shape)

    def in_parts(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Split any number of words into chunks, and yield each chunk's slice and ``similarities``."""
        for start, stop in split_by_size(
            np.diff(get_utf8_buffers(words)[1]) + 2, _CHUNK_BYTES
        ):
            yield slice(start, stop), self.similarities(words[start:stop])

    def combined(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of each word's landmark similarities, weighted by ``coefficients``."""
        return np.concatenate(
            [np.empty(0), *(chunk @ coefficients for _, chunk in self.in_parts(words))]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map, which projects similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.words))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
