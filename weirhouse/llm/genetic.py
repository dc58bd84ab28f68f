"""A grouping genetic algorithm for a single bounded bin-packing problem (Falkenauer, 1996).

A packing is an array of each item's bin index. Bins are numbered from 0 and none is empty. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_BIN_BITS = 32
_UNDERFILLED_BINS = 8
_INJECTED_BINS = 4


@dataclass(frozen=True)
class GeneticIsland:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial best-fit-decreasing packing, sorting by lengths perturbed with relative ``noise``."""
        return self._best_fit(np.full(len(self.lengths), -1), noise)

    def fitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Score a packing: prefer fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self._loads(packing)
        return -len(loads), float(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth lower bound on the number of bins.

        For each length threshold, items too long to share a bin with an item of that length count as whole bins.
        """
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        cum_items, cum_tokens = (
            np.append(0, np.cumsum(values))
            for values in (counts, counts * np.arange(len(counts)))
        )
        short_thresholds = np.arange(self.capacity // 2 + 1)
        long_thresholds = self.capacity - short_thresholds + 1
        bounds = (
            cum_items[-1]
            - cum_items[long_thresholds]
            - (cum_tokens[short_thresholds] - cum_tokens[long_thresholds])
            // self.capacity
        )
        return int(max(bounds.max(), (2 * self.lengths > self.capacity).sum()))

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting the fullest donor bins that contain items from the receiver's underfilled bins.

        The receiver's emptiest bin and any bins that now contain a duplicate item are removed, and their remaining
        items are reinserted with best fit.
        """
        loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        randomized_slack = (self.capacity - loads) * self.random.random(len(loads))
        candidate_bins = np.unique(
            donor[
                _indices_to_mask(
                    np.argsort(-randomized_slack)[:_UNDERFILLED_BINS], len(loads)
                )[receiver]
            ]
        )
        fullest_bins = candidate_bins[
            np.argsort(-donor_loads[candidate_bins])[
                : self.random.integers(1, _INJECTED_BINS + 1)
            ]
        ]
        is_injected = _indices_to_mask(fullest_bins, len(donor_loads))[donor]
        is_removed = _indices_to_mask(
            np.append(receiver[is_injected], loads.argmin()), len(loads)
        )[receiver]
        child = np.where(
            is_injected, len(loads) + donor, np.where(is_removed, -1, receiver)
        )
        return self._best_fit(child, noise=self.random.choice([0.0, 0.1]))

    def evolve(
        self, population: list[np.ndarray], max_offspring: int
    ) -> list[np.ndarray]:
        """Run up to ``max_offspring`` crossovers, stopping at the lower bound. Return the population, fittest first.

        The fitter of two random parents is the receiver. A child that improves on it replaces the least fit packing.
        """
        ranked = [(self.fitness(packing), packing) for packing in population]
        lower_bound = self.fewest_bins()
        for _ in range(max_offspring):
            ranked.sort(key=lambda entry: entry[0], reverse=True)
            if -ranked[0][0][0] <= lower_bound:
                break
            receiver, donor = (
                ranked[index]
                for index in np.sort(self.random.choice(len(ranked), 2, replace=False))
            )
            child = self.crossover(receiver[1], donor[1])
            if (fitness := self.fitness(child)) > receiver[0]:
                ranked[-1] = fitness, child
        return [
            packing
            for _, packing in sorted(ranked, key=lambda entry: entry[0], reverse=True)
        ]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item (bin -1) in the fullest bin that fits it, opening a new bin if none does."""
        is_assigned = packing >= 0
        unassigned = np.flatnonzero(packing < 0)
        loads = np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Each entry packs a bin's free space in the high bits and its index in the low bits, to sort by free space.
        free_list = np.sort(
            (self.capacity - loads[open_bins]) << _BIN_BITS | open_bins
        ).tolist()
        num_bins = len(loads)
        noisy_lengths = self.lengths[unassigned] * (
            1 + noise * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        assignments = []
        for required_space in (self.lengths[unassigned] << _BIN_BITS).tolist():
            if (index := bisect_left(free_list, required_space)) < len(free_list):
                entry = free_list.pop(index)
            else:
                entry = self.capacity << _BIN_BITS | num_bins
                num_bins = num_bins + 1
            assignments.append(entry & (1 << _BIN_BITS) - 1)
            if (entry - required_space) >> _BIN_BITS:
                insort(free_list, entry - required_space)
        packing[unassigned] = assignments
        return (np.cumsum(_indices_to_mask(packing, num_bins)) - 1)[packing]


def _indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask
