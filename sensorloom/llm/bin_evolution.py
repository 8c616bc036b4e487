"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996): genes are whole bins,
not individual items. A *packing* is an array mapping each item to its bin, with bins numbered fullest
first. Item sizes must be sorted in descending order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED_BIN = -1
# Maximum number of bins injected per crossover and emptied per mutation.
_INJECTED_BINS, _EMPTIED_BINS = 4, 48


class Island:
    """Evolves a population of packings of the same items."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng
        full_bins, remainder = divmod(int(sizes.sum()), capacity)
        self._ideal = full_bins + bool(remainder), -(
            full_bins * capacity**2 + remainder**2
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Return the initial population: the best-fit decreasing packing and mutations of it."""
        baseline = self.best_fit(np.full(len(self.sizes), _UNASSIGNED_BIN))
        return [baseline, *(self.mutate(baseline) for _ in range(count - 1))]

    def evolve(
        self, population: Sequence[np.ndarray], count: int, generations: int
    ) -> list[np.ndarray]:
        """Return the `count` fittest packings, best first, after breeding one child per generation.

        Stops early if the best packing reaches the theoretical optimum.
        """
        ranked = sorted(
            ((self.rank(packing), packing) for packing in population),
            key=_rank_sort_key,
        )[:count]
        for _ in range(generations):
            if ranked[0][0] == self._ideal:
                break
            mother, father = (
                ranked[index][1]
                for index in np.sort(self.random.integers(len(ranked), size=2))
            )
            child = self.mutate(self.cross(mother, father))
            if (rank := self.rank(child)) not in (
                existing_rank for existing_rank, _ in ranked
            ):
                ranked = sorted([*ranked, (rank, child)], key=_rank_sort_key)[:count]
        return [packing for _, packing in ranked]

    def rank(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the fitness key (lower is better): bin count, then negated sum of squared loads.

        Favouring uneven loads makes the emptiest bin easier to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, mother: np.ndarray, father: np.ndarray) -> np.ndarray:
        """Cross over by injecting bins from `father` that are fuller than their items' bins in `mother`.

        Bins of `mother` that would duplicate an item are removed, and their other items reinserted by best fit.
        """
        father_loads = self._fills(father)
        gains = np.bincount(
            father, self.sizes * (father_loads[father] - self._fills(mother)[mother])
        )
        is_injected = np.isin(
            father, self.random.permutation(np.flatnonzero(gains > 0))[:_INJECTED_BINS]
        )
        child = np.where(np.isin(mother, mother[is_injected]), _UNASSIGNED_BIN, mother)
        child[is_injected] = father[is_injected] + mother.max() + 1
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty random bins, weighted by free space, and repack their items as tightly as possible per bin."""
        free_space = self.capacity - self._fills(packing)
        bin_order = (
            self.random.exponential(size=len(free_space))
            / (free_space + free_space.mean() / 4 + 1e-9)
        ).argsort()
        unassigned = np.flatnonzero(
            np.isin(packing, bin_order[:_EMPTIED_BINS])
        ).tolist()
        child = packing.copy()
        next_bin_id = len(free_space)
        while unassigned:
            selected = self._fullest_bin(unassigned)
            child[selected], next_bin_id = next_bin_id, next_bin_id + 1
            unassigned = [item for item in unassigned if item not in selected]
        return self._renumbered(child)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item, largest first, in the bin where it leaves the least free space."""
        packing, loads = packing.copy(), self._fills(packing)
        unassigned = np.flatnonzero(packing == _UNASSIGNED_BIN)
        min_size = self.sizes[unassigned].min(initial=self.capacity)
        usable_bins = np.flatnonzero((loads > 0) & (loads + min_size <= self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        n_bins = len(loads)
        for item, size in zip(unassigned.tolist(), self.sizes[unassigned].tolist()):
            index = bisect_left(open_bins, (size,))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            packing[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            insort(open_bins, (free_space - size, bin_id))
        return self._renumbered(packing)

    def _fullest_bin(self, items: list[int]) -> list[int]:
        """Return the largest item and the subset of the rest that best fills its bin, preferring larger items."""
        sizes = self.sizes[items].tolist()
        capacity_mask = (2 << self.capacity - sizes[0]) - 1
        # Bit n of subset_sums[k] is set if a subset of the k items after the largest sums to n.
        subset_sums = [1]
        while len(subset_sums) < len(items) and subset_sums[-1] <= capacity_mask >> 1:
            subset_sums.append(
                (subset_sums[-1] | subset_sums[-1] << sizes[len(subset_sums)])
                & capacity_mask
            )
        selected = [items[0]]
        remaining = subset_sums[-1].bit_length() - 1
        for index in range(len(subset_sums) - 1, 0, -1):
            if not subset_sums[index - 1] >> remaining & 1:
                selected.append(items[index])
                remaining -= sizes[index]
        return selected

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _renumbered(self, packing: np.ndarray) -> np.ndarray:
        return (-self._fills(packing)).argsort(kind="stable").argsort()[packing]


def _rank_sort_key(ranked_packing: tuple[tuple[int, int], np.ndarray]) -> tuple:
    return ranked_packing[0], ranked_packing[1].tobytes()
