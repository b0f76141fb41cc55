"""A grouping genetic algorithm for bin packing that evolves a single island between migrations.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996). Each gene is a whole
bin. A packing is an array that maps each item to its bin id, and bin ids are contiguous.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_INJECTED_BINS = 4
_EMPTIED_BINS = 3


class Island:
    """Evolves packings of items with the given ``sizes`` into bins of equal ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_possible = min_bins_lower_bound(self.sizes, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then best fit on increasingly perturbed orderings."""
        unassigned = np.full(len(self.sizes), -1)
        noisy_sizes = (
            self.sizes * self.random.lognormal(0, 0.03 * i, len(self.sizes))
            for i in range(population_size)
        )
        return [
            self.best_fit(unassigned, np.argsort(-sizes, kind="stable"))
            for sizes in noisy_sizes
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Breed ``n_offspring`` and return the fittest packings, best first. Stop early at a proven optimum."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )[:population_size]
        for _ in range(n_offspring):
            if ranked[0][0][0] <= self.fewest_possible:
                break
            parent = ranked[self.random.integers(len(ranked), size=3).min()][1]
            child = self.mutate(
                self.crossover(parent, ranked[self.random.integers(len(ranked))][1])
            )
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                ranked = sorted([*ranked, (cost, child)], key=lambda pair: pair[0])[
                    :population_size
                ]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: the bin count, then a tie-breaker that favours concentrating free space."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fullest bins, drop the parent's conflicting bins, and reinsert displaced items."""
        loads = self._loads(donor)
        fullest_bins = np.flatnonzero(loads >= np.median(loads))
        injected = np.isin(donor, self.random.choice(fullest_bins, _INJECTED_BINS))
        child = np.where(np.isin(parent, parent[injected]), -1, parent)
        child[injected] = donor[injected] + parent.max() + 1
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled in proportion to their unused capacity, and reinsert their items."""
        waste = self.capacity - self._loads(packing) + 1e-9
        emptied_bins = self.random.choice(
            len(waste), _EMPTIED_BINS, p=waste / waste.sum()
        )
        return self._repair(np.where(np.isin(packing, emptied_bins), -1, packing))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin it fits in, opening a new bin if there is none."""
        loads = self._loads(packing)
        packing = packing.copy()
        n_bins = len(loads)
        bins_by_residual = defaultdict(list)
        for bin_id in np.flatnonzero(
            loads + self.sizes[items].min(initial=self.capacity) <= self.capacity
        ).tolist():
            bins_by_residual[self.capacity - int(loads[bin_id])].append(bin_id)
        # Bit r is set while some bin has a residual capacity of exactly r.
        residual_mask = sum(1 << residual for residual in bins_by_residual)
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                bin_id = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual, bin_id, n_bins = self.capacity, n_bins, n_bins + 1
            packing[item] = bin_id
            bins_by_residual[residual - size].append(bin_id)
            residual_mask |= 1 << residual - size
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items (-1), first swapping each with a smaller item where that fills a bin better."""
        in_use = np.bincount(packing + 1) > 0
        in_use[0] = False
        packing = (np.cumsum(in_use) - 1)[packing + 1]
        residuals = np.append(self.capacity - self._loads(packing), 0)
        movable = np.flatnonzero(residuals[packing] > 0)
        unassigned = np.flatnonzero(packing < 0)
        sizes = self.sizes[movable]
        bins = packing[movable]
        for item in (
            unassigned[np.argsort(-self.sizes[unassigned])] if len(movable) else ()
        ):
            while self.sizes[item] > residuals.max():
                gains = self.sizes[item] - sizes
                gains *= gains <= residuals[bins]
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                residuals[bins[best]] -= gains[best]
                packing[item], packing[movable[best]] = bins[best], -1
                item, movable[best], sizes[best] = movable[best], item, self.sizes[item]
        unassigned = np.flatnonzero(packing < 0)
        return self.best_fit(packing, unassigned[np.argsort(-self.sizes[unassigned])])


def min_bins_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins needed (Martello and Toth, 1990)."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    min_size = np.arange(1, half + 1)
    # Items larger than half the capacity each need their own bin. Smaller items of at least `min_size`
    # can only share those bins that have enough residual capacity.
    shareable_bins = cum_counts[capacity - min_size] - cum_counts[half]
    overflow = (
        cum_volume[capacity - min_size]
        - cum_volume[min_size - 1]
        - shareable_bins * capacity
    )
    return int(
        cum_counts[-1] - cum_counts[half] - (-overflow.max(initial=0) // capacity)
    )
