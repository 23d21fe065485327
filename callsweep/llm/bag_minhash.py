"""BagMinHash (Ertl, 2018) signatures for estimating weighted Jaccard similarity.

Weights are integer levels. Each element has a unit-rate Poisson process per level, and each point
is assigned to a random slot. A slot stores the earliest point across all levels up to the elements'
weights. Two bags match in a slot if and only if the earliest point of their union belongs to both.

Levels are not processed individually. Levels 1, 2, 3-4, 5-8 and so on are grouped into processes
with the combined rate, and random bits map each point to a single level, so an element of weight
``w`` needs ``log w`` processes. A process stops once it can no longer update a slot, so a bag of
``n`` elements needs about ``n + m log m`` points for ``m`` slots, rather than ``n * m``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from callsweep.llm.words import (
    GOLDEN_GAMMA,
    Words,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    mix64,
)


class _PoissonProcesses(NamedTuple):
    """One process per element and ``span`` of levels; only the first ``levels_held`` levels apply."""

    bag: np.ndarray
    seed: np.ndarray
    span: np.ndarray
    levels_held: np.ndarray


@dataclass(frozen=True)
class Bags:
    """Non-empty multisets: bag ``n`` has the entries from ``offsets[n]`` to ``offsets[n + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[str], width: int) -> "Bags":
        """Build one bag per text from its ``width``-word shingles, weighted by frequency."""
        shingles, offsets = Words(texts).shingles(width)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        counts = np.diff(first_indices, append=len(shingles))
        return cls(
            shingles[first_indices], counts, np.searchsorted(first_indices, offsets)
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets, returning one value per element and level, plus bag offsets.

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
        """
        levels = concat_ranges(0, self.weights).view(np.uint64)
        return np.repeat(
            self.elements, self.weights
        ) + levels * GOLDEN_GAMMA, counts_to_offsets(self.totals())

    def digests(self) -> np.ndarray:
        """Return two 64-bit hashes per bag. Identical bags have identical hashes."""
        hashes = mix64(self.elements + self.weights.view(np.uint64) * GOLDEN_GAMMA)
        halves = [
            np.add.reduceat(half, self.offsets[:-1]) for half in (hashes, mix64(hashes))
        ]
        return np.column_stack(halves)

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return a signature of ``num_slots`` values per bag, independent of the other bags."""
        totals, processes = self.totals(), self._processes()
        min_times = np.full(len(totals) * num_slots, np.inf)
        signatures = np.zeros(len(totals) * num_slots, np.uint64)
        # Nearly all bags fill every slot within this time horizon. Retry the rest with it doubled.
        horizon = num_slots * (math.log(num_slots) + 3) / totals
        while len(processes.bag):
            for bag_ids, times, marks in _generate_points(processes, horizon):
                slot_indices = bag_ids * num_slots + (
                    (marks >> 32) * num_slots >> 32
                ).view(np.int64)
                np.minimum.at(min_times, slot_indices, times)
                min_indices = np.flatnonzero(times == min_times[slot_indices])
                signatures[slot_indices[min_indices]] = marks[min_indices]
            has_empty_slots = np.isinf(min_times.reshape(-1, num_slots)).any(axis=1)
            retry_indices = np.flatnonzero(has_empty_slots[processes.bag])
            processes, horizon = (
                _PoissonProcesses(*(column[retry_indices] for column in processes)),
                2 * horizon,
            )
        return signatures.reshape(-1, num_slots)

    def _processes(self) -> _PoissonProcesses:
        tier_counts = np.frexp(self.weights - 1)[1] + 1
        element_indices = np.repeat(np.arange(len(tier_counts)), tier_counts)
        tiers = concat_ranges(0, tier_counts)
        level_offsets = (1 << tiers) >> 1
        return _PoissonProcesses(
            offsets_to_run_ids(self.offsets)[element_indices],
            mix64(
                self.elements[element_indices] + tiers.view(np.uint64) * GOLDEN_GAMMA
            ),
            np.maximum(level_offsets, 1),
            self.weights[element_indices] - level_offsets,
        )


def _generate_points(
    processes: _PoissonProcesses, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag, time and random mark of points within the horizon and their element's weight.

    The batch size doubles as points are drawn, so even very small bags need only a few iterations.
    """
    active, last_times, num_drawn = processes, np.zeros(len(processes.bag)), 0
    while len(last_times):
        counters = np.arange(num_drawn + 1, max(2 * num_drawn, 1) + 1, dtype=np.uint64)
        random_bits = mix64(counters[:, None] * GOLDEN_GAMMA + active.seed)
        times = (
            np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53) / -active.span
        )
        times[0] += last_times
        times = times.cumsum(axis=0)
        within_horizon = times < horizon[active.bag]
        point_indices = np.flatnonzero(within_horizon)
        process_ids = point_indices % len(last_times)
        marks = mix64(random_bits.ravel()[point_indices])
        # The low bits of the mark select a single level within the span.
        within_weight = (
            marks.view(np.int64) & (active.span[process_ids] - 1)
            < active.levels_held[process_ids]
        )
        yield active.bag[process_ids[within_weight]], times.ravel()[
            point_indices[within_weight]
        ], marks[within_weight]
        active_indices = np.flatnonzero(within_horizon[-1])
        active = _PoissonProcesses(*(column[active_indices] for column in active))
        last_times = times[-1, active_indices]
        num_drawn = num_drawn + len(counters)
