"""Bin packing by bin completion, based on Korf, "A new algorithm for optimal bin packing" (2002).

Best-fit decreasing provides the initial incumbent. The search then opens a bin with the largest remaining item and
branches on its undominated completions, fullest first. A packing with fewer bins than the incumbent has a limited
waste budget, and a branch is pruned once it exceeds that budget. Large instances cannot be searched exhaustively, so
the search runs twice, with opposite tie-breaking orders for equally full bins.

Items of equal size are interchangeable, so only their counts are tracked. Sets of sizes or sums are integer bitsets.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``sizes`` into the fewest bins possible, or the fewest found in ``max_steps`` per tie-breaking order."""
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    for reserve_small_items in (True, False):
        search = _BinCompletionSearch(capacity, max_steps, reserve_small_items)
        while len(incumbent) > min_bins and (
            improved := search.within(sizes, len(incumbent) - 1)
        ):
            incumbent = improved
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, items = capacity, []
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << (residual - size)
    return [tuple(items) for bins in bins_by_residual for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bound covers the total item size plus the residual capacity next to large items that small items cannot fill.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    cumulative_waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    )
    return -(-(sum(sizes) + int(cumulative_waste.max())) // capacity)


class _BinCompletionSearch:
    """Depth-first bin completion search with a step budget shared across calls.

    With ``reserve_small_items``, ties between equally full completions favour the one whose smallest item is largest,
    which saves small items for filling gaps later. Otherwise they favour the one whose largest item is largest.
    """

    def __init__(self, capacity: int, max_steps: int, reserve_small_items: bool):
        self._sparing = reserve_small_items
        self._capacity = capacity
        self._steps_left = max_steps
        self._stock: Counter[int] = Counter()
        self._in_stock = 0

    def within(self, sizes: Sequence[int], max_bins: int) -> list[Bin] | None:
        """Return a packing into at most ``max_bins`` bins, or None if none exists or the step budget runs out."""
        self._stock, self._in_stock = Counter(), 0
        self._put_back(sizes)
        waste_budget = max_bins * self._capacity - sum(sizes)
        bins: list[Bin] = []
        stack = [self._completions(waste_budget)]
        while stack and self._steps_left > 0:
            if completed_bin := next(stack[-1], None):
                bins.append(completed_bin)
                self._take(completed_bin)
                if not self._in_stock:
                    return bins
                waste_budget -= self._capacity - sum(completed_bin)
                stack.append(self._completions(waste_budget))
            else:
                stack.pop()
                if bins:
                    waste_budget += self._capacity - sum(bins[-1])
                    self._put_back(bins.pop())
        return None

    def _take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._stock[size] -= 1
            if not self._stock[size]:
                self._in_stock ^= 1 << size

    def _put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._stock[size] += 1
            self._in_stock |= 1 << size

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and stay within ``waste_budget``, fullest first."""
        largest = self._in_stock.bit_length() - 1
        residual = self._capacity - largest
        if residual == 0 or self._stock[residual] > (residual == largest):
            # A single item that fits exactly dominates every other completion.
            self._steps_left -= 1
            yield (largest, residual) if residual else (largest,)
            return
        candidates = [
            (size, self._stock[size] - (size == largest))
            for size in _get_set_bit_positions(self._in_stock, residual)
        ]
        if self._sparing:
            candidates.reverse()
        sums = _compute_subset_sums(candidates, residual)
        for waste in range(min(waste_budget, residual) + 1):
            for completion in self._subsets(
                candidates, sums, residual - waste, len(candidates)
            ):
                self._steps_left -= 1
                if self._steps_left < 0:
                    return
                if not self._is_dominated(largest, completion, waste):
                    yield largest, *completion

    def _subsets(
        self,
        candidates: list[tuple[int, int]],
        sums: list[int],
        target: int,
        limit: int,
    ) -> Iterator[Bin]:
        """Yield every subset that sums to ``target``, using the first ``limit`` (size, count) candidates."""
        if target == 0:
            yield ()
            return
        indices = range(
            bisect_left(sums, 1, key=lambda reachable: reachable >> target & 1) - 1,
            limit,
        )
        for index in indices if self._sparing else reversed(indices):
            size, count = candidates[index]
            quantities = range(1, min(count, target // size) + 1)
            for quantity in quantities if self._sparing else reversed(quantities):
                if sums[index] >> (target - quantity * size) & 1:
                    for rest in self._subsets(
                        candidates, sums, target - quantity * size, index
                    ):
                        yield (size,) * quantity + rest

    def _is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added, or could replace items whose total size is no larger."""
        excluded = self._in_stock
        for size, quantity in Counter((largest, *completion)).items():
            if quantity == self._stock[size]:
                excluded ^= 1 << size
        sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= sums << size
            sums |= (sums | 1) << size
        return bool(excluded & multi_item_sums) or any(
            excluded & (sums | 1) << gain for gain in range(1, waste + 1)
        )


def _get_set_bit_positions(bitset: int, max_position: int) -> list[int]:
    return [
        position
        for position, bit in enumerate(f"{bitset:b}"[: -max_position - 2 : -1])
        if bit == "1"
    ]


def _compute_subset_sums(candidates: list[tuple[int, int]], max_sum: int) -> list[int]:
    """For each n, return a bitset of the sums up to ``max_sum`` reachable with the first n (size, count) candidates."""
    sums, mask = [1], (2 << max_sum) - 1
    for size, count in candidates:
        reachable = sums[-1]
        for _ in range(min(count, max_sum // size)):
            reachable |= reachable << size
        sums.append(reachable & mask)
    return sums
