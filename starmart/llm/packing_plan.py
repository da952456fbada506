"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Lengths are integers bounded by the capacity, and identical bins are processed together, so the
running time depends on the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class Pattern(NamedTuple):
    """A packing pattern shared by `bins` identical bins, stored as runs of (length, item count)."""

    bins: int
    runs: tuple[tuple[int, int], ...] = ()

    def adding(self, n_bins: int, length: int, n_items: int = 1) -> "Pattern":
        return Pattern(n_bins, (*self.runs, (length, n_items)))


def plan_bins(
    counts: np.ndarray, capacity: int, min_large_length: int, n_groups: int
) -> list[Pattern]:
    """Pack `counts[length]` items of each length, treating lengths of at least `min_large_length` as large."""
    counts = counts.copy()
    patterns = [Pattern(int(counts[capacity]), ((capacity, 1),))]
    counts[capacity] = 0

    queues = _group_large_items(counts, min_large_length, n_groups)
    counts[min_large_length:] = 0
    rounded_sizes = np.array([queue[0][0] for queue in queues], np.int64)
    demands = np.array(
        [sum(n_items for _, n_items in queue) for queue in queues], np.float64
    )
    for n_bins, configuration in _solve_configuration_lp(
        rounded_sizes, demands, capacity
    ):
        filled = [Pattern(n_bins)]
        for group in np.repeat(np.arange(len(queues)), configuration):
            filled = [
                part
                for pattern in filled
                for part in _assign_group_items(pattern, queues[group])
            ]
        patterns += filled

    # Rounding the LP solution down leaves a few large items, which are packed before the small ones.
    for length, n_items in (run for queue in queues for run in queue):
        counts[length] += n_items
    return best_fit([pattern for pattern in patterns if pattern.runs], counts, capacity)


def _group_large_items(
    counts: np.ndarray, min_large_length: int, n_groups: int
) -> list[deque]:
    """Split the large items, longest first, into equal-sized groups, each a queue of (length, item count)."""
    group_size = -(-int(counts[min_large_length:].sum()) // n_groups)
    queues, free_slots = [], 0
    for length in range(len(counts) - 1, min_large_length - 1, -1):
        remaining = int(counts[length])
        while remaining:
            if not free_slots:
                queues.append(deque())
                free_slots = group_size
            n_items = min(remaining, free_slots)
            queues[-1].append((length, n_items))
            remaining = remaining - n_items
            free_slots = free_slots - n_items
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the configuration LP and return (bin count rounded down, items per size) pairs.

    Uses the simplex method with column generation, where each entering column solves a knapsack
    problem (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands so that the simplex method does not stall on degenerate pivots.
    bin_counts = inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    while True:
        dual_prices = inverse.sum(axis=0)
        column = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _TOLERANCE:
            rounded_counts = np.floor(inverse @ demands + 1e-3).astype(np.int64)
            return [
                (int(count), configuration)
                for count, configuration in zip(rounded_counts, basis.T)
                if count > 0
            ]
        direction = inverse @ column
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(bin_counts), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = int(ratios.argmin())
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bin_counts -= ratios[leaving] * direction
        basis[:, leaving], inverse[leaving], bin_counts[leaving] = (
            column,
            pivot_row,
            ratios[leaving],
        )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item count per size that maximises the total price of one bin. `sizes` must be descending."""
    best_value = np.zeros(capacity + 1)
    last_group = np.full(capacity + 1, -1)
    # Skip dominated sizes: a size is only useful if its price exceeds that of every smaller size.
    max_smaller_price = np.append(np.maximum.accumulate(prices[::-1])[::-1][1:], 0)
    for group in np.flatnonzero(prices > np.maximum(max_smaller_price, 0))[::-1]:
        size, price = sizes[group], prices[group]
        while size <= capacity and price > best_value[size]:
            candidate_value = best_value[:-size] + price
            improved = candidate_value > best_value[size:]
            last_group[size:][improved] = group
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_group[free_space] >= 0:
        configuration[last_group[free_space]] += 1
        free_space -= sizes[last_group[free_space]]
    return configuration


def _assign_group_items(pattern: Pattern, queue: deque) -> Iterator[Pattern]:
    """Move one item from a group's queue into each bin, leaving bins unchanged once the queue is empty."""
    remaining_bins = pattern.bins
    while remaining_bins and queue:
        length, n_items = queue.popleft()
        if n_items > remaining_bins:
            queue.appendleft((length, n_items - remaining_bins))
        yield pattern.adding(min(n_items, remaining_bins), length)
        remaining_bins -= min(n_items, remaining_bins)
    if remaining_bins:
        yield Pattern(remaining_bins, pattern.runs)


def best_fit(
    patterns: list[Pattern], counts: np.ndarray, capacity: int
) -> list[Pattern]:
    """Pack items by best-fit decreasing, opening a new bin when no existing one has enough space."""
    patterns_by_space: dict[int, list[Pattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(pattern: Pattern) -> None:
        if pattern.bins and pattern.runs:
            free_space = capacity - sum(
                length * n_items for length, n_items in pattern.runs
            )
            patterns_by_space[free_space].append(pattern)
            insort(free_spaces, free_space)

    for pattern in patterns:
        add_pattern(pattern)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(index) if index < len(free_spaces) else capacity
            )
            pattern = (
                patterns_by_space[free_space].pop()
                if free_space < capacity
                else Pattern(remaining)
            )
            n_items = min(free_space // length, remaining)
            n_bins = min(pattern.bins, remaining // n_items)
            add_pattern(pattern.adding(n_bins, length, n_items))
            add_pattern(Pattern(pattern.bins - n_bins, pattern.runs))
            remaining -= n_bins * n_items
    return [
        pattern
        for free_space in sorted(patterns_by_space)
        for pattern in patterns_by_space[free_space]
    ]
