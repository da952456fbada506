"""A trie of ordered, weighted sets for batched set similarity search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import sizes_to_offsets, concat_ranges

# Maximum number of cells in the (element, probe) weight matrix of one search batch.
_CELLS = 1 << 23


class Sets(NamedTuple):
    """Flattened sets. Set i has `lengths[i]` sorted `elements`, and `sizes[i]` also counts shingles unique to it."""

    elements: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> "Sets":
        indices = concat_ranges(
            sizes_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return Sets(self.elements[indices], self.lengths[rows], self.sizes[rows])


class PrefixTree:
    """A trie over lexicographically sorted sets. A node is a range of sets, and its path is their common prefix."""

    def __init__(self, sets: Sets, weights: np.ndarray):
        self._elements, element_ids = np.unique(sets.elements, return_inverse=True)
        self._weights = weights[self._elements]
        paths = np.split(element_ids, sizes_to_offsets(sets.lengths)[1:-1])
        self._order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths = [paths[i] for i in self._order]
        self._sizes = sets.sizes[self._order]
        self._totals = np.array([self._weights[path].sum() for path in self._paths])
        self._shared_with_next = np.array(
            list(map(_common_prefix_length, self._paths, self._paths[1:])), np.int64
        )

    def search(
        self, probes: Sets, percent: int, is_leading: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (set indices, probe indices) groups in which every set matches every probe.

        Every pair with a Jaccard similarity of at least `percent` is reported once, provided that
        its first common element is flagged in `is_leading`.
        """
        batch_size = max(1, _CELLS // len(self._elements))
        for start in range(0, len(probes.sizes), batch_size):
            batch = np.arange(start, min(start + batch_size, len(probes.sizes)))
            for set_indices, probe_indices in self._descend(
                probes.take(batch), percent, is_leading[self._elements]
            ):
                yield set_indices, batch[probe_indices]

    def _held_weights(self, probes: Sets) -> np.ndarray:
        """Build the (tree element, probe) weight matrix, with 0 where the probe lacks the element."""
        rows = np.minimum(
            np.searchsorted(self._elements, probes.elements), len(self._elements) - 1
        )
        columns = np.repeat(np.arange(len(probes.sizes)), probes.lengths)
        in_tree = self._elements[rows] == probes.elements
        probe_weights = np.zeros((len(self._elements) + 1, len(probes.sizes)), np.int32)
        probe_weights[rows[in_tree], columns[in_tree]] = self._weights[rows[in_tree]]
        return probe_weights

    def _descend(
        self, probes: Sets, percent: int, is_leading: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        probe_weights = self._held_weights(probes)
        suffix_weights = np.cumsum(probe_weights[::-1], axis=0, dtype=np.int32)[::-1]

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + percent) * overlaps >= percent * (probes.sizes[active] + size)

        all_probes = np.arange(len(probes.sizes))
        stack = [(0, len(self._paths), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            lo, hi, depth, active, overlaps = stack.pop()
            path, sizes = self._paths[lo], self._sizes[lo:hi]
            prefix_lengths = self._shared_with_next[lo : hi - 1]
            branch_depth = prefix_lengths.min(initial=len(path))

            if branch_depth > depth:
                # A single pass over the edge updates the overlap for every set in the subtree.
                edge = path[depth:branch_depth]
                gains = probe_weights[edge[:, None], active]
                non_leading = (
                    (overlaps == 0)
                    & gains.any(axis=0)
                    & ~is_leading[edge[(gains > 0).argmax(axis=0)]]
                )
                overlaps = overlaps + gains.sum(axis=0)

                max_remaining = (
                    self._totals[lo:hi].max() - self._weights[path[:branch_depth]].sum()
                )
                upper_bounds = overlaps + np.minimum(
                    max_remaining, suffix_weights[edge[-1] + 1, active]
                )
                may_match = (
                    meets_threshold(upper_bounds, active, sizes.min()) & ~non_leading
                )
                matches_all = may_match & meets_threshold(overlaps, active, sizes.max())
                if matches_all.any():
                    yield self._order[lo:hi], active[matches_all]
                undecided = may_match & ~matches_all
                active, overlaps = active[undecided], overlaps[undecided]

            # The overlap is final for a set that ends at this node, so check it using the set's own size.
            while lo < hi and len(self._paths[lo]) == branch_depth and len(active):
                matched = meets_threshold(overlaps, active, self._sizes[lo])
                if matched.any():
                    yield self._order[lo : lo + 1], active[matched]
                lo += 1
            if lo < hi and len(active):
                bounds = [
                    lo,
                    *(
                        lo
                        + 1
                        + np.flatnonzero(
                            self._shared_with_next[lo : hi - 1] == branch_depth
                        )
                    ),
                    hi,
                ]
                stack += [
                    (start, stop, branch_depth, active, overlaps)
                    for start, stop in zip(bounds, bounds[1:])
                ]


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    length = min(len(one), len(other))
    return int(np.append(one[:length] != other[:length], True).argmax())
