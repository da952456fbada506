"""A sparse matrix in compressed sparse row (CSR) format."""

import numpy as np

from starmart.llm.arrays import sizes_to_offsets


class SparseRows:
    """A CSR matrix. Row i holds the next `sizes[i]` entries of `columns` and `values`, and is 0 elsewhere."""

    def __init__(
        self, columns: np.ndarray, values: np.ndarray, sizes: np.ndarray, width: int
    ):
        self.columns = columns
        self.values = values
        self.sizes = sizes
        self.width = width
        self._offsets = sizes_to_offsets(sizes)

    def take(self, rows: np.ndarray) -> "SparseRows":
        slices = [slice(0), *map(slice, self._offsets[rows], self._offsets[rows + 1])]
        columns = np.concatenate([self.columns[s] for s in slices], dtype=np.intp)
        return SparseRows(
            columns,
            np.concatenate([self.values[s] for s in slices]),
            self.sizes[rows],
            self.width,
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes), weights.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            weights.take(self.columns) * self.values, self._offsets[:-1][non_empty]
        )
        return sums

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, given one weight per row."""
        sums = np.zeros(self.width, np.result_type(weights, self.values))
        np.add.at(sums, self.columns, np.repeat(weights, self.sizes) * self.values)
        return sums
