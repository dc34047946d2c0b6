"""Arithmetic on one batch of sparse vectors, for use inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate speedup per multiplication of a dense matrix product over a sparse scatter-add.
DENSE_SPEEDUP = 1000


class SparseBlock(NamedTuple):
    """A batch of ``height`` sparse vectors in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.Array | pa.ChunkedArray) -> "SparseBlock":
        """Build a block from Arrow structs of ``indices`` and ``values``."""
        indices, values = vectors.flatten()
        rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(indices))
        return cls(
            len(vectors),
            rows,
            *(np.asarray(pc.list_flatten(a)) for a in (indices, values))
        )

    @classmethod
    def from_tokens(cls, documents: pa.Array, terms: pa.Array) -> "SparseBlock":
        """Build a document-term count matrix from token lists, with one column per term."""
        term_ids = pc.index_in(pc.list_flatten(documents), terms)
        rows = np.asarray(pc.list_parent_indices(documents).filter(term_ids.is_valid()))
        flat_idx, counts = np.unique(
            rows * len(terms) + term_ids.drop_null(), return_counts=True
        )
        return cls(
            len(documents), *np.divmod(flat_idx, len(terms)), counts.astype(float)
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert the block to Arrow structs. The inverse of :meth:`from_arrow`."""
        lists = [self.per_row(self.columns.astype(np.int32)), self.per_row(self.values)]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    def per_row(self, items: np.ndarray | pa.Array) -> pa.ListArray:
        """Group ``items``, one per non-zero entry, into one list per row."""
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, range(self.height + 1)), items
        )

    def row_sums(self, items: np.ndarray) -> np.ndarray:
        """Sum ``items``, one per non-zero entry, by row."""
        return np.bincount(self.rows, items, self.height).astype(float, copy=False)

    def weighted(self, weights: np.ndarray) -> "SparseBlock":
        """Multiply each entry by its column weight and drop entries that become zero."""
        values = self.values * weights[self.columns]
        nonzero = values != 0
        return SparseBlock(
            self.height, self.rows[nonzero], self.columns[nonzero], values[nonzero]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the dense vector ``weights``."""
        return self.row_sums(self.values * weights[self.columns])


def inner_products(left: SparseBlock, right: SparseBlock) -> np.ndarray:
    """Return the matrix of pairwise dot products between the vectors of two blocks.

    Columns that are frequent in both blocks use dense matrix multiplication. The long tail of
    rare columns is matched entry by entry and accumulated with a scatter-add.
    """
    num_columns = 1 + max(left.columns.max(initial=0), right.columns.max(initial=0))
    right_counts = np.bincount(right.columns, minlength=num_columns)
    pair_counts = np.bincount(left.columns, minlength=num_columns) * right_counts
    is_dense = pair_counts * DENSE_SPEEDUP > left.height * right.height
    result = _dense_columns(left, is_dense) @ _dense_columns(right, is_dense).T

    match_counts = np.where(is_dense, 0, right_counts)[left.columns]
    left_idx = np.repeat(np.arange(len(match_counts)), match_counts)
    column_starts = np.cumsum(right_counts) - right_counts
    offsets = column_starts[left.columns] - (np.cumsum(match_counts) - match_counts)
    column_order = np.argsort(right.columns, kind="stable")
    right_idx = column_order[np.arange(len(left_idx)) + offsets[left_idx]]
    flat_idx = left.rows[left_idx] * right.height + right.rows[right_idx]
    np.add.at(
        result.reshape(-1), flat_idx, left.values[left_idx] * right.values[right_idx]
    )
    return result


def _dense_columns(block: SparseBlock, column_mask: np.ndarray) -> np.ndarray:
    """Return the columns of ``block`` selected by ``column_mask`` as a dense matrix."""
    mask = column_mask[block.columns]
    matrix = np.zeros((block.height, np.count_nonzero(column_mask)))
    matrix[block.rows[mask], np.cumsum(column_mask)[block.columns[mask]] - 1] = (
        block.values[mask]
    )
    return matrix
