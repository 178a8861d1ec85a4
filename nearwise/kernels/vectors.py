"""Blocks of vectors decoded from Arrow.

``usable`` marks the rows that are valid according to ``nearwise.functions.validity``; invalid
rows are decoded as zero vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.columns import BIT, SPARSE, VectorColumn
from nearwise.kernels.arrays import expand_ranges


def decode(
    values: pa.Array | pa.ChunkedArray, column: VectorColumn
) -> DenseRows | SparseRows:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if column.kind == SPARSE:
        return _decode_sparse(values, column.dimensions)
    sizes = (
        pc.binary_length(values) if column.kind == BIT else pc.list_value_length(values)
    )
    valid_size = _to_numpy_mask(pc.equal(sizes, column.dimensions))
    if column.kind == BIT:
        strings = values.filter(valid_size).cast(pa.binary(column.dimensions))
        characters = np.frombuffer(
            strings.buffers()[1] or b"", np.uint8, len(strings) * column.dimensions
        )
        decoded = (characters - np.uint8(ord("0"))).reshape(-1, column.dimensions)
        valid_entries = decoded <= 1
    else:
        non_null_sizes_match = valid_size.sum() + values.null_count == len(values)
        decoded = _flatten_to_numpy(
            values if non_null_sizes_match else values.filter(valid_size)
        ).reshape(-1, column.dimensions)
        valid_entries = np.isfinite(decoded)
    matrix = np.zeros((len(values), column.dimensions), decoded.dtype)
    usable = valid_size.copy()
    matrix[valid_size], usable[valid_size] = decoded, valid_entries.all(axis=1)
    matrix[~usable] = 0
    return DenseRows(usable, matrix)


@dataclass(frozen=True)
class DenseRows:
    """A matrix of dense vectors, or of bit vectors stored as zeros and ones."""

    usable: np.ndarray
    matrix: np.ndarray

    def take(self, rows: np.ndarray) -> DenseRows:
        return DenseRows(self.usable[rows], self.matrix[rows])

    @cached_property
    def copy_codes(self) -> np.ndarray:
        """The dictionary code of each row; duplicate vectors share a code."""
        row_bytes = self.matrix.shape[1] * self.matrix.itemsize
        return _dictionary_encode_rows(
            self.matrix, np.arange(len(self.matrix) + 1) * row_bytes
        )


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in compressed sparse row (CSR) layout; the entries of row ``r`` start at ``offsets[r]``."""

    usable: np.ndarray
    offsets: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        starts = self.offsets[rows]
        stops = self.offsets[rows + 1]
        stops = np.where(self.usable[rows], stops, starts)
        entries = expand_ranges(starts, stops)[1]
        offsets = np.r_[0, np.cumsum(stops - starts)]
        return SparseRows(
            self.usable[rows], offsets, self.indices[entries], self.weights[entries]
        )

    @property
    def count(self) -> int:
        return len(self.usable)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.count), np.diff(self.offsets))

    @cached_property
    def copy_codes(self) -> np.ndarray:
        """The dictionary code of each row; duplicate vectors share a code."""
        entries = np.column_stack([self.indices, self.weights])
        return _dictionary_encode_rows(entries, self.offsets * 2 * entries.itemsize)

    def postings(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings for the given indices as sorted composite (index, row) keys and their weights.

        The list ends with a sentinel that never matches.
        """
        entries = np.flatnonzero(np.isin(self.indices, indices))
        keys = self.indices[entries] * self.count + self.owners[entries]
        order = np.argsort(keys)
        return (
            np.r_[keys[order], np.iinfo(np.int64).max],
            np.r_[self.weights[entries[order]], 0.0],
        )

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the per-entry values by row."""
        return np.bincount(self.owners, entry_values, self.count).astype(np.float64)


def _decode_sparse(values: pa.StructArray, dimensions: int) -> SparseRows:
    size, indices, weights = values.flatten()
    counts = indices.value_lengths()
    usable = _to_numpy_mask(pc.equal(size, dimensions)) & _to_numpy_mask(
        pc.equal(counts, weights.value_lengths())
    )
    offsets = np.r_[0, np.cumsum(counts.fill_null(0).to_numpy() * usable)]
    positions = (
        indices.filter(usable).flatten().fill_null(0).to_numpy().astype(np.int64)
    )
    rows = SparseRows(
        usable,
        offsets,
        positions,
        _flatten_to_numpy(weights.filter(usable)).astype(np.float64),
    )
    valid_entries = (
        (positions >= 1) & (positions <= dimensions) & np.isfinite(rows.weights)
    )
    keys = np.sort((rows.owners * dimensions + positions - 1)[valid_entries])
    usable[rows.owners[~valid_entries]] = False
    usable[keys[1:][keys[1:] == keys[:-1]] // dimensions] = False
    return rows if usable[rows.owners].all() else rows.take(np.arange(rows.count))


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False, writable=True)


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    """Flatten the lists into one NumPy array, converting null elements to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def _dictionary_encode_rows(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.ravel())]
    rows = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    return rows.dictionary_encode().indices.to_numpy()
