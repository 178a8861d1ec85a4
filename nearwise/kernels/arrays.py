"""Helpers for Arrow/NumPy conversion and for processing runs of equal values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def is_not_null(column: pa.ChunkedArray) -> np.ndarray:
    return column.is_valid().to_numpy()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def factorize_columns(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode two columns as integer codes using a shared dictionary. Nulls are encoded as -1."""
    combined = pa.chunked_array(
        left.cast(right.type).chunks + right.chunks, right.type
    ).combine_chunks()
    codes = (
        combined.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
    )
    return codes[: len(left)], codes[len(left) :]


def indices_sorted_by_group(mask: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the indices where ``mask`` is true, sorted by group."""
    order = np.argsort(groups, kind="stable")
    return order[mask[order]]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal keys."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def position_in_run(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    positions = np.arange(len(keys[0]))
    return positions - np.maximum.accumulate(positions * run_starts(*keys))


def iter_matching_slices(
    left: np.ndarray, right: np.ndarray, max_pairs: int = 1 << 22
) -> Iterator[tuple[slice, slice]]:
    """Yield equal-valued slices of two sorted arrays, chunking the left side to bound the pair count."""
    values = np.intersect1d(
        left[run_starts(left)], right[run_starts(right)], assume_unique=True
    )
    bounds = [
        array.searchsorted(values, side).tolist()
        for array in (left, right)
        for side in ("left", "right")
    ]
    for left_start, left_stop, right_start, right_stop in zip(*bounds):
        for chunk in iter_chunks(
            slice(left_start, left_stop), max_pairs // (right_stop - right_start)
        ):
            yield chunk, slice(right_start, right_stop)


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], min_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate batches of parallel arrays to at least ``min_size`` rows. The last batch may be smaller."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= min_size:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield list(map(np.concatenate, zip(*buffer)))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    counts = stops - starts
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + (stops - np.cumsum(counts))[range_ids]


def iter_chunks(span: slice, size: int) -> Iterator[slice]:
    """Split a slice into consecutive slices of at most ``size`` elements."""
    size = max(1, size)
    for start in range(span.start, span.stop, size):
        yield slice(start, min(start + size, span.stop))


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a mostly false matrix, using bit packing to skip eight entries at a time."""
    packed = np.packbits(mask, bitorder="little")
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(
        np.unpackbits(packed[nonzero_bytes], bitorder="little").view(bool)
    )
    return np.divmod(nonzero_bytes[bits >> 3] * 8 + (bits & 7), mask.shape[1])


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    norms = np.sqrt(row_dot_products(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
