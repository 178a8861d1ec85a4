"""Distances between a block of query vectors and a block of stored vectors.

Distances are computed in two phases. ``estimate`` cheaply scores all pairs from two slices with a
bounded error; ``distance`` evaluates the remaining candidates in double precision. ``within`` accounts
for the error bound, so the candidates always include the true nearest neighbors and their ties.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nearwise.columns import (
    BIT_METRICS,
    COSINE,
    DECIMALS,
    HAMMING,
    INNER_PRODUCT,
    L1,
    L2,
    VectorColumn,
)
from nearwise.kernels.arrays import (
    expand_ranges,
    sparse_nonzero,
    row_dot_products,
    iter_chunks,
)
from nearwise.kernels.vectors import DenseRows, SparseRows

# Squaring a larger norm could overflow single precision.
_MAX_FLOAT32_NORM = 1e15
_PAIRS_PER_STEP = 1024
_CACHED_SCORES = 1 << 14
_SHARED_ENTRIES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class DistanceMeasure:
    """The columns and metric used to compare a query vector with a stored vector.

    On a dense column, ``leading`` limits the comparison to that many leading dimensions, and a bit
    metric compares the binary-quantized vectors.
    """

    query_column: str
    column: VectorColumn
    metric: str
    leading: int | None = None

    def space(
        self, queries: DenseRows | SparseRows, rows: DenseRows | SparseRows
    ) -> DistanceSpace:
        if isinstance(rows, SparseRows):
            return SparseSpace(self.metric, queries, rows)
        left = queries.matrix[:, : self.leading]
        right = rows.matrix[:, : self.leading]
        if self.metric in BIT_METRICS:
            return BitSpace(self.metric, left > 0, right > 0)
        return DenseSpace(self.metric, left, right)


def rounded(values: np.ndarray) -> np.ndarray:
    """Round values to the comparison precision, rounding half away from zero as SQL does."""
    scale = 10.0**DECIMALS
    return np.copysign(np.floor(np.abs(values) * scale + 0.5), values) / scale + 0.0


class DistanceSpace(ABC):
    """Base class for pairwise scoring. A score is the squared distance for L2, otherwise the distance itself.

    Two estimates near a score s can be out of order by up to ``_relative_error`` times the sum of the
    query's ``_error_scale`` and 2 * s.
    """

    def __init__(
        self, metric: str, left_lengths: np.ndarray, right_lengths: np.ndarray
    ):
        self.metric = metric
        self.left_lengths = left_lengths
        self.right_lengths = right_lengths
        self.estimates_are_exact = False
        self._relative_error = 0.0
        self._error_scale = 8 * left_lengths**2

    @abstractmethod
    def estimate(self, queries: slice, rows: slice) -> np.ndarray:
        """Return a new matrix with the estimated score of every pair."""

    def distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the distance of each given pair. Cosine distance to a zero vector is NaN."""
        distances = np.empty(len(queries))
        for chunk in iter_chunks(slice(0, len(queries)), _PAIRS_PER_STEP):
            distances[chunk] = self._distance(queries[chunk], rows[chunk])
        return distances

    def score(self, distances: np.ndarray) -> np.ndarray:
        return distances * np.abs(distances) if self.metric == L2 else distances

    def within(
        self, queries: slice, estimates: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``estimates`` within each query's score bound, allowing for error and ties."""
        tie_tol = 4 * 10.0**-DECIMALS
        magnitude = np.abs(bounds)
        margin = (
            self._relative_error * self._error_scale[queries]
            + tie_tol
            + (2 * self._relative_error + tie_tol) * magnitude
        )
        with np.errstate(over="ignore"):
            thresholds = (bounds + margin).astype(estimates.dtype)
        return sparse_nonzero(estimates <= thresholds[:, None])

    @abstractmethod
    def _distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute ``distance`` for a chunk of pairs small enough to gather their vectors in memory."""

    def _cosine_distance(
        self, dots: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1 - np.clip(
                dots / (self.left_lengths[queries] * self.right_lengths[rows]), -1, 1
            )


class DenseSpace(DistanceSpace):
    """Dense vector distances, estimated with one matrix product in single precision where that is safe.

    Vectors are upcast to double precision in small chunks to avoid a full copy of either side.
    """

    def __init__(self, metric: str, left: np.ndarray, right: np.ndarray):
        self.left, self.right = left, right
        super().__init__(metric, _compute_norms(left), _compute_norms(right))
        max_norm = max(
            self.left_lengths.max(initial=0), self.right_lengths.max(initial=0)
        )
        self._dtype = (
            np.float64
            if metric == INNER_PRODUCT or max_norm > _MAX_FLOAT32_NORM
            else np.float32
        )
        self._relative_error = (left.shape[1] + 8) * float(np.finfo(self._dtype).eps)
        if metric == COSINE:
            self._error_scale = np.full(len(left), 2.0)
        elif metric == INNER_PRODUCT:
            self._error_scale = self.left_lengths * max_norm
        elif metric == L1:
            self._error_scale = 2 * np.abs(self.left).sum(axis=1, dtype=np.float64)

    def estimate(self, queries: slice, rows: slice) -> np.ndarray:
        left, right = self._factors
        if self.metric != L1:
            return left[queries] @ right[rows].T
        return np.array(
            [
                np.abs(right[:, rows] - query[:, None]).sum(axis=0)
                for query in left[queries]
            ]
        )

    def _distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        left = self.left[queries].astype(np.float64)
        right = self.right[rows].astype(np.float64)
        if self.metric == COSINE:
            return self._cosine_distance(row_dot_products(left, right), queries, rows)
        if self.metric == INNER_PRODUCT:
            return -row_dot_products(left, right)
        diffs = left - right
        return (
            np.abs(diffs).sum(axis=1)
            if self.metric == L1
            else np.sqrt(row_dot_products(diffs, diffs))
        )

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Two matrices whose product gives the scores; for L1, the query vectors and transposed stored vectors."""
        if self.metric == L1:
            return self.left.astype(self._dtype), self.right.T.astype(
                self._dtype, order="C"
            )
        q, x = self.left_lengths, self.right_lengths
        if self.metric == COSINE:
            left = (-np.where(q > 0, q, 1)[:, None], 1)
            right = (np.where(x > 0, x, 1)[:, None], 1)
        elif self.metric == L2:
            left, right = (-0.5, q**2, 1), (1, 1, x**2)
        else:
            left, right = (-1,), (1,)
        return self._factor(self.left, *left), self._factor(self.right, *right)

    def _factor(
        self,
        vectors: np.ndarray,
        divisor: np.ndarray | float,
        *extra_cols: np.ndarray | float,
    ) -> np.ndarray:
        """Divide the vectors by ``divisor`` and append ``extra_cols``."""
        dimensions = vectors.shape[1]
        factor = np.empty((len(vectors), dimensions + len(extra_cols)), self._dtype)
        np.divide(vectors, divisor, out=factor[:, :dimensions], dtype=np.float64)
        for col_index, values in enumerate(extra_cols, dimensions):
            factor[:, col_index] = values
        return factor


class BitSpace(DistanceSpace):
    """Bit vector distances, computed by popcount over packed 64-bit words."""

    def __init__(self, metric: str, left: np.ndarray, right: np.ndarray):
        self.left, self.right = self._words(left), self._words(right)
        popcounts = (
            np.bitwise_count(side).sum(axis=0, dtype=np.float64)
            for side in (self.left, self.right)
        )
        super().__init__(metric, *popcounts)
        self.estimates_are_exact = True

    def estimate(self, queries: slice, rows: slice) -> np.ndarray:
        query_indices = np.arange(queries.start, queries.stop)[:, None]
        scores = np.empty((len(query_indices), rows.stop - rows.start))
        for chunk in iter_chunks(
            slice(0, len(query_indices)), _CACHED_SCORES // max(1, scores.shape[1])
        ):
            scores[chunk] = self._distance(query_indices[chunk], rows)
        return scores

    def _distance(self, queries: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        def popcount(bitwise_op: np.ufunc) -> np.ndarray:
            words = (
                bitwise_op(left[queries], right[rows])
                for left, right in zip(self.left, self.right)
            )
            return sum(map(np.bitwise_count, words), np.int32(0)).astype(np.float64)

        if self.metric == HAMMING:
            return popcount(np.bitwise_xor)
        return 1 - popcount(np.bitwise_and) / np.maximum(popcount(np.bitwise_or), 1)

    @staticmethod
    def _words(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
        return np.ascontiguousarray(packed.view(np.uint64).T)


class SparseSpace(DistanceSpace):
    """Sparse vector distances, estimated from each vector's norm and only the entries at shared indices."""

    def __init__(self, metric: str, left: SparseRows, right: SparseRows):
        self.left, self.right = left, right
        if metric == L1:
            norms = (side.total(np.abs(side.weights)) for side in (left, right))
        else:
            norms = (np.sqrt(side.total(side.weights**2)) for side in (left, right))
        super().__init__(metric, *norms)
        self.estimates_are_exact = metric in (COSINE, INNER_PRODUCT)
        self._relative_error = 0.0 if self.estimates_are_exact else 1e-11
        if metric == L1:
            self._error_scale = 2 * self.left_lengths

    def estimate(self, queries: slice, rows: slice) -> np.ndarray:
        q = self.left_lengths[queries, None]
        x = self.right_lengths[rows]
        shared_sums = self._shared_sums(queries, rows)
        if self.metric == COSINE:
            return 1 - shared_sums / np.where(q > 0, q, 1) / np.where(x > 0, x, 1)
        if self.metric == L2:
            return q**2 + x**2 - 2 * shared_sums
        return q + x - shared_sums if self.metric == L1 else 0.0 - shared_sums

    def _distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        pairs, a, b = _align_sparse_weights(
            self.left, queries, self.right, self._right_postings, rows
        )
        if self.metric in (COSINE, INNER_PRODUCT):
            dots = np.bincount(pairs, a * b, len(queries))
            return (
                self._cosine_distance(dots, queries, rows)
                if self.metric == COSINE
                else 0.0 - dots
            )
        power = 1 if self.metric == L1 else 2
        reverse_pairs, row_weights, query_weights = _align_sparse_weights(
            self.right, rows, self.left, self._left_postings, queries
        )
        diffs = (
            np.abs(np.r_[a - b, np.where(query_weights == 0, row_weights, 0.0)])
            * np.r_[a != 0, np.ones(len(query_weights))]
        )
        return np.bincount(
            np.r_[pairs, reverse_pairs], diffs**power, len(queries)
        ) ** (1 / power)

    @cached_property
    def _left_postings(self) -> tuple[np.ndarray, np.ndarray]:
        return self.left.postings(self.right.indices)

    @cached_property
    def _right_postings(self) -> tuple[np.ndarray, np.ndarray]:
        return self.right.postings(self.left.indices)

    def _shared_sums(self, queries: slice, rows: slice) -> np.ndarray:
        """Sum ``a * b`` over each pair's weights at shared indices, or ``|a| + |b| - |a - b|`` for L1."""
        shape = (queries.stop - queries.start, rows.stop - rows.start)
        entries = slice(
            self.left.offsets[queries.start], self.left.offsets[queries.stop]
        )
        keys, weights = self._right_postings
        first_key = self.left.indices[entries] * self.right.count + rows.start
        starts = keys.searchsorted(first_key)
        stops = keys.searchsorted(first_key + shape[1])
        if shape[0] > 1 and (stops - starts).sum() > _SHARED_ENTRIES_PER_STEP:
            return np.vstack(
                [
                    self._shared_sums(chunk, rows)
                    for chunk in iter_chunks(queries, shape[0] // 4)
                ]
            )
        entry, posting = expand_ranges(starts, stops)
        a = self.left.weights[entries][entry]
        b = weights[posting]
        terms = np.abs(a) + np.abs(b) - np.abs(a - b) if self.metric == L1 else a * b
        query = self.left.owners[entries][entry] - queries.start
        row = keys[posting] - first_key[entry]
        return np.bincount(query * shape[1] + row, terms, shape[0] * shape[1]).reshape(
            shape
        )


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.empty(len(vectors))
    for chunk in iter_chunks(slice(0, len(vectors)), _PAIRS_PER_STEP):
        vectors_f64 = vectors[chunk].astype(np.float64)
        norms[chunk] = np.sqrt(row_dot_products(vectors_f64, vectors_f64))
    return norms


def _align_sparse_weights(
    source: SparseRows,
    source_rows: np.ndarray,
    other: SparseRows,
    postings: tuple[np.ndarray, np.ndarray],
    other_rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """For each source vector entry, return the pair index, its weight and the other vector's weight (0 if absent)."""
    pairs, entries = expand_ranges(
        source.offsets[source_rows], source.offsets[source_rows + 1]
    )
    keys, weights = postings
    lookup_keys = source.indices[entries] * other.count + other_rows[pairs]
    positions = keys.searchsorted(lookup_keys)
    return (
        pairs,
        source.weights[entries],
        np.where(keys[positions] == lookup_keys, weights[positions], 0.0),
    )
