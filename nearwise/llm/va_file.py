"""Vector-approximation file (VA-file) pages and task-local top-k search (Weber, Schek and Blott, 1998)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds are widened by this fraction of the largest possible product to allow for rounding errors.
_BOUND_TOLERANCE = 1e-12
_PAIRS_PER_PRODUCT = 1 << 14


@dataclass(frozen=True)
class Page:
    """Vectors with each component's quantization cell, and the ``low`` and ``high`` bounds of each cell."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> Page:
        """Quantize each dimension into ``2 ** bits`` equal-width cells, then tighten their bounds to the data."""
        values = vectors.astype(float)
        minimum = values.min(axis=0)
        span = np.ptp(values, axis=0)
        normalized = (values - minimum) / np.where(span > 0, span, 1)
        cells = np.minimum(normalized * (1 << bits), (1 << bits) - 1).astype(np.uint8)
        low = np.tile(minimum + span, (1 << bits, 1))
        high = np.tile(minimum, (1 << bits, 1))
        np.minimum.at(low, (cells, np.arange(len(span))), values)
        np.maximum.at(high, (cells, np.arange(len(span))), values)
        return cls(ids, vectors, cells, low, high)

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query-vector pair, using only the cells."""
        low, high = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.low, self.high)
        )
        midpoint = queries @ ((low + high) / 2).T
        margin = (
            np.abs(queries)
            @ ((high - low) / 2 + _BOUND_TOLERANCE * np.maximum(-low, high)).T
        )
        return midpoint - margin, midpoint + margin


class TopKAccumulator:
    """Tracks the top ``limit`` rows for each query in a batch, ordered by score descending, then id ascending."""

    def __init__(self, query_ids: np.ndarray | None, queries: np.ndarray, limit: int):
        self.own_ids = query_ids
        self.queries = queries
        self.limit = limit
        self.empty = (
            np.iinfo(np.int64).min + 1 if queries.dtype.kind == "i" else -np.inf
        )
        self.scores = np.full((len(queries), limit), self.empty, queries.dtype)
        self.ids = np.zeros((len(queries), limit), np.int64)
        self.vectors_read = 0

    def visit(self, page: Page) -> None:
        """Scan the page's cells, then score candidates exactly, best bound first, until none can enter the top k.

        Distance is the negated inner product, so descending score upper bounds are ascending distance lower bounds.
        """
        query_idx, row_idx, upper_bounds = self._candidates(page)
        while len(query_idx):
            rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            in_batch = rank < self.limit
            self._read(page, query_idx[in_batch], row_idx[in_batch], rank[in_batch])
            pending = ~in_batch & (upper_bounds >= self.scores[query_idx, -1])
            query_idx = query_idx[pending]
            row_idx = row_idx[pending]
            upper_bounds = upper_bounds[pending]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every current top-k result."""
        filled = self.scores != self.empty
        return np.nonzero(filled)[0], self.ids[filled], self.scores[filled]

    def _candidates(self, page: Page) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lower, upper = page.score_bounds(self.queries.astype(float))
        if self.own_ids is not None:
            is_self_match = self.own_ids[:, None] == page.ids
            lower[is_self_match], upper[is_self_match] = -np.inf, np.nan
        threshold = self.scores[:, -1].astype(float)
        if len(page.ids) >= self.limit and (self.scores[:, -1] == self.empty).any():
            threshold = np.maximum(
                threshold, np.partition(lower, -self.limit, axis=1)[:, -self.limit]
            )
        query_idx, row_idx = np.nonzero(upper >= threshold[:, None])
        order = np.lexsort((-upper[query_idx, row_idx], query_idx))
        return query_idx[order], row_idx[order], upper[query_idx, row_idx][order]

    def _read(
        self, page: Page, query_idx: np.ndarray, row_idx: np.ndarray, rank: np.ndarray
    ) -> None:
        active, inverse = np.unique(query_idx, return_inverse=True)
        scores = np.hstack(
            [self.scores[active], np.full_like(self.scores[active], self.empty)]
        )
        ids = np.hstack([self.ids[active], self.ids[active]])
        for start in range(0, len(query_idx), _PAIRS_PER_PRODUCT):
            chunk = slice(start, start + _PAIRS_PER_PRODUCT)
            products = np.einsum(
                "ij,ij->i", self.queries[query_idx[chunk]], page.vectors[row_idx[chunk]]
            )
            scores[inverse[chunk], self.limit + rank[chunk]] = products
        ids[inverse, self.limit + rank] = page.ids[row_idx]
        top_k = np.lexsort((ids, -scores), axis=1)[:, : self.limit]
        self.scores[active], self.ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self.vectors_read += len(query_idx)
