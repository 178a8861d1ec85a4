"""Connected components within one block, as a forest mapping each node to its component's smallest node."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import (
    coalesce_batches,
    indices_sorted_by_group,
    iter_matching_slices,
)
from nearwise.kernels.spaces import DistanceMeasure, rounded
from nearwise.kernels.tile import Tile

_SCORES_PER_CHUNK = 1 << 20
_EDGES_PER_MERGE = 1 << 15


class UnionFind:
    """Disjoint sets over the values of two key columns. ``self.left`` and ``self.right`` hold their node indices."""

    def __init__(self, left: pa.ChunkedArray, right: pa.ChunkedArray):
        self.nodes, codes = np.unique(
            np.r_[left.to_numpy(), right.to_numpy()], return_inverse=True
        )
        self.left = codes[: len(left)]
        self.right = codes[len(left) :]
        self.roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disconnected := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disconnected]]
            right = self.roots[right[disconnected]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def table(self) -> pa.Table:
        sizes = np.bincount(self.roots)[self.roots]
        return pa.table(
            {"node": self.nodes, "root": self.nodes[self.roots], "size": sizes}
        )


def link_tile(
    measure: DistanceMeasure, key: str, max_distance: float, tile: Tile
) -> Iterator[pa.Table]:
    """Yield the components formed by a tile's pairs below ``max_distance``, skipping already connected pairs."""
    query_groups, row_groups = tile.groups
    left, right = tile.vectors(measure)
    queries = indices_sorted_by_group(left.usable, query_groups)
    rows = indices_sorted_by_group(right.usable, row_groups)
    space = measure.space(left.take(queries), right.take(rows))
    forest = UnionFind(tile.queries[key].take(queries), tile.rows[key].take(rows))
    max_scores = space.score(np.full(len(queries), max_distance))

    def find_disconnected_candidates(
        query_slice: slice, row_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        query, row = space.within(
            query_slice, space.estimate(query_slice, row_slice), max_scores[query_slice]
        )
        query = query + query_slice.start
        row = row + row_slice.start
        disconnected = (
            forest.roots[forest.left[query]] != forest.roots[forest.right[row]]
        )
        return query[disconnected], row[disconnected]

    candidates = starmap(
        find_disconnected_candidates,
        iter_matching_slices(
            query_groups[queries], row_groups[rows], _SCORES_PER_CHUNK
        ),
    )
    for query, row in coalesce_batches(candidates, _EDGES_PER_MERGE):
        is_edge = rounded(space.distance(query, row)) < max_distance
        forest.link(forest.left[query[is_edge]], forest.right[row[is_edge]])
    yield forest.table()
