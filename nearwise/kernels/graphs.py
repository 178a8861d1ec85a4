"""Construction and search of one shard's neighbor graph, vectorized over nodes and queries."""

from __future__ import annotations

import numpy as np

from nearwise.kernels.arrays import position_in_run, iter_chunks
from nearwise.kernels.spaces import DistanceSpace

_EXPANDED_PER_STEP = 4
_SCORES_PER_CHUNK = 1 << 17


def build_neighbor_graph(
    space: DistanceSpace, num_nodes: int, degree: int, num_candidates: int
) -> np.ndarray:
    """Select ``degree`` neighbors per node, given a space comparing ``num_nodes`` vectors with themselves.

    Each node considers its ``num_candidates`` nearest nodes. As in HNSW (Malkov and Yashunin, 2018),
    it prefers candidates at least as close to it as to any neighbor already selected. Remaining
    slots are filled with reverse edges, then with the nearest pruned candidates.
    """
    degree, num_candidates = min(degree, num_nodes - 1), min(
        max(num_candidates, degree), num_nodes - 1
    )
    if not degree:
        return np.empty((num_nodes, 0), np.int32)
    nodes = np.arange(num_nodes)[:, None]
    scores = space.estimate(slice(0, num_nodes), slice(0, num_nodes))
    np.fill_diagonal(scores, np.inf)
    candidates = np.empty((num_nodes, num_candidates), np.intp)
    for chunk in iter_chunks(slice(0, num_nodes), _SCORES_PER_CHUNK // num_nodes):
        candidates[chunk] = np.argpartition(scores[chunk], num_candidates - 1, axis=1)[
            :, :num_candidates
        ]
    candidates = np.take_along_axis(
        candidates, scores[nodes, candidates].argsort(axis=1, kind="stable"), axis=1
    )
    candidate_scores = scores[nodes, candidates]

    selected = np.zeros(candidates.shape, bool)
    pruned = np.zeros(candidates.shape, bool)
    for step in range(num_candidates):
        active = np.flatnonzero(~pruned[:, step] & (selected.sum(axis=1) < degree))
        selected[active, step] = True
        pruned[active] |= (
            scores[candidates[active, step, None], candidates[active]]
            < candidate_scores[active]
        )

    # A node's first ``degree`` candidates already fill its neighbor list, so the rest need not be sorted.
    preferred = (~selected).argsort(axis=1, kind="stable")[:, :degree]
    candidates = candidates[nodes, preferred]
    selected = selected[nodes, preferred]
    origins = np.broadcast_to(nodes, candidates.shape)
    source = np.r_[origins.ravel(), candidates[selected]]
    target = np.r_[candidates.ravel(), origins[selected]]
    priority = np.r_[np.where(selected, 0, 2).ravel(), np.ones(selected.sum(), int)]
    order = np.lexsort((scores[source, target], priority, source))
    order = order[
        np.sort(
            np.unique(source[order] * num_nodes + target[order], return_index=True)[1]
        )
    ]
    return (
        target[order[position_in_run(source[order]) < degree]]
        .reshape(num_nodes, degree)
        .astype(np.int32)
    )


def walk(
    space: DistanceSpace, num_queries: int, neighbors: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search and return each query's ``beam_width`` best nodes and their distances, nearest first.

    The first ``1 / degree`` of the nodes act as the upper layer; the best of them are the entry points.
    """
    num_nodes, degree = neighbors.shape
    query_indices = np.arange(num_queries)[:, None]
    upper_layer_size = min(num_nodes, max(beam_width, num_nodes // max(degree, 1)))
    candidates = space.estimate(
        slice(0, num_queries), slice(0, upper_layer_size)
    ).argsort(axis=1, kind="stable")[:, :beam_width]
    visited = np.zeros((num_queries, num_nodes), bool)
    beam, distances, unexpanded = (
        candidates[:, :0],
        np.empty((num_queries, 0)),
        np.empty((num_queries, 0), bool),
    )
    is_new = np.ones(candidates.shape, bool)
    while True:
        visited[query_indices, candidates] = True
        candidate_distances = np.full(candidates.shape, np.inf)
        candidate_distances[is_new] = space.distance(
            np.nonzero(is_new)[0], candidates[is_new]
        )
        merged = [
            np.hstack(pair)
            for pair in (
                (distances, candidate_distances),
                (beam, candidates),
                (unexpanded, is_new),
            )
        ]
        best = merged[0].argsort(axis=1, kind="stable")[:, : min(beam_width, num_nodes)]
        distances, beam, unexpanded = (array[query_indices, best] for array in merged)
        if not unexpanded.any():
            return beam, distances
        to_expand = (~unexpanded).argsort(axis=1, kind="stable")[:, :_EXPANDED_PER_STEP]
        unexpanded[query_indices, to_expand] = False
        candidates = np.sort(
            neighbors[beam[query_indices, to_expand]].reshape(
                num_queries, to_expand.shape[1] * degree
            ),
            axis=1,
        )
        is_new = ~visited[query_indices, candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
