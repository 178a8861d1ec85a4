import tracemalloc

import numpy as np
import pytest

from nearwise.kernels.graphs import build_neighbor_graph
from nearwise.kernels.spaces import BitSpace, DenseSpace, DistanceSpace
from tests.memory import measure_peak_memory

SHARD = np.random.default_rng(0).normal(size=(2048, 64)).astype(np.float32)


def assert_links_within_memory_limit(space: DistanceSpace) -> None:
    """Assert that each node's first neighbor is its nearest and peak memory stays below two score matrices."""
    all_rows = slice(0, len(SHARD))
    scores = space.estimate(all_rows, all_rows)
    np.fill_diagonal(scores, np.inf)
    tracemalloc.start()
    try:
        neighbors = build_neighbor_graph(space, len(SHARD), 16, 64)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (scores[np.arange(len(SHARD)), neighbors[:, 0]] == scores.min(axis=1)).all()
    assert peak_bytes < 2 * scores.nbytes


def test_full_bit_shard_builds_within_memory_limit():
    assert_links_within_memory_limit(BitSpace("jaccard", SHARD > 0, SHARD > 0))


def test_full_dense_shard_builds_within_memory_limit():
    assert_links_within_memory_limit(DenseSpace("cosine", SHARD, SHARD))


def reference_links(
    scores: np.ndarray, degree: int, num_candidates: int
) -> list[list[int]]:
    nearest = scores.argsort(axis=1)[:, :num_candidates].tolist()
    out_neighbors = []
    for node, candidates in enumerate(nearest):
        selected = []
        for other in candidates:
            if len(selected) < degree and all(
                scores[neighbor, other] >= scores[node, other] for neighbor in selected
            ):
                selected.append(other)
        out_neighbors.append(selected)
    in_neighbors = [
        [other for other in row.argsort().tolist() if node in out_neighbors[other]]
        for node, row in enumerate(scores)
    ]
    return [
        list(dict.fromkeys(outgoing + incoming + fallback))[:degree]
        for outgoing, incoming, fallback in zip(out_neighbors, in_neighbors, nearest)
    ]


@pytest.mark.parametrize(("degree", "width"), [(16, 64), (3, 40), (8, 8)])
def test_neighbor_order_is_selected_then_reverse_edges_then_nearest_remaining(
    degree, width
):
    space = DenseSpace("l2", SHARD[:200, :6], SHARD[:200, :6])
    scores = space.estimate(slice(0, 200), slice(0, 200))
    np.fill_diagonal(scores, np.inf)
    assert build_neighbor_graph(space, 200, degree, width).tolist() == reference_links(
        scores, degree, width
    )


def test_ineligible_candidates_are_not_sorted():
    _, peak_bytes = measure_peak_memory(
        lambda: build_neighbor_graph(
            DenseSpace("cosine", SHARD, SHARD), len(SHARD), 16, 64
        )
    )
    assert peak_bytes < 1.5 * SHARD.itemsize * len(SHARD) ** 2
