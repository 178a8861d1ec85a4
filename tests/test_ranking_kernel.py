"""Check that low-precision candidate filtering in the ranking kernel never affects results."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearwise.columns import BIT, SPARSE, VectorColumn
from nearwise.kernels.exclusions import ExcludeUnflagged, ExcludeSelf
from nearwise.kernels.ranking import RankingSpec, rank_tile
from nearwise.kernels.spaces import DenseSpace, DistanceMeasure
from nearwise.kernels.tile import Tile
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    BIT_COLUMN,
    DENSE_COLUMN,
    SPARSE_COLUMN,
    Vectors,
    make_arrow_table,
)
from tests.memory import measure_peak_memory

CASES = [
    pytest.param(column, metric, id=f"{column.kind}-{metric}")
    for column in (DENSE_COLUMN, SPARSE_COLUMN, BIT_COLUMN)
    for metric in column.metrics
]


def run_ranking(
    queries, rows, column: VectorColumn, metric: str, **options
) -> list[tuple]:
    spec = RankingSpec(
        {metric: DistanceMeasure("v", column, metric)},
        ("q",),
        "id",
        ("q",),
        ("id",),
        **options,
    )
    query_table = make_arrow_table(
        queries, column, "q", picky=[key % 2 == 0 for key, _ in queries]
    )
    candidate_table = make_arrow_table(
        rows,
        column,
        fine=[key % 3 == 0 for key, _ in rows],
        page=[key // 20 for key, _ in rows],
    )
    batches = rank_tile(spec, Tile(query_table, candidate_table))
    return [
        row
        for batch in batches
        for row in collect_rows(batch.select(["q", "id", "rank", "distance"]))
    ]


@pytest.mark.parametrize(("column", "metric"), CASES)
@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    count=st.integers(1, 200),
    limit=st.integers(0, 30),
    odd=st.sampled_from([0, 0.2, 0.9]),
    undefined=st.booleans(),
)
def test_ranking_matches_brute_force(
    column, metric, seed, count, limit, odd, undefined
):
    rows = Vectors(column, seed).rows(count, odd=odd, copies=0.3)
    queries = rows[:6]
    exclusions = (ExcludeSelf("q", "id"), ExcludeUnflagged("picky", "fine"))
    expected = []
    for q, query in queries:
        candidates = [row for row in rows if row[0] != q and (q % 2 or row[0] % 3 == 0)]
        hits = brute_force.nearest(
            query, candidates, column, metric, undefined=undefined
        )
        expected += [(q, *hit) for hit in hits[:limit]]
    result = run_ranking(
        queries,
        rows,
        column,
        metric,
        limit=limit,
        exclude=exclusions,
        keep_undefined=undefined,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("column", "metric"), [case for case in CASES if case.values[0].kind != BIT]
)
@pytest.mark.parametrize(
    ("scale", "shift"),
    [(1e-30, 0), (1e-9, 0), (1e-4, 1), (1, 1e4), (1e14, 0), (1e30, 0)],
)
def test_ranking_is_exact_for_extreme_magnitudes_and_tight_clusters(
    column, metric, scale, shift
):
    def scale_and_shift(vector):
        if column.kind == SPARSE:
            return *vector[:2], [scale * x + shift for x in vector[2]]
        return [scale * x + shift for x in vector]

    scaled_rows = [
        (key, scale_and_shift(vector))
        for key, vector in Vectors(column).rows(300, odd=0)
    ]
    stored_vectors = make_arrow_table(scaled_rows, column)["v"].to_pylist()
    rows = [
        (key, tuple(v.values()) if column.kind == SPARSE else v)
        for (key, _), v in zip(scaled_rows, stored_vectors)
    ]
    expected = [
        (q, *hit)
        for q, query in rows[:5]
        for hit in brute_force.nearest(query, rows, column, metric)[:7]
    ]
    assert_same_rows(run_ranking(rows[:5], rows, column, metric, limit=7), expected)


@pytest.mark.parametrize(("column", "metric"), CASES)
def test_max_distance_is_exclusive(column, metric):
    rows = Vectors(column).rows(150, odd=0)
    hits = brute_force.nearest(rows[0][1], rows, column, metric)
    radius = hits[40][2]
    result = run_ranking(rows[:1], rows, column, metric, max_distance=radius)
    assert sorted(row[1] for row in result) == sorted(
        key for key, _, distance in hits if distance < radius
    )


def test_one_per_ranks_each_group_by_its_nearest_row():
    rows = Vectors(DENSE_COLUMN).rows(900, copies=0.3)
    for q, query in rows[:8]:
        nearest_by_page = {}
        for key, _, distance in brute_force.nearest(query, rows, DENSE_COLUMN, "l2"):
            nearest_by_page.setdefault(key // 20, (key, distance))
        expected = [
            (q, key, rank, distance)
            for rank, (key, distance) in enumerate(nearest_by_page.values(), 1)
        ][:5]
        assert_same_rows(
            run_ranking(
                [(q, query)], rows, DENSE_COLUMN, "l2", limit=5, one_per="page"
            ),
            expected,
        )


def test_duplicate_vectors_avoid_all_pairs_distance_computation(monkeypatch):
    pair_counts = []
    original_distance = DenseSpace.distance
    monkeypatch.setattr(
        DenseSpace,
        "distance",
        lambda space, a, b: pair_counts.append(len(a))
        or original_distance(space, a, b),
    )
    rows = Vectors(DENSE_COLUMN).rows(1000, odd=0, copies=1)
    assert (
        len(run_ranking(rows, rows, DENSE_COLUMN, "cosine", limit=3))
        == sum(pair_counts)
        == 3000
    )


@pytest.mark.parametrize(
    ("metric", "copies", "options"),
    [
        ("cosine", 0, {}),
        ("cosine", 0.8, {"keep_undefined": True}),
        ("l2", 0.1, {"max_distance": 0.3}),
        ("innerProduct", 0.1, {"offset": 2}),
    ],
)
def test_chunked_ranking_matches_unchunked_and_uses_less_memory(
    monkeypatch, metric, copies, options
):
    rows = Vectors(DENSE_COLUMN).rows(9000, odd=0.05, copies=copies)
    rows = rows[:20] + rows

    def search():
        return run_ranking(
            rows[:1500],
            rows,
            DENSE_COLUMN,
            metric,
            limit=5,
            exclude=(ExcludeSelf("q", "id"),),
            **options,
        )

    chunked_rows, chunked_peak = measure_peak_memory(search)
    monkeypatch.setattr("nearwise.kernels.ranking._LEAST_LANE_ROWS", len(rows))
    unchunked_rows, unchunked_peak = measure_peak_memory(search)
    assert_same_rows(chunked_rows, unchunked_rows)
    assert chunked_peak < 0.9 * unchunked_peak


@pytest.mark.parametrize("metric", ["cosine", "l2"])
def test_dense_space_has_low_memory_overhead(metric):
    left, right = (
        np.random.default_rng(0).normal(size=(2, 20_000, 64)).astype(np.float32)
    )
    tracemalloc.start()
    try:
        DenseSpace(metric, left, right).estimate(slice(0, 10), slice(0, 10))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * (left.nbytes + right.nbytes)
