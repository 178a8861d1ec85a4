import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from nearwise.kernels.arrays import to_list_array
from nearwise.kernels.tile import Tile
from nearwise.plans import cells
from nearwise.plans.cells import (
    AT_HOME,
    CELL,
    DETOUR,
    STAY_HOME,
    CellShape,
    CellTree,
    Reach,
)
from nearwise.plans.workspace import materialize
from tests.comparing import assert_same_rows, get_query_plan
from tests.made_up import DENSE_COLUMN, Vectors, frame

ROWS = Vectors(DENSE_COLUMN).rows(300, odd=0, copies=0)


@pytest.fixture(scope="module")
def deep_tree(spark) -> CellTree:
    tree = CellTree.learn(
        frame(spark, ROWS, DENSE_COLUMN),
        "id",
        DENSE_COLUMN,
        (),
        spherical=False,
        shape=CellShape(24, 24, "3"),
    )
    assert len(tree.levels) >= 3
    return tree


def test_deep_tree_routing_uses_single_map_in_arrow(spark, deep_tree):
    children = deep_tree.stacked().collect()

    def find_leaf(vector, cell=0):
        child_distances = [
            (np.linalg.norm(np.subtract(vector, c.centroid)), c.child)
            for c in children
            if c[CELL] == cell
        ]
        return find_leaf(vector, min(child_distances)[1]) if child_distances else cell

    routed_df = deep_tree.route(frame(spark, ROWS, DENSE_COLUMN), STAY_HOME)
    assert get_query_plan(routed_df).count(") MapInArrow") == 1
    assert_same_rows(
        routed_df.select("id", CELL), [(key, find_leaf(vector)) for key, vector in ROWS]
    )


def test_routing_is_unchanged_when_levels_are_too_large_to_broadcast(
    spark, request, deep_tree
):
    df = frame(spark, ROWS, DENSE_COLUMN)
    reach = Reach(0.2, 0.1, cells=2)
    expected = deep_tree.route(df, reach).drop("v").toArrow()
    request.getfixturevalue("small_blocks")
    request.getfixturevalue("no_broadcasts")
    materialized_tree = replace(
        deep_tree, levels=tuple(map(materialize, deep_tree.levels))
    )
    assert_same_rows(materialized_tree.route(df, reach).drop("v"), expected)


def test_null_vectors_are_excluded_from_subsequent_cell_splits(spark, monkeypatch):
    null_counts = []
    original_group_centroids = cells.group_centroids

    def spy_group_centroids(rows, *args, **kwargs):
        null_counts.append(rows.filter("v IS NULL").count())
        return original_group_centroids(rows, *args, **kwargs)

    monkeypatch.setattr(cells, "group_centroids", spy_group_centroids)
    df = frame(spark, ROWS + [(1000 + i, None) for i in range(500)], DENSE_COLUMN)
    CellTree.learn(
        df, "id", DENSE_COLUMN, (), spherical=False, shape=CellShape(40, 40, "3")
    )
    assert len(null_counts) > 1 and not any(null_counts[1:])


def test_routing_does_not_copy_all_tenant_centroids():
    num_tenants = 5000
    children = np.arange(20_000)
    target_children = np.array([7, 12_345, 19_999])
    centroids = np.random.default_rng(0).normal(size=(len(children), 64))
    level = {
        CELL: children % num_tenants,
        "child": -1 - children,
        "centroid": to_list_array(centroids),
    }
    queries = {
        "v": to_list_array(centroids[target_children]),
        CELL: target_children % num_tenants,
        AT_HOME: [True] * 3,
        DETOUR: [0.0] * 3,
    }
    tile = Tile(pa.table(queries), pa.table(level | {"weight": np.ones(len(children))}))
    tracemalloc.start()
    try:
        (routed,) = cells._descend(
            DENSE_COLUMN.sized(64), False, STAY_HOME, cells._collect_cell_visits, tile
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [visit[CELL] for (visit,) in routed["_stops"].to_pylist()] == (
        -1 - target_children
    ).tolist()
    assert peak_bytes < centroids.nbytes / 4
