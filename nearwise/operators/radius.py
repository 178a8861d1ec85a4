"""Radius self-join: find pairs of rows within a distance threshold, and their connected components.

Groups that fit in one block are compared directly in tiles. Larger groups of dense vectors are first
partitioned into cells. If two vectors on opposite sides of a boundary are closer than r, at least one
is within r/2 of it, so no pair is missed if each vector also probes cells whose boundary is that close.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StructType

from nearwise.columns import (
    COSINE,
    DENSE,
    HALF,
    INNER_PRODUCT,
    JACCARD,
    L2,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.functions.validity import has_direction, is_well_formed
from nearwise.kernels.exclusions import ExcludeKeysUpTo
from nearwise.kernels.forests import link_tile
from nearwise.kernels.ranking import RankingSpec
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.operators.components import find_component_roots
from nearwise.operators.copies import (
    MEMBERS,
    bundle_duplicates,
    get_bundle_memberships,
    unbundle_pairs,
)
from nearwise.plans.cells import AT_HOME, CELL, DETOUR, CellShape, CellTree, Reach
from nearwise.plans.grid import Grid
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.ranked import ranked_join
from nearwise.plans.sizing import block_rows
from nearwise.plans.tiles import Pairing, measure_groups, rename_column
from nearwise.plans.workspace import materialize

# Below this many blocks of rows, brute force is cheaper than training a cell tree for an exact search.
_MIN_BLOCKS_FOR_CELLS = 2


def radius_pairs(
    table: DataFrame,
    key: str,
    max_distance: float,
    *,
    by: str | VectorColumn | None = None,
    metric: str = L2,
    on: Sequence[str] = (),
    skip_zero: bool = False,
    reach: float = 1.0,
) -> DataFrame:
    """Return pairs with equal ``on`` columns strictly within the radius: ``left_id < right_id``, ``distance``.

    ``skip_zero`` excludes all-zero vectors. The result is exact when ``reach`` is 1. Below 1, dense vectors
    are partitioned into cells regardless of table size and probe only cells whose boundary is within that
    fraction of the radius. All pairs closer than twice that fraction are still found, and in high dimensions
    few others are close enough to perpendicular to a boundary to be missed.
    """
    search = _RadiusSearch.prepare(table, key, max_distance, by, metric, on, skip_zero)
    join_sides = search.meeting(reach)
    ranking = RankingSpec(
        measures={metric: search.measure},
        query_key=(key,),
        key="_partner",
        query_outputs=(key, *on),
        table_outputs=("_partner",),
        max_distance=max_distance,
        exclude=(ExcludeKeysUpTo("_after", "_partner"),),
    )
    key_col = quote(key)
    group_cols = list(map(quote, on))
    # Rows with the same home cell match as both (a, b) and (b, a); only one order is needed.
    lower_bound_sql = (
        f"IF({AT_HOME}, {key_col}, NULL) AS _after"
        if CELL in join_sides.on
        else f"{key_col} AS _after"
    )
    queries = rename_column(
        join_sides.queries.selectExpr("*", lower_bound_sql), key, key
    )
    candidates = rename_column(
        join_sides.table.selectExpr("*", lower_bound_sql), key, "_partner"
    )
    pairs = ranked_join(
        queries, candidates, ranking, on=join_sides.on, grid=join_sides.grid
    ).selectExpr(
        f"least({key_col}, _partner) AS left_id",
        f"greatest({key_col}, _partner) AS right_id",
        *group_cols,
        "distance",
    )
    if CELL in join_sides.on:
        # A pair that spans a boundary appears twice if each row probed the other's cell.
        pairs = pairs.dropDuplicates(["left_id", "right_id"])
    if search.bundles is None:
        return pairs
    self_pairs = search.bundles.filter(f"size({MEMBERS}) > 1").selectExpr(
        key_col, key_col, *group_cols, "0D"
    )
    return unbundle_pairs(pairs.union(self_pairs), search.bundles, key)


def radius_groups(
    table: DataFrame,
    key: str,
    max_distance: float,
    *,
    by: str | VectorColumn | None = None,
    metric: str = L2,
    on: Sequence[str] = (),
    skip_zero: bool = False,
) -> DataFrame:
    """Assign each row to its connected component in the ``radius_pairs`` graph.

    ``group_id`` is the component's smallest key and ``group_size`` is its row count. The pairs
    are never materialized: each tile emits only a spanning forest of its rows.
    """
    if not _matches_duplicates(metric, max_distance):
        raise ValueError("Groups need a true distance and a positive radius.")
    search = _RadiusSearch.prepare(table, key, max_distance, by, metric, on, skip_zero)
    key_type = table.schema[key].dataType
    schema = (
        StructType().add("node", key_type).add("root", key_type).add("size", LongType())
    )
    forests = (
        search.meeting()
        .visit(partial(link_tile, search.measure, key, max_distance), schema)
        .frame
    )
    if search.grid.crowded is None and search.bundles is None:
        return forests.toDF(key, "group_id", "group_size")

    edges = forests.select("node", "root")
    if search.bundles is not None:
        edges = edges.union(get_bundle_memberships(search.bundles, key))
    roots = find_component_roots(materialize(edges.filter("node != root"))).toDF(
        key, "group_id"
    )
    sizes = roots.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    grouped = salted_join(roots, sizes, "group_id").unionByName(
        sizes.withColumn(key, col("group_id"))
    )
    return search.usable.join(grouped, key, "left").selectExpr(
        quote(key),
        f"coalesce(group_id, {quote(key)}) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _matches_duplicates(metric: str, max_distance: float) -> bool:
    return metric != INNER_PRODUCT and max_distance > 0


@dataclass(frozen=True)
class _RadiusSearch:
    """Radius search inputs: valid rows (``usable``), ``bundles`` if heavily duplicated, and oversized groups."""

    key: str
    measure: DistanceMeasure
    max_distance: float
    usable: DataFrame
    bundles: DataFrame | None
    grid: Grid

    @classmethod
    def prepare(
        cls,
        table: DataFrame,
        key: str,
        max_distance: float,
        by: str | VectorColumn | None,
        metric: str,
        on: Sequence[str],
        skip_zero: bool,
    ) -> _RadiusSearch:
        column = resolve_with_dimensions(table, by)
        column.require_metric(metric)
        # Under cosine and Jaccard distance, a zero vector does not even match itself.
        is_valid = (
            has_direction(column)
            if skip_zero or metric in (COSINE, JACCARD)
            else is_well_formed(column)
        )
        valid_rows = (
            table.filter(is_valid).select(*map(quote, (key, *on, column.name))).dropna()
        )
        grid = measure_groups(table, table, on, column.typical_bytes)
        bundles = None
        if grid.crowded is not None and _matches_duplicates(metric, max_distance):
            bundles = bundle_duplicates(valid_rows, key, column, on)
        if bundles is not None:
            grid = measure_groups(bundles, bundles, on, column.typical_bytes)
        return cls(
            key,
            DistanceMeasure(column.name, column, metric),
            max_distance,
            valid_rows,
            bundles,
            grid,
        )

    def meeting(self, reach: float = 1.0) -> Pairing:
        """Build join sides that co-locate a group's rows within the radius; no pair is missed if ``reach`` is 1."""
        key = self.key
        column = self.measure.column
        metric = self.measure.metric
        on = self.grid.on
        rows = self.usable if self.bundles is None else self.bundles.drop(MEMBERS)
        supports_cells = column.kind in (DENSE, HALF) and metric != INNER_PRODUCT
        is_exact = reach >= 1
        if not supports_cells or (
            is_exact and self.grid.most_row_blocks < _MIN_BLOCKS_FOR_CELLS
        ):
            return Pairing(
                rows, rows, [key], key, column.typical_bytes, on, grid=self.grid
            )

        shape = (
            CellShape(block_rows(rows.sparkSession, column.typical_bytes))
            if is_exact
            else CellShape()
        )
        tree = CellTree.learn(
            self.usable, key, column, on, spherical=metric == COSINE, shape=shape
        )
        # Boundary distances are Euclidean: cosine converts to L2 between unit vectors, and L2 never exceeds L1.
        radius = (
            math.sqrt(2 * max(self.max_distance, 0))
            if metric == COSINE
            else self.max_distance
        )
        routed = tree.route(
            rows, Reach(min(reach, 0.5) * radius, reach * radius), written=True
        ).drop(DETOUR)
        return Pairing(
            routed,
            routed.filter(AT_HOME),
            [key],
            key,
            column.typical_bytes,
            [*on, CELL],
        )
