"""Nearest-neighbor self-joins on a large table, and nearest-neighbor joins between two large tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sqrt

from nearwise.columns import (
    COSINE,
    DEFAULT_LIMIT,
    DEFAULT_METRIC,
    DENSE,
    HALF,
    INNER_PRODUCT,
    L2,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.functions.aggregates import require_dense
from nearwise.functions.validity import has_direction, is_well_formed
from nearwise.kernels.exclusions import ExcludeSelf
from nearwise.operators.calibration import (
    estimate_packs_per_row,
    sample_trial_rows,
    estimate_visited_fraction,
)
from nearwise.operators.copies import MEMBERS, bundle_duplicates, get_bundle_memberships
from nearwise.operators.joins import nearest_join
from nearwise.plans.cells import (
    AT_HOME,
    CELL,
    CELLS,
    DETOUR,
    PACK,
    STAY_HOME,
    TO_CENTROID,
    CellShape,
    CellTree,
    Reach,
    split_pack_and_cell,
)
from nearwise.plans.grid import Grid
from nearwise.plans.sizing import block_rows
from nearwise.plans.tiles import QUERIES, measure_groups, rename_column
from nearwise.plans.top import top_k
from nearwise.plans.workspace import materialize, materialize_with_shuffle_cleanup

DEFAULT_REACH = 0.3
NEIGHBOR = "neighbor_id"
_BOUND = "_bound"

# Try pruning once a group has this many row blocks, and use it if at most this fraction of cells is probed.
_BLOCKS_WORTH_PRUNING = 8
_MOST_VISITED_SHARE = 0.25

# Regardless of reach, probe at least this many cells, and enough to get this many candidates per requested neighbor.
_LEAST_CELLS, _CANDIDATES_PER_NEIGHBOR = 3, 12
# From this tree depth, search each row's own cell first so that other cells return only closer neighbors.
_LEVELS_WORTH_A_BOUND = 2
# Target pack size as a fraction of a block, leaving headroom for error in the estimated cell weights.
_PACK_SHARE = 0.75
# Each pass shuffles about as many queries as the larger join side has rows, but at least this many blocks.
_LEAST_BLOCKS_PER_PASS = 32


def similar_to_join(
    table: DataFrame,
    key: str,
    *,
    by: str | VectorColumn | None = None,
    metric: str = DEFAULT_METRIC,
    limit: int = DEFAULT_LIMIT,
    on: Sequence[str] = (),
    sources: Column | str | None = None,
) -> DataFrame:
    """Find the exact nearest neighbors of each row, excluding the row itself.

    Returns ``key``, ``neighbor_id``, ``rank`` and ``distance``. Neighbors must match on the ``on``
    columns, and ``sources`` filters the rows to find neighbors for.

    Task size is bounded, duplicates are searched once per bundle, and very large groups use cell
    pruning if a sample shows it is worthwhile. Otherwise the cost is quadratic in the group size;
    use ``approximate_neighbors`` to avoid this.
    """
    column = resolve_with_dimensions(table, by)
    column.require_metric(metric)
    rows = table.select(*map(quote, (key, *on, column.name)))
    options = {"by": column, "metric": metric, "on": on}
    if sources is not None:
        return _search(
            table.filter(sources).select(*map(quote, rows.columns)),
            rows,
            None,
            key,
            limit,
            options,
        )
    grid = measure_groups(rows, rows, on, column.typical_bytes)
    bundles = None if grid.crowded is None else bundle_duplicates(rows, key, column, on)
    if bundles is not None:
        rows = bundles
        grid = measure_groups(bundles, bundles, on, column.typical_bytes)
    if (
        grid.most_row_blocks >= _BLOCKS_WORTH_PRUNING
        and column.kind in (DENSE, HALF)
        and metric != INNER_PRODUCT
    ):
        probes = _route_within_bounds(rows, key, column, metric, on, limit)
        if probes is not None:
            return _search_cells(
                probes, bundles, key, limit, options | {"max_distance": _BOUND}
            )
    if (grid.most_row_blocks > 1 or bundles is not None) and _has_unique_keys(
        table, key
    ):
        return _search_in_parts(rows, bundles, grid, key, limit, options)
    return _search(rows, rows, bundles, key, limit, options | {"grid": grid})


def approximate_neighbors(
    table: DataFrame,
    key: str,
    *,
    by: str | VectorColumn | None = None,
    metric: str = DEFAULT_METRIC,
    limit: int = DEFAULT_LIMIT,
    on: Sequence[str] = (),
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Approximate ``similar_to_join`` by probing only the cells near each row, regardless of table size.

    A group of n rows is partitioned into sqrt(n) / 4 cells (see ``CellShape``). Each row probes its three
    nearest cells, plus any cell whose centroid is within ``1 + reach`` times the squared distance to its
    own centroid. Increasing ``reach`` improves recall at a higher cost. Returned distances are always exact.
    """
    column = resolve_with_dimensions(table, by)
    options = _pack_options(column, metric, on)
    probe_config = _build_reach(column, metric, reach, limit)
    rows = _filter_valid_vectors(
        table.select(*map(quote, (key, *on, column.name))), column, metric
    )
    tree = _build_packed_tree(rows, key, column, metric, on)
    bundles = bundle_duplicates(rows, key, column, on)
    rows = rows if bundles is None else bundles
    indexed = tree.route(rows, STAY_HOME, written=True).drop(AT_HOME, DETOUR)
    queries = indexed.drop(CELL, MEMBERS)
    if len(tree.levels) >= _LEVELS_WORTH_A_BOUND:
        queries = materialize_with_shuffle_cleanup(
            table.sparkSession,
            _add_distance_bounds,
            indexed.drop(MEMBERS),
            indexed,
            tree,
            metric,
            limit,
        )
        options["max_distance"] = _BOUND

    def search(probes: DataFrame) -> DataFrame:
        return _search(
            probes, split_pack_and_cell(indexed), bundles, key, limit, options
        )

    return _search_in_passes(queries, indexed, tree, probe_config, search)


def approximate_join(
    queries: DataFrame,
    table: DataFrame,
    query_key: str,
    key: str,
    *,
    by: str | VectorColumn | None = None,
    metric: str = DEFAULT_METRIC,
    limit: int = DEFAULT_LIMIT,
    on: Sequence[str] = (),
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Approximate ``nearest_join`` for two large tables. See ``approximate_neighbors`` for cells and ``reach``."""
    column = resolve_with_dimensions(table, by)
    options = _pack_options(column, metric, on)
    probe_config = _build_reach(column, metric, reach, limit)
    queries = _filter_valid_vectors(queries, column, metric)
    rows = _filter_valid_vectors(table, column, metric)
    tree = _build_packed_tree(rows, key, column, metric, on)
    indexed = tree.route(rows, STAY_HOME, written=True).drop(AT_HOME, DETOUR)

    def search(probes: DataFrame) -> DataFrame:
        return nearest_join(
            probes, split_pack_and_cell(indexed), query_key, key, limit=limit, **options
        ).drop(PACK)

    return _search_in_passes(
        queries, indexed, replace(tree, key=query_key), probe_config, search
    )


def _build_packed_tree(
    rows: DataFrame, key: str, column: VectorColumn, metric: str, on: Sequence[str]
) -> CellTree:
    tree = CellTree.learn(rows, key, column, on, spherical=metric == COSINE)
    return tree.packed(
        int(_PACK_SHARE * block_rows(rows.sparkSession, column.typical_bytes))
    )


def _pack_options(column: VectorColumn, metric: str, on: Sequence[str]) -> dict:
    return {
        "by": column,
        "metric": metric,
        "on": [*on, PACK],
        "visits": (CELLS, CELL),
        "fanned_out": True,
    }


def _search_in_passes(
    asking: DataFrame,
    homes: DataFrame,
    tree: CellTree,
    reach: Reach,
    search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route the queries in ``asking`` to the packs selected by ``reach`` and run ``search`` on them.

    Queries probe more packs in denser tables, so they are processed in passes. Each pass cleans up its
    shuffle files before the next starts, so disk usage scales with table size rather than probe count.
    """
    spark = asking.sparkSession
    num_queries = asking.count()
    pass_size = max(
        num_queries,
        homes.count(),
        _LEAST_BLOCKS_PER_PASS * block_rows(spark, tree.column.typical_bytes),
    )
    num_passes = max(
        1,
        math.ceil(
            num_queries
            * estimate_packs_per_row(tree, asking, num_queries, reach)
            / pass_size
        ),
    )

    def run_pass(pass_index: int) -> DataFrame:
        # Salt the hash, because tiles are partitioned by the unsalted hash of the same key.
        batch = asking.filter(
            f"pmod(xxhash64('pass', {quote(tree.key)}), {num_passes}) = {pass_index}"
        )
        return search(tree.route(batch, reach, written=True, by_pack=True))

    results = [
        materialize_with_shuffle_cleanup(spark, run_pass, pass_index)
        for pass_index in range(1, num_passes)
    ]
    return reduce(DataFrame.union, results, run_pass(0))


def _build_reach(column: VectorColumn, metric: str, reach: float, limit: int) -> Reach:
    require_dense(column)
    if metric not in (COSINE, L2) or reach < 0:
        raise ValueError(
            "Approximate neighbors need the cosine or l2 metric and a reach of 0 or more."
        )
    return Reach(
        reach,
        reach,
        TO_CENTROID,
        cells=_LEAST_CELLS,
        rows=_CANDIDATES_PER_NEIGHBOR * limit,
    )


def _filter_valid_vectors(
    rows: DataFrame, column: VectorColumn, metric: str
) -> DataFrame:
    return rows.filter(
        has_direction(column) if metric == COSINE else is_well_formed(column)
    )


def _route_within_bounds(
    rows: DataFrame,
    key: str,
    column: VectorColumn,
    metric: str,
    on: Sequence[str],
    limit: int,
) -> DataFrame | None:
    """Route each row to every cell that could contain a neighbor, or return None if too few cells are pruned.

    The neighbors in a row's own cell give an upper bound, ``_BOUND``, on the distance to its true
    neighbors. Cells whose boundary lies beyond that bound can be pruned.
    """
    rows, shape = _filter_valid_vectors(rows, column, metric), CellShape(
        block_rows(rows.sparkSession, column.typical_bytes)
    )
    tree = CellTree.learn(
        rows, key, column, on, spherical=metric == COSINE, shape=shape
    )
    indexed = tree.route(rows, STAY_HOME, written=True).drop(AT_HOME, DETOUR)
    radius = sqrt(2 * col(_BOUND)) if metric == COSINE else col(_BOUND)
    sample = _add_distance_bounds(
        sample_trial_rows(indexed, column.typical_bytes),
        indexed,
        tree,
        metric,
        limit,
        QUERIES,
    )
    if (
        estimate_visited_fraction(tree, sample.withColumn("_radius", radius), "_radius")
        > _MOST_VISITED_SHARE
    ):
        return None
    bounded = _add_distance_bounds(indexed, indexed, tree, metric, limit).withColumn(
        "_radius", radius
    )
    return tree.route(bounded, Reach(1, 1, "_radius"), written=True).drop("_radius")


def _add_distance_bounds(
    asking: DataFrame,
    homes: DataFrame,
    tree: CellTree,
    metric: str,
    limit: int,
    small: str | None = None,
) -> DataFrame:
    """Replace each query's cell column with ``_BOUND``, the distance to its ``limit``-th neighbor in that cell."""
    key = tree.key
    candidates = homes.drop(MEMBERS).withColumnRenamed(tree.key, NEIGHBOR)
    options = {
        "by": tree.column,
        "metric": metric,
        "on": [*tree.on, CELL],
        "limit": 1,
        "offset": limit,
        "small": small,
    }
    kth_nearest = nearest_join(
        asking.drop(MEMBERS), candidates, key, NEIGHBOR, **options
    ).select(quote(key), "distance")
    bound_sql = f"coalesce(distance * (1 + 1e-9) + 2e-9, double('Inf')) AS {_BOUND}"
    return (
        asking.join(kth_nearest, key, "left")
        .selectExpr("*", bound_sql)
        .drop(CELL, "distance")
    )


def _search_cells(
    probes: DataFrame, bundles: DataFrame | None, key: str, limit: int, options: dict
) -> DataFrame:
    """Search the rows assigned to each cell for every query that probes it."""
    queries = probes.drop(AT_HOME, DETOUR)
    candidates = probes.filter(AT_HOME).drop(AT_HOME, DETOUR, _BOUND)
    return _search(
        queries,
        candidates,
        bundles,
        key,
        limit,
        options | {"on": [*options["on"], CELL], "fanned_out": True},
    )


def _has_unique_keys(table: DataFrame, key: str) -> bool:
    """Return whether all keys are unique and non-null. If not, neighbor lists must be merged by key across groups."""
    counts = table.groupBy(col(quote(key)).alias("_key")).count()
    return counts.filter("count > 1 OR _key IS NULL").isEmpty()


def _search_in_parts(
    rows: DataFrame,
    bundles: DataFrame | None,
    grid: Grid,
    key: str,
    limit: int,
    options: dict,
) -> DataFrame:
    """Self-join rows with unique keys, without reranking neighbor lists computed entirely within one tile.

    Only the first ``limit + 1`` members of each bundle are searched. Duplicates tie on distance, so the
    last of these is never returned as a neighbor, and the remaining members reuse its neighbor list.
    """
    if bundles is not None:
        rows = bundles.withColumn(key, explode(F.slice(MEMBERS, 1, limit + 1))).drop(
            MEMBERS
        )
    results = (
        _search(rows, rows, None, key, limit, options | {"grid": part})
        for part in grid.parts()
    )
    neighbors = reduce(DataFrame.union, results)
    quoted_key = quote(key)
    if bundles is None:
        return neighbors
    overflow = bundles.filter(f"size({MEMBERS}) > {limit + 1}").selectExpr(
        f"{MEMBERS}[{limit}] AS {quoted_key}",
        f"slice({MEMBERS}, {limit + 1}, size({MEMBERS})) AS {MEMBERS}",
    )
    expanded = neighbors.withColumnRenamed(key, "_bundle").join(
        materialize(get_bundle_memberships(overflow, key)), "_bundle", "left"
    )
    return expanded.selectExpr(
        f"coalesce({quoted_key}, _bundle) AS {quoted_key}", NEIGHBOR, "rank", "distance"
    )


def _search(
    asking: DataFrame,
    rows: DataFrame,
    bundles: DataFrame | None,
    key: str,
    limit: int,
    options: dict,
) -> DataFrame:
    if bundles is None:
        asking = rename_column(asking, key, key)
        candidates = rename_column(rows, key, NEIGHBOR)
        neighbors = nearest_join(
            asking,
            candidates,
            key,
            NEIGHBOR,
            limit=limit,
            exclude=(ExcludeSelf(key, NEIGHBOR),),
            **options,
        )
        return neighbors.select(quote(key), NEIGHBOR, "rank", "distance")
    # Search once per bundle with one extra neighbor, then expand to its members and drop self-matches.
    members = rows.selectExpr(
        "*", f"explode(slice({MEMBERS}, 1, {limit + 1})) AS {NEIGHBOR}"
    ).drop(key, MEMBERS)
    neighbors = nearest_join(
        asking.drop(MEMBERS), members, key, NEIGHBOR, limit=limit + 1, **options
    )
    neighbors = neighbors.withColumnRenamed(key, "_bundle").join(
        get_bundle_memberships(bundles, key), "_bundle"
    )
    neighbors = neighbors.filter(f"{quote(key)} != {NEIGHBOR}").select(
        quote(key), NEIGHBOR, "rank", "distance"
    )
    return top_k(neighbors, [key], ["rank"], limit)
