"""Hierarchical k-means partitioning of vector groups into cells of nearby vectors.

A join then compares only vectors assigned to the same cell, plus those replicated from neighboring
cells. Each group has its own centroids, trained on all of its rows. Oversized cells are split
recursively, so the cost of assigning a vector to a cell is logarithmic in the group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import groupby, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, pmod, shiftright
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from nearwise.columns import DENSE, VectorColumn, quote
from nearwise.functions.validity import has_direction, is_well_formed
from nearwise.kernels.arrays import (
    indices_sorted_by_group,
    iter_matching_slices,
    row_dot_products,
    run_starts,
    normalize_rows,
)
from nearwise.kernels.kmeans import squared_distances
from nearwise.kernels.tile import Tile
from nearwise.kernels.vectors import decode
from nearwise.plans.centroids import group_centroids
from nearwise.plans.grid import hash_sql
from nearwise.plans.sizing import (
    collect_if_small,
    localize_if_small,
    create_local_frame,
    prepare_lookup,
    collect_or_materialize,
)
from nearwise.plans.tiles import TABLE, Pairing
from nearwise.plans.top import top_k
from nearwise.plans.workspace import materialize

_STOP = CELL, AT_HOME, DETOUR = ("_cell", "_at_home", "_detour")
PACK, CELLS = "_pack", "_cells"
TO_CENTROID = "_to_centroid"

# A larger fan-out would make routing a vector more expensive than adding another level.
_CHILD_BITS = 8
_FAN_OUT = 1 << _CHILD_BITS
_GAPS_PER_SLAB = 1 << 18
_ROUTES_PER_SLAB = 4096


@dataclass(frozen=True)
class CellShape:
    """Thresholds and fan-out for splitting groups. Independent of memory settings, so those cannot affect results.

    A group with more than ``whole_rows`` rows is split into at most 256 cells, as given by the SQL expression
    ``children`` over its ``_rows``. Cells with more than ``cell_rows`` rows are split recursively by the same rule.
    """

    whole_rows: int = 64
    cell_rows: int = 8192
    children: str = "ceil(sqrt(_rows) / 4)"


@dataclass(frozen=True)
class Reach:
    """Settings that control which cells a vector visits in addition to its primary cell.

    A vector visits cells whose boundary is within ``from_home`` when descending from its primary cell, or
    within ``abroad`` when descending from any other cell. Both margins are absolute distances, or multiples
    of the routed table's column named by ``unit``. With ``TO_CENTROID``, they are instead the fraction by which
    the squared distance to a cell's centroid may exceed that to the nearest centroid. This gives no distance
    guarantee, but finds the most neighbors per visit. The vector also visits the nearest cells until it has
    covered at least ``cells`` cells and about ``rows`` rows.

    If ``probes`` is set, it visits only that many cells, chosen by nearest centroid.
    """

    from_home: float = -1.0
    abroad: float = -1.0
    unit: str | None = None
    cells: int = 1
    rows: int = 0
    probes: int | None = None


STAY_HOME = Reach()


@dataclass(frozen=True)
class CellTree:
    """A k-means tree with one centroid table per level. With ``spherical``, vectors are assigned by direction only."""

    key: str
    column: VectorColumn
    on: tuple[str, ...]
    spherical: bool
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def learn(
        cls,
        table: DataFrame,
        key: str,
        column: VectorColumn,
        on: Sequence[str],
        *,
        spherical: bool,
        shape: CellShape = CellShape(),
    ) -> CellTree:
        """Train cell centroids for each group in a table of dense or bit vectors."""
        tree = cls(key, column, tuple(on), spherical)
        table = table.select(*map(quote, dict.fromkeys((key, *on, column.name))))
        sizes = (
            tree.route(table, STAY_HOME).groupBy(CELL).agg(F.count("*").alias("_rows"))
        )
        oversized = sizes.filter(f"_rows > {shape.whole_rows}")
        rows_read = 0
        is_valid = has_direction(column) if spherical else is_well_formed(column)
        while (oversized := prepare_lookup(oversized)) is not None:
            max_rows, remaining_rows = oversized.agg(
                F.max("_rows"), F.sum("_rows")
            ).first()
            # Rows with invalid vectors would all be assigned to one cell without counting toward its weight.
            assigned = tree.route(
                table.filter(is_valid) if tree.levels else table, STAY_HOME
            ).join(oversized, CELL)
            rows_read = max(rows_read, remaining_rows)
            if 2 * remaining_rows < rows_read:
                assigned = materialize(assigned)
                rows_read = remaining_rows
                table = assigned.select(*map(quote, table.columns))
            assigned = assigned.withColumn(
                "_centroids", expr(f"least({_FAN_OUT}, {shape.children})")
            )
            level = group_centroids(
                assigned, CELL, key, column, spherical=spherical, most_rows=max_rows
            )
            level = level.selectExpr(
                CELL, f"xxhash64({CELL}, number) AS child", "centroid", "weight"
            )
            tree = replace(
                tree,
                levels=(
                    *tree.levels,
                    collect_or_materialize(level, tree._centroid_bytes),
                ),
            )
            # A child with no siblings contains only duplicate vectors and cannot be split further.
            children = tree.levels[-1].selectExpr(
                "child", "bigint(weight)", f"count(*) OVER (PARTITION BY {CELL})"
            )
            children = children.toDF(CELL, "_rows", "_brood")
            oversized = children.filter(
                f"_rows > {shape.cell_rows} AND _brood > 1"
            ).drop("_brood")
        return tree

    def stacked(self) -> DataFrame:
        """Union the centroids of all levels into one DataFrame for storage. Requires at least one level."""
        return reduce(
            DataFrame.union,
            (level.withColumn("level", lit(i)) for i, level in enumerate(self.levels)),
        )

    def with_stacked(self, stacked: DataFrame, depth: int) -> CellTree:
        """Return a copy of this tree with its levels loaded from a stored centroid table."""
        levels = (stacked.filter(f"level = {i}").drop("level") for i in range(depth))
        return replace(
            self,
            levels=tuple(
                localize_if_small(level, self._centroid_bytes) for level in levels
            ),
        )

    def packed(self, pack_rows: int) -> CellTree:
        """Return a copy with new cell IDs that group nearby siblings into packs of up to about ``pack_rows`` rows."""
        column = VectorColumn("centroid", DENSE, self.column.dimensions)
        levels = []

        def assign_labels(siblings: pa.Table) -> pa.Table:
            return _assign_pack_labels(siblings, column, pack_rows)

        for level, next_level in zip_longest(self.levels, self.levels[1:]):
            split_cells = (
                (level.limit(0) if next_level is None else next_level)
                .selectExpr(f"{CELL} AS child", "true AS _cut")
                .distinct()
            )
            schema = StructType(
                [*level.schema, StructField("label", LongType())]
            ).toNullable()
            labeled = (
                level.join(split_cells, "child", "left")
                .groupBy(CELL)
                .applyInArrow(assign_labels, schema)
            )
            levels.append(collect_or_materialize(labeled, self._centroid_bytes))
        return replace(self, levels=tuple(levels))

    def route(
        self,
        table: DataFrame,
        reach: Reach,
        *,
        written: bool = False,
        by_pack: bool = False,
    ) -> DataFrame:
        """Assign each row to its primary cell and replicate it to every other cell within ``reach``.

        Adds ``CELL``, ``AT_HOME`` (true for the primary cell) and ``DETOUR`` (the margin needed to visit the cell).
        With ``written``, the routes are materialized before rows are replicated. With ``by_pack``, rows are
        replicated per ``PACK`` instead, and ``CELLS`` lists the cells visited in that pack, as numbered by
        ``split_pack_and_cell``.
        """
        assigned = table.selectExpr(
            "*",
            f"{hash_sql(self.on)} AS {CELL}",
            f"true AS {AT_HOME}",
            f"0D AS {DETOUR}",
        )
        grouped = (
            split_pack_and_cell(assigned).withColumn(CELLS, array(CELL)).drop(*_STOP)
        )
        if by_pack and not self.levels:
            return grouped
        collect_visits = _collect_cell_visits
        visit_schema = assigned.select(*_STOP).schema
        sizes = {
            "row_bytes": self._centroid_bytes,
            "query_bytes": self.column.typical_bytes,
        }
        steps = self.levels if reach.probes else self._legs
        for step in steps:
            if by_pack and step is steps[-1]:
                collect_visits = _collect_pack_visits
                visit_schema = grouped.select(PACK, CELLS).schema
            schema = StructType(
                [*table.schema, StructField("_stops", ArrayType(visit_schema))]
            )
            join_sides = Pairing(
                assigned,
                step,
                [self.key],
                CELL,
                on=[CELL],
                small=TABLE,
                whole_groups=True,
                **sizes,
            )
            routes = join_sides.visit(
                partial(_descend, self.column, self.spherical, reach, collect_visits),
                schema,
            ).frame
            if written and step is steps[-1]:
                routes = materialize(routes)
            assigned = routes.selectExpr("*", "inline(_stops)").drop("_stops")
            if reach.probes and step is not steps[0]:
                assigned = top_k(
                    assigned, [self.key], [DETOUR, CELL], reach.probes, "_probe"
                ).drop("_probe")
        return assigned

    def in_cut_groups(self, table: DataFrame) -> DataFrame:
        """Return the rows whose group was split into cells. Only these rows can miss a match."""
        if not self.levels:
            return table.limit(0)
        return table.join(
            self.levels[0].select(CELL),
            expr(f"{hash_sql(self.on)} = {CELL}"),
            "left_semi",
        )

    @cached_property
    def _legs(self) -> list[DataFrame]:
        """The centroid table for each routing step.

        Consecutive small levels are merged because each step needs its own Python worker per task.
        """
        steps = []
        collected = [
            (level, collect_if_small(level, self._centroid_bytes))
            for level in self.levels
        ]
        for is_small, run in groupby(collected, lambda pair: pair[1] is not None):
            levels, arrow_tables = zip(*run)
            if is_small and len(levels) > 1:
                levels = [
                    create_local_frame(
                        levels[0].sparkSession,
                        pa.concat_tables(arrow_tables, promote_options="default"),
                    )
                ]
            steps += levels
        return steps

    @property
    def _centroid_bytes(self) -> int:
        return 8 * self.column.dimensions + 32


def split_pack_and_cell(df: DataFrame) -> DataFrame:
    """Split each ``CELL`` ID from a packed tree into its ``PACK`` ID and the cell number within that pack."""
    cell_number = pmod(CELL, lit(_FAN_OUT)).cast("short")
    return df.withColumns({PACK: shiftright(CELL, _CHILD_BITS), CELL: cell_number})


def _assign_pack_labels(
    siblings: pa.Table, column: VectorColumn, pack_rows: int
) -> pa.Table:
    """Greedily merge sibling leaf cells, nearest first, into packs of up to ``pack_rows`` rows.

    The high bits of each ``label`` hold the pack ID.
    """
    siblings = siblings.sort_by("child")
    labels = siblings["child"].to_numpy().copy()
    leaves = np.flatnonzero(siblings["_cut"].is_null().to_numpy())
    centroids = decode(siblings["centroid"], column).matrix[leaves]
    pack_sizes = siblings["weight"].to_numpy()[leaves]
    packs = np.arange(len(leaves))
    pairs = np.triu_indices(len(leaves), 1)
    for left, right in np.column_stack(pairs)[
        squared_distances(centroids, centroids)[pairs].argsort()
    ].tolist():
        left, right = packs[left], packs[right]
        if left != right and pack_sizes[left] + pack_sizes[right] <= pack_rows:
            pack_sizes[left] += pack_sizes[right]
            packs[packs == right] = left
    labels[leaves] = labels[leaves[packs]] >> _CHILD_BITS << _CHILD_BITS | np.arange(
        len(leaves)
    )
    return siblings.drop_columns("_cut").append_column("label", [labels])


class _CellVisits(NamedTuple):
    """Parallel arrays with one entry per (vector, visited cell) pair. ``owner`` is the vector's row index."""

    owner: np.ndarray
    cell: np.ndarray
    at_home: np.ndarray
    detour: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _CellVisits:
        return _CellVisits(*(field[indexer] for field in self))

    @staticmethod
    def joined(parts: Sequence[_CellVisits]) -> _CellVisits:
        return _CellVisits(*map(np.concatenate, zip(*parts)))


def _descend(
    column: VectorColumn, spherical: bool, reach: Reach, listing: Callable, tile: Tile
) -> Iterator[pa.Table]:
    """Route a tile's vectors as far down the tree as its centroids allow, appending the visits as ``_stops``."""
    children = np.unique(tile.rows["child"].to_numpy(), return_index=True)[1]
    children = children[tile.rows[CELL].to_numpy()[children].argsort(kind="stable")]
    id_column = "label" if "label" in tile.rows.column_names else "child"
    parents, child_cells, weights = (
        tile.rows[name].to_numpy()[children] for name in (CELL, id_column, "weight")
    )
    # Read centroids in place: their number grows with the table, and they are always well-formed.
    centroids = (
        pc.list_flatten(tile.rows["centroid"])
        .to_numpy()
        .reshape(len(tile.rows), column.dimensions)
    )

    for start in range(0, len(tile.queries), _ROUTES_PER_SLAB):
        queries = tile.queries.slice(start, _ROUTES_PER_SLAB)
        vectors = decode(queries[column.name], column).matrix
        vectors = normalize_rows(vectors) if spherical else vectors.astype(np.float64)
        scales = (
            np.ones(len(queries))
            if reach.unit in (None, TO_CENTROID)
            else queries[reach.unit].to_numpy()
        )
        visits = _CellVisits(
            np.arange(len(queries)), *(queries[name].to_numpy() for name in _STOP)
        )
        finished = []
        while (has_children := np.isin(visits.cell, parents)).any():
            finished.append(visits.take(~has_children))
            visits = visits.take(indices_sorted_by_group(has_children, visits.cell))
            next_visits = []
            for visit_slice, child_slice in iter_matching_slices(
                visits.cell, parents, _GAPS_PER_SLAB
            ):
                batch = visits.take(visit_slice)
                points = vectors[batch.owner]
                batch_scales = scales[batch.owner]
                child_visits = _descend_to_children(
                    reach,
                    batch,
                    points,
                    batch_scales,
                    centroids[children[child_slice]],
                    weights[child_slice],
                )
                next_visits.append(
                    child_visits._replace(
                        cell=child_cells[child_slice][child_visits.cell]
                    )
                )
            visits = _CellVisits.joined(next_visits)
        yield queries.append_column(
            "_stops", listing(_CellVisits.joined([*finished, visits]), len(queries))
        )


def _descend_to_children(
    reach: Reach,
    stops: _CellVisits,
    points: np.ndarray,
    scales: np.ndarray,
    centroids: np.ndarray,
    weights: np.ndarray,
) -> _CellVisits:
    """Expand the visits to one cell into visits to its children, identified by their index in ``centroids``."""
    sq_distances = squared_distances(points, centroids)
    nearest = sq_distances.argmin(axis=1)
    if reach == STAY_HOME:
        return stops._replace(cell=nearest)
    if reach.probes:
        margins = sq_distances
        visited = (
            _weight_of_nearer_cells(sq_distances, np.ones(len(centroids)))
            < reach.probes
        )
    else:
        margins = (
            _compute_cell_margins(
                sq_distances, points, centroids, relative=reach.unit == TO_CENTROID
            )
            / scales[:, None]
        )
        visited = (
            margins <= np.where(stops.at_home, reach.from_home, reach.abroad)[:, None]
        )
        margins = np.maximum(margins, stops.detour[:, None])
    if reach.cells > 1 or reach.rows:
        primary_sq_distances = sq_distances[stops.at_home]
        within_min_cells = (
            _weight_of_nearer_cells(primary_sq_distances, np.ones(len(centroids)))
            < reach.cells
        )
        visited[stops.at_home] |= within_min_cells | (
            _weight_of_nearer_cells(primary_sq_distances, weights) < reach.rows
        )
    visited[np.arange(len(nearest)), nearest] = True
    point, child = np.nonzero(visited)
    return _CellVisits(
        stops.owner[point],
        child,
        stops.at_home[point] & (child == nearest[point]),
        margins[point, child],
    )


def _collect_cell_visits(stops: _CellVisits, count: int) -> pa.ListArray:
    """Return the list of cell visits for each of ``count`` vectors."""
    row_idx, *fields = stops.take(np.argsort(stops.owner, kind="stable"))
    offsets = row_idx.searchsorted(np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, _STOP))


def _collect_pack_visits(stops: _CellVisits, count: int) -> pa.ListArray:
    """Return the list of packs for each of ``count`` vectors, with the cell numbers visited in each pack."""
    order = np.lexsort((stops.cell, stops.owner))
    row_idx, packs, cell_numbers = stops.owner[order], *np.divmod(
        stops.cell[order], _FAN_OUT
    )
    starts = np.flatnonzero(run_starts(row_idx, packs))
    cells = pa.ListArray.from_arrays(
        np.r_[starts, len(order)].astype(np.int32), cell_numbers.astype(np.int16)
    )
    offsets = row_idx[starts].searchsorted(np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([packs[starts], cells], (PACK, CELLS))
    )


def _weight_of_nearer_cells(
    sq_distances: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each point and cell, return the total weight of the cells whose centroids are nearer to the point."""
    order = sq_distances.argsort(axis=1, kind="stable")
    nearer_weights = np.empty_like(sq_distances)
    np.put_along_axis(
        nearer_weights, order, weights[order].cumsum(axis=1) - weights[order], axis=1
    )
    return nearer_weights


def _compute_cell_margins(
    sq_distances: np.ndarray,
    points: np.ndarray,
    centroids: np.ndarray,
    *,
    relative: bool,
) -> np.ndarray:
    """Return each point's distance to the boundary between its nearest cell and every other cell.

    A boundary is the hyperplane halfway between two centroids. If ``relative``, return the fraction by which
    the squared distance to each centroid exceeds the minimum instead. A floating-point tolerance is
    subtracted so that margins are never overestimated.
    """
    nearest = sq_distances.argmin(axis=1)
    min_sq_distance = sq_distances.min(axis=1, keepdims=True)
    sq_norms = row_dot_products(centroids, centroids)
    tolerance = (
        1e-12
        * ((row_dot_products(points, points) + sq_norms[nearest])[:, None] + sq_norms)
        + 1e-300
    )
    excess = (sq_distances - min_sq_distance - tolerance).clip(0)
    if relative:
        return excess / (min_sq_distance.clip(0) + tolerance)
    return excess / (
        2
        * np.sqrt(squared_distances(centroids, centroids)[nearest].clip(0) + tolerance)
    )
