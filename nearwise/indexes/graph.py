"""An HNSW-style neighbor graph index, split into shards that each fit in one task.

A centroid tree serves as the upper layers: it partitions the rows into lists of about half a shard,
regardless of table size, and any list that is still too large is split further by hash. Each shard has its
own graph and is stored as a single row, so a search traverses the shards of the probed lists in place,
without shuffling the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from nearwise.columns import (
    DEFAULT_METRIC,
    SPARSE,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.indexes.base import (
    CANDIDATES_PER_RESULT,
    LIST_NO,
    SearchIndex,
    SearchOptions,
)
from nearwise.kernels.arrays import to_list_array, run_starts
from nearwise.kernels.graphs import build_neighbor_graph, walk
from nearwise.kernels.spaces import DistanceMeasure, rounded
from nearwise.kernels.tile import Tile
from nearwise.kernels.vectors import decode
from nearwise.plans.cells import (
    AT_HOME,
    CELL,
    DETOUR,
    STAY_HOME,
    CellShape,
    CellTree,
    Reach,
)
from nearwise.plans.grid import TILE, Grid, TileShape
from nearwise.plans.sizing import block_sized_batches, collect_or_materialize
from nearwise.plans.tiles import QUERIES, Pairing
from nearwise.plans.top import top_k
from nearwise.plans.workspace import materialize, temporary_steps

DEFAULT_NEIGHBORS = 16
DEFAULT_CONSTRUCTION_WIDTH = 64
DEFAULT_SEARCH_WIDTH = 40

SHARD = "shard_id"

_SHARDS_PER_TASK = 4
_QUERIES_PER_BATCH = 1024


class GraphIndex(SearchIndex):
    """A stored graph index. Duplicate vectors within a shard share one node.

    A query runs a beam search of width ``ef_search`` on the shards of its ``probes`` nearest lists. By default
    it probes ``3 * sqrt(lists)`` lists, so the fraction of the index scanned decreases as the table grows.
    """

    method = "hnsw"

    @classmethod
    def build(
        cls,
        table: DataFrame,
        path: str,
        key: str,
        *,
        by: str | VectorColumn | None = None,
        metric: str = DEFAULT_METRIC,
        m: int = DEFAULT_NEIGHBORS,
        ef_construction: int = DEFAULT_CONSTRUCTION_WIDTH,
        shard_rows: int = 2048,
    ) -> GraphIndex:
        """Link each node to ``m`` of its ``ef_construction`` nearest neighbors in its shard, and write the index.

        Supports every vector type with any compatible metric. Sparse vectors have no centroids,
        so their shards form a single list.
        """
        column = resolve_with_dimensions(table, by)
        parameters = {
            "m": m,
            "ef_construction": ef_construction,
            "shard_rows": shard_rows,
        }
        index = cls.define(table.sparkSession, path, key, column, metric, **parameters)
        rows, index.settings["lists"] = table.select(quote(key), quote(column.name)), 1
        if column.kind != SPARSE:
            shape = CellShape(
                shard_rows // 2, 2 * shard_rows, f"ceil(2 * _rows / {shard_rows})"
            )
            index.tree = index._store_tree(
                CellTree.learn(
                    rows, key, column, (), spherical=index.directed, shape=shape
                )
            )
            index.settings["lists"] = math.ceil(2 * max(1, rows.count()) / shard_rows)
        sqrt_lists = math.ceil(math.sqrt(index.settings["lists"]))
        with temporary_steps():
            index.publish(
                index._linked(materialize(index._listed(rows))),
                f"pmod({LIST_NO}, {2 * sqrt_lists})",
            )
        return index

    @cached_property
    def tree(self) -> CellTree:
        return self._stored_tree()

    @temporary_steps()
    def update(self, changes: DataFrame, *, batch: int | None = None) -> None:
        """Upsert one row per key without retraining the centroids. Rows without an indexable vector are deleted.

        Only shards that contain a changed key are rebuilt. Shards that are at most half full are also compacted
        when their list gains rows, so that frequent small updates do not accumulate small shards.
        """
        key = quote(self.key)
        vector = quote(self.column.name)
        upserts = materialize(self._listed(changes.select(key, vector)))
        keys = self.entries().selectExpr(LIST_NO, SHARD, "flatten(members) AS _keys")
        stale = keys.selectExpr(LIST_NO, SHARD, f"explode(_keys) AS {key}").join(
            changes, self.key, "left_semi"
        )
        small_shards = keys.filter(
            f"2 * size(_keys) <= {self.parameters['shard_rows']}"
        )
        to_compact = small_shards.join(
            upserts.select(LIST_NO).distinct(), LIST_NO, "left_semi"
        )
        to_rebuild = materialize(
            stale.select(LIST_NO, SHARD)
            .union(to_compact.select(LIST_NO, SHARD))
            .distinct()
        )

        partitions = self.table.partitions_of(
            to_rebuild.select(LIST_NO).union(upserts.select(LIST_NO))
        )
        shards = self.table.read(partitions=partitions)
        unchanged = self._rows_of(shards.join(to_rebuild, SHARD, "left_semi")).join(
            changes, self.key, "left_anti"
        )
        rebuilt = self._linked(materialize(upserts.unionByName(unchanged)))
        self.table.rewrite(
            rebuilt.unionByName(shards.join(to_rebuild, SHARD, "left_anti")),
            partitions,
            batch=batch,
        )

    def vectors(self) -> DataFrame:
        return self._rows_of(self.entries()).drop(LIST_NO)

    def visits(
        self, queries: DataFrame, query_key: str, probes: int | None = None
    ) -> DataFrame:
        """Return one row per query and list to probe, with its ``list_no``."""
        probe_config = Reach(
            probes=probes or math.ceil(3 * math.sqrt(self.settings["lists"]))
        )
        routed = replace(self.tree, key=query_key).route(queries, probe_config)
        return routed.drop(AT_HOME, DETOUR).withColumnRenamed(CELL, LIST_NO)

    def nodes(self) -> DataFrame:
        """Return one row per indexed key, with its list, its shard and the first key of each neighbor node."""
        neighbor_ids = (
            "transform(neighbors, near -> transform(near, node -> members[node][0]))"
        )
        return (
            self.entries()
            .selectExpr(
                LIST_NO,
                SHARD,
                f"inline(arrays_zip(members, {neighbor_ids})) AS (keys, neighbor_ids)",
            )
            .selectExpr(
                f"explode(keys) AS {quote(self.key)}", LIST_NO, SHARD, "neighbor_ids"
            )
        )

    def _find(
        self,
        queries: DataFrame,
        query_key: str,
        options: SearchOptions,
        probes: int | None = None,
        ef_search: int = DEFAULT_SEARCH_WIDTH,
    ) -> DataFrame:
        if options.depth is None:
            raise ValueError("A graph index needs a limit.")
        k = (
            options.depth
            if options.where is None
            else max(CANDIDATES_PER_RESULT * options.depth, ef_search)
        )
        routed = collect_or_materialize(
            self.visits(queries, query_key, probes), self.column.typical_bytes
        )
        scored = self._walk(
            routed,
            self.table.lookup(routed.select(LIST_NO)),
            query_key,
            k,
            max(k, ef_search),
        )
        candidates = top_k(scored, [query_key], ["distance", quote(self.key)], k)
        # Each row is an entire shard, so a default-sized batch would hold most of a task's input.
        with block_sized_batches(self.spark):
            return self._pages_from(
                candidates, queries, query_key, options, last="false"
            )

    def _rows_of(self, shards: DataFrame) -> DataFrame:
        vector = quote(self.column.name)
        nodes = shards.selectExpr(
            LIST_NO, f"inline(arrays_zip(members, vectors)) AS (_keys, {vector})"
        )
        return nodes.selectExpr(LIST_NO, f"explode(_keys) AS {quote(self.key)}", vector)

    def _walk(
        self,
        routed_queries: DataFrame,
        shards: DataFrame,
        query_key: str,
        k: int,
        width: int,
    ) -> DataFrame:
        """Run a beam search of the given ``width`` on each probed shard and return its top ``k`` rows, unranked."""
        key_type = shards.schema["members"].dataType.elementType.elementType
        schema = routed_queries.drop(self.column.name, LIST_NO).schema.add(
            self.key, key_type
        )
        schema = schema.add("rank", IntegerType()).add("distance", DoubleType())
        measure = DistanceMeasure(self.column.name, self.column, self.metric)
        join_sides = Pairing(
            routed_queries,
            shards,
            [query_key],
            SHARD,
            row_bytes=self.parameters["shard_rows"] * self.column.typical_bytes,
            query_bytes=self.column.typical_bytes,
            on=[LIST_NO],
            small=QUERIES,
        )
        return join_sides.visit(
            partial(_search_shards, measure, self.key, k, width), schema
        ).frame

    def _listed(self, rows: DataFrame) -> DataFrame:
        """Assign each indexable row to a list."""
        routed = self.tree.route(rows.filter(self.indexable), STAY_HOME)
        return routed.drop(AT_HOME, DETOUR).withColumnRenamed(CELL, LIST_NO)

    def _linked(self, rows: DataFrame) -> DataFrame:
        """Build shards, one row each, from rows assigned to lists. Shard IDs are unique across table versions."""
        key = self.key
        degree = self.parameters["m"]
        width = self.parameters["ef_construction"]
        measure = DistanceMeasure(self.column.name, self.column, self.metric)
        schema = (
            StructType()
            .add(LIST_NO, LongType())
            .add(SHARD, LongType())
            .add("members", ArrayType(ArrayType(rows.schema[key].dataType)))
            .add("vectors", ArrayType(rows.schema[self.column.name].dataType))
            .add("neighbors", ArrayType(ArrayType(IntegerType())))
        )

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, measure, key, degree, width)

        grid = Grid.measure(
            rows.limit(0), rows, [LIST_NO], TileShape(1, self.parameters["shard_rows"])
        )
        grouped = (
            grid.place_rows(rows, [key])
            .repartition(grid.tasks(self.spark, _SHARDS_PER_TASK), TILE)
            .groupBy(TILE)
        )
        shards = grouped.applyInArrow(build_shard, schema.toNullable())
        return shards.withColumn(SHARD, xxhash64(SHARD, lit(self.table.version + 1)))


def _build_shard(
    rows: pa.Table, measure: DistanceMeasure, key: str, degree: int, width: int
) -> pa.Table:
    """Build a shard as one row. Nodes are permuted with a fixed seed so that the first ones are a random sample."""
    rows = rows.sort_by(key)
    vectors = decode(rows[measure.column.name], measure.column)
    sort_keys = np.random.default_rng(0).permutation(len(rows))[vectors.copy_codes]
    order = np.argsort(sort_keys, kind="stable")
    rows = rows.take(order).combine_chunks()
    offsets = np.flatnonzero(run_starts(sort_keys[order]))
    distinct = vectors.take(order[offsets])
    nodes = {
        "members": pa.ListArray.from_arrays(
            np.r_[offsets, len(rows)].astype(np.int32), rows[key].chunk(0)
        ),
        "vectors": rows[measure.column.name].chunk(0).take(offsets),
        "neighbors": to_list_array(
            build_neighbor_graph(
                measure.space(distinct, distinct), len(offsets), degree, width
            )
        ),
    }
    shard_columns = {
        name: pa.ListArray.from_arrays([0, len(offsets)], values)
        for name, values in nodes.items()
    }
    return pa.table({LIST_NO: rows[LIST_NO][:1], SHARD: rows[TILE][:1]} | shard_columns)


def _search_shards(
    measure: DistanceMeasure, key: str, limit: int, width: int, tile: Tile
) -> Iterator[pa.Table]:
    # Filter to this tile's few lists first: the broadcast query-list pairs span the whole index and grow with it.
    tile = replace(
        tile,
        queries=tile.queries.filter(
            pc.is_in(tile.queries[LIST_NO], tile.rows[LIST_NO])
        ),
    )
    query_lists, shard_lists = tile.groups
    queries = decode(tile.queries[measure.query_column], measure.column)
    for shard_idx, shard_list in enumerate(shard_lists):
        members, vectors, edges = (
            tile.rows[name][shard_idx].values
            for name in ("members", "vectors", "neighbors")
        )
        nodes = decode(vectors, measure.column)
        neighbors = edges.flatten().to_numpy().reshape(len(edges), len(edges[0]))
        query_indices = np.flatnonzero(query_lists == shard_list)
        for start in range(0, len(query_indices), _QUERIES_PER_BATCH):
            batch_indices = query_indices[start : start + _QUERIES_PER_BATCH]
            space = measure.space(queries.take(batch_indices), nodes)
            candidates, distances = walk(space, len(batch_indices), neighbors, width)
            distances = rounded(distances)
            cutoff = distances[:, :limit].max(axis=1, keepdims=True, initial=-np.inf)
            query_idx, beam_idx = np.nonzero(distances <= cutoff)
            keys = pc.list_slice(members, 0, max(limit, 1)).take(
                candidates[query_idx, beam_idx]
            )
            parents = pc.list_parent_indices(keys).to_numpy()
            results = tile.queries.drop_columns(measure.query_column).take(
                batch_indices[query_idx[parents]]
            )
            yield results.append_column(key, keys.flatten()).append_column(
                "distance", [distances[query_idx, beam_idx][parents]]
            )
