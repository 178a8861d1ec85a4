"""An index for searches scoped to a group of rows, such as a tenant.

Rows are hash-partitioned by group, so a batch of requests reads only its groups' partitions. A group
of dense or bit vectors is also clustered into cells with their own centroids, and a request probes the
nearest cells. Sparse vectors have no centroids and are scored using their group's postings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from nearwise.columns import (
    DEFAULT_METRIC,
    SPARSE,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.indexes.base import StoredIndex
from nearwise.plans.cells import (
    AT_HOME,
    CELL,
    DETOUR,
    STAY_HOME,
    TO_CENTROID,
    CellShape,
    CellTree,
    Reach,
)
from nearwise.plans.sizing import prepare_lookup
from nearwise.plans.workspace import materialize
from nearwise.sources.tables import hash_partitions

DEFAULT_PROBE_CONFIG = Reach(0.3, 0.3, TO_CENTROID, cells=3, rows=256)

# ``search_fn(requests, rows, join_keys)`` ranks, for each request, the rows in its group that match on ``join_keys``.
SearchFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class GroupIndex(StoredIndex):
    """A per-group index that stores all rows and columns of the table, including rows without an indexable vector."""

    method = "groups"

    @classmethod
    def build(
        cls,
        table: DataFrame,
        path: str,
        key: str,
        *,
        by: str | VectorColumn | None = None,
        metric: str = DEFAULT_METRIC,
        group: str = "tenant_id",
    ) -> GroupIndex:
        column = resolve_with_dimensions(table, by)
        index = cls.define(table.sparkSession, path, key, column, metric, group=group)
        if column.kind != SPARSE:
            shape = CellShape(whole_rows=DEFAULT_PROBE_CONFIG.rows // 2)
            tree = CellTree.learn(
                table, key, column, [group], spherical=index.directed, shape=shape
            )
            index.tree = index._store_tree(tree)
        partition_by = hash_partitions(
            index.spark, [group], table.count() * column.typical_bytes
        )
        index.publish(
            index.tree.route(table, STAY_HOME).drop(AT_HOME, DETOUR), partition_by
        )
        return index

    @cached_property
    def tree(self) -> CellTree:
        return self._stored_tree([self.parameters["group"]])

    def serve(
        self,
        requests: DataFrame,
        query_column: str,
        search_fn: SearchFunction,
        probe_config: Reach = DEFAULT_PROBE_CONFIG,
    ) -> DataFrame:
        """Return a page of results for each request.

        Requests need ``request_id``, ``row_limit``, ``row_offset`` and a query vector in ``query_column``.
        If the nearest cells do not fill a page, the request falls back to scanning its whole group, so it
        returns as many rows as an exact search would, regardless of filters and thresholds.
        """
        rows = self.table.lookup(requests.select(quote(self.parameters["group"])))
        tree = replace(
            self.tree, key="request_id", column=self.column.named(query_column)
        )
        if not tree.levels:
            return search_fn(requests, rows, ())
        pages = materialize(
            search_fn(tree.route(requests, probe_config, written=True), rows, [CELL])
        )
        last_ranks = tree.in_cut_groups(requests).selectExpr(
            "request_id", "bigint(row_limit) + row_offset AS rank"
        )
        incomplete = prepare_lookup(
            last_ranks.join(pages, ["request_id", "rank"], "left_anti").select(
                "request_id"
            )
        )
        if incomplete is None:
            return pages
        fallback_pages = search_fn(
            requests.join(incomplete, "request_id", "left_semi"), rows, ()
        )
        return pages.join(incomplete, "request_id", "left_anti").unionByName(
            fallback_pages
        )
