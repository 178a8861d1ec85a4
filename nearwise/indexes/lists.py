"""An inverted file (IVF) index. Rows are partitioned by nearest centroid, so a search scans only a few lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from nearwise.columns import (
    COSINE,
    DEFAULT_LIMIT,
    DEFAULT_METRIC,
    L1,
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
from nearwise.operators.clustering import assign, refine, seed_centroids
from nearwise.operators.joins import nearest_join
from nearwise.plans.sizing import localize_if_small, collect_or_materialize
from nearwise.plans.tiles import QUERIES, TABLE
from nearwise.plans.workspace import materialize, temporary_steps

DEFAULT_LISTS = 100
DEFAULT_PROBES = 10


class ListIndex(SearchIndex):
    """A stored IVF index. Its entries include all columns of the indexed table, with one partition per list.

    A search scans the ``probes`` lists nearest to each query; probing all lists gives exact results. A
    filtered query with too few candidates probes additional lists. Their number is derived from the
    count of matching rows per list, which is computed without reading vectors.
    """

    method = "ivfflat"

    @classmethod
    def build(
        cls,
        table: DataFrame,
        path: str,
        key: str,
        *,
        by: str | VectorColumn | None = None,
        metric: str = DEFAULT_METRIC,
        lists: int = DEFAULT_LISTS,
        tolerance: float = 0.03,
    ) -> ListIndex:
        """Train ``lists`` centroids on all rows and write the index.

        The centroids are refined until an iteration reduces the total distance by less than the relative
        ``tolerance``. An existing index at ``path`` stays in use until the new one is complete.
        """
        column = resolve_with_dimensions(table, by)
        if metric == L1 or column.kind == SPARSE:
            raise ValueError(
                "A list index supports neither the l1 metric nor sparse columns."
            )
        index = cls.define(table.sparkSession, path, key, column, metric, lists=lists)
        index._learn_lists(table.select(quote(key), quote(column.name)), tolerance)
        index.publish(index._placed(table), LIST_NO)
        return index

    @cached_property
    def centroids(self) -> DataFrame:
        """The centroids for the published entries, even if a later build has written a newer version."""
        stored = self.centroid_table.read(self.settings["centroid_version"])
        return localize_if_small(
            stored.select(LIST_NO, quote(self.column.name)),
            2 * self.column.typical_bytes,
        )

    @temporary_steps()
    def update(self, changes: DataFrame, *, batch: int | None = None) -> None:
        """Upsert one row per key without retraining the centroids. Rows without an indexable vector are deleted.

        Only the affected lists are rewritten. Columns missing from ``changes`` are set to null.
        """
        changed_keys = changes.select(quote(self.key))
        upserts = materialize(self._placed(changes))
        stale = self.entries().join(changed_keys, self.key, "left_semi")
        partitions = self.table.partitions_of(
            stale.select(LIST_NO).union(upserts.select(LIST_NO))
        )
        unchanged = self.table.read(partitions=partitions).join(
            changed_keys, self.key, "left_anti"
        )
        self.table.rewrite(
            unchanged.unionByName(upserts, allowMissingColumns=True),
            partitions,
            batch=batch,
        )

    def vectors(self) -> DataFrame:
        return self.entries().select(quote(self.key), quote(self.column.name))

    def describe(self) -> DataFrame:
        """Return the ``centroid``, ``n_rows`` and ``mean_distance`` to the centroid for each non-empty list."""
        list_stats = (
            self.entries()
            .groupBy(LIST_NO)
            .agg(
                count("*").alias("n_rows"),
                avg("centroid_distance").alias("mean_distance"),
            )
        )
        return self.centroids.withColumnRenamed(self.column.name, "centroid").join(
            list_stats, LIST_NO
        )

    def recall_curve(
        self,
        queries: DataFrame,
        query_key: str,
        probes: Sequence[int],
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return ``n_queries``, mean ``recall`` and mean ``scanned_share`` of rows for each value in ``probes``.

        A single exact search identifies the lists that contain the true neighbors. Every point on the
        curve is derived from that result without searching again.
        """
        rows = self.entries().select(LIST_NO, quote(self.key), quote(self.column.name))
        exact = nearest_join(
            queries,
            rows,
            query_key,
            self.key,
            by=self.column,
            metric=self.metric,
            limit=limit,
        )
        hits = exact.groupBy(quote(query_key), LIST_NO).agg(count("*").alias("hits"))
        probes_expr = f"explode(array({', '.join(map(str, probes))})) AS probes"
        ranked_lists = self._ranked_lists(queries, query_key, rows).join(
            hits, [query_key, LIST_NO], "left"
        )
        # All queries have the same result and row counts, so the ratio of the totals equals the mean per-query ratio.
        ratio_template = "coalesce(try_divide(sum(IF(probe <= probes, coalesce({0}, 0), 0)), sum({0})), 1) AS {1}"
        # Union with the probe counts so that each has an output row even if there are no valid queries.
        return (
            ranked_lists.selectExpr("*", probes_expr)
            .unionByName(
                self.spark.sql(f"SELECT {probes_expr}"), allowMissingColumns=True
            )
            .groupBy("probes")
            .agg(
                expr("count_if(probe = 1) AS n_queries"),
                expr(ratio_template.format("hits", "recall")),
                expr(ratio_template.format("list_size", "scanned_share")),
            )
        )

    def _find(
        self,
        queries: DataFrame,
        query_key: str,
        options: SearchOptions,
        probes: int = DEFAULT_PROBES,
    ) -> DataFrame:
        def apply_filter(entries: DataFrame) -> DataFrame:
            if options.where is None:
                return entries
            if options.table is None:
                return entries.filter(options.where)
            return entries.join(
                options.table.filter(options.where).select(quote(self.key)),
                self.key,
                "left_semi",
            )

        if options.where is None or options.depth is None:
            routed = self._nearest_lists(queries, query_key, probes, self.centroids)
        else:
            routed = self._ranked_lists(
                queries, query_key, apply_filter(self.entries())
            ).filter("list_size > 0")
            min_candidates = CANDIDATES_PER_RESULT * options.depth
            routed = routed.filter(
                f"probe <= {probes} OR rows_read - list_size < {min_candidates}"
            )
        routed = collect_or_materialize(
            routed.select(*map(quote, queries.columns), LIST_NO),
            self.column.typical_bytes,
        )
        entries = apply_filter(
            self.table.read(partitions=self.table.partitions_of(routed))
        )
        rows = entries.select(LIST_NO, quote(self.key), quote(self.column.name))
        join_options = options.join_options | {
            "by": self.column,
            "metric": self.metric,
            "small": QUERIES,
        }
        return nearest_join(
            routed,
            rows,
            query_key,
            self.key,
            on=[LIST_NO],
            fanned_out=True,
            **join_options,
        ).drop(LIST_NO)

    def _columns_of(self, table: DataFrame | None) -> DataFrame:
        return self.entries() if table is None else table

    @property
    def _list_metric(self) -> str:
        return COSINE if self.directed else self.metric

    def _learn_lists(self, points: DataFrame, tolerance: float) -> None:
        num_lists = self.parameters["lists"]
        metric = self._list_metric
        seeds = seed_centroids(
            points, self.key, LIST_NO, self.column, metric, num_lists
        )
        centroids = refine(
            points,
            seeds,
            self.key,
            LIST_NO,
            self.column,
            metric=metric,
            tolerance=tolerance,
        )
        self.centroids = centroids = collect_or_materialize(
            centroids, 2 * self.column.typical_bytes
        )
        metadata = {
            "column_name": self.column.name,
            "metric": self.metric,
            "lists": num_lists,
        }
        with_metadata = centroids.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        self.settings["centroid_version"] = self.centroid_table.replace(
            with_metadata
        ).version

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Assign each indexable row to its nearest centroid, adding ``list_no`` and ``centroid_distance``."""
        assigned = assign(
            rows,
            self.centroids,
            self.key,
            LIST_NO,
            self.column,
            metric=self._list_metric,
            carry=QUERIES,
        )
        return assigned.withColumnRenamed("distance", "centroid_distance")

    def _nearest_lists(
        self, queries: DataFrame, query_key: str, probes: int, lists: DataFrame
    ) -> DataFrame:
        """Pair each query with its ``probes`` nearest lists, ranked in the ``probe`` column."""
        join_options = {
            "by": self.column,
            "metric": self._list_metric,
            "small": TABLE,
            "carry": QUERIES,
        }
        routed = nearest_join(
            queries, lists, query_key, LIST_NO, limit=probes, **join_options
        )
        return routed.withColumnRenamed("rank", "probe").drop("distance")

    def _ranked_lists(
        self, queries: DataFrame, query_key: str, entries: DataFrame
    ) -> DataFrame:
        """Rank all lists for each query, adding the ``probe`` rank, ``list_size`` and cumulative ``rows_read``."""
        sizes = entries.groupBy(LIST_NO).agg(count("*").alias("list_size"))
        lists = self.centroids.join(sizes, LIST_NO, "left").fillna(0, ["list_size"])
        ranked = self._nearest_lists(
            queries, query_key, self.parameters["lists"], lists
        )
        window = f"PARTITION BY {quote(query_key)} ORDER BY probe"
        return ranked.selectExpr("*", f"sum(list_size) OVER ({window}) AS rows_read")
