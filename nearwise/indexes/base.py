"""Base classes for stored indexes: settings, atomic publishing and search options."""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from nearwise.columns import (
    COSINE,
    DEFAULT_LIMIT,
    DEFAULT_METRIC,
    INNER_PRODUCT,
    VectorColumn,
    quote,
    resolve_vector_column,
)
from nearwise.functions.distances import similarity_of
from nearwise.functions.validity import has_direction, is_well_formed
from nearwise.operators.joins import nearest_join
from nearwise.plans.cells import CellTree
from nearwise.plans.hot_keys import join_detail_columns
from nearwise.plans.sizing import prepare_lookup, collect_or_materialize
from nearwise.plans.top import top_k
from nearwise.sources.tables import Table

LIST_NO = "list_no"

# Oversampling factor: the number of candidates that a filtered search retrieves per requested result.
CANDIDATES_PER_RESULT = 4


class StoredIndex(ABC):
    """An index stored in a directory. Its settings and entries are published in one atomic commit."""

    method: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str, settings: Mapping):
        self.spark = spark
        self.path = path
        self.settings = dict(settings)
        self.table = Table(spark, f"{path}/entries")
        self.centroid_table = Table(spark, f"{path}/centroids")
        self.key: str = settings["key"]
        self.column = VectorColumn(**settings["column"])
        self.metric: str = settings["metric"]
        self.parameters: Mapping = settings["parameters"]

    @classmethod
    @abstractmethod
    def build(cls, table: DataFrame, path: str, key: str, **options) -> Self:
        """Index the table. An existing index at ``path`` stays in use until the new one is complete."""

    @classmethod
    def open_or_build(cls, table: DataFrame, path: str, key: str, **options) -> Self:
        """Open the index at ``path``, or build it from ``table`` if missing. Raise if the stored settings differ."""
        if not cls.exists(table.sparkSession, path):
            return cls.build(table, path, key, **options)
        index = cls.open(table.sparkSession, path)
        column = resolve_vector_column(table, options.get("by"))
        build_params = inspect.signature(cls.build).parameters
        stored = {
            "key": index.key,
            "column": index.column,
            "metric": index.metric,
            **index.parameters,
        }
        requested = {
            name: options.get(name, build_params[name].default)
            for name in index.parameters
        } | {
            "key": key,
            "column": column.sized(column.dimensions or index.column.dimensions),
            "metric": options.get("metric", DEFAULT_METRIC),
        }
        mismatches = [
            f"{name} {value}, not {requested[name]}"
            for name, value in stored.items()
            if value != requested[name]
        ]
        if mismatches:
            raise ValueError(f"The index at {path} has {'; '.join(mismatches)}.")
        return index

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return Table(spark, f"{path}/entries").exists()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the latest committed index at ``path``."""
        settings = Table(spark, f"{path}/entries").properties
        if settings["method"] != cls.method:
            raise ValueError(
                f"The index at {path} uses {settings['method']}, not {cls.method}."
            )
        return cls(spark, path, settings)

    @classmethod
    def define(
        cls,
        spark: SparkSession,
        path: str,
        key: str,
        column: VectorColumn,
        metric: str,
        **parameters,
    ) -> Self:
        """Validate the settings and return an unpublished index."""
        column.require_metric(metric)
        if invalid_params := [
            name
            for name, value in parameters.items()
            if isinstance(value, int) and value < 1
        ]:
            raise ValueError(
                f"The index parameters {invalid_params} must be at least 1."
            )
        settings = {
            "method": cls.method,
            "key": key,
            "column": asdict(column),
            "metric": metric,
        }
        return cls(spark, path, settings | {"parameters": parameters})

    @property
    def directed(self) -> bool:
        """Whether the metric depends on vector direction, in which case zero vectors cannot be indexed."""
        return self.metric in (COSINE, INNER_PRODUCT)

    @property
    def indexable(self) -> Column:
        return (
            has_direction(self.column) if self.directed else is_well_formed(self.column)
        )

    @property
    def ledger(self) -> Table:
        """The change log table, where a job records the changes it has applied since the index was built."""
        return Table(
            self.spark, f"{self.path}/changes-{self.settings['built_version']}"
        )

    def publish(self, entries: DataFrame, partition_by: str | None = None) -> None:
        self.settings["built_version"] = self.table.version + 1
        self.table.replace(entries, partition_by=partition_by, properties=self.settings)

    def entries(self, *, as_built: bool = False) -> DataFrame:
        """Read the current entries, or the snapshot from before any updates if ``as_built`` is set."""
        return self.table.read(self.settings["built_version"] if as_built else None)

    def _store_tree(self, tree: CellTree) -> CellTree:
        self.settings["tree_depth"] = len(tree.levels)
        if tree.levels:
            self.settings["centroid_version"] = self.centroid_table.replace(
                tree.stacked()
            ).version
        return tree

    def _stored_tree(self, group_columns: Sequence[str] = ()) -> CellTree:
        """Load the centroid tree for the published entries, even if a later build has written a newer version."""
        tree = CellTree(self.key, self.column, tuple(group_columns), self.directed)
        depth = self.settings.get("tree_depth")
        return (
            tree.with_stacked(
                self.centroid_table.read(self.settings["centroid_version"]), depth
            )
            if depth
            else tree
        )


@dataclass(frozen=True)
class SearchOptions:
    """Search criteria: the top ``depth`` rows (all if None) that satisfy the thresholds and ``where`` on ``table``."""

    depth: int | None
    max_distance: float | None
    min_similarity: float | None
    where: Column | str | None
    table: DataFrame | None

    @property
    def join_options(self) -> dict:
        return {
            "limit": self.depth,
            "max_distance": self.max_distance,
            "min_similarity": self.min_similarity,
        }

    @property
    def is_close(self) -> Column:
        in_range = (
            lit(True)
            if self.max_distance is None
            else col("distance") < self.max_distance
        )
        return (
            in_range
            if self.min_similarity is None
            else in_range & (similarity_of("distance") >= self.min_similarity)
        )


class SearchIndex(StoredIndex):
    """An index over a whole table that supports the standard search options and incremental updates."""

    def search(
        self,
        queries: DataFrame,
        query_key: str,
        *,
        limit: int | None = DEFAULT_LIMIT,
        offset: int = 0,
        table: DataFrame | None = None,
        where: Column | str | None = None,
        select: Sequence[str] = (),
        similarity: bool = False,
        max_distance: float | None = None,
        min_similarity: float | None = None,
        **tuning,
    ) -> DataFrame:
        """Return a page of neighbors per query: the query's other columns, the key, ``rank`` and exact ``distance``.

        Args:
            limit: The page size. A list index also accepts None, which returns all rows within the thresholds.
            table: The indexed table, whose columns ``where`` and ``select`` refer to. Optional for a list
                index, which stores the columns it was built with.
            where: A filter predicate. Pages are still filled as long as enough rows match.
            similarity: Also return the cosine ``similarity``.
            max_distance, min_similarity: Thresholds, exclusive and inclusive respectively.
            tuning: Controls how much is scanned: ``probes`` for list and graph indexes, ``ef_search`` for graphs.
        """
        if self.metric != COSINE and (similarity or min_similarity is not None):
            raise ValueError(
                f"Similarity is defined for the cosine metric only, not for {self.metric!r}."
            )
        if offset < 0 or (limit or 0) < 0 or (offset and limit is None):
            raise ValueError(
                "Limit and offset must not be negative, and an offset needs a limit."
            )
        options = SearchOptions(
            None if limit is None else limit + offset,
            max_distance,
            min_similarity,
            where,
            table,
        )
        results = self._find(
            queries.filter(self.indexable), query_key, options, **tuning
        )
        results = results.filter(f"rank > {offset}") if offset else results
        results = (
            join_detail_columns(results, self._columns_of(table), self.key, select)
            if select
            else results
        )
        return (
            results.withColumn("similarity", similarity_of("distance"))
            if similarity
            else results
        )

    @abstractmethod
    def update(self, changes: DataFrame, *, batch: int | None = None) -> None:
        """Atomically upsert or delete one row per key. Idempotent for a given streaming ``batch``."""

    @abstractmethod
    def vectors(self) -> DataFrame:
        """Return the key and vector of every indexed row."""

    @abstractmethod
    def _find(
        self, queries: DataFrame, query_key: str, options: SearchOptions, **tuning
    ) -> DataFrame:
        """Return the rows that satisfy ``options`` for each query, starting at rank 1."""

    def _columns_of(self, table: DataFrame | None) -> DataFrame:
        if table is None:
            raise ValueError(
                f"A {self.method} index keeps only keys and vectors; pass the indexed table as `table`."
            )
        return table

    def _pages_from(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        query_key: str,
        options: SearchOptions,
        last: str,
    ) -> DataFrame:
        """Build result pages by applying the filter and thresholds to the ranked ``candidates``.

        A query is complete if its page is full, a candidate fails a threshold, or the SQL predicate ``last``
        shows that no more candidates exist. Other queries fall back to an exact search of the matching rows.
        """
        key = quote(self.key)
        vector = quote(self.column.name)
        candidates = collect_or_materialize(candidates)
        rows = self.vectors()
        pages = candidates.filter(options.is_close)
        if options.where is not None:
            rows = (
                self._columns_of(options.table)
                .filter(options.where)
                .select(key, vector)
            )
            pages = (
                rows.select(key)
                .join(pages, self.key)
                .select(*map(quote, candidates.columns))
            )
            pages = collect_or_materialize(
                top_k(pages, [query_key], ["rank"], options.depth)
            )
        filled = pages.filter(f"rank = {options.depth}").select(quote(query_key))
        exhausted = (
            candidates.withColumn("_ended", ~options.is_close | expr(last))
            .filter("_ended")
            .select(quote(query_key))
        )
        incomplete = prepare_lookup(
            queries.select(quote(query_key)).join(
                filled.union(exhausted), query_key, "left_anti"
            )
        )
        if incomplete is None or not options.depth:
            return pages
        join_inputs = (
            queries.join(incomplete, query_key, "left_semi"),
            rows.filter(self.indexable),
        )
        exact = nearest_join(
            *join_inputs,
            query_key,
            self.key,
            by=self.column,
            metric=self.metric,
            **options.join_options,
        )
        return (
            pages.join(incomplete, query_key, "left_anti")
            .unionByName(exact)
            .select(*map(quote, pages.columns))
        )
