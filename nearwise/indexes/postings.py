"""An inverted index for sparse vectors. A search scores only the postings for the query's nonzero dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.types import DoubleType, IntegerType

from nearwise.columns import (
    COSINE,
    DEFAULT_METRIC,
    INNER_PRODUCT,
    SPARSE,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.indexes.base import CANDIDATES_PER_RESULT, SearchIndex, SearchOptions
from nearwise.kernels.arrays import expand_ranges, position_in_run, iter_chunks
from nearwise.kernels.spaces import rounded
from nearwise.kernels.tile import Tile
from nearwise.kernels.vectors import SparseRows, decode
from nearwise.plans.tiles import QUERIES, Pairing, gather
from nearwise.plans.top import top_k
from nearwise.plans.workspace import materialize, temporary_steps

_BLOCK = "block_id"
_BLOCK_ROWS = 4096
_QUERIES_PER_CHUNK = 256
_POSTING_COLUMNS = ("indices", "owners", "weights")


class PostingIndex(SearchIndex):
    """An inverted index in blocks of a few thousand rows, each stored as one row with postings sorted by dimension.

    Building requires no shuffle, very frequent dimensions are spread across all blocks, and a search scores
    each block in place. Results are exact among rows that have a positive dot product with the query.
    """

    method = "postings"

    @classmethod
    def build(
        cls,
        table: DataFrame,
        path: str,
        key: str,
        *,
        by: str | VectorColumn | None = None,
        metric: str = DEFAULT_METRIC,
    ) -> PostingIndex:
        column = resolve_with_dimensions(table, by)
        if column.kind != SPARSE or metric not in (COSINE, INNER_PRODUCT):
            raise ValueError(
                "A posting index needs a sparse column and the cosine or innerProduct metric."
            )
        index = cls.define(table.sparkSession, path, key, column, metric)
        index.publish(index._inverted(table))
        return index

    @temporary_steps()
    def update(self, changes: DataFrame, *, batch: int | None = None) -> None:
        """Upsert one row per key. Rows without an indexable vector are deleted.

        Only blocks that contain a changed key or are nearly empty are rebuilt.
        """
        key, blocks = quote(self.key), self.entries()
        changes = materialize(changes.select(key, quote(self.column.name)))
        stale = blocks.selectExpr(_BLOCK, f"explode(keys) AS {key}").join(
            changes, self.key, "left_semi"
        )
        small_blocks = blocks.filter(f"8 * size(keys) < {_BLOCK_ROWS}")
        to_rebuild = materialize(
            stale.select(_BLOCK).union(small_blocks.select(_BLOCK)).distinct()
        )
        unchanged = self._rows_of(self.table.lookup(to_rebuild)).join(
            changes, self.key, "left_anti"
        )
        block_changes = self._inverted(unchanged.union(changes)).unionByName(
            to_rebuild, allowMissingColumns=True
        )
        self.table.upsert(
            materialize(block_changes), [_BLOCK], remove="keys IS NULL", batch=batch
        )

    def vectors(self) -> DataFrame:
        return self._rows_of(self.entries())

    def _find(
        self, queries: DataFrame, query_key: str, options: SearchOptions
    ) -> DataFrame:
        if options.depth is None:
            raise ValueError("A posting index needs a limit.")
        orthogonal_distance = 1.0 if self.metric == COSINE else 0.0
        radius = (
            orthogonal_distance
            if options.max_distance is None
            else min(options.max_distance, orthogonal_distance)
        )
        options = replace(options, max_distance=radius)
        k = options.depth * (1 if options.where is None else CANDIDATES_PER_RESULT)

        blocks = self.entries()
        row_bytes = self.column.typical_bytes
        schema = queries.drop(self.column.name).schema.add(
            self.key, blocks.schema["keys"].dataType.elementType
        )
        schema = schema.add("rank", IntegerType()).add("distance", DoubleType())
        join_sides = Pairing(
            queries,
            blocks,
            [query_key],
            _BLOCK,
            _BLOCK_ROWS * row_bytes,
            (),
            QUERIES,
            None,
            row_bytes,
        )
        scored = join_sides.visit(
            partial(_search_blocks, self.column, self.metric, self.key, k), schema
        ).frame
        candidates = top_k(scored, [query_key], ["distance", quote(self.key)], k)
        if options.where is None:
            return candidates.filter(options.is_close)
        is_exhausted = f"count(*) OVER (PARTITION BY {quote(query_key)}) < {k}"
        return self._pages_from(candidates, queries, query_key, options, is_exhausted)

    def _inverted(self, rows: DataFrame) -> DataFrame:
        """Build posting blocks from the indexable rows. Block IDs are unique across table versions."""
        rows = rows.select(quote(self.key), quote(self.column.name)).filter(
            self.indexable
        )
        key_type = rows.schema[self.key].dataType.simpleString()
        schema = f"keys array<{key_type}>, indices array<int>, owners array<int>, weights array<double>"
        blocks = rows.mapInArrow(
            partial(_build_posting_blocks, self.column, self.key), schema
        )
        return blocks.withColumn(_BLOCK, xxhash64("keys", lit(self.table.version + 1)))

    def _rows_of(self, blocks: DataFrame) -> DataFrame:
        postings = blocks.selectExpr(
            "keys", f"inline(arrays_zip({', '.join(_POSTING_COLUMNS)}))"
        )
        rows = postings.groupBy(expr(f"keys[owners] AS {quote(self.key)}"))
        rows = rows.agg(
            expr("sort_array(collect_list(struct(indices, weights))) AS _own")
        )
        vector = f"struct({self.column.dimensions} AS dimensions, _own.indices AS indices, _own.weights AS weights)"
        return rows.selectExpr(
            quote(self.key), f"{vector} AS {quote(self.column.name)}"
        )


def _build_posting_blocks(
    column: VectorColumn, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in gather(batches, _BLOCK_ROWS):
        rows = rows.sort_by(key).combine_chunks()
        vectors = decode(rows[column.name], column)
        order = np.argsort(vectors.indices, kind="stable")
        index_arrays = (
            values[order].astype(np.int32)
            for values in (vectors.indices, vectors.owners)
        )
        postings = (*index_arrays, vectors.weights[order])
        arrays = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (rows[key].chunk(0), *postings)
        ]
        yield pa.record_batch(arrays, ["keys", *_POSTING_COLUMNS])


def _search_blocks(
    column: VectorColumn, metric: str, key: str, kept: int, tile: Tile
) -> Iterator[pa.Table]:
    queries = decode(tile.queries[column.name], column)
    for block_idx in range(len(tile.rows)):
        keys = tile.rows["keys"][block_idx].values
        postings = [
            tile.rows[name][block_idx].values.to_numpy() for name in _POSTING_COLUMNS
        ]
        for chunk in iter_chunks(slice(0, queries.count), _QUERIES_PER_CHUNK):
            distances = _compute_block_distances(
                queries.take(np.arange(chunk.start, chunk.stop)),
                *postings,
                len(keys),
                metric,
            )
            kth = min(kept, len(keys)) - 1
            cutoff = np.partition(distances, kth, axis=1)[:, kth, None]
            query_idx, row_idx = np.nonzero(
                (distances <= cutoff) & (distances < np.inf)
            )
            # Rows are in key order, so a stable sort breaks ties in favor of the smaller key.
            order = np.lexsort((distances[query_idx, row_idx], query_idx))
            query_idx, row_idx = (
                idx[order][position_in_run(query_idx) < kept]
                for idx in (query_idx, row_idx)
            )
            results = tile.queries.drop_columns(column.name).take(
                query_idx + chunk.start
            )
            yield results.append_column(key, keys.take(row_idx)).append_column(
                "distance", [distances[query_idx, row_idx]]
            )


def _compute_block_distances(
    queries: SparseRows,
    indices: np.ndarray,
    row_ids: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    metric: str,
) -> np.ndarray:
    """Compute the query-by-row distance matrix for a block. Pairs without a positive dot product get infinity."""
    entry_idx, posting_idx = expand_ranges(
        *(indices.searchsorted(queries.indices, side) for side in ("left", "right"))
    )
    pair_idx = queries.owners[entry_idx] * num_rows + row_ids[posting_idx]
    dot_products = np.bincount(
        pair_idx,
        queries.weights[entry_idx] * weights[posting_idx],
        queries.count * num_rows,
    )
    matches = np.flatnonzero(dot_products > 0)
    match_distances = -dot_products[matches]
    if metric == COSINE:
        sq_norms = (
            queries.total(queries.weights**2)[matches // num_rows],
            np.bincount(row_ids, weights**2)[matches % num_rows],
        )
        match_distances = (
            1 + match_distances / (np.sqrt(sq_norms[0]) * np.sqrt(sq_norms[1]))
        ).clip(0)
    distances = np.full(len(dot_products), np.inf)
    distances[matches] = rounded(match_distances)
    return distances.reshape(-1, num_rows)
