"""Exact top-k inner product search using vector-approximation files (VA-files).

The table is hash-partitioned into pages of bounded size, each quantized once (see ``va_file``). A tile
pairs one block of queries with one shard of pages. Pages are scanned sequentially, so the k-th score from
the first page prunes most exact vector reads in later ones. Spark ranks only each tile's top-k results.
"""

from __future__ import annotations

import math
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    forall,
    greatest,
    least,
    lit,
    row_number,
    size,
)
from pyspark.sql.types import IntegralType

from nearwise.llm.frames import broadcast_if_small
from nearwise.llm.va_file import TopKAccumulator, Page
from nearwise.plans.sizing import deal_out, get_shuffle_partitions
from nearwise.plans.workspace import materialize

# Maximum vector components per page and per side of a tile, followed by the query batch size.
_PAGE_VALUES, _TILE_VALUES = 1 << 17, 1 << 21
_QUERIES_PER_PASS = 256
_PAGE_PARTS = [page_field.name for page_field in fields(Page)]
_TILE = ("dimensions", "block", "shard")


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    limit: int,
    *,
    bits: int = 5,
    exclude_own_id: bool = False,
) -> DataFrame:
    """Find the top ``limit`` rows of ``vectors(vec_id, embedding)`` for each of ``queries(query_id, embedding)``.

    Returns ``query_id, rank, vec_id, score``, with 1-based ranks and ties broken by the smaller id. Scores
    are long if both inputs hold integers, and must then fit in a long; otherwise they are double. ``bits`` per
    component affects only how many exact vectors are read. With ``exclude_own_id``, a query never matches
    the row with the same id.

    Rows with a null id, a null or empty vector, or a null or non-finite component are dropped. A query is
    compared only with vectors of the same dimension. Rows are deduplicated by id, keeping the minimum vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if limit < 1 or not 1 <= bits <= 8:
        raise ValueError("limit must be 1 or more, and bits between 1 and 8.")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _prepare_valid_vectors(
        queries, "query_id", numeric_type
    ), _prepare_valid_vectors(vectors, "vec_id", numeric_type)
    layout = broadcast_if_small(materialize(_plan_tile_layout(queries, vectors)))

    def quantize(rows: pa.Table) -> pa.Table:
        page = Page.of(
            *_limit_duplicate_vectors(*_to_numpy_arrays(rows), limit + 1), bits
        )
        layout_columns = {
            name: rows[name][:1] for name in ("dimensions", "shard", "blocks")
        }
        return pa.table(
            layout_columns
            | {name: [getattr(page, name).tobytes()] for name in _PAGE_PARTS}
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, limit, exclude_own_id)

    paged_vectors = vectors.join(layout, "dimensions").withColumn(
        "page", expr("pmod(xxhash64(id), pages)")
    )
    paged_vectors = paged_vectors.selectExpr(
        "dimensions", "page", "page % shards AS shard", "blocks", "id", "vector"
    )
    page_schema = "dimensions int, shard long, blocks long, " + ", ".join(
        f"{name} binary" for name in _PAGE_PARTS
    )
    pages = (
        deal_out(paged_vectors, "dimensions", "page")
        .groupBy("dimensions", "page")
        .applyInArrow(quantize, page_schema)
    )
    shards = pages.withColumn("block", expr("explode(sequence(0, blocks - 1))"))
    blocks = queries.join(layout, "dimensions").selectExpr(
        "dimensions",
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
        "id",
        "vector",
    )
    tiles = (
        deal_out(blocks, *_TILE)
        .groupBy(*_TILE)
        .cogroup(deal_out(shards, *_TILE).groupBy(*_TILE))
    )
    tile_top_k = tiles.applyInArrow(
        search, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= limit
    )


def _prepare_valid_vectors(table: DataFrame, key: str, number: str) -> DataFrame:
    vector = col("embedding").cast(f"array<{number}>")
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    rows = table.filter(col(key).isNotNull() & (size(vector) > 0) & is_finite)
    rows = rows.select(
        col(key).cast("long").alias("id"), vector.alias("vector")
    ).groupBy("id")
    return materialize(
        rows.agg(F.min("vector").alias("vector")).withColumn(
            "dimensions", size("vector")
        )
    )


def _plan_tile_layout(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the page, shard and query block counts for each vector dimension present in both inputs.

    Tiles are as large as memory allows, while aiming for at least one tile per shuffle partition.
    """
    query_counts, vector_counts = (
        df.groupBy("dimensions").count() for df in (queries, vectors)
    )
    counts = query_counts.toDF("dimensions", "queries").join(
        vector_counts.toDF("dimensions", "rows"), "dimensions"
    )
    width = greatest("dimensions", lit(64))
    num_shards = ceil(col("rows") * width / _TILE_VALUES)
    min_blocks = least(
        ceil(get_shuffle_partitions(queries.sparkSession) / num_shards),
        ceil(col("queries") / 32),
    )
    return counts.select(
        "dimensions",
        ceil(col("rows") * width / _PAGE_VALUES).alias("pages"),
        num_shards.alias("shards"),
        greatest(ceil(col("queries") * width / _TILE_VALUES), min_blocks).alias(
            "blocks"
        ),
    )


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), rows[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``count`` smallest ids per distinct vector. Duplicates tie, so the rest cannot reach the top k."""
    _, codes = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, codes))
    keep_indices = order[
        np.arange(len(order)) - np.searchsorted(codes[order], codes[order]) < count
    ]
    return ids[keep_indices], vectors[keep_indices]


def _search_tile(
    block: pa.Table, shard: pa.Table, limit: int, exclude_own_id: bool
) -> pa.Table:
    numeric_type = block.schema.field("vector").type.value_type
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": numeric_type}
        ).empty_table()
    ]
    pages = [
        _read_page(record, numeric_type.to_pandas_dtype())
        for record in shard.to_pylist()
    ]
    for start in range(0, len(block), _QUERIES_PER_PASS):
        query_ids, queries = _to_numpy_arrays(block.slice(start, _QUERIES_PER_PASS))
        top_k = TopKAccumulator(query_ids if exclude_own_id else None, queries, limit)
        for page in pages:
            top_k.visit(page)
        query_indices, vec_ids, scores = top_k.found()
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_indices],
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results)


def _read_page(record: dict, number: type) -> Page:
    dtypes = {"vectors": number, "cells": np.uint8, "low": float, "high": float}
    shape = (-1, record["dimensions"])
    matrices = {
        name: np.frombuffer(record[name], dtype).reshape(shape)
        for name, dtype in dtypes.items()
    }
    return Page(np.frombuffer(record["ids"], np.int64), **matrices)
