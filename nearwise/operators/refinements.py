"""Refine search results with rank fusion, pseudo-relevance feedback and diversity reranking."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    sort_array,
)
from pyspark.sql.types import DoubleType, IntegerType, StructType

from nearwise.columns import DEFAULT_LIMIT, VectorColumn, quote
from nearwise.functions.arithmetic import add
from nearwise.functions.distances import rounded
from nearwise.functions.transforms import normalize
from nearwise.kernels import spaces
from nearwise.kernels.arrays import normalize_rows
from nearwise.kernels.vectors import decode
from nearwise.operators.joins import nearest_join
from nearwise.plans.sizing import collect_or_materialize
from nearwise.plans.tiles import TABLE
from nearwise.plans.top import top_k

# The standard constant k in reciprocal rank fusion (Cormack et al., 2009).
FUSION_DAMPING = 60


def fuse_rankings(
    rankings: Mapping[str, DataFrame],
    query_key: str,
    key: str,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Merge each query's rankings by reciprocal rank fusion; a row's ``score`` is the sum of 1 / (60 + rank).

    Each name in ``rankings`` becomes a column with the row's rank in that ranking, or null if absent.
    """
    key_cols = (quote(query_key), quote(key))
    named_rankings = (
        ranked.selectExpr(*key_cols, f"rank AS {quote(name)}")
        for name, ranked in rankings.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), named_rankings
    )
    ranks = (
        combined.repartition(key_cols[0])
        .groupBy(*key_cols)
        .agg(*(F.min(quote(name)).alias(name) for name in rankings))
    )
    score = " + ".join(
        f"coalesce(1D / ({FUSION_DAMPING} + {quote(name)}), 0)" for name in rankings
    )
    return top_k(
        ranks.withColumn("score", rounded(expr(score))),
        [query_key],
        ["score DESC", key_cols[1]],
        limit,
    )


def apply_relevance_feedback(
    queries: DataFrame,
    table: DataFrame,
    query_key: str,
    key: str,
    column: VectorColumn,
    *,
    steps: int,
    matches: int,
) -> DataFrame:
    """Return the queries after ``steps`` iterations of pseudo-relevance feedback using cosine distance.

    Each iteration replaces a query with its normalized original vector plus the mean normalized vector
    of its current top ``matches`` neighbors. Each iteration scans the table once.
    """
    vector_col = quote(column.name)
    originals = queries.select(
        quote(query_key), normalize(vector_col).alias("_original")
    )
    current = originals.withColumn(column.name, col("_original"))
    zeros = array_repeat(lit(0.0), column.dimensions)
    # Each query has only a few matches, so it is safe to collect them into a list and sum it.
    vector_sum = aggregate(sort_array(collect_list(normalize(vector_col))), zeros, add)
    aggregates = [
        first("_original").alias("_original"),
        count("*").alias("_matches"),
        vector_sum.alias("_total"),
    ]
    updated_vector = expr(
        "zip_with(_original, _total, (x, total) -> x + total / _matches)"
    ).alias(column.name)
    rows = table.select(quote(key), vector_col)
    for _ in range(steps):
        neighbors = nearest_join(
            current, rows, query_key, key, by=column, limit=matches, carry=TABLE
        )
        current = (
            neighbors.groupBy(quote(query_key))
            .agg(*aggregates)
            .select(quote(query_key), "_original", updated_vector)
        )
        current = collect_or_materialize(current, 4 * column.typical_bytes)
    return current.drop("_original")


def diversify(
    candidates: DataFrame,
    query_key: str,
    key: str,
    column: VectorColumn,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Select relevant but diverse results using maximal marginal relevance (MMR).

    ``candidates`` is a top-k cosine ``nearest_join`` that includes the table's vectors. Each step selects
    the row that maximizes its similarity to the query minus its highest similarity to any selected row.
    The result has the keys, the selection order as ``rank``, and the ``similarity`` to the query.
    """
    entry_sql = f"struct({quote(key)} AS key, distance, {quote(column.name)} AS vector)"
    candidate_lists = candidates.groupBy(quote(query_key)).agg(
        expr(f"sort_array(collect_list({entry_sql})) AS entries")
    )
    schema = StructType([candidates.schema[query_key], candidates.schema[key]])
    schema = schema.add("rank", IntegerType()).add("similarity", DoubleType())

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = pa.Table.from_struct_array(batch["entries"].flatten())
            unit_vectors = normalize_rows(decode(entries["vector"], column).matrix)
            relevance = spaces.rounded(1 - entries["distance"].to_numpy())
            end_offsets = np.cumsum(batch["entries"].value_lengths().to_numpy())
            selections = [
                start
                + _select_by_mmr(unit_vectors[start:end], relevance[start:end], limit)
                for start, end in zip([0, *end_offsets], end_offsets)
            ]
            query_indices = np.repeat(
                np.arange(len(selections)), list(map(len, selections))
            )
            selected_indices = np.concatenate(selections)
            ranks = np.concatenate(
                [
                    np.arange(1, len(selection) + 1, dtype=np.int32)
                    for selection in selections
                ]
            )
            keys = entries["key"].take(selected_indices).combine_chunks()
            yield pa.record_batch(
                [
                    batch[query_key].take(query_indices),
                    keys,
                    ranks,
                    relevance[selected_indices],
                ],
                schema.names,
            )

    return candidate_lists.mapInArrow(rerank_batches, schema)


def _select_by_mmr(
    unit_vectors: np.ndarray, relevance: np.ndarray, limit: int
) -> np.ndarray:
    """Return indices in MMR selection order, breaking ties by lowest index."""
    similarities = spaces.rounded(unit_vectors @ unit_vectors.T)
    selected = [relevance.argmax()]
    while len(selected) < min(limit, len(unit_vectors)):
        scores = spaces.rounded(relevance - similarities[selected].max(axis=0))
        scores[selected] = -np.inf
        selected.append(scores.argmax())
    return np.array(selected[:limit], np.intp)
