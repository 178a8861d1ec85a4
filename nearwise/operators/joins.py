"""Exact batch search for a table of query vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from nearwise.columns import (
    COSINE,
    DEFAULT_LIMIT,
    DEFAULT_METRIC,
    HAMMING,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.functions.aggregates import require_dense
from nearwise.functions.validity import has_direction
from nearwise.kernels.ranking import RankingSpec
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.plans.grid import Grid
from nearwise.plans.ranked import ranked_join
from nearwise.plans.tiles import QUERIES, TABLE
from nearwise.plans.top import top_k


def nearest_join(
    queries: DataFrame,
    table: DataFrame,
    query_key: str | Sequence[str],
    key: str,
    *,
    on: Sequence[str] = (),
    small: str | None = None,
    grid: Grid | None = None,
    fanned_out: bool = False,
    **options,
) -> DataFrame:
    """Join each query row to its exact nearest neighbors in the table.

    The result contains ``rank``, ``distance`` and the remaining columns of both sides, so select only
    the columns you need beforehand. Queries and rows with null or malformed vectors are skipped, as are
    zero vectors with the cosine metric. Distances are compared to nine decimal places, and ties are
    broken by ascending ``key``.

    Args:
        query_key, key: The columns that identify a query and a table row.
        on: Equi-join keys present on both sides, such as a tenant ID.
        small: The side to broadcast if it passes the size check, ``"queries"`` or ``"table"``.
            Without ``on``, the queries are tried by default. Otherwise both sides are shuffled.
        grid: The grid of oversized groups, if already computed.
        fanned_out: Whether each query is replicated once per group that it searches.
        options: See ``build_ranking``.
    """
    ranking = build_ranking(queries, table, query_key, key, on=on, **options)
    if not on and grid is None:
        small = small or QUERIES
    return ranked_join(
        queries, table, ranking, on=on, small=small, grid=grid, fanned_out=fanned_out
    )


def within_distance_join(
    queries: DataFrame,
    table: DataFrame,
    query_key: str | Sequence[str],
    key: str,
    **options,
) -> DataFrame:
    """Return all query-row pairs that satisfy ``max_distance`` or ``min_similarity``, unranked."""
    if options.get("max_distance") is None and options.get("min_similarity") is None:
        raise ValueError("A radius join needs `max_distance` or `min_similarity`.")
    return nearest_join(queries, table, query_key, key, limit=None, **options)


def rerank_join(
    queries: DataFrame,
    table: DataFrame,
    query_key: str | Sequence[str],
    key: str,
    *,
    shortlist: int,
    leading: int | None = None,
    by: str | VectorColumn | None = None,
    query_by: str | None = None,
    metric: str = DEFAULT_METRIC,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Select ``shortlist`` candidates by a coarse distance, then rerank them using the full vectors.

    The coarse distance, returned as ``short_distance``, is ``metric`` over the first ``leading``
    dimensions or, by default, the Hamming distance between the binary-quantized vectors. Both
    distances are computed in the same scan, so no vectors are shuffled.
    """
    ranking = build_ranking(
        queries,
        table,
        query_key,
        key,
        by=by,
        query_by=query_by,
        metric=metric,
        limit=shortlist,
    )
    full_measure = ranking.measures[metric]
    require_dense(full_measure.column)
    if metric == COSINE:
        queries = queries.filter(
            has_direction(full_measure.column.named(full_measure.query_column))
        )
        table = table.filter(has_direction(full_measure.column))
    coarse_measure = (
        replace(full_measure, metric=HAMMING)
        if leading is None
        else replace(full_measure, leading=leading)
    )
    ranking = replace(
        ranking, measures={"cheap": coarse_measure}, also={"_full": full_measure}
    )
    candidates = ranked_join(queries, table, ranking, small=QUERIES)
    candidates = candidates.withColumnRenamed(
        "distance", "short_distance"
    ).withColumnRenamed("_full", "distance")
    return top_k(candidates, ranking.query_key, ["distance", quote(key)], limit)


def build_ranking(
    queries: DataFrame,
    table: DataFrame,
    query_key: str | Sequence[str],
    key: str,
    *,
    by: str | VectorColumn | None = None,
    query_by: str | None = None,
    metric: str = DEFAULT_METRIC,
    limit: int | str | None = DEFAULT_LIMIT,
    on: Sequence[str] = (),
    carry: str | None = None,
    **options,
) -> RankingSpec:
    """Validate the options for a join on a single vector column and build its ``RankingSpec``.

    Args:
        by: The table's vector column. Required only if the table has more than one.
        query_by: The queries' vector column, if its name differs.
        limit: The number of results per query, or the name of a query column that holds it.
        carry: The side, ``"queries"`` or ``"table"``, whose vector column is kept in the result.
        options: Additional ``RankingSpec`` fields, such as ``offset``, ``max_distance`` or ``exclude``.
    """
    column = resolve_with_dimensions(table, by)
    column.require_metric(metric)
    if metric != COSINE and options.get("min_similarity") is not None:
        raise ValueError(
            f"Similarity is defined for the cosine metric only, not for {metric!r}."
        )
    if any(
        isinstance(count, int) and count < 0 for count in (limit, options.get("offset"))
    ):
        raise ValueError("Limit and offset must not be negative.")
    query_by = query_by or column.name
    if query_by not in queries.columns:
        raise ValueError(
            f"The queries have no column {query_by!r}; name their vector as `query_by`."
        )
    probes_col, cell_col = options.get("visits") or (None, None)
    return RankingSpec(
        measures={metric: DistanceMeasure(query_by, column, metric)},
        query_key=key_columns(query_key),
        key=key,
        query_outputs=tuple(
            name
            for name in queries.columns
            if name != probes_col and (name != query_by or carry == QUERIES)
        ),
        table_outputs=tuple(
            name
            for name in table.columns
            if name not in (*on, cell_col) and (name != column.name or carry == TABLE)
        ),
        limit=limit,
        **options,
    )


def key_columns(key: str | Sequence[str]) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)
