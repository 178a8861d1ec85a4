"""Search a table with a single query vector.

Each search is a single scan with no shuffle: filters and projections are pushed down to the files,
each task keeps its local top-k rows, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from types import EllipsisType

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, col, expr, isnan, lit, when

from nearwise.columns import (
    COSINE,
    DEFAULT_LIMIT,
    DEFAULT_METRIC,
    SPARSE,
    VectorColumn,
    quote,
    resolve_vector_column,
)
from nearwise.functions.distances import distance, rounded, similarity_of
from nearwise.functions.validity import is_well_formed, well_formed_or_null
from nearwise.operators.query_vectors import QueryVector, SparseVector, query_operand
from nearwise.plans.sizing import choose_distance_operand

Condition = Column | str | Callable[[DataFrame], Column]
ColumnSelection = Sequence[str] | Mapping[str, bool]

_COMPUTED_COLUMNS = ("rank", "distance", "similarity")


@dataclass(frozen=True)
class SearchSettings:
    """Application-level search defaults and query vector validation options."""

    metric: str = DEFAULT_METRIC
    limit: int = DEFAULT_LIMIT
    check_finite: bool = True
    check_dimensions: bool = True


def nearest(
    table: DataFrame,
    vector: QueryVector,
    *,
    by: str | VectorColumn | None = None,
    metric: str | None = None,
    limit: int | None | EllipsisType = ...,
    offset: int = 0,
    where: Condition | None = None,
    select: ColumnSelection | None = None,
    include: ColumnSelection = (),
    max_distance: float | None = None,
    min_similarity: float | None = None,
    tie_break: Sequence[str] = (),
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return a page of rows ordered by ascending distance to ``vector``.

    Rows with a NaN distance (cosine with a zero vector) sort after those with a defined distance,
    followed by rows with a null or malformed vector. Setting a threshold filters out both.

    Args:
        vector: A numeric sequence, a ``SparseVector``, a bit string, or an expression (not validated).
        by: The vector column; required only if the table has several.
        limit: The page size, which defaults to ``settings.limit``; None returns all rows.
        where: A filter, given as a Column, a SQL string or a function of the table.
        select: The table columns to return; all by default.
        include: Any of ``rank``, ``distance`` and, for cosine, ``similarity``.
        max_distance: Keep rows with a distance strictly less than this.
        min_similarity: Keep rows with at least this cosine similarity.
        tie_break: Columns that order rows at equal distance, making pagination deterministic.
    """
    column = resolve_vector_column(table, by)
    metric = settings.metric if metric is None else metric
    limit = settings.limit if limit is ... else limit
    column.require_metric(metric)
    table_cols, computed_cols = _resolve_result_columns(table, select, include)
    if metric != COSINE and (
        min_similarity is not None or "similarity" in computed_cols
    ):
        raise ValueError(
            f"Similarity is defined for the cosine metric only, not for {metric!r}."
        )
    if offset < 0 or (limit is not None and limit < 0):
        raise ValueError("Limit and offset must not be negative.")
    if limit is None and "rank" in computed_cols:
        raise ValueError("Ranks need a limit, because one task numbers them.")
    query, query_dimensions = query_operand(
        vector,
        column,
        check_finite=settings.check_finite,
        check_dimensions=settings.check_dimensions,
    )

    column = column.sized(column.dimensions or query_dimensions)
    distance_expr = when(
        is_well_formed(column),
        rounded(distance(metric, choose_distance_operand(table, column), query)),
    )
    sort_cols = ["_distance", *map(quote, tie_break)]
    with_distance = _apply_filter(table, where).withColumn("_distance", distance_expr)
    within_thresholds = _meets_thresholds(max_distance, min_similarity)
    if limit is None:
        page = (
            with_distance.filter(within_thresholds)
            .orderBy(*map(asc_nulls_last, sort_cols))
            .offset(offset)
        )
    else:
        # Thresholds keep a prefix of the sorted rows, so filtering after the limit gives the same result
        # without computing any distance twice.
        page = (
            with_distance.orderBy(*map(asc_nulls_last, sort_cols))
            .offset(offset)
            .limit(limit)
            .filter(within_thresholds)
        )
    row_number_sql = f"row_number() OVER (ORDER BY {', '.join(f'{name} NULLS LAST' for name in sort_cols)})"
    computed_exprs = {
        "rank": expr(f"{row_number_sql} + {offset}"),
        "distance": col("_distance"),
        "similarity": similarity_of("_distance"),
    }
    return page.select(
        *map(quote, table_cols),
        *(computed_exprs[name].alias(name) for name in computed_cols),
    )


def within_distance(
    table: DataFrame, vector: QueryVector, max_distance: float, **options
) -> DataFrame:
    """Return the nearest rows strictly within a radius. The options of ``nearest`` apply, including its limit."""
    if max_distance is None:
        raise ValueError("A radius search needs `max_distance`.")
    return nearest(table, vector, max_distance=max_distance, **options)


def similar_to(
    table: DataFrame,
    record: Mapping[str, object],
    *,
    by: str | VectorColumn | None = None,
    tie_break: Sequence[str] = (),
    vector: QueryVector | Row | None | EllipsisType = ...,
    **options,
) -> DataFrame:
    """Return the rows nearest to a stored record's vector, excluding every row that matches the record.

    ``record`` maps columns to values; if several rows match, the first by ``tie_break`` is the
    source. The source is fetched eagerly, and ``where`` does not apply to it. The result is empty if
    nothing matches or the source has no well-formed vector. To skip the lookup, pass the source's
    ``vector``, or None if it is missing or invalid. Accepts the options of ``nearest``.
    """
    column = resolve_vector_column(table, by)
    if not record:
        raise ValueError("The record needs at least one field.")
    if unknown := [name for name in record if name not in table.columns]:
        raise ValueError(f"The record names unknown columns: {unknown}.")
    matches_record = reduce(
        and_, (col(quote(name)) == value for name, value in record.items())
    )
    if vector is ...:
        sources = table.filter(matches_record)
        if tie_break:
            sources = sources.orderBy(
                *(asc_nulls_last(quote(name)) for name in tie_break)
            )
        source = sources.select(well_formed_or_null(column)).first()
        vector = source and source[0]

    candidates = table.filter(~matches_record)
    if vector is None:
        candidates = table.limit(0)
        vector = col(quote(column.name))
    elif column.kind == SPARSE and isinstance(vector, Row):
        vector = SparseVector(
            vector.dimensions, dict(zip(vector.indices, vector.weights))
        )
    return nearest(candidates, vector, by=column, tie_break=tie_break, **options)


def _meets_thresholds(
    max_distance: float | None, min_similarity: float | None
) -> Column:
    within_radius = (
        lit(True) if max_distance is None else col("_distance") < max_distance
    )
    if min_similarity is None:
        return within_radius
    # Spark orders NaN above every number, so it would pass a lower bound.
    return (
        within_radius
        & ~isnan("_distance")
        & (similarity_of("_distance") >= min_similarity)
    )


def _apply_filter(table: DataFrame, where: Condition | None) -> DataFrame:
    if where is None:
        return table
    return table.filter(where if isinstance(where, (Column, str)) else where(table))


def _resolve_result_columns(
    table: DataFrame, select: ColumnSelection | None, include: ColumnSelection
) -> tuple[list[str], list[str]]:
    table_cols = table.columns if select is None else _get_selected_columns(select)
    computed_cols = _get_selected_columns(include)
    if unknown := [name for name in table_cols if name not in table.columns]:
        raise ValueError(f"Cannot select unknown columns: {unknown}.")
    if unknown := [name for name in computed_cols if name not in _COMPUTED_COLUMNS]:
        raise ValueError(f"Cannot include {unknown}; choose from {_COMPUTED_COLUMNS}.")
    if conflicts := [name for name in computed_cols if name in table_cols]:
        raise ValueError(
            f"The table has its own columns {conflicts}; leave them out with `select`."
        )
    return table_cols, computed_cols


def _get_selected_columns(selection: ColumnSelection) -> list[str]:
    if isinstance(selection, Mapping):
        return [name for name, is_selected in selection.items() if is_selected]
    return [selection] if isinstance(selection, str) else list(selection)
