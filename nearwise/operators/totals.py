"""Aggregate statistics for dense vectors, by group and by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from nearwise.columns import VectorColumn, quote, resolve_vector_column
from nearwise.functions.aggregates import DIMENSION_MISMATCH_MESSAGE, require_dense
from nearwise.functions.validity import is_well_formed, well_formed_or_null

_STRIPE = 16


def vector_totals(
    table: DataFrame, keys: Sequence[str], by: str | VectorColumn | Column | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_vectors``, and the element-wise ``vector_sum`` and ``vector_mean`` for each group.

    ``by`` is a column or any vector expression. Only well-formed vectors are aggregated; groups with none
    get a null sum and mean. If no dimension is declared, it is inferred per group, and mixed dimensions
    within a group raise an error. Vectors are summed in fixed-width stripes to keep the generated code small
    at any dimension. Stripes are partially aggregated before the shuffle, so hot keys add no extra cost.
    """
    if isinstance(by, Column):
        table = table.withColumn("_computed", by)
        by = VectorColumn("_computed")
    column = resolve_vector_column(table, by)
    keys = list(map(quote, keys))
    require_dense(column)
    sums = ", ".join(
        f"sum(get(_vector, _start + {offset}))" for offset in range(_STRIPE)
    )
    size = "array_size(_vector)"
    stripe_aggs = (
        "count(*) AS _rows",
        "count(_vector) AS _vectors",
        f"min({size}) AS _least",
        f"max({size}) AS _most",
    )
    vector_sum_sql = f"""CASE
        WHEN min(_least) < max(_most) THEN raise_error('{DIMENSION_MISMATCH_MESSAGE}')
        WHEN max(_vectors) > 0 THEN slice(flatten(sort_array(collect_list(struct(_start, _sums)))._sums), 1, max(_most))
    END"""
    return (
        table.select(*keys, well_formed_or_null(column).alias("_vector"))
        .withColumn(
            "_start", expr(f"explode(sequence(0, coalesce({size}, 1) - 1, {_STRIPE}))")
        )
        .groupBy(*keys, "_start")
        .agg(*map(expr, (*stripe_aggs, f"array({sums}) AS _sums")))
        .groupBy(*keys)
        .agg(
            expr("coalesce(max(_rows), 0) AS n_rows"),
            expr("coalesce(max(_vectors), 0) AS n_vectors"),
            expr(f"{vector_sum_sql} AS vector_sum"),
        )
        .selectExpr(
            "*", "transform(vector_sum, total -> total / n_vectors) AS vector_mean"
        )
    )


def centroids(
    table: DataFrame, keys: Sequence[str], by: str | VectorColumn | None = None
) -> DataFrame:
    """Return each group's mean vector under the input column's name, omitting groups with no vectors."""
    column = resolve_vector_column(table, by)
    totals = vector_totals(table, keys, column).filter("n_vectors > 0")
    return totals.selectExpr(*map(quote, keys), f"vector_mean AS {quote(column.name)}")


def position_statistics(
    table: DataFrame, by: str | VectorColumn | None = None
) -> DataFrame:
    """Compute the count, mean, population stddev, min, max and fraction of positive values per 1-based position."""
    column = resolve_vector_column(table, by)
    require_dense(column)
    statistics = (
        "count(*) AS n_vectors",
        "avg(value) AS mean_value",
        "stddev_pop(value) AS stddev_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "count_if(value > 0) / count(*) AS positive_share",
    )
    return (
        table.filter(is_well_formed(column))
        .selectExpr(f"posexplode({quote(column.name)})")
        .selectExpr("pos + 1 AS position_no", "double(col) AS value")
        .groupBy("position_no")
        .agg(*map(expr, statistics))
    )
