"""Incrementally refresh stored search results and means after their source table changes.

``changes`` holds one row per changed key with its new values; deleted rows have a null vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearwise.columns import DEFAULT_LIMIT, VectorColumn, quote
from nearwise.operators.joins import nearest_join
from nearwise.operators.totals import vector_totals
from nearwise.plans.sizing import collect_or_materialize
from nearwise.plans.top import top_k
from nearwise.plans.workspace import materialize

# A sum this many times smaller than its terms has lost too much precision and must be recomputed.
_MAX_CANCELLATION_RATIO = 1e5


def refresh_nearest(
    previous_results: DataFrame,
    queries: DataFrame,
    table: DataFrame,
    changes: DataFrame,
    query_key: str,
    key: str,
    column: VectorColumn,
    *,
    depth: int,
    limit: int = DEFAULT_LIMIT,
    **options,
) -> DataFrame:
    """Return the ``nearest_join`` result after ``changes``, reusing the previous top ``depth`` rows per query.

    Every query searches the changed rows. No other row can outrank a query's previous results, so
    the table is rescanned only for queries with fewer than ``limit`` of those results remaining.
    """
    if depth < limit:
        raise ValueError("The shortlists must be at least as deep as the limit.")
    changed_keys = changes.select(quote(key))
    result_cols = [quote(query_key), quote(key), "distance"]

    def search(query_rows: DataFrame, rows: DataFrame) -> DataFrame:
        rows = rows.select(quote(key), quote(column.name))
        return nearest_join(
            query_rows, rows, query_key, key, by=column, limit=limit, **options
        ).select(*result_cols)

    invalidated = collect_or_materialize(
        previous_results.select(*result_cols[:2]).join(changed_keys, key)
    )
    queries_to_rerun = (
        invalidated.groupBy(quote(query_key)).count().filter(f"count > {depth - limit}")
    )
    unchanged = previous_results.join(
        invalidated, [query_key, key], "left_anti"
    ).select(*result_cols)
    recomputed = search(
        queries.join(queries_to_rerun, query_key, "left_semi"),
        table.join(changed_keys, key, "left_anti"),
    )
    candidates = (
        unchanged.union(recomputed)
        .union(search(queries, changes))
        .repartition(quote(query_key))
        .distinct()
    )
    return top_k(candidates, [query_key], ["distance", quote(key)], limit)


def refresh_totals(
    totals: DataFrame,
    table: DataFrame,
    changes: DataFrame,
    key: str,
    groups: Sequence[str],
    column: VectorColumn,
) -> DataFrame:
    """Return the updated ``n_vectors`` and ``vector_sum`` for groups in ``totals`` affected by ``changes``.

    The old vectors of changed rows are subtracted and the new ones added. A group is fully recomputed
    only if this causes catastrophic cancellation. Group columns must not be null.
    """
    group_cols = list(map(quote, groups))
    vector_col = quote(column.name)
    changed_keys = changes.select(quote(key))
    retractions = table.join(changed_keys, key, "left_semi").selectExpr(
        *group_cols, vector_col, "-1 AS _sign"
    )
    deltas = (
        vector_totals(
            retractions.union(changes.selectExpr(*group_cols, vector_col, "1")),
            [*groups, "_sign"],
            column,
        )
        .filter("n_vectors > 0")
        .selectExpr(
            *group_cols,
            "_sign * n_vectors",
            "transform(vector_sum, x -> _sign * x)",
            "true",
        )
    )
    # A group has at most three terms: its stored sum, its retractions and its additions.
    terms = totals.selectExpr(
        *group_cols, "n_vectors", "vector_sum", "false AS _moved"
    ).union(deltas)
    zeros_sql = f"array_repeat(0D, {column.dimensions})"
    sum_sql = f"aggregate(sort_array(collect_list(vector_sum)), {zeros_sql}, (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    magnitude_sql = "greatest(array_max(vector_sum), -array_min(vector_sum))"
    merged = terms.groupBy(*group_cols).agg(
        expr("sum(n_vectors) AS n_vectors"),
        expr(f"IF(sum(n_vectors) > 0, {sum_sql}, NULL) AS vector_sum"),
        expr("bool_or(_moved) AS _moved"),
        expr(f"max({magnitude_sql}) AS _largest_term"),
    )
    merged = materialize(merged.filter("_moved"))

    has_precision_loss = (
        f"n_vectors > 0 AND _largest_term > {_MAX_CANCELLATION_RATIO} * {magnitude_sql}"
    )
    accurate_totals = merged.filter(f"NOT ({has_precision_loss})").select(
        *group_cols, "n_vectors", "vector_sum"
    )
    if merged.filter(has_precision_loss).isEmpty():
        return accurate_totals
    current_rows = (
        table.join(changed_keys, key, "left_anti")
        .select(*group_cols, vector_col)
        .union(changes.select(*group_cols, vector_col))
    )
    recomputed = vector_totals(
        current_rows.join(merged.filter(has_precision_loss), list(groups), "left_semi"),
        groups,
        column,
    )
    return accurate_totals.union(
        recomputed.select(*group_cols, "n_vectors", "vector_sum")
    )
