"""Data quality checks that count the vectors in a table that are invalid for search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from nearwise.columns import VectorColumn, vector_columns
from nearwise.functions.validity import VALIDATION_STATUSES, condition


def check_vectors(table: DataFrame, *columns: VectorColumn) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and a count per validation status for each vector column (default: all).

    Each value is counted under the first matching status: null, wrong size, bad value, bad index, zero
    or ok. All columns are checked in a single pass.
    """
    columns = columns or vector_columns(table)
    if not columns:
        raise ValueError("The table has no vector column.")
    status_counts = table.groupBy(
        *(condition(column).alias(f"c{i}") for i, column in enumerate(columns))
    ).count()

    def build_report(i: int, column: VectorColumn) -> Column:
        counts = [
            f"coalesce(sum(count) FILTER (WHERE c{i} = '{status}'), 0) AS n_{status}"
            for status in VALIDATION_STATUSES
        ]
        fields = map(expr, ["coalesce(sum(count), 0) AS n_rows", *counts])
        return struct(lit(column.name).alias("column_name"), *fields)

    reports = array(*(build_report(i, column) for i, column in enumerate(columns)))
    return status_counts.agg(reports.alias("reports")).select(inline("reports"))
