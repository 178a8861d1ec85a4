"""Element-wise aggregate expressions for dense vectors.

These accept any vector expression and work wherever Spark's built-in aggregates do: ``groupBy``, ``rollup``,
``cube`` and streaming queries. Partial aggregation runs before the shuffle, so hot keys do not cause skew.
Null vectors are ignored, and mismatched dimensions within a group raise an error.

If ``dimensions`` is declared or passed in, each dimension is summed separately and an all-null group
returns null. Otherwise dimensions may differ between groups, but each group must contain a non-null vector;
``operators.totals.vector_totals`` has neither restriction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    count,
    get,
    raise_error,
    transform,
    when,
)

from nearwise.columns import DENSE, HALF, VectorColumn
from nearwise.functions.operands import Operand, as_column

DIMENSION_MISMATCH_MESSAGE = "Vectors of different dimensions."


def sum_vector(vector: Operand, dimensions: int | None = None) -> Column:
    """Return the element-wise sum of the vectors in a group."""
    values = as_column(vector)
    size = _resolve_dimensions(vector, dimensions)
    if size is None:
        return _apply_summarizer(Summarizer.sum, values)
    sums = array(*(F.sum(get(values, index)) for index in range(size)))
    has_size_mismatch = bool_or(array_size(values) != size)
    return when(has_size_mismatch, raise_error(DIMENSION_MISMATCH_MESSAGE)).when(
        count(values) > 0, sums
    )


def avg_vector(vector: Operand, dimensions: int | None = None) -> Column:
    """Return the element-wise mean of the vectors in a group."""
    if _resolve_dimensions(vector, dimensions) is None:
        return _apply_summarizer(Summarizer.mean, as_column(vector))
    return transform(
        sum_vector(vector, dimensions), lambda total: total / count(as_column(vector))
    )


def require_dense(column: VectorColumn) -> None:
    if column.kind not in (DENSE, HALF):
        raise ValueError(
            f"Column {column.name!r} must hold dense or half vectors, not {column.kind} ones."
        )


def _resolve_dimensions(vector: Operand, dimensions: int | None) -> int | None:
    if not isinstance(vector, VectorColumn):
        return dimensions
    require_dense(vector)
    return dimensions or vector.dimensions


def _apply_summarizer(
    statistic: Callable[[Column, Column], Column], values: Column
) -> Column:
    vectors = array_to_vector(coalesce(values.cast("array<double>"), array()))
    return vector_to_array(statistic(vectors, values.isNotNull().cast("double")))
