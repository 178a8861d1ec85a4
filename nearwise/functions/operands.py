"""Shared helpers for vector functions: operand conversion, dimension checks, and sums over dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    expr,
    length,
    raise_error,
    struct,
    when,
)

from nearwise.columns import BIT, DENSE, SPARSE, VectorColumn, quote

# An expression, a column name, a declared column, or a constant dense vector.
Operand = Column | str | VectorColumn | Sequence[float]

# Above this limit, query planning overhead outweighs the speedup from unrolling.
_MAX_UNROLLED_DIMENSIONS = 128


def as_column(operand: Operand) -> Column:
    if isinstance(operand, Column):
        return operand
    if isinstance(operand, VectorColumn):
        return expr(quote(operand.name))
    return (
        col(operand)
        if isinstance(operand, str)
        else array_literal(map(float, operand), "double")
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    # Pass a single string that Spark constant-folds, avoiding one JVM call per element.
    text = " ".join(map(repr, values))
    return expr(
        f"CAST(regexp_extract_all('{text}', '[^ ]+', 0) AS ARRAY<{element_type}>)"
    )


def resolve_kind(kind: str | None, *operands: Operand) -> str:
    """Return ``kind`` if given, otherwise the first declared operand's kind, defaulting to dense."""
    return kind or next(
        (operand.kind for operand in operands if isinstance(operand, VectorColumn)),
        DENSE,
    )


def stored_values(vector: Operand, kind: str | None = None) -> Column:
    """Return the elements of a dense or half vector, or the weights of a sparse vector."""
    kind = resolve_kind(kind, vector)
    if kind == BIT:
        raise ValueError("This function does not take bit vectors.")
    return as_column(vector)["weights"] if kind == SPARSE else as_column(vector)


def dimensions(vector: Operand, kind: str | None = None) -> Column:
    """Return the number of dimensions. For a sparse vector, this is its declared size, not its entry count."""
    kind = resolve_kind(kind, vector)
    vector = as_column(vector)
    if kind == SPARSE:
        return vector["dimensions"]
    return length(vector) if kind == BIT else array_size(vector)


def require_same_dimensions(
    left: Operand, right: Operand, kind: str, result: Column
) -> Column:
    """Wrap ``result`` to return null for a null operand and raise an error on mismatched dimensions."""
    dimensions_match = dimensions(left, kind) == dimensions(right, kind)
    return when(dimensions_match, result).when(
        ~dimensions_match, raise_error("Vectors of different dimensions.")
    )


def call_higher_order_function(function_name: str, *args: Column | str) -> Column:
    """Call a Spark higher-order function. String arguments are parsed as SQL, such as ``x -> x * x``."""
    return call_function(
        function_name, *(expr(arg) if isinstance(arg, str) else arg for arg in args)
    )


def unrolled_sum(
    format_term: Callable[..., str], operands: Sequence[Operand], fallback_sum: Column
) -> Column:
    """Sum a SQL term over all dimensions, unrolling the sum if the operands' size is known.

    Spark interprets lambda functions but generates code for an unrolled sum, which runs several times
    faster. ``fallback_sum`` is the lambda-based equivalent for vectors of any other size. Including it
    also makes Spark split the generated code into methods small enough for the JVM to compile.
    """
    elements = [_element_sql(operand) for operand in operands]
    declared_columns = [
        operand for operand in operands if isinstance(operand, VectorColumn)
    ]
    if not declared_columns or any(
        not 0 < len(exprs) == len(elements[0]) <= _MAX_UNROLLED_DIMENSIONS
        for exprs in elements
    ):
        return fallback_sum
    size_matches = expr(
        f"array_size({quote(declared_columns[0].name)}) = {len(elements[0])}"
    )
    return when(
        size_matches, expr(_balanced_sum(list(map(format_term, *elements))))
    ).otherwise(fallback_sum)


def sum_of_squares(vector: Operand, kind: str | None = None) -> Column:
    fallback_sum = call_higher_order_function(
        "aggregate",
        stored_values(vector, kind),
        "0D",
        "(total, x) -> total + pow(x, 2)",
    )
    return unrolled_sum("pow({}, 2)".format, [vector], fallback_sum)


def sparse_struct(size: Column, indices: Column, weights: Column) -> Column:
    return struct(
        size.alias("dimensions"), indices.alias("indices"), weights.alias("weights")
    )


def _element_sql(operand: Operand) -> list[str]:
    if isinstance(operand, VectorColumn):
        size = 0 if operand.kind == SPARSE else operand.dimensions or 0
        return [f"get({quote(operand.name)}, {index})" for index in range(size)]
    return (
        []
        if isinstance(operand, (Column, str))
        else [f"double('{float(value)!r}')" for value in operand]
    )


def _balanced_sum(terms: list[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
