"""Element-wise arithmetic on dense vectors, in double precision. The result is null if any operand is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import transform, try_divide

from nearwise.columns import DENSE
from nearwise.functions.operands import (
    Operand,
    require_same_dimensions,
    stored_values,
    call_higher_order_function,
)


def add(left: Operand, right: Operand) -> Column:
    return _element_wise(left, right, "+")


def subtract(left: Operand, right: Operand) -> Column:
    return _element_wise(left, right, "-")


def multiply(left: Operand, right: Operand) -> Column:
    return _element_wise(left, right, "*")


def divide(vector: Operand, divisor: Column | str) -> Column:
    """Divide each element by a scalar, for example to compute a mean from a vector sum."""
    return transform(stored_values(vector), lambda x: try_divide(x, divisor))


def concat(left: Operand, right: Operand) -> Column:
    """Concatenate two vectors; their dimensions may differ."""
    return F.concat(stored_values(left), stored_values(right)).cast("array<double>")


def _element_wise(left: Operand, right: Operand, operator: str) -> Column:
    result = call_higher_order_function(
        "zip_with",
        stored_values(left),
        stored_values(right),
        f"(x, y) -> double(x) {operator} y",
    )
    return require_same_dimensions(left, right, DENSE, result)
