"""Unary vector functions: norm, normalization, slicing, quantization and sparse canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from nearwise.columns import SPARSE
from nearwise.functions.operands import (
    Operand,
    as_column,
    resolve_kind,
    stored_values,
    sparse_struct,
    sum_of_squares,
    call_higher_order_function,
)

# IEEE 754 half precision: significand bits, the smallest normal number, the spacing between
# subnormal numbers, and the smallest magnitude that overflows.
_HALF_BITS = 11
_HALF_MIN_NORMAL = 2.0**-14
_HALF_SUBNORMAL_STEP = 2.0**-24
_HALF_OVERFLOW = 65520.0


def norm(vector: Operand, kind: str | None = None) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(sum_of_squares(vector, kind))


def normalize(vector: Operand, kind: str | None = None) -> Column:
    """Scale the vector to unit L2 norm, in double precision. Zero vectors are left unchanged."""
    kind = resolve_kind(kind, vector)
    vector = as_column(vector)
    values = stored_values(vector, kind)

    def divide_by_norm(squared_norm: Column) -> Column:
        divisor = when(squared_norm == 0, 1.0).otherwise(sqrt(squared_norm))
        return call_higher_order_function(
            "zip_with",
            values,
            array_repeat(divisor, size(values)),
            "(x, length) -> x / length",
        )

    normalized = aggregate(
        values, lit(0.0), lambda acc, x: acc + F.pow(x, 2), divide_by_norm
    )
    if kind != SPARSE:
        return normalized
    return when(
        vector.isNotNull(),
        sparse_struct(vector["dimensions"], vector["indices"], normalized),
    )


def subvector(vector: Operand, start: int, dimensions: int) -> Column:
    """Return a slice of up to ``dimensions`` elements, beginning at the one-based index ``start``."""
    if start < 1 or dimensions < 1:
        raise ValueError(
            f"A subvector's start and size must be at least 1, not {start} and {dimensions}."
        )
    return F.slice(stored_values(vector), start, dimensions)


def binary_quantize(vector: Operand) -> Column:
    """Quantize the vector to a bit string, with 1 for positive elements and 0 otherwise."""
    return array_join(
        call_higher_order_function(
            "transform", stored_values(vector), "x -> IF(x > 0, '1', '0')"
        ),
        "",
    )


def to_half(vector: Operand) -> Column:
    """Round each element to the nearest half-precision value (ties to even), overflowing to infinity."""
    # Veltkamp splitting: subtracting this multiple of x and adding it back keeps only the high-order bits of x.
    scaled = f"x * {2 ** (53 - _HALF_BITS) + 1}D"
    rounding_lambda = f"""x -> float(CASE
        WHEN abs(x) < {_HALF_MIN_NORMAL}D THEN rint(x / {_HALF_SUBNORMAL_STEP}D) * {_HALF_SUBNORMAL_STEP}D
        WHEN abs(x) < {_HALF_OVERFLOW}D THEN (x - {scaled}) + {scaled}
        ELSE x * double('Inf')
    END)"""
    return call_higher_order_function(
        "transform", stored_values(vector), rounding_lambda
    )


def canonical_sparse(vector: Operand) -> Column:
    """Sort a sparse vector's entries by ascending index and drop zero weights."""
    vector = as_column(vector)
    entries = arrays_zip(
        vector["indices"].alias("index"), vector["weights"].alias("weight")
    )
    nonzero_entries = sort_array(
        call_higher_order_function("filter", entries, "entry -> entry.weight != 0")
    )
    # Bind the entries to a lambda variable so they are sorted once for both indices and weights.
    canonical = transform(
        array(nonzero_entries),
        lambda pairs: sparse_struct(
            vector["dimensions"], pairs["index"], pairs["weight"]
        ),
    )
    return when(vector.isNotNull(), canonical[0])
