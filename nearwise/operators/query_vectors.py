"""Validate Python query vectors and convert them to operands for the vector functions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from numbers import Real

from pyspark.sql import Column
from pyspark.sql.functions import lit

from nearwise.columns import BIT, SPARSE, VectorColumn
from nearwise.functions.operands import Operand, array_literal, sparse_struct


@dataclass(frozen=True)
class SparseVector:
    """A sparse query vector whose ``values`` map 1-based indices to weights."""

    dimensions: int
    values: Mapping[int, float]


QueryVector = Sequence[float] | SparseVector | Mapping | str | Column


def query_operand(
    vector: QueryVector,
    column: VectorColumn,
    *,
    check_finite: bool = True,
    check_dimensions: bool = True,
) -> tuple[Operand, int | None]:
    """Return the query as an operand, along with its dimension count if known. A ``Column`` is returned unchanged."""
    if isinstance(vector, Column):
        return vector, None
    if isinstance(vector, Mapping):
        vector = SparseVector(**vector)
    if isinstance(vector, str) != (column.kind == BIT) or isinstance(
        vector, SparseVector
    ) != (column.kind == SPARSE):
        raise TypeError(
            f"A {type(vector).__name__} cannot query the {column.kind} column {column.name!r}."
        )
    expected_size = column.dimensions if check_dimensions else None

    if isinstance(vector, str):
        if not vector or vector.strip("01"):
            raise ValueError("A bit vector must consist of the characters 0 and 1.")
        _require_size(len(vector), expected_size)
        return lit(vector), len(vector)

    if isinstance(vector, SparseVector):
        _require_size(vector.dimensions, expected_size)
        if check_finite:
            _require_finite(vector.values.values())
        indices = [int(index) for index in vector.values]
        if not all(1 <= index <= vector.dimensions for index in indices):
            raise ValueError(
                f"Sparse positions must lie between 1 and {vector.dimensions}."
            )
        weights = array_literal(map(float, vector.values.values()), "double")
        return (
            sparse_struct(
                lit(vector.dimensions), array_literal(indices, "int"), weights
            ),
            vector.dimensions,
        )

    if check_finite:
        _require_finite(vector)
    _require_size(len(vector), expected_size)
    return list(vector), len(vector)


def _require_finite(values: Iterable) -> None:
    if not all(
        isinstance(x, Real) and not isinstance(x, bool) and math.isfinite(x)
        for x in values
    ):
        raise ValueError("A query vector may hold only finite numbers.")


def _require_size(size: int, expected_size: int | None) -> None:
    if expected_size is not None and size != expected_size:
        raise ValueError(
            f"The column has {expected_size} dimensions, but the query vector has {size}."
        )
