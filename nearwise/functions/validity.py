"""Row-level validation of stored vectors.

Files do not enforce constraints on vectors, so every search validates them first. The predicates never return null.

Elements are checked in a single pass with a lambda function. The equivalent check using ``array_contains`` and
``array_max`` needs five passes, and its generated loops take the JVM seconds to compile in every new stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from nearwise.columns import BIT, SPARSE, VectorColumn, quote, dimensions_sql

VALIDATION_STATUSES = ("null", "wrong_size", "bad_value", "bad_index", "zero", "ok")


@dataclass(frozen=True)
class ValidationPredicates:
    """SQL predicates for each condition that can make a vector invalid for search."""

    null: str
    wrong_size: str
    bad_value: str
    bad_index: str
    zero: str

    @property
    def malformed(self) -> str:
        return f"({self.null} OR {self.wrong_size} OR {self.bad_value} OR {self.bad_index})"


def build_validation_predicates(column: VectorColumn) -> ValidationPredicates:
    vector_sql = quote(column.name)
    size_sql = dimensions_sql(column)
    has_valid_size = (
        f"{size_sql} > 0"
        if column.dimensions is None
        else f"{size_sql} = {column.dimensions}"
    )
    if column.kind == BIT:
        bad_value = f"{vector_sql} RLIKE '[^01]'"
        bad_index = "false"
        zero = f"NOT contains({vector_sql}, '1')"
    elif column.kind == SPARSE:
        bad_value = _has_non_finite(f"{vector_sql}.weights")
        zero = _all_zero(f"{vector_sql}.weights")
        bad_index = _has_invalid_index(vector_sql, column.dimensions or size_sql)
    else:
        bad_value = _has_non_finite(vector_sql)
        bad_index = "false"
        zero = _all_zero(vector_sql)
    return ValidationPredicates(
        null=f"({vector_sql} IS NULL)",
        wrong_size=f"(({has_valid_size}) IS NOT TRUE)",
        bad_value=f"(({bad_value}) IS TRUE)",
        bad_index=f"({bad_index})",
        zero=f"(({zero}) IS TRUE)",
    )


def is_well_formed(column: VectorColumn) -> Column:
    """Check that the vector has the expected dimensions, finite numbers or valid bits, and valid sparse indices."""
    return expr(f"NOT {build_validation_predicates(column).malformed}")


def has_direction(column: VectorColumn) -> Column:
    """Check that the vector is well-formed and nonzero."""
    predicates = build_validation_predicates(column)
    return expr(f"NOT ({predicates.malformed} OR {predicates.zero})")


def well_formed_or_null(column: VectorColumn, *, keep_zero: bool = True) -> Column:
    """Replace malformed vectors with null. Zero vectors are also replaced if ``keep_zero`` is false."""
    predicates = build_validation_predicates(column)
    is_invalid = (
        predicates.malformed
        if keep_zero
        else f"{predicates.malformed} OR {predicates.zero}"
    )
    return expr(f"IF({is_invalid}, NULL, {quote(column.name)})")


def condition(column: VectorColumn) -> Column:
    """Return the first status in ``VALIDATION_STATUSES`` that applies to the vector."""
    predicates = build_validation_predicates(column)
    when_clauses = " ".join(
        f"WHEN {getattr(predicates, status)} THEN '{status}'"
        for status in VALIDATION_STATUSES[:-1]
    )
    return expr(f"CASE {when_clauses} ELSE 'ok' END")


def _has_non_finite(array_sql: str) -> str:
    # This also catches NaN, which Spark orders above infinity, and null elements, which make `forall` return null.
    return f"{array_sql} IS NOT NULL AND forall({array_sql}, x -> abs(x) < float('Inf')) IS NOT TRUE"


def _all_zero(array_sql: str) -> str:
    return f"{array_sql} IS NOT NULL AND exists({array_sql}, x -> x != 0) IS NOT TRUE"


def _has_invalid_index(vector_sql: str, max_index: int | str) -> str:
    indices = f"{vector_sql}.indices"
    count = f"array_size({vector_sql}.indices)"
    return (
        f"({count} = array_size({vector_sql}.weights) AND {count} = array_size(array_distinct({indices})) "
        f"AND forall({indices}, _index -> _index >= 1 AND _index <= {max_index})) IS NOT TRUE"
    )
