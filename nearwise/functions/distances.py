"""Distances and similarities between two vector expressions.

All are computed in double precision by built-in Spark functions, so they work in any batch or
streaming query. Nulls propagate, and mismatched dimensions raise an error. Operands are treated as
dense unless one is a declared ``VectorColumn`` or ``kind`` is specified; missing entries in sparse
vectors count as 0. Sums over low-dimensional declared columns and constants are unrolled for code
generation, which takes about a second to compile and then runs about twice as fast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    try_divide,
)

from nearwise.columns import (
    BIT,
    COSINE,
    DECIMALS,
    HAMMING,
    INNER_PRODUCT,
    JACCARD,
    L1,
    L2,
    SPARSE,
    VectorColumn,
)
from nearwise.functions.operands import (
    Operand,
    as_column,
    require_same_dimensions,
    resolve_kind,
    stored_values,
    sum_of_squares,
    call_higher_order_function,
    unrolled_sum,
)

WORD_BITS = 64

# The sums needed to derive all numeric measures, each mapped to its SQL term for one pair of elements.
_SHARED_SUM_TERMS = {
    "squared_gaps": "pow(pair.x - pair.y, 2)",
    "gaps": "abs(pair.x - pair.y)",
    "dot": "pair.x * pair.y",
    "left_squares": "pair.x * pair.x",
    "right_squares": "pair.y * pair.y",
}


def l2_distance(left: Operand, right: Operand, kind: str | None = None) -> Column:
    """Return the Euclidean distance."""
    return sqrt(_sum_over_dimensions(left, right, kind, "pow(double({}) - {}, 2)"))


def l1_distance(left: Operand, right: Operand, kind: str | None = None) -> Column:
    """Return the Manhattan distance (the sum of absolute differences)."""
    return _sum_over_dimensions(left, right, kind, "abs(double({}) - {})")


def inner_product(left: Operand, right: Operand, kind: str | None = None) -> Column:
    """Return the dot product; larger means more similar."""
    return _sum_over_dimensions(left, right, kind, "double({}) * {}")


def negative_inner_product(
    left: Operand, right: Operand, kind: str | None = None
) -> Column:
    """Return the negated inner product for use as a distance; smaller means more similar."""
    return 0.0 - inner_product(left, right, kind)


def cosine_similarity(left: Operand, right: Operand, kind: str | None = None) -> Column:
    """Return the cosine similarity in [-1, 1], or NaN if either operand is a zero vector."""
    kind = resolve_kind(kind, left, right)
    cosine = _clamped_cosine(
        inner_product(left, right, kind), _l2_norm(left, kind) * _l2_norm(right, kind)
    )
    return require_same_dimensions(left, right, kind, cosine)


def cosine_distance(left: Operand, right: Operand, kind: str | None = None) -> Column:
    """Return 1 minus the cosine similarity, in [0, 2], or NaN if either operand is a zero vector."""
    return 1.0 - cosine_similarity(left, right, kind)


def hamming_distance(left: Operand, right: Operand) -> Column:
    """Return the number of positions at which two bit strings differ."""
    return require_same_dimensions(
        left, right, BIT, packed_hamming_distance(pack_bits(left), pack_bits(right))
    )


def jaccard_distance(left: Operand, right: Operand) -> Column:
    """Return 1 minus the intersection over union of the set bits, or 1 if the intersection is empty."""
    return require_same_dimensions(
        left, right, BIT, packed_jaccard_distance(pack_bits(left), pack_bits(right))
    )


def distance(
    metric: str, left: Operand, right: Operand, kind: str | None = None
) -> Column:
    """Return the distance for the named metric, which must support the operands' vector kind."""
    kind = resolve_kind(kind, left, right)
    VectorColumn("operand", kind).require_metric(metric)
    if kind == BIT:
        return {HAMMING: hamming_distance, JACCARD: jaccard_distance}[metric](
            left, right
        )
    distance_functions = {
        COSINE: cosine_distance,
        L2: l2_distance,
        L1: l1_distance,
        INNER_PRODUCT: negative_inner_product,
    }
    return distance_functions[metric](left, right, kind)


def all_measures(left: Operand, right: Operand, kind: str | None = None) -> Column:
    """Compute all six numeric measures in one pass, as a struct with fields named after their functions."""
    kind = resolve_kind(kind, left, right)
    pairs = _element_wise_terms(
        left, right, kind, "named_struct('x', double({}), 'y', double({}))"
    )
    initial_sql = ", ".join(f"'{name}', 0D" for name in _SHARED_SUM_TERMS)
    merge_sql = ", ".join(
        f"'{name}', sums.{name} + {term}" for name, term in _SHARED_SUM_TERMS.items()
    )
    totals = call_higher_order_function(
        "aggregate",
        pairs,
        f"named_struct({initial_sql})",
        f"(sums, pair) -> named_struct({merge_sql})",
    )

    def build_measures(sums: Column) -> Column:
        cosine = _clamped_cosine(
            sums["dot"], sqrt(sums["left_squares"]) * sqrt(sums["right_squares"])
        )
        return struct(
            sqrt(sums["squared_gaps"]).alias("l2_distance"),
            sums["gaps"].alias("l1_distance"),
            sums["dot"].alias("inner_product"),
            (0.0 - sums["dot"]).alias("negative_inner_product"),
            cosine.alias("cosine_similarity"),
            (1.0 - cosine).alias("cosine_distance"),
        )

    # Bind the sums to a lambda variable so they are evaluated once for all measures.
    return require_same_dimensions(
        left, right, kind, transform(array(totals), build_measures)[0]
    )


def rounded(value: Operand) -> Column:
    """Round a distance or similarity to the precision used for search comparisons."""
    return F.round(value, DECIMALS)


def similarity_of(cosine_dist: Operand) -> Column:
    """Convert a rounded cosine distance to a cosine similarity."""
    return rounded(1.0 - as_column(cosine_dist))


def pack_bits(bits: Operand) -> Column:
    """Pack a bit string into 64-bit words. Call this before a join so each value is parsed only once."""
    words = regexp_extract_all(as_column(bits), lit(f".{{1,{WORD_BITS}}}"), 0)
    # A negative target base makes conv return the word as a signed number.
    return call_higher_order_function(
        "transform", words, "word -> bigint(conv(word, 2, -10))"
    )


def packed_hamming_distance(left: Operand, right: Operand) -> Column:
    """Return the Hamming distance between two vectors packed with ``pack_bits``."""
    return _count_set_bits(left, right, "^")


def packed_jaccard_distance(left: Operand, right: Operand) -> Column:
    """Return the Jaccard distance between two vectors packed with ``pack_bits``."""
    intersection_size = _count_set_bits(left, right, "&")
    union_size = _count_set_bits(left, right, "|")
    return 1.0 - intersection_size / greatest(union_size, lit(1))


def _count_set_bits(left: Operand, right: Operand, operator: str) -> Column:
    counts = call_higher_order_function(
        "zip_with",
        as_column(left),
        as_column(right),
        f"(x, y) -> bit_count(x {operator} y)",
    )
    return call_higher_order_function(
        "aggregate", counts, "0", "(total, count) -> total + count"
    )


def _clamped_cosine(dot: Column, norm_product: Column) -> Column:
    cosine = coalesce(try_divide(dot, norm_product), lit(math.nan))
    lower_bound = lit(-1.0)
    # Clamp both bounds with `greatest`, which propagates NaN where `least` would not.
    return 0.0 - greatest(lower_bound, -greatest(lower_bound, cosine))


def _l2_norm(vector: Operand, kind: str) -> Column:
    is_constant = not isinstance(vector, (Column, str, VectorColumn))
    return (
        lit(math.hypot(*vector)) if is_constant else sqrt(sum_of_squares(vector, kind))
    )


def _sum_over_dimensions(
    left: Operand, right: Operand, kind: str | None, term: str
) -> Column:
    kind = resolve_kind(kind, left, right)
    fallback_sum = call_higher_order_function(
        "aggregate",
        _element_wise_terms(left, right, kind, term),
        "0D",
        "(total, term) -> total + term",
    )
    return require_same_dimensions(
        left, right, kind, unrolled_sum(term.format, [left, right], fallback_sum)
    )


def _element_wise_terms(left: Operand, right: Operand, kind: str, term: str) -> Column:
    """Apply the SQL template ``term`` to each element pair, over the union of indices for sparse vectors."""
    if kind != SPARSE:
        return call_higher_order_function(
            "zip_with",
            stored_values(left, kind),
            stored_values(right, kind),
            f"(x, y) -> {term.format('x', 'y')}",
        )
    maps = (
        map_from_arrays(as_column(side)["indices"], stored_values(side, SPARSE))
        for side in (left, right)
    )
    zero_filled_term = term.format("coalesce(x, 0F)", "coalesce(y, 0F)")
    return map_values(
        call_higher_order_function(
            "map_zip_with", *maps, f"(index, x, y) -> {zero_filled_term}"
        )
    )
