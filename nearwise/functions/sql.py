"""Vector functions for Spark SQL queries.

These are SQL UDFs, which Spark inlines into the calling query, so no Python runs on the executors.
Spark does not allow SQL UDFs in ``ORDER BY``; select the distance with an alias and sort by that instead.
SQL UDFs cannot be overloaded, so the sparse variants are prefixed with ``sparse_``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearwise.functions.distances import WORD_BITS

_UNARY_DENSE_PARAMS = "a ARRAY<DOUBLE>"
_BINARY_DENSE_PARAMS = "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>"
_BINARY_BIT_PARAMS = "a STRING, b STRING"
_SPARSE = "STRUCT<dimensions: INT, indices: ARRAY<INT>, weights: ARRAY<DOUBLE>>"
_ONE_SPARSE = f"a {_SPARSE}"
_TWO_SPARSE = f"a {_SPARSE}, b {_SPARSE}"


def register_functions(spark: SparkSession) -> None:
    """Register the vector functions as session-scoped temporary functions for use in ``spark.sql``."""
    for signature, body in (
        _function_definitions() | _sparse_function_definitions()
    ).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _function_definitions() -> dict[str, str]:
    """Return SQL function bodies keyed by signature, in dependency order."""
    divisors = "array_repeat(coalesce(nullif(vector_norm(a), 0), 1), size(a))"
    return {
        f"vector_dims({_UNARY_DENSE_PARAMS})": "array_size(a)",
        f"vector_norm({_UNARY_DENSE_PARAMS})": "sqrt(aggregate(a, 0D, (total, x) -> total + x * x))",
        f"l2_normalize({_UNARY_DENSE_PARAMS})": f"zip_with(a, {divisors}, (x, length) -> x / length)",
        f"binary_quantize({_UNARY_DENSE_PARAMS})": "array_join(transform(a, x -> IF(x > 0, '1', '0')), '')",
        f"subvector({_UNARY_DENSE_PARAMS}, start INT, size INT)": (
            "IF(start < 1 OR size < 1, raise_error('Start and size must be at least 1.'), slice(a, start, size))"
        ),
        f"vector_add({_BINARY_DENSE_PARAMS})": _element_wise("x + y"),
        f"vector_subtract({_BINARY_DENSE_PARAMS})": _element_wise("x - y"),
        f"vector_multiply({_BINARY_DENSE_PARAMS})": _element_wise("x * y"),
        f"l2_distance({_BINARY_DENSE_PARAMS})": "vector_norm(vector_subtract(a, b))",
        f"l1_distance({_BINARY_DENSE_PARAMS})": "aggregate(vector_subtract(a, b), 0D, (total, x) -> total + abs(x))",
        f"inner_product({_BINARY_DENSE_PARAMS})": "aggregate(vector_multiply(a, b), 0D, (total, x) -> total + x)",
        f"negative_inner_product({_BINARY_DENSE_PARAMS})": "0 - inner_product(a, b)",
        f"cosine_similarity({_BINARY_DENSE_PARAMS})": _require_same_dimensions(
            "array_size", _clamped_cosine("inner_product", "vector_norm")
        ),
        f"cosine_distance({_BINARY_DENSE_PARAMS})": "1 - cosine_similarity(a, b)",
        f"hamming_distance({_BINARY_BIT_PARAMS})": _count_set_bits("^"),
        f"jaccard_distance({_BINARY_BIT_PARAMS})": f"1 - {_count_set_bits('&')} / greatest({_count_set_bits('|')}, 1)",
    }


def _sparse_function_definitions() -> dict[str, str]:
    normalized = "named_struct('dimensions', a.dimensions, 'indices', a.indices, 'weights', l2_normalize(a.weights))"
    cosine = _clamped_cosine("sparse_inner_product", "sparse_vector_norm")
    return {
        f"sparse_vector_dims({_ONE_SPARSE})": "a.dimensions",
        f"sparse_vector_norm({_ONE_SPARSE})": "vector_norm(a.weights)",
        f"sparse_l2_normalize({_ONE_SPARSE})": f"IF(a IS NULL, NULL, {normalized})",
        f"sparse_l2_distance({_TWO_SPARSE})": f"sqrt({_sparse_sum('pow({} - {}, 2)')})",
        f"sparse_l1_distance({_TWO_SPARSE})": _sparse_sum("abs({} - {})"),
        f"sparse_inner_product({_TWO_SPARSE})": _sparse_sum("{} * {}"),
        f"sparse_negative_inner_product({_TWO_SPARSE})": "0 - sparse_inner_product(a, b)",
        f"sparse_cosine_similarity({_TWO_SPARSE})": _require_same_dimensions(
            "sparse_vector_dims", cosine
        ),
        f"sparse_cosine_distance({_TWO_SPARSE})": "1 - sparse_cosine_similarity(a, b)",
    }


def _clamped_cosine(dot_function: str, norm_function: str) -> str:
    cosine = f"coalesce(try_divide({dot_function}(a, b), {norm_function}(a) * {norm_function}(b)), double('NaN'))"
    return f"0 - greatest(-1, -greatest(-1, {cosine}))"


def _sparse_sum(term: str) -> str:
    maps = ", ".join(
        f"map_from_arrays({side}.indices, {side}.weights)" for side in "ab"
    )
    terms = f"map_values(map_zip_with({maps}, (i, x, y) -> {term.format('coalesce(x, 0D)', 'coalesce(y, 0D)')}))"
    return _require_same_dimensions(
        "sparse_vector_dims", f"aggregate({terms}, 0D, (total, x) -> total + x)"
    )


def _require_same_dimensions(size_function: str, result: str) -> str:
    error = "raise_error('Vectors of different dimensions.')"
    return f"CASE {size_function}(a) = {size_function}(b) WHEN true THEN {result} WHEN false THEN {error} END"


def _element_wise(term: str) -> str:
    return _require_same_dimensions("array_size", f"zip_with(a, b, (x, y) -> {term})")


def _count_set_bits(operator: str) -> str:
    left, right = (
        f"regexp_extract_all({side}, '.{{1,{WORD_BITS}}}', 0)" for side in "ab"
    )
    popcount_lambda = f"(x, y) -> bit_count(bigint(conv(x, 2, -10)) {operator} bigint(conv(y, 2, -10)))"
    return _require_same_dimensions(
        "length",
        f"aggregate(zip_with({left}, {right}, {popcount_lambda}), 0, (total, x) -> total + x)",
    )
