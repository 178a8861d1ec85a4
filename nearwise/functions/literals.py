"""Parse and format the text literals used by vector databases: ``[1,2.5]`` and ``{4:1.5,9:2}/30``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    regexp_extract_all,
    regexp_like,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType

from nearwise.functions.operands import Operand, as_column, sparse_struct

# Regex patterns for dense and sparse literals. Possessive quantifiers avoid backtracking on long inputs.
_NUMBER = r" *+(?:[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity) *+"
_INTEGER = r" *+-?[0-9]++ *+"
_ENTRY = f"{_INTEGER}:{_NUMBER}"
_DENSE_LITERAL_PATTERN = rf"\A *+\[(?:{_NUMBER}(?:,{_NUMBER})*+| *+)\] *+\z"
_SPARSE_LITERAL_PATTERN = rf"\A *+\{{(?:{_ENTRY}(?:,{_ENTRY})*+| *+)\}} *+/{_INTEGER}\z"


def parse_dense(text: Column | str) -> Column:
    """Parse a dense literal into an array of 32-bit floats, returning null for invalid syntax."""
    tokens = regexp_extract_all(text, lit(r"[^\[\], ]+"), 0)
    return when(
        regexp_like(text, lit(_DENSE_LITERAL_PATTERN)), tokens.cast("array<float>")
    )


def parse_sparse(text: Column | str) -> Column:
    """Parse a sparse literal without validating its values, returning null for invalid syntax.

    An index or dimension count that overflows a 32-bit integer is parsed as null.
    """
    vector = sparse_struct(
        substring_index(text, "/", -1).try_cast("int"),
        transform(
            regexp_extract_all(text, lit(r"[{,] *+(-?[0-9]++)"), 1),
            lambda digits: digits.try_cast("int"),
        ),
        regexp_extract_all(text, lit(r": *+([^,} ]++)"), 1).cast("array<float>"),
    )
    return when(regexp_like(text, lit(_SPARSE_LITERAL_PATTERN)), vector)


def format_dense(vector: Operand) -> Column:
    """Format a well-formed dense vector as a literal, preserving nulls.

    Numbers use the shortest round-trip representation, without scientific notation. JVM
    formatting guarantees neither, so this uses an Arrow UDF.
    """
    return arrow_udf(_format_dense_literals, StringType())(as_column(vector))


def format_sparse(vector: Operand) -> Column:
    """Format a well-formed sparse vector as a literal in ascending index order, preserving nulls."""
    return arrow_udf(_format_sparse_literals, StringType())(as_column(vector))


def _format_dense_literals(vectors: pa.Array) -> pa.Array:
    body = _join_per_row(_format_numbers(vectors.flatten()), vectors)
    return pc.binary_join_element_wise("[", body, "]", "")


def _format_sparse_literals(vectors: pa.Array) -> pa.Array:
    size, indices, weights = vectors.flatten()
    sort_order = np.lexsort(
        (indices.flatten().to_numpy(), pc.list_parent_indices(indices).to_numpy())
    )
    entries = pc.binary_join_element_wise(
        indices.flatten().cast(pa.string()), _format_numbers(weights.flatten()), ":"
    )
    body = _join_per_row(entries.take(sort_order), indices)
    return pc.binary_join_element_wise("{", body, "}/", size.cast(pa.string()), "")


def _join_per_row(strings: pa.Array, lists: pa.ListArray) -> pa.Array:
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    rows = pa.ListArray.from_arrays(
        np.r_[0, end_offsets].astype(np.int32), strings, mask=lists.is_null()
    )
    return pc.binary_join(rows, ",")


def _format_numbers(numbers: pa.Array) -> pa.Array:
    # Adding zero normalizes -0.0 to 0.0.
    values = numbers.to_numpy() + 0
    strings = pa.array(values).cast(pa.string())
    is_scientific = pc.match_substring(strings, "e")
    scientific_values = values[is_scientific.to_numpy(zero_copy_only=False)]
    positional_strings = [
        np.format_float_positional(value, trim="-") for value in scientific_values
    ]
    return pc.replace_with_mask(
        strings, is_scientific, pa.array(positional_strings, pa.string())
    )
