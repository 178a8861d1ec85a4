"""Exact all-pairs cosine similarity join for sparse vectors, using prefix filtering.

Vectors are normalized and their entries sorted in one global order, rarest index first. A pair's
similarity depends only on its first two shared indices and the entries after the second. Each vector
therefore needs signatures only for the index pairs whose remaining norm can still reach the threshold.
Very frequent indices sort last and almost never appear in a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import DoubleType, StructField, StructType

from nearwise.columns import (
    COSINE,
    SPARSE,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.kernels.arrays import expand_ranges, run_starts
from nearwise.kernels.spaces import SparseSpace, rounded
from nearwise.kernels.vectors import SparseRows, decode
from nearwise.operators.signature_pairs import signature_pairs
from nearwise.plans.buckets import BUCKET, BucketJoin
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import deal_out, worth_narrowing
from nearwise.plans.workspace import materialize

# Only the most frequent indices are ranked; the rest are treated as equally rare. Any fixed order gives the same pairs.
_RANKED_INDICES = 1 << 16
# Longer prefixes would generate too many index pairs, so those vectors use single-index signatures.
_LONGEST_PAIRED_PREFIX = 24
_ROUNDING_SLACK = 1e-5
_BOUND_STEP = 1 / 256
_ENTRIES_PER_SLICE = 1 << 17


def sparse_cosine_pairs(
    table: DataFrame,
    key: str,
    min_similarity: float,
    *,
    by: str | VectorColumn | None = None,
) -> DataFrame:
    """Return all pairs (``left_id < right_id``) whose cosine ``similarity`` is at least ``min_similarity``."""
    column = resolve_with_dimensions(table, by)
    if column.kind != SPARSE or min_similarity <= _ROUNDING_SLACK:
        raise ValueError(
            "Prefix filtering needs a sparse column and a positive similarity."
        )
    rows = table.select(quote(key), quote(column.name))
    threshold = min_similarity - _ROUNDING_SLACK
    common_indices = _common_indices(rows, column)
    schema = (
        StructType()
        .add("id", rows.schema[key].dataType)
        .add(BUCKET, "long")
        .add("weight", "float")
    )
    schema = schema.add("length", "float").add("peak", "float").add("mass", "float")

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, column.name):
            vectors = decode(batch[column.name], column)
            nonzero_rows = np.flatnonzero(vectors.total(np.abs(vectors.weights)))
            sorted_vectors = _sort_rarest_first(
                vectors.take(nonzero_rows), common_indices
            )
            yield _build_signatures(
                batch[key].take(nonzero_rows),
                sorted_vectors,
                column.dimensions,
                threshold,
            )

    def build_join_side(side: str, condition: str, vectors: DataFrame) -> DataFrame:
        fields = (f"{name} AS {side}_{name}" for name in schema.names if name != BUCKET)
        return (
            vectors.mapInArrow(generate_signatures, schema)
            .filter(condition)
            .selectExpr(BUCKET, *fields)
        )

    def is_probe_sql(prefix: str = "") -> str:
        return f"({prefix}weight IS NOT NULL OR {prefix}peak IS NULL AND {prefix}length >= sqrt({threshold}D))"

    # Upper bounds on the similarity from the Cauchy-Schwarz and Hölder inequalities. Null bounds are ignored.
    norm_bound = (
        f"IF({_both_full_prefix_sql(threshold)}, NULL, left_length * right_length)"
    )
    bound = f"least({norm_bound}, left_peak * right_mass, left_mass * right_peak)"
    join = BucketJoin(
        partial(build_join_side, "left", is_probe_sql()),
        partial(build_join_side, "right", "true"),
        f"{bound} >= {threshold}D",
    )
    verify = partial(_verify_pairs, column, min_similarity)
    return signature_pairs(
        rows,
        key,
        column,
        join,
        verify,
        one_sided=f"NOT {is_probe_sql('right_')} AND left_id != right_id",
    )


def _both_full_prefix_sql(threshold: float) -> str:
    """Return a SQL predicate for matches where both vectors probe with their full prefixes.

    ``_candidates`` requires all such matches to be retained.
    """
    return f"left_weight IS NOT NULL AND right_weight IS NOT NULL AND greatest(left_peak, right_peak) < {threshold}D"


def _candidates(found: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate matched pairs and prune pairs of long vectors that cannot reach the threshold.

    For long vectors, the matched weight products sum to the similarity of the prefixes. After the prefix that
    ends first, one vector's remaining norm is below the threshold and the other's is at most its value at
    their first match. All other pairs are kept.
    """
    matches = found.selectExpr(
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
        f"IF({_both_full_prefix_sql(threshold)}, left_weight * right_weight, 0F) AS product",
        f"IF({_both_full_prefix_sql(threshold)}, greatest(left_length, right_length), 1F) AS length",
    )
    by_pair = deal_out(matches, "left_id", "right_id").groupBy("left_id", "right_id")
    pair_bounds = by_pair.agg(
        expr(f"sum(product) + {threshold}D * max(length) AS bound")
    )
    return pair_bounds.filter(f"bound >= {threshold}D").drop("bound")


def _verify_pairs(
    column: VectorColumn, min_similarity: float, found: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Join the full vectors to each distinct candidate pair and filter on the exact similarity."""
    pairs = candidates = _candidates(found, min_similarity - _ROUNDING_SLACK)
    schema = StructType([*pairs.schema, StructField("similarity", DoubleType())])
    if worth_narrowing(vectors):
        # One vector can appear in many candidate pairs, so each side's keys are counted for skew before its join.
        pairs = candidates = materialize(candidates)
    for side in ("left", "right"):
        pairs = salted_join(
            pairs, vectors.toDF(f"{side}_id", side), f"{side}_id", counted=candidates
        )

    def score_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, "left", "right"):
            space = SparseSpace(
                COSINE, decode(batch["left"], column), decode(batch["right"], column)
            )
            similarity = rounded(
                1 - space.distance(np.arange(len(batch)), np.arange(len(batch)))
            )
            scored = batch.select(["left_id", "right_id"]).append_column(
                "similarity", similarity
            )
            yield scored.filter(similarity >= min_similarity)

    return pairs.mapInArrow(score_and_filter, schema)


def _split_batches(
    batches: Iterator[pa.RecordBatch], *vectors: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by vector entry count, as long vectors are the likeliest candidates and occur consecutively."""
    for batch in batches:
        sizes = sum(
            pc.struct_field(batch[name], "indices")
            .value_lengths()
            .fill_null(0)
            .to_numpy()
            for name in vectors
        )
        starts = np.flatnonzero(run_starts(np.cumsum(sizes) // _ENTRIES_PER_SLICE))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def _common_indices(table: DataFrame, column: VectorColumn) -> np.ndarray:
    """Return the most frequent indices in ascending order of frequency."""
    counts = (
        table.selectExpr(f"explode({quote(column.name)}.indices) AS index")
        .dropna()
        .groupBy("index")
        .count()
    )
    return (
        counts.orderBy(desc("count"), "index")
        .limit(_RANKED_INDICES)
        .toArrow()["index"]
        .to_numpy()[::-1]
    )


def _sort_rarest_first(vectors: SparseRows, common_indices: np.ndarray) -> SparseRows:
    """Return L2-normalized vectors with absolute weights and each row's entries sorted rarest index first."""
    frequency_rank = (
        pc.index_in(vectors.indices, pa.array(common_indices, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    order = np.lexsort((vectors.indices, frequency_rank, vectors.owners))
    norms = np.sqrt(vectors.total(vectors.weights**2))[vectors.owners]
    return replace(
        vectors,
        indices=vectors.indices[order],
        weights=np.abs(vectors.weights[order]) / norms,
    )


def _build_signatures(
    keys: pa.Array, vectors: SparseRows, dimensions: int, threshold: float
) -> pa.RecordBatch:
    """Build a signature row for each index or index pair that could be a vector's first overlap with a match.

    ``length`` is the vector's remaining norm from the signature onward. Single-index signatures match vectors
    of very different sizes, so they also include ``peak`` (the maximum weight) and ``mass`` (the sum of weights).

    Pair signatures match other pair signatures. The product of their lengths must reach the threshold, so only
    those with a length of at least its square root act as probes. A single-index signature is a probe if its
    weight alone reaches the threshold or its vector has no pair signatures; only then is ``weight`` set.
    All other signatures can be matched by a probe but do not probe themselves.
    """
    row_idx = vectors.owners
    index = vectors.indices
    weight = vectors.weights
    cumulative_squares = np.r_[0, np.cumsum(weight**2)]
    suffix_sq_norms = (
        cumulative_squares[vectors.offsets[1:]][row_idx] - cumulative_squares[:-1]
    )
    prefix = np.flatnonzero(suffix_sq_norms >= threshold**2)
    uses_pairs = (
        np.bincount(row_idx[prefix], minlength=vectors.count) <= _LONGEST_PAIRED_PREFIX
    )
    is_probe = ~uses_pairs[row_idx[prefix]] | (weight[prefix] >= threshold)

    leading = prefix[~is_probe]
    range_idx, second = expand_ranges(
        leading + 1, vectors.offsets[row_idx[leading] + 1]
    )
    pair_sq_norms = weight[leading[range_idx]] ** 2 + suffix_sq_norms[second]
    viable = pair_sq_norms >= threshold**2
    first = leading[range_idx][viable]
    second = second[viable]

    source_rows = row_idx[np.r_[prefix, first]]
    is_pair = np.arange(len(source_rows)) >= len(prefix)
    has_weight = np.r_[is_probe, np.zeros(len(first), bool)]
    return pa.record_batch(
        {
            "id": keys.take(source_rows),
            BUCKET: np.r_[index[prefix], index[first] * dimensions + index[second]],
            "weight": pa.array(
                weight[np.r_[prefix, first]].astype(np.float32), mask=~has_weight
            ),
            "length": _round_up_bounds(
                np.sqrt(np.r_[suffix_sq_norms[prefix], pair_sq_norms[viable]])
            ),
            "peak": pa.array(
                _round_up_bounds(np.maximum.reduceat(weight, vectors.offsets[:-1]))[
                    source_rows
                ],
                mask=is_pair,
            ),
            "mass": pa.array(
                _round_up_bounds(vectors.total(weight))[source_rows], mask=is_pair
            ),
        }
    )


def _round_up_bounds(bounds: np.ndarray) -> np.ndarray:
    """Quantize upper bounds so they compress well in a shuffle. Rounding up ensures no pair is lost."""
    return (np.ceil(bounds / _BOUND_STEP) * _BOUND_STEP).astype(np.float32)
