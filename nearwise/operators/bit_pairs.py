"""Similarity joins on bit vectors: signature equi-joins find candidates, which are verified in generated code.

Signature length grows with table size to limit bucket collisions between unrelated rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    posexplode_outer,
)
from pyspark.sql.types import ArrayType, BooleanType, LongType

from nearwise.columns import (
    DECIMALS,
    HAMMING,
    JACCARD,
    VectorColumn,
    quote,
    resolve_with_dimensions,
)
from nearwise.functions.distances import WORD_BITS, pack_bits
from nearwise.functions.validity import has_direction, is_well_formed
from nearwise.kernels.arrays import to_list_array
from nearwise.operators.signature_pairs import signature_pairs
from nearwise.plans.buckets import BUCKET, PAIRS_PER_SIGNATURE, BucketJoin
from nearwise.plans.sizing import fits_broadcast
from nearwise.plans.workspace import materialize
from nearwise.sources.tables import Table, hash_partitions

# Assumed similarity of unrelated vectors. These values determine the signature length and
# only affect performance.
_UNRELATED_BIT_AGREEMENT = 0.57
_UNRELATED_JACCARD_SIMILARITY = 0.4

# Broadcast size of one signature row, excluding the vector's bits.
_SIGNATURE_BYTES = 64

_BANDS_PER_PASS = 16


def hamming_pairs(
    table: DataFrame,
    key: str,
    max_distance: int,
    *,
    by: str | VectorColumn | None = None,
    skip_zero: bool = False,
) -> DataFrame:
    """Return all pairs that differ in fewer than ``max_distance`` bits: ``left_id < right_id``, ``distance``."""
    column = resolve_with_dimensions(table, by)
    column.require_metric(HAMMING)
    usable = has_direction(column) if skip_zero else is_well_formed(column)
    masks = covering_masks(column.dimensions, max_distance - 1, table.count())

    def finalize_pairs(matches: DataFrame, _: DataFrame) -> DataFrame:
        return matches.selectExpr(
            "left_id", "right_id", f"{_bit_count_sql(column, '^')} AS distance"
        )

    return signature_pairs(
        table,
        key,
        column,
        _build_mask_join(key, key, column, usable, masks, max_distance),
        finalize_pairs,
    )


def hamming_join(
    queries: DataFrame,
    table: DataFrame,
    query_key: str,
    key: str,
    max_distance: int,
    *,
    by: str | VectorColumn | None = None,
) -> DataFrame:
    """Join each query to every row that differs from it in fewer than ``max_distance`` bits.

    Small query sets are broadcast, so the table is scanned once without a shuffle.
    """
    column = resolve_with_dimensions(table, by)
    column.require_metric(HAMMING)
    num_queries = queries.count()
    masks = covering_masks(column.dimensions, max_distance - 1, num_queries)
    join = _build_mask_join(
        query_key, key, column, is_well_formed(column), masks, max_distance
    )
    return _probe(join, queries, num_queries * len(masks), table, column).toDF(
        query_key, key, "distance"
    )


def store_hamming_signatures(
    table: DataFrame, index: Table, key: str, max_distance: int, column: VectorColumn
) -> Table:
    """Precompute signatures for reuse by ``probe_hamming_signatures`` and store them partitioned by signature."""
    num_rows = table.count()
    masks = covering_masks(column.dimensions, max_distance - 1, num_rows)
    signatures = _build_mask_join(
        key, key, column, is_well_formed(column), masks, max_distance
    ).sign_right(table)
    partition_by = hash_partitions(
        table.sparkSession,
        [BUCKET],
        num_rows * len(masks) * (16 + column.dimensions // 8),
    )
    return index.replace(
        signatures,
        partition_by=partition_by,
        properties={"masks": masks, "max_distance": max_distance},
    )


def probe_hamming_signatures(
    queries: DataFrame, index: Table, query_key: str, key: str, column: VectorColumn
) -> DataFrame:
    """Run ``hamming_join`` against stored signatures, pruning to the partitions that match the query signatures."""
    masks = index.properties["masks"]
    max_distance = index.properties["max_distance"]
    join = _build_mask_join(
        query_key, key, column, is_well_formed(column), masks, max_distance
    )
    signatures = index.lookup(join.sign_left(queries).select(BUCKET))
    matches = _probe(
        replace(join, sign_right=lambda df: df),
        queries,
        queries.count() * len(masks),
        signatures,
        column,
    )
    return matches.toDF(query_key, key, "distance")


def _probe(
    join: BucketJoin,
    queries: DataFrame,
    num_signatures: int,
    table: DataFrame,
    column: VectorColumn,
) -> DataFrame:
    if fits_broadcast(
        table.sparkSession, num_signatures, _SIGNATURE_BYTES + column.dimensions // 8
    ):
        matches = (
            join.sign_right(table)
            .join(broadcast(join.sign_left(queries)), BUCKET)
            .filter(join.condition)
        )
    else:
        matches = join.run(queries, table, join.measure(queries, table))
    return matches.selectExpr("left_id", "right_id", _bit_count_sql(column, "^"))


def jaccard_pairs(
    table: DataFrame,
    key: str,
    max_distance: float,
    *,
    by: str | VectorColumn | None = None,
    recall: float = 0.95,
) -> DataFrame:
    """Find pairs strictly within a Jaccard radius using approximate search: ``left_id < right_id``, ``distance``.

    Candidates share a MinHash LSH band. A pair at the radius is found with probability ``recall``, closer
    pairs with higher probability, and exact duplicates always. All-zero vectors are excluded.

    Each pair is emitted only for its first matching band, so deduplication needs no shuffle. Large numbers
    of bands are joined in sequential passes to limit how many signatures are processed at once.
    """
    column = resolve_with_dimensions(table, by)
    column.require_metric(JACCARD)
    if not (0 < max_distance < 1 and 0 < recall < 1):
        raise ValueError("The radius and the recall must lie strictly between 0 and 1.")
    num_bands, width = choose_minhash_bands(1 - max_distance, recall, table.count())
    distance_sql = f"1 - {_bit_count_sql(column, '&')} / {_bit_count_sql(column, '|')}"
    word_indices = range(math.ceil(column.dimensions / WORD_BITS))

    @arrow_udf(BooleanType())
    def is_first_shared_band(
        band: pa.Array, left: pa.Array, right: pa.Array
    ) -> pa.Array:
        return pa.array(
            _share_no_earlier_band(
                band.to_numpy(), _to_byte_matrix(left), _to_byte_matrix(right), width
            )
        )

    def finalize_pairs(matches: DataFrame, _: DataFrame) -> DataFrame:
        pairs = matches.withColumn(
            "distance", expr(f"round({distance_sql}, {DECIMALS})")
        )
        pairs = pairs.filter(col("distance") < max_distance)
        vectors = (
            array(*(f"{side}_{i}" for i in word_indices)) for side in ("left", "right")
        )
        return pairs.filter(is_first_shared_band("left_signature", *vectors)).select(
            "left_id", "right_id", "distance"
        )

    def find_pairs(bands: range) -> DataFrame:
        @arrow_udf(ArrayType(LongType()))
        def hash_bands(packed: pa.Array) -> pa.Array:
            return to_list_array(
                np.column_stack(
                    [
                        _minhash_band(_to_byte_matrix(packed), band, width)
                        for band in bands
                    ]
                )
            )

        signature_fn = partial(
            _sign,
            column,
            has_direction(column),
            hash_bands("_words"),
            key,
            first_signature=bands.start,
        )
        is_close = f"{distance_sql} < {max_distance + 10.0**-DECIMALS}D AND left_signature - right_signature = 0"
        join = BucketJoin(
            partial(signature_fn, "left"), partial(signature_fn, "right"), is_close
        )
        return signature_pairs(table, key, column, join, finalize_pairs)

    passes = [
        range(start, min(start + _BANDS_PER_PASS, num_bands))
        for start in range(0, num_bands, _BANDS_PER_PASS)
    ]
    return reduce(
        DataFrame.union,
        [
            *(materialize(find_pairs(bands)) for bands in passes[1:]),
            find_pairs(passes[0]),
        ],
    )


def covering_masks(dimensions: int, radius: int, rows: int) -> list[str]:
    """Return bit masks such that vectors differing in at most ``radius`` bits match on at least one mask.

    Positions are assigned round-robin to enough partitions that one has fewer than ``depth`` differences, and
    labeled with non-zero ``depth``-bit vectors. Fewer than ``depth`` labels cannot span that space, so
    some vector is orthogonal to all of them, and its mask excludes the differing bits (Pagh, 2016). A
    greater depth gives more and longer masks; the lowest-cost set for ``rows`` rows is returned.
    """

    def build_masks(depth: int) -> list[str]:
        num_parts = max(radius, 0) // depth + 1
        num_labels = 2**depth - 1
        return [
            "".join(
                str(
                    ((position // num_parts % num_labels + 1) & selector).bit_count()
                    % 2
                    * (position % num_parts == part)
                )
                for position in range(dimensions)
            )
            for part in range(num_parts)
            for selector in range(1, num_labels + 1)
        ]

    def estimate_cost(masks: list[str]) -> float:
        return sum(
            PAIRS_PER_SIGNATURE + rows * _UNRELATED_BIT_AGREEMENT ** mask.count("1")
            for mask in masks
        )

    depths = [
        depth
        for depth in range(1, 9)
        if depth == 1 or PAIRS_PER_SIGNATURE * 8**depth < rows
    ]
    return min(map(build_masks, depths), key=estimate_cost)


def choose_minhash_bands(
    similarity: float, recall: float, rows: int
) -> tuple[int, int]:
    """Return the lowest-cost band count and hashes per band that achieve ``recall`` at the given similarity."""
    configs = [
        (math.ceil(math.log1p(-recall) / math.log1p(-(similarity**width))), width)
        for width in range(1, 33)
    ]
    return min(
        configs,
        key=lambda cfg: cfg[0]
        * (PAIRS_PER_SIGNATURE + rows * _UNRELATED_JACCARD_SIMILARITY ** cfg[1]),
    )


def _build_mask_join(
    left_key: str,
    right_key: str,
    column: VectorColumn,
    usable: Column,
    masks: Sequence[str],
    max_distance: int,
) -> BucketJoin:
    """Build a join on masked bits. A pair that matches on several masks is emitted only for the first."""
    buckets, match_cases = [], []
    for mask_idx, mask in enumerate(masks):
        words = list(enumerate(_words(mask)))
        buckets.append(
            f"xxhash64({mask_idx}, {', '.join(f'_words[{i}] & {bits}L' for i, bits in words)})"
        )
        differences = " | ".join(
            f"((left_{i} ^ right_{i}) & {bits}L)" for i, bits in words
        )
        match_cases.append(f"WHEN ({differences}) = 0 THEN {mask_idx}")
    signature_fn = partial(_sign, column, usable, expr(f"array({', '.join(buckets)})"))
    # The two signature indices are equal. Referencing both keeps the two plans identical, so a self-join shuffles once.
    is_first = (
        f"least(left_signature, right_signature) = CASE {' '.join(match_cases)} END"
    )
    is_close = f"{_bit_count_sql(column, '^')} < {max_distance}"
    return BucketJoin(
        partial(signature_fn, left_key, "left"),
        partial(signature_fn, right_key, "right"),
        f"{is_close} AND {is_first}",
    )


def _sign(
    column: VectorColumn,
    usable: Column,
    buckets: Column,
    key: str,
    side: str,
    rows: DataFrame,
    first_signature: int = 0,
) -> DataFrame:
    """Explode to one row per signature, with the vector's packed words as top-level columns."""
    word_exprs = (
        f"_words[{i}] AS {side}_{i}"
        for i in range(math.ceil(column.dimensions / WORD_BITS))
    )
    return (
        rows.filter(usable)
        .withColumn("_words", pack_bits(quote(column.name)))
        .select(quote(key), "_words", posexplode_outer(buckets).alias("_place", BUCKET))
        .selectExpr(
            f"{quote(key)} AS {side}_id",
            f"_place + {first_signature} AS {side}_signature",
            BUCKET,
            *word_exprs,
        )
    )


def _bit_count_sql(column: VectorColumn, operator: str) -> str:
    word_indices = range(math.ceil(column.dimensions / WORD_BITS))
    return f"({' + '.join(f'bit_count(left_{i} {operator} right_{i})' for i in word_indices)})"


def _words(bits: str) -> list[int]:
    """Pack a bit string into signed words, matching ``pack_bits``."""
    unsigned = (
        int(bits[offset : offset + WORD_BITS], 2)
        for offset in range(0, len(bits), WORD_BITS)
    )
    return [word - (word >> (WORD_BITS - 1) << WORD_BITS) for word in unsigned]


def _to_byte_matrix(packed: pa.Array) -> np.ndarray:
    """Convert ``pack_bits`` output to a byte matrix."""
    return packed.flatten().to_numpy().view(np.uint8).reshape(len(packed), -1)


def _minhash_band(byte_matrix: np.ndarray, band: int, width: int) -> np.ndarray:
    """Return one band hash per vector, combining its MinHash values under ``width`` random permutations."""
    rng = np.random.default_rng(band)
    num_bits = 8 * byte_matrix.shape[1]
    ranks = (
        rng.random((num_bits, width))
        .argsort(axis=0)
        .astype(np.min_scalar_type(num_bits))
    )
    bits_by_byte = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(bool)
    min_ranks = np.full((len(byte_matrix), width), num_bits, ranks.dtype)
    for i, byte_values in enumerate(byte_matrix.T):
        min_ranks_by_byte = np.where(
            bits_by_byte[:, :, None], ranks[8 * i : 8 * i + 8], num_bits
        ).min(axis=1)
        np.minimum(min_ranks, min_ranks_by_byte[byte_values], out=min_ranks)
    return (min_ranks + np.int64(1)) @ rng.integers(1 << 62, size=width)


def _share_no_earlier_band(
    bands: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Flag pairs with no match in an earlier band. Close pairs match early, so few are tested on later bands."""
    is_first = np.ones(len(bands), bool)
    for band in range(bands.max(initial=0)):
        pending = np.flatnonzero(is_first & (bands > band))
        hashes = _minhash_band(
            np.vstack([left[pending], right[pending]]), band, width
        ).reshape(2, -1)
        is_first[pending] = hashes[0] != hashes[1]
    return is_first
