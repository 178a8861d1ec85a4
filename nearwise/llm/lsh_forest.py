"""Generate candidate pairs of similar sets using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns every set a path of MinHash values and is stored as a sorted list of those paths. A set's
candidates are the neighbors that share its longest prefix. The required prefix length adapts to local
density: two values in sparse regions, more in dense ones. Paths are range-partitioned, so dense regions
do not cause skew. Sets that may not have been compared with every other set sharing their minimum-length
prefix are flagged, so the caller can fall back to an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, substring

from nearwise.llm.shingles import ShingleSets
from nearwise.llm.text import binary_rows, flatten_bytes, iter_text_chunks

_PERMUTATIONS = 256
_LEVELS, _LEVEL_BYTES = 7, 3
_PATH_BYTES = 1 + _LEVELS * _LEVEL_BYTES
_SKETCH_MISS_RATE = 1e-6


@dataclass(frozen=True)
class LshForest:
    """An LSH forest for finding sets of ``shingle_words``-word shingles that are at least ``min_percent`` similar.

    A pair with 75% similarity has a 1 in 15 million chance of sharing the first two values in none of
    20 trees. A set's prefix extends beyond ``min_depth`` only while ``neighbors`` other sets still share it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    trees: int = 20
    min_depth: int = 2
    neighbors: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.trees <= _PERMUTATIONS // _LEVELS and 0 < self.min_depth <= _LEVELS
        ):
            raise ValueError(
                f"A forest has 1 to {_PERMUTATIONS // _LEVELS} trees and a min_depth of 1 to {_LEVELS}."
            )
        if (
            self.shingle_words < 1
            or self.neighbors < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and neighbors must be 1 or more, and min_percent between 1 and 100."
            )

    def sign(self, docs: DataFrame) -> DataFrame:
        """Compute each row's shingle set size and ID, its path in every tree, and a 1-bit MinHash sketch."""
        schema = (
            "doc_id long, n_shingles long, set_id binary, paths binary, sketch binary"
        )
        return docs.select("doc_id", "text").mapInArrow(self._sign, schema)

    def candidates(self, signed: DataFrame) -> DataFrame:
        """Return distinct ID pairs ``(a, b)`` that connect each set to its potentially similar neighbors."""
        return self.walk(signed).filter("a != b")

    def walk(self, signed: DataFrame) -> DataFrame:
        """Return the ``candidates``, plus a self-pair ``(a, a)`` for each set whose bucket may not be fully searched.

        A bucket contains the leaves that share their first ``min_depth`` values. All its members are flagged
        if there are more than ``neighbors``, or if it lies at a partition boundary and so may span partitions.
        """
        paths = array(
            *(
                substring("paths", tree * _PATH_BYTES + 1, _PATH_BYTES)
                for tree in range(self.trees)
            )
        )
        leaves = signed.select(
            explode(paths).alias("path"), "doc_id", "n_shingles", "sketch"
        )
        sorted_leaves = leaves.repartitionByRange(
            "path", "doc_id"
        ).sortWithinPartitions("path", "doc_id")
        return sorted_leaves.mapInArrow(self._walk, "a long, b long").distinct()

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = ShingleSets.of(chunk["text"], self.shingle_words)
            hash_bytes = (
                sets.min_hashes(_PERMUTATIONS)
                .view(np.uint8)
                .reshape(len(chunk), _PERMUTATIONS, 8)
            )
            paths = np.empty((len(chunk), self.trees, _PATH_BYTES), np.uint8)
            paths[:, :, 0] = np.arange(self.trees)
            paths[:, :, 1:] = hash_bytes[
                :, : self.trees * _LEVELS, :_LEVEL_BYTES
            ].reshape(len(chunk), self.trees, -1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "set_id": binary_rows(sets.identities()),
                    "paths": binary_rows(paths),
                    "sketch": binary_rows(
                        np.packbits(hash_bytes[:, :, -1] & 1, axis=1)
                    ),
                }
            )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan one sorted partition of leaves, yielding candidate pairs and self-pairs for flagged sets."""
        overlap: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            leaves = pa.concat_batches([*overlap, batch])
            ids, buckets = leaves["doc_id"].to_numpy(), self._runs(leaves)
            left, right = (ids[indices] for indices in self._neighbor_pairs(leaves))
            yield pa.record_batch(
                {"a": np.minimum(left, right), "b": np.maximum(left, right)}
            )
            flagged_ids = ids[
                (np.bincount(buckets)[buckets] > self.neighbors)
                | ((buckets == 0) & (not overlap))
            ]
            yield pa.record_batch({"a": flagged_ids, "b": flagged_ids})
            overlap = [leaves[-self.neighbors :]]
        if overlap:
            last_bucket = ids[buckets == buckets[-1]]
            yield pa.record_batch({"a": last_bucket, "b": last_bucket})

    def _runs(self, leaves: pa.RecordBatch) -> np.ndarray:
        """Return the zero-based index of each leaf's prefix bucket."""
        prefixes = flatten_bytes(leaves["path"])[0].reshape(len(leaves), -1)[
            :, : 1 + self.min_depth * _LEVEL_BYTES
        ]
        return np.cumsum(np.r_[False, (prefixes[1:] != prefixes[:-1]).any(axis=1)])

    def _neighbor_pairs(self, leaves: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        n_leaves = len(leaves)
        window_size = self.neighbors
        paths = flatten_bytes(leaves["path"])[0].reshape(n_leaves, -1)
        sketches = flatten_bytes(leaves["sketch"])[0].reshape(n_leaves, -1)
        sizes = leaves["n_shingles"].to_numpy()

        # forward_lcp[d, i] is the longest common prefix (LCP), in levels, of leaves i and i + d + 1.
        # backward_lcp[d, i] is the same for leaves i and i - d - 1.
        lcp_bytes = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        lcp = np.maximum(lcp_bytes - 1, 0) // _LEVEL_BYTES
        forward_lcp, backward_lcp = np.zeros((2, window_size, n_leaves), np.int8)
        for distance in range(min(window_size, n_leaves - 1)):
            forward_lcp[distance, : len(lcp)] = backward_lcp[
                distance, distance + 1 :
            ] = lcp
            lcp = np.minimum(lcp[:-1], lcp[1:])
        depth = np.maximum(
            np.sort(np.vstack([forward_lcp, backward_lcp]), axis=0)[window_size],
            self.min_depth,
        )

        max_hamming_distance = _max_differing_bits(self.min_percent / 100)
        component_ids = np.arange(n_leaves)
        left_indices = []
        right_indices = []
        for distance in range(window_size):
            left = np.flatnonzero(forward_lcp[distance] >= self.min_depth)
            right = left + distance + 1
            is_candidate = (
                (forward_lcp[distance, left] >= np.minimum(depth[left], depth[right]))
                & (component_ids[left] != component_ids[right])
                & (100 * sizes[left] >= self.min_percent * sizes[right])
                & (100 * sizes[right] >= self.min_percent * sizes[left])
                & (
                    np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
                    <= max_hamming_distance
                )
            )
            left_indices.append(left[is_candidate])
            right_indices.append(right[is_candidate])
            if not distance:
                # Leaves that are transitively connected through adjacent pairs do not need a direct pair.
                component_ids = np.cumsum(
                    np.bincount(right_indices[0], minlength=n_leaves) == 0
                )
        return np.concatenate(left_indices), np.concatenate(right_indices)


def _max_differing_bits(similarity: float) -> int:
    """Return the sketch Hamming distance that sets this similar exceed with probability at most ``_SKETCH_MISS_RATE``."""
    mismatch_prob = (1 - similarity) / 2
    bit_counts = range(_PERMUTATIONS + 1)
    pmf = (
        math.comb(_PERMUTATIONS, k)
        * mismatch_prob**k
        * (1 - mismatch_prob) ** (_PERMUTATIONS - k)
        for k in bit_counts
    )
    return next(
        k for k, cdf in zip(bit_counts, accumulate(pmf)) if cdf >= 1 - _SKETCH_MISS_RATE
    )
