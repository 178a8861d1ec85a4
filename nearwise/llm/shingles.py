"""Shingle hashing, MinHash signatures and set intersections within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.llm.text import (
    Words,
    expand_counts,
    mix64,
    counts_to_offsets,
    rolling_hashes,
    iter_chunk_bounds,
)

_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, stored as 64-bit hashes concatenated in text order."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
        """Build ASCII-lowercased ``width``-word shingles. Shorter texts get one shingle, or none if they have no words."""
        chunks = [
            _distinct_shingles(texts[start:end], width)
            for start, end in iter_chunk_bounds(texts)
        ]
        return cls(*map(np.concatenate, zip(*chunks)))

    def identities(self) -> np.ndarray:
        """Return a 128-bit fingerprint per text. Equal shingle sets have equal fingerprints."""
        return np.stack(
            [
                self._reduce(np.add, self.hashes),
                self._reduce(np.add, mix64(self.hashes)),
            ],
            axis=1,
        )

    def min_hashes(self, num_permutations: int) -> np.ndarray:
        """Return each text's MinHash signature under fixed permutations, mixed so any subset of bits is usable."""
        multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = self.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        minima = [
            self._reduce(np.minimum, np.multiply(values, factor, out=permuted))
            for factor in multipliers
        ]
        return mix64(np.stack(minima, axis=1).astype(np.uint64))

    def intersections(self) -> np.ndarray:
        """Return a matrix with the intersection size of texts ``i < j`` at ``[i, j]`` and 0 elsewhere.

        Frequent shingles are counted by matrix multiplication, and rare ones by enumerating text pairs.
        """
        num_texts = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        text_idx = np.repeat(np.arange(num_texts), self.sizes)[order]
        shingle_ids = (
            np.cumsum(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]) - 1
        )
        doc_frequency = np.bincount(shingle_ids)[shingle_ids]
        is_frequent = doc_frequency > max(1, num_texts // 64)
        overlap_counts = np.zeros((num_texts, num_texts), np.int32)

        rows = text_idx[is_frequent]
        columns = np.cumsum(np.diff(shingle_ids[is_frequent], prepend=-1) > 0) - 1
        block_width = max(1, _CELLS_PER_PRODUCT // num_texts)
        block_starts = np.flatnonzero(np.diff(columns // block_width, prepend=-1))
        for start, end in pairwise([*block_starts, len(columns)]):
            incidence = np.zeros(
                (num_texts, columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] - columns[start]] = 1
            overlap_counts += (incidence @ incidence.T).astype(np.int32)

        remaining_postings = (
            np.searchsorted(shingle_ids, shingle_ids, "right")
            - np.arange(len(shingle_ids))
            - 1
        )
        rare_idx = np.flatnonzero(~is_frequent)
        distance = 1
        while len(rare_idx := rare_idx[remaining_postings[rare_idx] >= distance]):
            np.add.at(
                overlap_counts.reshape(-1),
                text_idx[rare_idx] * num_texts + text_idx[rare_idx + distance],
                np.int32(1),
            )
            distance += 1
        return np.triu(overlap_counts, 1)

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        is_nonempty = self.sizes > 0
        result = np.zeros(len(is_nonempty), values.dtype)
        result[is_nonempty] = operation.reduceat(
            values, counts_to_offsets(self.sizes[is_nonempty])[:-1]
        )
        return result


def _distinct_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_spaces(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries and short texts still get one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, positions = expand_counts(counts)
    hashes = mix64(
        rolling_hashes(padded, width)[
            words.offsets[text_idx] + text_idx * (width - 1) + positions
        ]
    )
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], np.bincount(
        text_idx[is_first_occurrence], minlength=len(counts)
    )
