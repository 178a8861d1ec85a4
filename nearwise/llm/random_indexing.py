"""Random-indexing word vectors (Kanerva, Kristofersson and Holst, 2000) with per-text pooling.

Every word has a fixed sparse random index vector. Its context vector is the sum of its neighbors' index
vectors over the whole corpus; right neighbors are rotated by one position to encode word order. Words
are hashed into a fixed-size table, so none is out of vocabulary and memory does not grow with the corpus.
Each word shape, such as "uppercase with two trailing punctuation marks", gets a vector the same way and
provides a signal for words too rare to have an informative vector of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nearwise.llm.text import Words, mix64, iter_text_chunks

_WORD_ROWS, _SHAPE_ROWS = 1 << 14, 1 << 11
_ROWS = _WORD_ROWS + _SHAPE_ROWS
_NONZEROS = 2

# Byte classes for word shapes: uppercase, lowercase, digit and non-ASCII. Other bytes map to themselves.
_BYTE_CLASS = np.array(
    [
        (
            ord(
                "A"
                if char.isupper()
                else "a" if char.islower() else "0" if char.isdigit() else char
            )
            if byte < 128
            else 128
        )
        for byte, char in enumerate(map(chr, range(256)))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table for words and word shapes. Each row is a unit vector or all zeros."""

    vectors: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, dimensions: int) -> WordVectors:
        """Train in one pass over ``docs(text)``. Each task emits its integer sums once, so aggregation is exact."""
        dim_cols = [f"d{dim}" for dim in range(dimensions)]

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((_ROWS, dimensions), np.int64)
            for chunk in iter_text_chunks(batches):
                _add_contexts(sums, Words.between_spaces(chunk["text"]))
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *sums[nonzero_rows].T.copy()], ["entry", *dim_cols]
            )

        partial_sums = docs.select(col("text").cast("string")).mapInArrow(
            sum_contexts, ", ".join(f"{name} long" for name in ["entry", *dim_cols])
        )
        totals = (
            partial_sums.groupBy("entry")
            .agg(*(F.sum(name).alias(name) for name in dim_cols))
            .toArrow()
        )
        vectors = np.zeros((_ROWS, dimensions))
        vectors[totals["entry"].to_numpy()] = np.column_stack(
            [totals[name].to_numpy() for name in dim_cols]
        )
        return cls(
            (
                vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            ).astype(np.float32)
        )

    @property
    def emphasis(self) -> np.ndarray:
        """Feature weights for ``pool``, scaled so that a whole vector contributes as much as one scalar feature."""
        dimensions = self.vectors.shape[1]
        return np.array([*2 * ([dimensions**-0.5] * dimensions + [1, 1, 1]), 1])

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Compute features per text. For words and for shapes: the mean vector, its norm, the fraction of distinct
        vectors and the fraction of consecutive repeats. The last feature is ``log1p`` of the word count.
        """
        words = Words.between_spaces(texts)
        text_ids = words.text_numbers()
        counts = np.maximum(words.counts, 1)
        features = []
        for rows in _get_row_indices(words):
            pairs = text_ids * _ROWS + rows
            repeats = np.bincount(text_ids[1:], pairs[1:] == pairs[:-1], len(counts))
            pairs, frequencies = np.unique(pairs, return_counts=True)
            means = (
                self._weighted_sums(
                    pairs // _ROWS, pairs % _ROWS, frequencies, len(counts)
                )
                / counts[:, None]
            )
            distinct = np.bincount(pairs // _ROWS, minlength=len(counts))
            features += [
                means,
                np.linalg.norm(means, axis=1),
                distinct / counts,
                repeats / counts,
            ]
        return np.column_stack([*features, np.log1p(words.counts)])

    def _weighted_sums(
        self, text_ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Sum the weighted vectors with one matrix product per text, each with at most one term per table row."""
        bounds, weights = np.searchsorted(
            text_ids, np.arange(n_texts + 1)
        ).tolist(), weights.astype(np.float32)
        return np.array(
            [
                weights[start:end] @ self.vectors[rows[start:end]]
                for start, end in zip(bounds, bounds[1:])
            ]
        )


def _get_row_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table rows for each word and its shape.

    A shape consists of the classes of the word's first two and last two bytes, and its bucketed length.
    """
    first, last = words.starts, words.ends - 1
    shapes = np.minimum((last - first) // 3, 4).astype(np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_CLASS[words.data[position]]
    word_rows = words.hashes() & (_WORD_ROWS - 1)
    shape_rows = mix64(shapes) & (_SHAPE_ROWS - 1)
    return word_rows.view(np.int64), shape_rows.view(np.int64) + _WORD_ROWS


def _add_contexts(sums: np.ndarray, words: Words) -> None:
    dimensions = sums.shape[1]
    flat_sums = sums.reshape(-1)
    hashes = (
        mix64(np.arange(1, _NONZEROS * _ROWS + 1, dtype=np.uint64))
        .view(np.int64)
        .reshape(_NONZEROS, _ROWS)
    )
    same_text = np.diff(words.text_numbers()) == 0
    left_rows, right_rows = zip(
        *(
            (rows[:-1][same_text], rows[1:][same_text])
            for rows in _get_row_indices(words)
        )
    )
    for targets, neighbors, rotation in (
        (right_rows, left_rows, 0),
        (left_rows, right_rows, 1),
    ):
        starts = [rows * dimensions for rows in targets]
        for dims, signs in zip((hashes + rotation) % dimensions, np.sign(hashes)):
            for rows in neighbors:
                dim, sign = dims[rows], signs[rows]
                for start in starts:
                    np.add.at(flat_sums, start + dim, sign)
