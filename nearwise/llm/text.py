"""Vectorized tokenization and hashing of text batches within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges of about 1 MiB of text each, to keep temporary arrays small. Texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(texts)])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lines(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but append a newline to each text so that words never cross text boundaries."""
    data, offsets = flatten_bytes(texts)
    return np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte ranges into an Arrow array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    width = matrix[0].nbytes
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(width), len(matrix), buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range."""
    lengths = ends - starts
    hashes = mix64(leading_bytes(data, starts, lengths)) + lengths.astype(np.uint64)
    long_range_idx = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_range_idx] - 1) // 8
    range_idx, block_idx = expand_counts(extra_blocks)
    range_idx = long_range_idx[range_idx]
    offsets = 8 * (block_idx + 1)
    block_hashes = mix64(
        leading_bytes(data, starts[range_idx] + offsets, lengths[range_idx] - offsets)
    )
    hashes[long_range_idx] += np.add.reduceat(
        mix64(block_hashes + offsets.astype(np.uint64)),
        counts_to_offsets(extra_blocks)[:-1],
    )
    return mix64(hashes)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width`` unsigned values, preserving the dtype.

    Hashes of windows of size 1, 2, 4, ... are combined, so this takes O(log width) passes.
    """
    if len(values) < width:
        return values[:0]

    def base_power(exponent: int) -> np.unsignedinteger:
        return values.dtype.type(
            pow(0x9E3779B97F4A7C15, exponent, 1 << 8 * values.itemsize)
        )

    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * base_power(current_width) + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base_power(1) + values[current_width:]
            current_width += 1
    return hashes * base_power(1)


@dataclass(frozen=True)
class Words:
    """Words of a text batch, stored as ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Build words from the contiguous runs of bytes selected by ``word_mask``."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Tokenize texts on ASCII whitespace."""
        data, offsets = flatten_lines(texts)
        return cls.marked(data, offsets, (data != 32) & ((data < 9) | (data > 13)))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)
