"""Prefix-free parsing and suffix sorting (Boucher et al., 2019) within a single task.

A trigger is a window whose rolling hash is below a threshold. A phrase runs from one trigger to the end
of the next, so identical text splits into identical phrases at any position. No phrase suffix longer than
a trigger is a prefix of another. Text suffixes can therefore be sorted by the phrase suffix they start
with, breaking ties by the sequence of phrases that follows. For repetitive text, both the dictionary of
distinct phrases and the phrase sequence (the parse) are far smaller than the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nearwise.llm.text import (
    slice_byte_ranges,
    expand_counts,
    flatten_bytes,
    leading_bytes,
    rolling_hashes,
)

_BYTES_PER_PASS = 1 << 18
_WINDOWS_PER_COMPARISON = 1 << 13
_PACKED_BYTES = 7


@dataclass(frozen=True)
class Phrases:
    """The ordered phrases of a batch of texts. Each text's first and last phrases stop at its boundaries.

    A phrase is whole if it spans two consecutive triggers, including the first phrase of a text that starts
    with a trigger. Its bytes parse as a whole phrase at any position, so counting these misses no occurrence.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_whole: np.ndarray
    is_last: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Finds repeats of ``length`` bytes, with triggers of ``window`` bytes about every ``spacing`` bytes."""

    length: int
    window: int
    spacing: int

    @classmethod
    def for_repeats_of(cls, length: int) -> Parser:
        """Create a parser with about eight phrases per repeat, so nearly every repeat contains a whole phrase."""
        return cls(
            length, window=min(8, max(1, length // 4)), spacing=max(2, length // 8)
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Split texts into phrases. Texts must be non-empty."""
        triggers = self._triggers(data)
        trigger_text_ids = np.searchsorted(offsets, triggers, "right") - 1
        is_interior = (triggers > offsets[trigger_text_ids]) & (
            triggers + self.window <= offsets[trigger_text_ids + 1]
        )
        starts = np.sort(np.concatenate([offsets[:-1], triggers[is_interior]]))
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        is_last = np.diff(text_ids, append=-1) != 0
        ends = np.where(
            is_last, offsets[text_ids + 1], np.roll(starts, -1) + self.window
        )
        return Phrases(
            text_ids, starts, ends, np.isin(starts, triggers) & ~is_last, is_last
        )

    def suffix_order(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return positions with at least ``length`` bytes left in their text, sorted by at least those bytes."""
        phrases = self.phrases(data, offsets)
        encoded = slice_byte_ranges(
            data, phrases.starts, phrases.ends
        ).dictionary_encode()
        dictionary, entry_offsets = flatten_bytes(encoded.dictionary)
        entry_starts = entry_offsets[encoded.indices.to_numpy()]
        dictionary_ranks = _byte_suffix_ranks(dictionary, entry_offsets, self.length)

        remaining_phrases = np.searchsorted(
            phrases.texts, phrases.texts, "right"
        ) - np.arange(len(phrases.texts))
        parse_ranks = _suffix_ranks(
            dictionary_ranks[entry_starts], remaining_phrases, 1, self.length
        )
        next_ranks = np.where(phrases.is_last, 0, np.roll(parse_ranks, -1))

        text_ids, local_offsets = expand_counts(
            np.maximum(np.diff(offsets) - self.length + 1, 0)
        )
        positions = offsets[text_ids] + local_offsets
        phrase_ids = np.searchsorted(phrases.starts, positions, "right") - 1
        phrase_suffix_ranks = dictionary_ranks[
            entry_starts[phrase_ids] + positions - phrases.starts[phrase_ids]
        ]
        return positions[np.argsort(phrase_suffix_ranks << 32 | next_ranks[phrase_ids])]

    def repeated_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions, ascending, whose next ``length`` bytes match a neighbor in suffix order."""
        order = self.suffix_order(data, offsets)
        left, right = order[:-1], order[1:]
        same_last_byte = data[left + self.length - 1] == data[right + self.length - 1]
        left, right = left[same_last_byte], right[same_last_byte]
        windows = sliding_window_view(data, self.length)
        is_repeated = np.zeros(len(data), bool)
        for start in range(0, len(left), _WINDOWS_PER_COMPARISON):
            left_batch, right_batch = (
                side[start : start + _WINDOWS_PER_COMPARISON] for side in (left, right)
            )
            is_match = (windows[left_batch] == windows[right_batch]).all(axis=1)
            is_repeated[left_batch[is_match]] = is_repeated[right_batch[is_match]] = (
                True
            )
        return np.flatnonzero(is_repeated)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        positions = []
        for start in range(0, len(data), _BYTES_PER_PASS):
            chunk = (
                data[start : start + _BYTES_PER_PASS + self.window - 1].astype(
                    np.uint32
                )
                + 1
            )
            positions.append(
                start
                + np.flatnonzero(
                    rolling_hashes(chunk, self.window) < (1 << 32) // self.spacing
                )
            )
        return np.concatenate(positions)


def _byte_suffix_ranks(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Rank byte string suffixes. Initial keys pack up to seven bytes and a length, to tell padding from zero bytes."""
    positions = np.arange(len(data))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions
    packed_lengths = np.minimum(suffix_lengths, _PACKED_BYTES)
    keys = leading_bytes(
        data, positions, packed_lengths
    ).byteswap() | packed_lengths.astype(np.uint64)
    return _suffix_ranks(keys, suffix_lengths, _PACKED_BYTES, depth)


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Compute the 1-based inverse suffix array of several strings by prefix doubling, exact to ``depth`` symbols.

    ``keys`` order the suffixes by their first ``prefix_length`` symbols.
    Equal suffixes share a rank. Each pass sorts only the groups that are still tied.
    """
    ranks = np.ones(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        indices = np.arange(len(tied))
        is_new_key = np.r_[True, keys[1:] != keys[:-1]]
        group_starts = np.maximum.accumulate(
            indices * np.r_[True, prev_ranks[1:] != prev_ranks[:-1]]
        )
        ranks[tied] = (
            prev_ranks + np.maximum.accumulate(indices * is_new_key) - group_starts
        )
        if prefix_length >= depth:
            break
        tied = tied[
            ~(is_new_key & np.r_[is_new_key[1:], True])
            & (suffix_lengths[tied] >= prefix_length)
        ]
        keys = ranks[tied] << 32 | ranks.take(tied + prefix_length, mode="clip") * (
            suffix_lengths[tied] > prefix_length
        )
        prefix_length *= 2
    return ranks
