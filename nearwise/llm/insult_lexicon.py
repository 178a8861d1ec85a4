"""Learn the weights of the insult transducer from labelled documents in any language.

A term is a whole word or a stem (its first four to eight bytes). Stems let a few examples generalize to
other forms of a word. Terms are counted per label in Spark. A noisy-OR model then distributes
responsibility for each toxic document across its terms, so words that only co-occur with insults end up
with zero weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from nearwise.llm.frames import is_small
from nearwise.llm.text import (
    Words,
    flatten_lines,
    leading_bytes,
    mix64,
    iter_text_chunks,
)
from nearwise.plans.workspace import materialize

# Common English insults, used as a prior that labelled data can override.
SEED_INSULTS = """asshole bastard bitch cretin dickhead dumbass fuck fucker halfwit idiot idiots imbecile jackass jerk
    loser losers moron morons scum scumbag shithead slut stupid whore""".split()
_SEED_STRENGTH = 0.5

_STEM_BYTES = range(4, 9)
# Pseudocount added to every term to avoid overfitting to rare terms.
_PRIOR_SIGHTINGS = 3.0
_STEPS, _LEAST_STRENGTH = 150, 0.01

_IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A batch of texts tokenized into lowercase words.

    ``entries`` maps each word to its row in ``terms``, where a value of 0 marks a missing term.
    """

    words: Words
    text_offsets: np.ndarray
    entries: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Vocabulary:
        texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
        data, text_offsets = flatten_lines(
            pc.replace_substring_regex(texts, r"[\x{a0}¡¿\x{2000}-\x{206f}]", " ")
        )
        words = Words.marked(data, text_offsets, _IN_WORD[data])
        encoded = pa.array(words.hashes()).dictionary_encode()
        entries = encoded.indices.to_numpy()
        word_indices = np.empty(len(encoded.dictionary), np.int64)
        word_indices[entries] = np.arange(len(entries))
        starts = words.starts[word_indices]
        lengths = (words.ends - words.starts)[word_indices]
        prefixes = leading_bytes(data, starts, lengths)
        stems = (
            mix64(prefixes << 64 - 8 * size) * (lengths >= size) for size in _STEM_BYTES
        )
        return cls(
            words,
            text_offsets,
            entries,
            np.stack([encoded.dictionary.to_numpy(), *stems], axis=1),
        )

    def sightings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices and terms, covering every term of each distinct word in each text."""
        pairs = np.sort(self.words.text_numbers() << 32 | self.entries)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        terms = self.terms[pairs & 0xFFFFFFFF]
        return (
            np.broadcast_to(pairs[:, None] >> 32, terms.shape)[terms > 0],
            terms[terms > 0],
        )


@dataclass(frozen=True)
class TermTable:
    """A lookup table from terms to numeric values. Unknown terms map to 0."""

    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of_words(cls, values: dict[str, float]) -> TermTable:
        vocabulary = Vocabulary.of(pa.array(list(values), pa.string()))
        return cls(
            vocabulary.terms[vocabulary.entries, 0], np.array(list(values.values()))
        )

    def __getitem__(self, terms: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(pa.array(terms.ravel()), pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.values, 0)[indices].reshape(terms.shape)


def seed_lexicon() -> TermTable:
    return TermTable.of_words(dict.fromkeys(SEED_INSULTS, -np.log1p(-_SEED_STRENGTH)))


def learn_lexicon(sample: DataFrame, max_terms: int) -> TermTable:
    """Learn weights for the seed insults and up to ``max_terms`` terms from a training sample."""
    seeds = seed_lexicon().terms
    counts = sample.mapInArrow(_count_terms, "term long, toxic long, seen long")
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    is_seed = col("term").isin(seeds.view(np.int64).tolist())
    smoothed_toxic_rate = (col("toxic") / (col("seen") + _PRIOR_SIGHTINGS)).alias(
        "promise"
    )
    candidates = counts.filter(is_seed | (col("toxic") > 1)).select(
        "term", "seen", smoothed_toxic_rate
    )
    candidates = (
        candidates.orderBy(is_seed.desc(), desc("promise"), "term")
        .limit(len(seeds) + max_terms)
        .toArrow()
    )
    candidates = candidates.sort_by([("promise", "descending"), ("term", "ascending")])
    terms = candidates["term"].to_numpy().view(np.uint64)
    ranks = TermTable(terms, np.arange(1, len(terms) + 1))

    def count_candidate_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            text_indices, observed_terms = Vocabulary.of(chunk["text"]).sightings()
            rank = ranks[observed_terms].astype(np.int64)
            pairs, term_counts = np.unique(
                (text_indices << 32 | rank)[rank > 0], return_counts=True
            )
            term_indices = (pairs & 0xFFFFFFFF) - 1
            offsets = np.searchsorted(pairs >> 32, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, array.astype(np.int32))
                for array in (term_indices, term_counts)
            )
            yield pa.record_batch(
                [chunk["draw"], *list_arrays], ["draw", "terms", "times"]
            )

    toxic_docs = sample.filter("label = 1").mapInArrow(
        count_candidate_terms, "draw long, terms array<int>, times array<int>"
    )
    strengths = _fit_noisy_or(
        materialize(toxic_docs),
        candidates["seen"].to_numpy(),
        _SEED_STRENGTH * np.isin(terms, seeds),
    )
    unseen_seeds = np.setdiff1d(seeds, terms)
    terms = np.r_[terms, unseen_seeds]
    strengths = np.r_[strengths, np.full(len(unseen_seeds), _SEED_STRENGTH)]
    return TermTable(
        terms[strengths > _LEAST_STRENGTH],
        -np.log1p(-strengths[strengths > _LEAST_STRENGTH]),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        text_indices, terms = Vocabulary.of(chunk["text"]).sightings()
        occurrences = pa.table(
            {"term": terms.view(np.int64), "label": chunk["label"].take(text_indices)}
        )
        counts = occurrences.group_by("term", use_threads=False).aggregate(
            [("label", "sum"), ("label", "count")]
        )
        yield from counts.rename_columns(["term", "toxic", "seen"]).to_batches()


def _fit_noisy_or(
    blamed: DataFrame, term_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each term's probability of making a document toxic using expectation-maximization.

    ``blamed`` holds the term counts of each toxic document. It is collected to the driver if its measured
    size is small enough. Otherwise, each iteration runs as a Spark aggregation.
    """
    responsibility_fn = (
        _make_responsibility_fn(blamed.toArrow().sort_by("draw"))
        if is_small(blamed)
        else partial(_sum_responsibilities, blamed)
    )
    strengths = np.full(len(term_counts), 0.05)
    for _ in range(_STEPS):
        strengths = (
            strengths * responsibility_fn(strengths) + _PRIOR_SIGHTINGS * prior
        ) / (term_counts + _PRIOR_SIGHTINGS)
    return strengths


def _make_responsibility_fn(
    blamed: pa.Table | pa.RecordBatch,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the E-step function, which maps term strengths to total responsibility per unit of strength."""
    doc_indices = np.repeat(
        np.arange(len(blamed)), pc.list_value_length(blamed["terms"]).to_numpy()
    )
    terms, term_counts = (
        pc.list_flatten(blamed[name]).to_numpy().astype(np.int64)
        for name in ("terms", "times")
    )
    log_no_leak_prob = np.log(0.99)

    def compute_responsibilities(strengths: np.ndarray) -> np.ndarray:
        toxic_probs = -np.expm1(
            log_no_leak_prob
            + np.bincount(doc_indices, term_counts * np.log1p(-strengths)[terms])
        )
        return np.bincount(
            terms, term_counts / toxic_probs[doc_indices], len(strengths)
        )

    return compute_responsibilities


def _sum_responsibilities(blamed: DataFrame, strengths: np.ndarray) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (_make_responsibility_fn(batch)(strengths) for batch in batches),
            np.zeros(len(strengths)),
        )
        yield pa.record_batch(
            {"term": np.flatnonzero(total), "share": total[total != 0]}
        )

    sums = (
        blamed.mapInArrow(sum_partition, "term long, share double")
        .groupBy("term")
        .sum("share")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(strengths))
