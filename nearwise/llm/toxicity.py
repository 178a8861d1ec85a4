"""Toxicity scoring with a weighted finite-state clause grammar.

Each text is encoded as a symbol sequence, and the ``abuse_grammar`` transducer classifies each clause's pattern:
insult or threat, targeted, negated, reported. A matched clause's weight is its total word strength multiplied
by its pattern's factors, so "you are an idiot" scores higher than "he said you are not an idiot". A logistic
function maps the sum over clauses to a probability. The lexicon, factors and coefficients are learned from labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearwise.llm import abuse_grammar as grammar
from nearwise.llm.insult_lexicon import (
    TermTable,
    Vocabulary,
    learn_lexicon,
    seed_lexicon,
)
from nearwise.llm.text import iter_text_chunks
from nearwise.llm.training import (
    FEATURE_SCHEMA,
    collect_examples,
    build_feature_batch,
    predict_probability,
    sigmoid,
    training_sample,
)
from nearwise.llm.transducers import ArcTable
from nearwise.plans.workspace import temporary_steps

# Default weights for an untrained model: the logs of the five grammar factors, then the logistic
# coefficients for log clause total and log text length, then the intercept.
_PRIOR = np.r_[np.log([1.0, 1.0, 2.5, 0.1, 0.25]), 3.0, 0.0, 0.0]
_THREAT_STRENGTH = 0.8
_TOTAL_FLOOR, _TYPICAL_WORDS = 0.05, 200

_PATTERNS = 1 << len(grammar.FACTORS)
_HAS_FACTOR = (np.arange(_PATTERNS)[:, None] & grammar.FACTORS > 0).astype(float)
_PUNCTUATION = {grammar.STOP: ".!?\n", grammar.BREAK: ",;:()", grammar.QUOTE: '"'}
_SYMBOL_OF_BYTE = np.array(
    [
        sum(symbol for symbol, chars in _PUNCTUATION.items() if chr(byte) in chars)
        for byte in range(256)
    ],
    np.int8,
)


def _build_cue_table() -> TermTable:
    return TermTable.of_words(
        {
            word: symbol
            for symbol, words in grammar.CUE_WORDS.items()
            for word in words.split()
        }
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The clause grammar and its weights. The defaults detect common English insults without training."""

    lexicon: TermTable = field(default_factory=seed_lexicon)
    weights: np.ndarray = field(default_factory=_PRIOR.copy)
    cues: TermTable = field(default_factory=_build_cue_table)
    machine: ArcTable = field(default_factory=grammar.clause_machine)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_logits(self.features(texts), self.weights)[0])

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the total matched clause strength per pattern, followed by the word count."""
        vocabulary = Vocabulary.of(texts)
        positions, symbols, strengths = self._symbols(vocabulary)

        # The transducer resets after every sentence, so sentences that cannot match are safe to skip.
        sentence_ids = np.cumsum(symbols == grammar.STOP) - (symbols == grammar.STOP)
        is_candidate = (np.bincount(sentence_ids, strengths) > 0)[sentence_ids]
        positions = positions[is_candidate]
        symbols = symbols[is_candidate]
        strengths = strengths[is_candidate]

        ends = np.flatnonzero(symbols >= grammar.QUOTE)
        patterns = self.machine.path_weights(symbols)[ends]
        clause_strengths = np.bincount(
            np.searchsorted(ends, np.arange(len(symbols))), strengths, len(ends)
        )
        text_idx = (
            np.searchsorted(vocabulary.text_offsets, positions[ends], "right") - 1
        )
        totals = np.bincount(
            text_idx * _PATTERNS + patterns,
            clause_strengths * (patterns > 0),
            len(texts) * _PATTERNS,
        )
        return np.column_stack([totals.reshape(-1, _PATTERNS), vocabulary.words.counts])

    def _symbols(
        self, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte position, symbol and strength of every word and punctuation mark."""
        words = vocabulary.words
        entries = vocabulary.entries
        cues = self.cues[vocabulary.terms[:, 0]]
        insults = self.lexicon[vocabulary.terms].sum(axis=1) * (cues == grammar.WORD)
        word_strengths = (insults + _THREAT_STRENGTH * (cues == grammar.VIOLENCE))[
            entries
        ]

        # Sublinear term frequency: n occurrences of a word in one text count as 1 + ln(n).
        scored_idx = np.flatnonzero(word_strengths)
        text_ids = np.searchsorted(words.offsets, scored_idx, "right")
        _, inverse, counts = np.unique(
            text_ids << 32 | entries[scored_idx],
            return_inverse=True,
            return_counts=True,
        )
        word_strengths[scored_idx] *= ((1 + np.log(counts)) / counts)[inverse]

        byte_symbols = _SYMBOL_OF_BYTE[words.data]
        byte_symbols[words.starts] = -1
        positions = np.flatnonzero(byte_symbols)
        symbols = byte_symbols[positions]
        strengths = np.zeros(len(positions))
        is_word = symbols < 0
        symbols[is_word], strengths[is_word] = (
            np.where(insults > 0, grammar.INSULT, cues)[entries],
            word_strengths,
        )
        return positions, symbols, strengths


@temporary_steps()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 40_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train the model on at most ``max_training_rows`` of ``docs(doc_id, text)`` with ``labels(doc_id, label)``.

    The lexicon is selected from the ``max_terms`` most informative terms. Null ids and labels are ignored.
    Returns the untrained model if there are no valid labels.
    """
    sample = training_sample(docs, labels, max_training_rows)
    model = ToxicityModel(learn_lexicon(sample, max_terms))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_feature_batch(chunk, model.features(chunk["text"]))
            for chunk in iter_text_chunks(batches)
        )

    examples = collect_examples(
        sample.mapInArrow(extract_features, FEATURE_SCHEMA), _PATTERNS + 1
    )
    return replace(model, weights=_fit_weights(*examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row of ``docs(doc_id, text)``: the probability that the full text is toxic.

    The score depends only on the text. Null and empty texts are scored as having no matched clause, and ids may
    be null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", predict_probability(model).alias("score"))


def _logits(features: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds of each text and their Jacobian with respect to the weights."""
    log_factors = weights[:-3]
    coefficients = weights[-3:]
    pattern_scores = features[:, :-1] * np.exp(_HAS_FACTOR @ log_factors)
    total = pattern_scores.sum(axis=1, keepdims=True) + _TOTAL_FLOOR
    inputs = np.column_stack(
        [
            np.log(total),
            np.log1p(features[:, -1] / _TYPICAL_WORDS),
            np.ones(len(features)),
        ]
    )
    return inputs @ coefficients, np.column_stack(
        [coefficients[0] * (pattern_scores @ _HAS_FACTOR) / total, inputs]
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the maximum a posteriori weights under a unit-variance Gaussian prior using damped Gauss-Newton."""
    weights = _PRIOR.copy()
    for _ in range(60):
        logits, jacobian = _logits(features, weights)
        predicted = sigmoid(logits)
        hessian = jacobian.T @ (
            jacobian * (predicted * (1 - predicted))[:, None]
        ) + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, jacobian.T @ (labels - predicted) - (weights - _PRIOR)
        )
        weights += step / max(2.0, 2 * np.abs(step).max())
    return weights
