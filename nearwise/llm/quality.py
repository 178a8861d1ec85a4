"""A quality classifier: random-indexing word vectors, pooled per document, feed a calibrated two-layer network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearwise.llm.network import Network
from nearwise.llm.random_indexing import WordVectors
from nearwise.llm.text import iter_text_chunks
from nearwise.llm.training import (
    FEATURE_SCHEMA,
    collect_examples,
    build_feature_batch,
    predict_probability,
    training_sample,
)
from nearwise.plans.workspace import temporary_steps


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Takes about 5 MB at 64 dimensions, regardless of corpus size."""

    vectors: WordVectors
    network: Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


@temporary_steps()
def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    dimensions: int = 64,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all of ``docs(doc_id, text)`` and the network on ``labels(doc_id, label)``.

    Label 1 means high quality. The network is fitted on at most ``max_training_rows`` labelled documents.
    Null ids and labels are ignored; with no usable labels, the model scores every text 0.5.
    """
    vectors = WordVectors.learn(docs, dimensions)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_feature_batch(chunk, vectors.pool(chunk["text"]))
            for chunk in iter_text_chunks(batches)
        )

    examples = training_sample(docs, labels, max_training_rows).mapInArrow(
        extract_features, FEATURE_SCHEMA
    )
    features, targets = collect_examples(examples, len(vectors.emphasis))
    return QualityModel(
        vectors, Network.fit(features, targets, vectors.emphasis, hidden_units, seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row of ``docs(doc_id, text)``.

    The score is the probability that the full text is high quality, and depends only on the text. Null,
    empty and blank texts are scored as zero vectors. Ids may be null or duplicated. Other columns are
    ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", predict_probability(model).alias("score"))


def filter_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return docs.filter(predict_probability(model) >= min_score)
