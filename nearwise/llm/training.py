"""Shared helpers for trained text scorers: bounded sampling of labelled texts and model inference on a column."""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from nearwise.llm.text import iter_chunk_bounds
from nearwise.plans.workspace import materialize

FEATURE_SCHEMA = "draw long, label int, features array<float>"


class TextModel(Protocol):
    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``draw, label, text`` for at most ``max_rows`` documents labelled 0 or 1 in ``labels(doc_id, label)``.

    Sampling is deterministic: it selects the rows with the smallest id hash (``draw``).
    Rows are deduplicated, and documents with conflicting labels are dropped.
    """
    labelled = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    labelled = labelled.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    labelled = labelled.filter("label = highest").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = materialize(
        labelled.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    # Hashes are uniformly distributed, so prefilter to the lowest ones to reduce the input to the sort.
    fraction = (2 * max_rows + 100) / max(labelled.count(), 1)
    sampled = (
        labelled.filter(col("draw") < (fraction - 0.5) * 2.0**64)
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", _normalize_text("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    )
    return materialize(
        repartitioned.dropDuplicates(["draw"]).select("draw", "label", "text")
    )


def collect_examples(
    examples: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a training sample's ``features`` and ``label`` to the driver as arrays, sorted by ``draw``."""
    table = examples.toArrow().sort_by("draw")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return features, table["label"].to_numpy()


def build_feature_batch(batch: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
    """Combine training rows and their feature vectors into a batch matching ``FEATURE_SCHEMA``."""
    vectors = pa.FixedSizeListArray.from_arrays(
        features.astype(np.float32).ravel(), features.shape[1]
    )
    return batch.select(["draw", "label"]).append_column(
        "features", vectors.cast(pa.list_(pa.float32()))
    )


def predict_probability(model: TextModel, text_col: Column | str = "text") -> Column:
    """Return a column with the score of each full text. The fixed-size model is serialized in the UDF closure."""

    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            model.probabilities(texts[start:end])
            for start, end in iter_chunk_bounds(texts)
        ]
        return pa.array(np.concatenate([[], *chunk_scores]))

    return arrow_udf(score, "double")(_normalize_text(text_col))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _normalize_text(text_col: Column | str) -> Column:
    return make_valid_utf8(coalesce(text_col, lit("")))
