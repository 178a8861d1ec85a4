"""Compact reports that run each corpus operator on a full ``nearwise.llm.corpus`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from nearwise.llm import corpus
from nearwise.llm.corpus import read_corpus
from nearwise.llm.decontamination import find_contamination
from nearwise.llm.exact_search import exact_top_k
from nearwise.llm.html_extraction import extract_main_text
from nearwise.llm.mixing import plan_mix
from nearwise.llm.near_duplicates import find_near_duplicates
from nearwise.llm.quality import score_quality, train_quality
from nearwise.llm.repeated_spans import remove_repeats
from nearwise.llm.secret_scan import PATTERN_KINDS, scan_secrets
from nearwise.llm.toxicity import score_toxicity, train_toxicity


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model fitted on the training split."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(docs, corpus.training_labels(spark, data_dir, "toxic"))
    return _build_predictions(score_toxicity(docs, model), corpus.MIN_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    docs = read_corpus(spark, data_dir)
    model = train_quality(docs, corpus.training_labels(spark, data_dir, "quality"))
    return _build_predictions(score_quality(docs, model), corpus.MIN_QUALITY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 75% Jaccard similarity of five-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir)).drop("n_rows")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the rest."""
    return remove_repeats(read_corpus(spark, data_dir), min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, quantizing components to 1/64."""
    component = "IF(abs(double(x)) < double('inf'), floor(64 * double(x)), NULL)"
    quantized = f"transform(embedding, x -> {component}) AS embedding"
    vectors = read_corpus(spark, data_dir, "embeddings").selectExpr("vec_id", quantized)
    queries = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return exact_top_k(queries, vectors, 20, exclude_own_id=True)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern-based spans, and all spans as a string."""
    spans = col("spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the training mix, and its source's target."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, corpus.source_weights(docs), **corpus.MIX_SETTINGS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its containment score."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def _build_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
