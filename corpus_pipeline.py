"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction, mixing.

Each stage reads the full output of the previous stage and is materialized before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from nearwise.cli import main
from nearwise.llm import corpus
from nearwise.llm.decontamination import decontaminate
from nearwise.llm.mixing import mix_sources
from nearwise.llm.near_duplicates import drop_near_duplicates
from nearwise.llm.quality import filter_quality, train_quality
from nearwise.llm.secret_scan import redact_secrets
from nearwise.plans.workspace import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop the documents it rejects."""
    model = train_quality(docs, corpus.training_labels(spark, sf_dir, "quality"))
    return filter_quality(docs, model, corpus.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, corpus.read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and adjust ``n_chars`` by the change in text length."""
    text_length = zeroifnull(length("text"))
    redacted = redact_secrets(docs.withColumn("n_chars", col("n_chars") - text_length))
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy_no`` distinguishes repeated documents."""
    return mix_sources(docs, corpus.source_weights(docs), **corpus.MIX_SETTINGS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in a data directory."""
    docs = corpus.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
