"""Input tables and preparation settings for a training corpus.

A data directory contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding)``, each as
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit

from nearwise.llm.frames import add_row_index

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# The mix targets 1.5 times the corpus word count, with at most two copies of each document.
MIX_SETTINGS = {"total_share": 1.5, "max_copies": 2}
_SOURCE_WEIGHTS = [5, 2, 1]


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are used for evaluation and never for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id, label`` from ``label_col`` of the ``labels`` table, excluding the holdout set."""
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Return ``source, weight``, cycling through weights 5, 2, 1 with sources in code point order, nulls last."""
    sources = add_row_index(
        docs.select("source").distinct(), asc_nulls_last("source"), "place"
    )
    return sources.select(
        "source",
        lit(_SOURCE_WEIGHTS)[col("place") % len(_SOURCE_WEIGHTS)].alias("weight"),
    )
