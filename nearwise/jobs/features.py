"""Row-wise vector jobs: pairwise features for linked articles and cheaper storage representations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, try_divide

from nearwise import functions as V
from nearwise.columns import BIT, HALF, SPARSE, VectorColumn, declare
from nearwise.plans.hot_keys import find_hot_keys, salted_join
from nearwise.plans.sizing import repartition_if_needed, worth_narrowing
from nearwise.sources.catalog import (
    EMBEDDING,
    FINGERPRINT,
    KEYWORDS,
    MANUAL_EMBEDDING,
    read_table,
)
from nearwise.sources.tables import Output

_LINK = ("source_id", "target_id")
_ENDS = ("source", "target")


def dense_link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every linked pair of articles with all six measures on their embeddings."""
    return _compute_link_distances(spark, data_dir, EMBEDDING)


def sparse_link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every linked pair of articles with all six measures on their keywords."""
    return _compute_link_distances(spark, data_dir, KEYWORDS)


def bit_link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every linked pair of articles by Hamming and Jaccard distance of their fingerprints."""
    return _linked(
        spark, data_dir, V.pack_bits(V.well_formed_or_null(FINGERPRINT))
    ).select(
        *_LINK,
        V.packed_hamming_distance(*_ENDS).alias("hamming_distance"),
        V.packed_jaccard_distance(*_ENDS).alias("jaccard_distance"),
    )


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, difference, product and concatenation of each linked pair's embeddings as pairwise features."""
    return _linked(spark, data_dir, V.well_formed_or_null(EMBEDDING)).select(
        *_LINK,
        V.add(*_ENDS).alias("added"),
        V.subtract(*_ENDS).alias("subtracted"),
        V.multiply(*_ENDS).alias("multiplied"),
        V.concat(*_ENDS).alias("concatenated"),
    )


def normalize_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize passage embeddings of any size and write them with their dimensionality and original norm."""
    passages = read_table(
        spark, data_dir, "passages", "passage_id", "embedding"
    ).dropDuplicates(["passage_id"])
    normalized = passages.withColumn(
        "usable", V.well_formed_or_null(EMBEDDING.sized(None))
    ).select(
        "passage_id",
        V.dimensions("embedding").alias("dimensions"),
        V.norm("usable").alias("norm"),
        V.normalize("usable").alias("unit_embedding"),
    )
    return Output(spark, out_dir).write("unit_embeddings", normalized)


def normalize_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize each article's keyword vector and write it in sparse form with its original norm."""
    articles = _read_validated_vectors(
        spark, data_dir, "articles", "article_id", KEYWORDS
    )
    normalized = articles.withColumn("keywords", V.canonical_sparse("keywords")).select(
        "article_id",
        V.norm("keywords", SPARSE).alias("norm"),
        V.normalize("keywords", SPARSE).alias("keywords"),
    )
    stored = Output(spark, out_dir).write(
        "unit_keywords", declare(normalized, KEYWORDS)
    )
    return stored.select(
        "article_id",
        "keywords.dimensions",
        "norm",
        "keywords.indices",
        "keywords.weights",
    )


def shorten_wide_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: int = 1,
    dimensions: int = 256,
) -> DataFrame:
    """Write a normalized slice of each manual's embedding, with the fraction of the original norm it retains."""
    subvector = V.subvector("embedding", start, dimensions)
    short_column = VectorColumn(
        "short_embedding",
        dimensions=min(dimensions, MANUAL_EMBEDDING.dimensions - start + 1),
    )
    shortened = _read_validated_vectors(
        spark, data_dir, "manuals", "manual_id", MANUAL_EMBEDDING
    ).select(
        "manual_id",
        V.normalize(subvector).alias(short_column.name),
        try_divide(V.norm(subvector), V.norm("embedding")).alias("kept_share"),
    )
    return Output(spark, out_dir).write(
        "short_embeddings", declare(shortened, short_column)
    )


def binary_quantize_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the signs of each article's embedding as a bit vector for cheap first-stage retrieval."""
    bit_column = VectorColumn("bits", BIT, EMBEDDING.dimensions)
    quantized = (
        _read_validated_vectors(spark, data_dir, "articles", "article_id", EMBEDDING)
        .select("article_id", V.binary_quantize("embedding").alias(bit_column.name))
        .selectExpr("*", "length(replace(bits, '0', '')) AS n_ones")
    )
    return Output(spark, out_dir).write(
        "bit_embeddings", declare(quantized, bit_column)
    )


def store_half_precision(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each manual's embedding in half precision (null on overflow), with its quantization error."""
    half_column = VectorColumn("half_embedding", HALF, MANUAL_EMBEDDING.dimensions)
    converted = (
        _read_validated_vectors(
            spark, data_dir, "manuals", "manual_id", MANUAL_EMBEDDING
        )
        .withColumn(half_column.name, V.to_half("embedding"))
        .withColumn(half_column.name, V.well_formed_or_null(half_column))
        .select(
            "manual_id",
            half_column.name,
            V.l2_distance("embedding", half_column.name).alias("l2_error"),
        )
    )
    return Output(spark, out_dir).write(
        "half_embeddings", declare(converted, half_column)
    )


def _read_validated_vectors(
    spark: SparkSession, data_dir: str, table: str, key: str, column: VectorColumn
) -> DataFrame:
    """Read a table's key and vector column, replacing malformed vectors with null."""
    df = repartition_if_needed(
        read_table(spark, data_dir, table, key, column.name), key
    )
    return df.withColumn(column.name, V.well_formed_or_null(column))


def _linked(spark: SparkSession, data_dir: str, vector: Column) -> DataFrame:
    """Return each distinct link between existing articles, with its ``source`` and ``target`` vectors.

    Heavily linked articles are salted to spread their links across tasks. Both joins salt the same hot keys
    so that they share one scan and one shuffle of the vectors.
    """
    raw_links = read_table(spark, data_dir, "article_links")
    links = repartition_if_needed(raw_links, *_LINK).distinct()
    vectors = repartition_if_needed(
        read_table(spark, data_dir, "articles"), "article_id"
    ).select("article_id", vector)
    endpoint_ids = raw_links.select(explode(array(*_LINK)).alias("article_id"))
    hot_keys = (
        find_hot_keys(endpoint_ids, "article_id") if worth_narrowing(vectors) else None
    )
    # The vector joined first is shuffled with each link. Targets repeat more than sources, so they compress better.
    for endpoint in ("target", "source"):
        links = salted_join(
            links,
            vectors.toDF(f"{endpoint}_id", endpoint),
            f"{endpoint}_id",
            hot=hot_keys,
        )
    return links


def _compute_link_distances(
    spark: SparkSession, data_dir: str, column: VectorColumn
) -> DataFrame:
    links = _linked(spark, data_dir, V.well_formed_or_null(column))
    scored = links.withColumn("measures", V.all_measures(*_ENDS, column.kind))
    measure_names = scored.schema["measures"].dataType.names
    return scored.select(
        *_LINK, *(V.rounded(f"measures.{name}").alias(name) for name in measure_names)
    )
