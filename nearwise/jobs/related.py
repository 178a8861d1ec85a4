"""Similarity join jobs over whole tables: related items, near-duplicate pairs and near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwise.jobs.common import (
    NEAR_DUPLICATE_BITS,
    NEAR_DUPLICATE_RADIUS,
    read_articles_for_reuse,
)
from nearwise.operators import bit_pairs, radius
from nearwise.operators.neighbors import (
    DEFAULT_REACH,
    approximate_join,
    approximate_neighbors,
    similar_to_join,
)
from nearwise.operators.sparse_pairs import sparse_cosine_pairs
from nearwise.plans.workspace import materialize
from nearwise.sources.catalog import EMBEDDING, FINGERPRINT, KEYWORDS, read_table
from nearwise.sources.tables import Output

# A zero vector indicates a failed computation, so exclude it from near-duplicate matching.
_NEAR_COPIES = {
    "by": EMBEDDING,
    "max_distance": NEAR_DUPLICATE_RADIUS,
    "skip_zero": True,
}


def similar_to_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 10 exact nearest neighbors of each article within its tenant."""
    articles = read_articles_for_reuse(spark, data_dir, "tenant_id", "embedding")
    neighbors = similar_to_join(articles, "article_id", by=EMBEDDING, on=["tenant_id"])
    return Output(spark, out_dir).write("neighbors", neighbors)


def similar_to_all_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Write 10 approximate nearest neighbors per article across all tenants, probing cells within ``reach``."""
    articles = read_articles_for_reuse(spark, data_dir, "embedding")
    neighbors = approximate_neighbors(articles, "article_id", by=EMBEDDING, reach=reach)
    return Output(spark, out_dir).write("neighbors", neighbors)


def similar_in_tenant_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Write 10 approximate nearest neighbors per article within its tenant, for tenants too large for exact search."""
    articles = read_articles_for_reuse(spark, data_dir, "tenant_id", "embedding")
    neighbors = approximate_neighbors(
        articles, "article_id", by=EMBEDDING, on=["tenant_id"], reach=reach
    )
    return Output(spark, out_dir).write("neighbors", neighbors)


def passage_neighbors_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Write 10 approximate nearest articles per passage as further reading, probing cells within ``reach``."""
    passages = read_table(
        spark, data_dir, "passages", "passage_id", "embedding"
    ).dropDuplicates(["passage_id"])
    articles = read_articles_for_reuse(spark, data_dir, "embedding")
    neighbors = approximate_join(
        materialize(passages), articles, "passage_id", "article_id", reach=reach
    )
    return Output(spark, out_dir).write("neighbors", neighbors)


def similar_manuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each manual within its tenant, using all 1536 dimensions."""
    return similar_to_join(
        read_table(spark, data_dir, "manuals"), "manual_id", on=["tenant_id"]
    )


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article pairs with near-duplicate embeddings within each tenant."""
    articles = read_articles_for_reuse(spark, data_dir, "tenant_id", "embedding")
    return radius.radius_pairs(articles, "article_id", on=["tenant_id"], **_NEAR_COPIES)


def radius_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs with near-duplicate embeddings across all tenants. May miss a few pairs."""
    articles = read_articles_for_reuse(spark, data_dir, "embedding")
    return radius.radius_pairs(articles, "article_id", reach=0.2, **_NEAR_COPIES)


def radius_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tenant's articles into connected components of the near-duplicate graph."""
    articles = read_articles_for_reuse(spark, data_dir, "tenant_id", "embedding")
    return radius.radius_groups(
        articles, "article_id", on=["tenant_id"], **_NEAR_COPIES
    )


def hamming_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article pairs whose fingerprints differ in fewer than 8 bits, across all tenants."""
    articles = read_articles_for_reuse(spark, data_dir, "fingerprint")
    return bit_pairs.hamming_pairs(
        articles, "article_id", NEAR_DUPLICATE_BITS, by=FINGERPRINT, skip_zero=True
    )


def jaccard_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs with fingerprints within Jaccard distance 0.2 across all tenants. May miss a few pairs."""
    articles = read_articles_for_reuse(spark, data_dir, "fingerprint")
    return bit_pairs.jaccard_pairs(articles, "article_id", 0.2, by=FINGERPRINT)


def sparse_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article pairs whose keyword vectors have a cosine similarity of at least 0.8, across all tenants."""
    articles = read_articles_for_reuse(spark, data_dir, "keywords")
    return sparse_cosine_pairs(articles, "article_id", 0.8, by=KEYWORDS)
