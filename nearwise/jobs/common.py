"""Service thresholds and input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from nearwise.columns import VectorColumn
from nearwise.operators.changes import to_versioned_table
from nearwise.operators.totals import centroids
from nearwise.plans.sizing import repartition_if_needed
from nearwise.sources.catalog import EMBEDDING, read_nonzero_vectors, read_table

# Maximum cosine distance for an article to match a search, and minimum similarity to count as highly similar.
MATCH_RADIUS = 0.4
HIGH_SIMILARITY_THRESHOLD = 0.8

# Articles are near-duplicates below this Euclidean distance or this fingerprint Hamming distance.
NEAR_DUPLICATE_RADIUS = 0.35
NEAR_DUPLICATE_BITS = 8

# Composite key of a search hit: the saved search and the matched article.
HIT_KEY_COLUMNS = ["search_id", "article_id"]


def read_searches_and_articles(
    spark: SparkSession, data_dir: str, vector_column: VectorColumn = EMBEDDING
) -> tuple[DataFrame, DataFrame]:
    """Read the saved searches and articles, selecting the key and one vector column from each."""
    return (
        read_table(spark, data_dir, "saved_searches", "search_id", vector_column.name),
        read_table(spark, data_dir, "articles", "article_id", vector_column.name),
    )


def read_articles_for_reuse(
    spark: SparkSession, data_dir: str, *columns: str, passes: int = 4
) -> DataFrame:
    """Read the article key and the given columns for a job that scans them about ``passes`` times."""
    return repartition_if_needed(
        read_table(spark, data_dir, "articles", "article_id", *columns),
        "article_id",
        passes=passes,
    )


def category_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the non-zero article embeddings in each category."""
    labeled = read_nonzero_vectors(spark, data_dir, "articles", "category").filter(
        "category IS NOT NULL"
    )
    return centroids(labeled, ["category"])


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article embeddings as a versioned table with no changes applied yet."""
    return to_versioned_table(
        read_table(
            spark,
            data_dir,
            "articles",
            "article_id",
            "tenant_id",
            "embedding",
            "updated_at",
        )
    )


def utc_date(timestamp_expr: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"
    )
