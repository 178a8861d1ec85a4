"""Jobs that use editor-assigned categories as labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from nearwise.columns import L2
from nearwise.functions import has_direction, normalize
from nearwise.jobs.common import read_articles_for_reuse, category_centroids
from nearwise.operators.clustering import assign, refine
from nearwise.operators.joins import nearest_join
from nearwise.operators.totals import centroids
from nearwise.sources.catalog import EMBEDDING, read_nonzero_vectors, read_table
from nearwise.sources.tables import Output

_LABELED = "category IS NOT NULL"


def category_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten articles nearest to each category centroid, regardless of their own category."""
    articles = read_table(
        spark, data_dir, "articles", "article_id", "category", "embedding"
    )
    articles = articles.withColumnRenamed("category", "article_category")
    return nearest_join(
        category_centroids(spark, data_dir), articles, "category", "article_id"
    )


def refine_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, passes: int = 10
) -> DataFrame:
    """Cluster all articles with k-means, initialized from the category centroids, and write the final centroids."""
    articles = read_articles_for_reuse(
        spark, data_dir, "embedding", passes=passes + 1
    ).filter(has_direction(EMBEDDING))
    initial_centroids = category_centroids(spark, data_dir).withColumnRenamed(
        "category", "cluster_name"
    )
    fitted_centroids = refine(
        articles,
        initial_centroids,
        "article_id",
        "cluster_name",
        EMBEDDING,
        metric=L2,
        passes=passes,
    )
    stored_centroids = Output(spark, out_dir).write("centroids", fitted_centroids)
    return assign(
        articles, stored_centroids, "article_id", "cluster_name", EMBEDDING, metric=L2
    )


def neighbor_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabeled article by a vote of its ten nearest labeled neighbors (k-NN).

    Neighbors are limited to the article's tenant. Ties go to the tied category with the nearest neighbor.
    """
    articles = read_table(
        spark, data_dir, "articles", "article_id", "tenant_id", "category", "embedding"
    )
    unlabeled = (
        articles.filter(f"NOT {_LABELED}")
        .filter(has_direction(EMBEDDING))
        .drop("category")
    )
    labeled = articles.filter(_LABELED).withColumnRenamed("article_id", "voter_id")
    neighbors = nearest_join(
        unlabeled,
        labeled,
        "article_id",
        "voter_id",
        on=["tenant_id"],
        keep_unmatched=True,
    )
    agg_exprs = (
        "max_by(category, struct(votes, -best_rank)) AS predicted_category",
        "int(max(votes)) AS n_votes",
        "int(sum(votes)) AS n_voters",
    )
    return (
        neighbors.repartition("article_id")
        .groupBy("article_id", "category")
        .agg(count("voter_id").alias("votes"), F.min("rank").alias("best_rank"))
        .groupBy("article_id")
        .agg(*map(expr, agg_exprs))
    )


def centroid_classifier_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: str = "2025-10-01 00:00:00Z",
) -> DataFrame:
    """Train a nearest-centroid classifier on older articles and return its confusion matrix on newer ones."""
    articles = read_nonzero_vectors(
        spark, data_dir, "articles", "article_id", "category", "updated_at"
    ).filter(_LABELED)
    is_train = col("updated_at") < lit(test_from).cast("timestamp")
    train_vectors = articles.filter(is_train).select(
        col("category").alias("predicted_category"),
        normalize("embedding").alias("embedding"),
    )
    fitted_centroids = centroids(
        train_vectors, ["predicted_category"], EMBEDDING
    ).filter(has_direction(EMBEDDING))
    stored_centroids = Output(spark, out_dir).write("centroids", fitted_centroids)
    test_articles = articles.filter(~is_train).drop("updated_at")
    return (
        assign(
            test_articles,
            stored_centroids,
            "article_id",
            "predicted_category",
            EMBEDDING,
            keep_unmatched=True,
        )
        .groupBy("category", "predicted_category")
        .agg(count("*").alias("n_articles"))
        .selectExpr(
            "*",
            "n_articles / sum(n_articles) OVER (PARTITION BY category) AS category_share",
        )
    )
