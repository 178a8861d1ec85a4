"""Jobs that sum and average vectors by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, nanvl, trunc

from nearwise.functions import (
    condition,
    cosine_distance,
    is_well_formed,
    l2_distance,
    normalize,
    rounded,
    sum_vector,
    well_formed_or_null,
)
from nearwise.jobs.common import utc_date
from nearwise.operators.totals import centroids, position_statistics, vector_totals
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import choose_distance_operand
from nearwise.plans.top import top_k
from nearwise.sources.catalog import EMBEDDING, read_nonzero_vectors, read_table
from nearwise.sources.tables import Output


def tenant_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each tenant's mean embedding, article count and valid vector count."""
    totals = vector_totals(
        read_table(spark, data_dir, "articles", "tenant_id", "embedding"), ["tenant_id"]
    )
    means = totals.selectExpr(
        "tenant_id", "n_rows AS n_articles", "n_vectors", "vector_mean AS centroid"
    )
    return Output(spark, out_dir).write("centroids", means)


def vector_sum_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum embeddings by category and language, with subtotals per category and a grand total.

    Articles are aggregated once, at the finest grain; only those partial sums are rolled up.
    """
    partial_sums = vector_totals(
        read_table(spark, data_dir, "articles"), ["category", "lang"], EMBEDDING
    )
    rollup = partial_sums.rollup("category", "lang").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'category_lang' WHEN 1 THEN 'category' ELSE 'total' END AS grain"
        ),
        F.sum("n_vectors").alias("n_vectors"),
        sum_vector(EMBEDDING.named("vector_sum")).alias("vector_sum"),
    )
    return rollup.select("grain", "category", "lang", "n_vectors", "vector_sum")


def wide_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of the manuals' 1536-dimensional embeddings per category."""
    totals = vector_totals(
        read_table(spark, data_dir, "manuals", "category", "embedding"), ["category"]
    )
    return totals.selectExpr(
        "category", "n_vectors", "vector_sum", "vector_mean AS centroid"
    )


def pool_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mean-pool each article's passages into a unit vector and write it with its distance to the article embedding."""
    passages = read_table(spark, data_dir, "passages")
    articles = read_table(spark, data_dir, "articles").select(
        "article_id", well_formed_or_null(EMBEDDING).alias("own")
    )
    pooled = (
        vector_totals(
            passages.dropDuplicates(["passage_id"]), ["article_id"], EMBEDDING
        )
        .select(
            "article_id",
            col("n_vectors").alias("n_passages"),
            normalize("vector_mean").alias("pooled"),
        )
        .join(articles, "article_id", "left")
        .withColumn("distance", _cosine_distance_or_null("pooled", "own"))
        .drop("own")
    )
    malformed = passages.filter(~is_well_formed(EMBEDDING)).dropDuplicates(
        ["passage_id"]
    )
    malformed = malformed.withColumn("reason", condition(EMBEDDING))
    results, _ = Output(spark, out_dir).write_all(pooled=pooled, quarantine=malformed)
    return results


def dimension_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every embedding dimension to assess the impact of truncation or quantization."""
    return position_statistics(read_table(spark, data_dir, "articles", "embedding"))


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's month-over-month centroid drift, skipping months without valid vectors."""
    articles = read_table(spark, data_dir, "articles").filter("category IS NOT NULL")
    articles_with_month = articles.withColumn(
        "month_start", trunc(utc_date("updated_at"), "month")
    )
    month_window = Window.partitionBy("category").orderBy("month_start")
    monthly_totals = (
        vector_totals(articles_with_month, ["category", "month_start"], EMBEDDING)
        .filter("n_vectors > 0")
        .withColumn("previous_month", lag("month_start").over(month_window))
        .withColumn("previous_mean", lag("vector_mean").over(month_window))
    )
    drift = _cosine_distance_or_null("vector_mean", "previous_mean").alias("drift")
    return monthly_totals.select(
        "category", "month_start", "n_vectors", "previous_month", drift
    )


def centroid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten articles per tenant that are farthest from the tenant's centroid."""
    articles = read_nonzero_vectors(
        spark, data_dir, "articles", "article_id", "tenant_id"
    )
    means = centroids(articles, ["tenant_id"]).withColumnRenamed(
        "embedding", "centroid"
    )
    embedding = choose_distance_operand(articles, EMBEDDING)
    distance = rounded(l2_distance(embedding, embedding.named("centroid"))).alias(
        "distance"
    )
    tenant_ids = read_table(spark, data_dir, "articles", "tenant_id")
    distances = salted_join(articles, means, "tenant_id", counted=tenant_ids).select(
        "article_id", "tenant_id", distance
    )
    outliers = top_k(distances, ["tenant_id"], ["distance DESC", "article_id"], 10)
    return outliers.select("article_id", "tenant_id", "rank", "distance")


def _cosine_distance_or_null(left: str, right: str) -> Column:
    """Return the rounded cosine distance, with null instead of NaN for a zero vector."""
    return nanvl(rounded(cosine_distance(left, right)), lit(None))
