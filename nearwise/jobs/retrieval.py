"""Multi-stage retrieval jobs and reports for tuning them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exists, expr

from nearwise.columns import COSINE, HAMMING, INNER_PRODUCT, L2, VectorColumn
from nearwise.functions import (
    concat,
    has_direction,
    multiply,
    normalize,
    subtract,
    subvector,
)
from nearwise.jobs.common import (
    HIT_KEY_COLUMNS,
    MATCH_RADIUS,
    read_searches_and_articles,
)
from nearwise.kernels.ranking import RankingSpec
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.operators.joins import nearest_join, rerank_join, within_distance_join
from nearwise.operators.quantiles import cosine_quantiles
from nearwise.operators.refinements import (
    diversify,
    apply_relevance_feedback,
    fuse_rankings,
)
from nearwise.operators.tastes import get_latest_votes, recommend, build_taste_profiles
from nearwise.operators.totals import position_statistics
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.ranked import ranked_join
from nearwise.plans.sizing import repartition_if_needed
from nearwise.plans.tiles import QUERIES, TABLE
from nearwise.sources.catalog import (
    EMBEDDING,
    IMAGE_EMBEDDING,
    KEYWORDS,
    MANUAL_EMBEDDING,
    read_nonzero_vectors,
    read_table,
)
from nearwise.sources.tables import Output


def binary_rerank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist 100 articles per saved search by binary-quantized embeddings, then return the top 10 by cosine."""
    matches = rerank_join(
        *read_searches_and_articles(spark, data_dir), *HIT_KEY_COLUMNS, shortlist=100
    )
    return matches.selectExpr(
        *HIT_KEY_COLUMNS, "rank", "int(short_distance) AS hamming_distance", "distance"
    )


def subvector_rerank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist 20 manuals per saved search by the first 256 dimensions, then return the top 10 by all 1536."""
    leading = 256
    searches = read_table(
        spark, data_dir, "saved_searches", "search_id", "manual_embedding"
    )
    manuals = read_table(spark, data_dir, "manuals", "manual_id", "embedding")
    return rerank_join(
        searches.filter(_has_nonzero_prefix("manual_embedding", leading)),
        manuals.filter(_has_nonzero_prefix("embedding", leading)),
        "search_id",
        "manual_id",
        by=MANUAL_EMBEDDING,
        query_by="manual_embedding",
        shortlist=20,
        leading=leading,
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by reciprocal rank fusion of the dense and sparse top 50."""
    dense_matches = nearest_join(
        *read_searches_and_articles(spark, data_dir), *HIT_KEY_COLUMNS, limit=50
    )
    sparse_inputs = read_searches_and_articles(spark, data_dir, KEYWORDS)
    sparse_matches = nearest_join(
        *sparse_inputs,
        *HIT_KEY_COLUMNS,
        limit=50,
        metric=INNER_PRODUCT,
        max_distance=0.0,
    )
    fused = fuse_rankings(
        {"dense_rank": dense_matches, "sparse_rank": sparse_matches}, *HIT_KEY_COLUMNS
    )
    return fused.select(*HIT_KEY_COLUMNS, "rank", "dense_rank", "sparse_rank", "score")


def concat_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search text and image embeddings with equal weight by concatenating their unit vectors."""
    combined_column = VectorColumn(
        "joined", dimensions=EMBEDDING.dimensions + IMAGE_EMBEDDING.dimensions
    )
    vector = concat(normalize(EMBEDDING.name), normalize(IMAGE_EMBEDDING.name)).alias(
        combined_column.name
    )
    has_both_embeddings = has_direction(EMBEDDING) & has_direction(IMAGE_EMBEDDING)
    searches = read_table(spark, data_dir, "saved_searches").filter(has_both_embeddings)
    articles = repartition_if_needed(
        read_table(spark, data_dir, "articles"), "article_id"
    ).filter(has_both_embeddings)
    join_inputs = (
        searches.select("search_id", vector),
        articles.select("article_id", vector),
    )
    return nearest_join(*join_inputs, *HIT_KEY_COLUMNS, by=combined_column, metric=L2)


def standardized_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by cosine after standardizing each dimension to zero mean and unit variance, so that none dominates."""
    searches = read_nonzero_vectors(spark, data_dir, "saved_searches", "search_id")
    articles = read_nonzero_vectors(spark, data_dir, "articles", "article_id")
    means = [0.0] * EMBEDDING.dimensions
    weights = [0.0] * EMBEDDING.dimensions
    for stats in (
        position_statistics(articles)
        .select("position_no", "mean_value", "stddev_value")
        .collect()
    ):
        means[stats.position_no - 1] = stats.mean_value
        weights[stats.position_no - 1] = (
            1 / stats.stddev_value if stats.stddev_value else 0.0
        )
    centered = subtract(EMBEDDING, means)
    scaled = multiply(EMBEDDING, weights)
    join_inputs = (
        df.withColumn("embedding", centered).withColumn("embedding", scaled)
        for df in (searches, articles)
    )
    return nearest_join(*join_inputs, *HIT_KEY_COLUMNS, by=EMBEDDING)


def passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 published articles per saved search, ranking each by its nearest passage."""
    searches = read_table(spark, data_dir, "saved_searches", "search_id", "embedding")
    published = read_table(
        spark, data_dir, "articles", "article_id", "published"
    ).filter("published")
    passages = salted_join(
        read_table(spark, data_dir, "passages"), published, "article_id", "left_semi"
    )
    return nearest_join(
        searches, passages, "search_id", "passage_id", one_per="article_id"
    )


def reader_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 10 unseen, published articles nearest to the mean embedding of each reader's liked articles."""
    reactions = read_table(spark, data_dir, "reactions")
    articles = read_table(spark, data_dir, "articles")
    profiles = build_taste_profiles(
        get_latest_votes(reactions),
        read_nonzero_vectors(spark, data_dir, "articles", "article_id"),
        EMBEDDING,
    )
    recommendations = recommend(
        profiles, reactions, articles.filter("published"), EMBEDDING
    )
    return Output(spark, out_dir).write("recommendations", recommendations)


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match count, tenant count and nearest article within the match radius, per saved search and category."""
    searches = read_table(spark, data_dir, "saved_searches", "search_id", "embedding")
    articles = read_table(
        spark, data_dir, "articles", "article_id", "tenant_id", "category", "embedding"
    )
    agg_exprs = (
        "count(*) AS n_matches",
        "count(DISTINCT tenant_id) AS n_tenants",
        "min(struct(distance, article_id)).article_id AS best_article_id",
        "min(distance) AS best_distance",
    )
    matches = within_distance_join(
        searches, articles, *HIT_KEY_COLUMNS, max_distance=MATCH_RADIUS
    )
    return matches.groupBy("search_id", "category").agg(*map(expr, agg_exprs))


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's top 10 after three rounds of pseudo-relevance feedback on its top 5 matches."""
    searches = read_nonzero_vectors(spark, data_dir, "saved_searches", "search_id")
    articles = read_table(spark, data_dir, "articles", "article_id", "embedding")
    refined_searches = apply_relevance_feedback(
        searches, articles, *HIT_KEY_COLUMNS, EMBEDDING, steps=3, matches=5
    )
    return nearest_join(refined_searches, articles, *HIT_KEY_COLUMNS)


def diverse_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 diverse articles from each saved search's top 50, so near-duplicates do not dominate the results."""
    candidates = nearest_join(
        *read_searches_and_articles(spark, data_dir),
        *HIT_KEY_COLUMNS,
        limit=50,
        carry=TABLE,
    )
    return diversify(candidates, *HIT_KEY_COLUMNS, EMBEDDING)


def compression_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall@10 per saved search for truncated and binary-quantized embeddings, relative to exact search.

    All variants are ranked in the same scan of the articles.
    """
    variants = {
        "exact": DistanceMeasure("embedding", EMBEDDING, COSINE),
        "first_16": DistanceMeasure("embedding", EMBEDDING, COSINE, leading=16),
        "first_32": DistanceMeasure("embedding", EMBEDDING, COSINE, leading=32),
        "binary": DistanceMeasure("embedding", EMBEDDING, HAMMING),
    }
    prefix_filter = _has_nonzero_prefix("embedding", 16)
    searches, articles = (
        df.filter(prefix_filter) for df in read_searches_and_articles(spark, data_dir)
    )
    variant_queries = searches.selectExpr(
        "*", f"explode(array{tuple(variants)}) AS variant_name"
    )
    query_keys = ("search_id", "variant_name")
    ranking = RankingSpec(
        variants,
        query_keys,
        "article_id",
        query_keys,
        ("article_id",),
        measure_by="variant_name",
        limit=10,
    )
    agg_exprs = (
        expr(
            f"collect_list(article_id) FILTER (WHERE variant_name = '{name}') AS {name}"
        )
        for name in variants
    )
    overlap_exprs = [
        f"'{name}', size(array_intersect(exact, {name}))"
        for name in variants
        if name != "exact"
    ]
    return (
        ranked_join(variant_queries, articles, ranking, small=QUERIES)
        .groupBy("search_id")
        .agg(*agg_exprs)
        .selectExpr(
            "search_id",
            "exact",
            f"stack({len(overlap_exprs)}, {', '.join(overlap_exprs)}) AS (variant_name, n_found)",
        )
        .selectExpr(*query_keys, "n_found", "n_found / size(exact) AS recall")
    )


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of each saved search's cosine distances to all articles, to help choose a radius."""
    quantiles = cosine_quantiles(
        *read_searches_and_articles(spark, data_dir),
        *HIT_KEY_COLUMNS,
        per_mille=(1, 10, 100, 500, 900),
    )
    return quantiles.withColumnRenamed("n_rows", "n_articles")


def _has_nonzero_prefix(vector: str, leading: int) -> Column:
    """Check whether any of the first ``leading`` elements is nonzero."""
    return exists(subvector(vector, 1, leading), lambda x: x != 0)
