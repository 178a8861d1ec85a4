"""Exact searches of the whole article table, for one query or for every saved search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearwise.columns import (
    HAMMING,
    INNER_PRODUCT,
    JACCARD,
    L1,
    L2,
    resolve_vector_column,
)
from nearwise.functions import similarity_of, well_formed_or_null
from nearwise.jobs.common import (
    HIGH_SIMILARITY_THRESHOLD,
    HIT_KEY_COLUMNS,
    MATCH_RADIUS,
    read_searches_and_articles,
)
from nearwise.operators import joins
from nearwise.operators.clustering import assign
from nearwise.operators.search import nearest, similar_to, within_distance
from nearwise.sources.catalog import (
    EMBEDDING,
    FINGERPRINT,
    IMAGE_EMBEDDING,
    KEYWORDS,
    read_nonzero_vectors,
    read_table,
)


def nearest_one_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 published articles that meet the similarity threshold for the first valid saved search."""
    articles, query = _read_articles_and_first_query(spark, data_dir)
    matches = nearest(
        articles,
        query,
        by="embedding",
        where="published",
        select=["article_id", "title"],
        include=["rank", "distance", "similarity"],
        min_similarity=HIGH_SIMILARITY_THRESHOLD,
        limit=20,
        tie_break=["article_id"],
    )
    return matches.select("article_id", "rank", "title", "distance", "similarity")


def within_distance_one_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles within the match radius of the first valid saved search, nearest first."""
    articles, query = _read_articles_and_first_query(spark, data_dir)
    options = {
        "select": ["article_id", "title"],
        "include": ["distance"],
        "tie_break": ["article_id"],
    }
    return within_distance(
        articles, query, MATCH_RADIUS, by="embedding", limit=None, **options
    )


def similar_to_one_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of the first row in a table whose only vector column has no declared size."""
    embeddings = read_table(spark, data_dir, "embeddings")
    first_row = (
        embeddings.orderBy("vec_id")
        .select("vec_id", well_formed_or_null(resolve_vector_column(embeddings)))
        .first()
    )
    first_id, vector = first_row or (None, None)
    matches = similar_to(
        embeddings,
        {"vec_id": first_id},
        vector=vector,
        include=["rank"],
        tie_break=["vec_id"],
    )
    return matches.select("vec_id", "rank", "label")


def nearest_with_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles per saved search among those that pass an editorial filter."""
    editorial_filter = """
        published = true
        AND category IS NOT NULL AND category NOT IN ('law', 'weather')
        AND (lang IS NULL OR lang IN ('en', 'de', 'fr'))
        AND title != 'Untitled' AND NOT title LIKE 'Draft%'
        AND (word_count >= 300 AND word_count < 2000
             OR word_count > 100 AND word_count <= 5000 AND title ILIKE '%café%')
    """
    articles = (
        read_table(spark, data_dir, "articles")
        .filter(editorial_filter)
        .select("article_id", "embedding")
    )
    return joins.nearest_join(
        read_table(spark, data_dir, "saved_searches", "search_id", "embedding"),
        articles,
        *HIT_KEY_COLUMNS,
    )


def nearest_join_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by cosine distance between embeddings."""
    matches = joins.nearest_join(
        *read_searches_and_articles(spark, data_dir), *HIT_KEY_COLUMNS
    )
    return matches.withColumn("similarity", similarity_of("distance"))


def nearest_join_l2_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of 20 articles per saved search, ranked by Euclidean distance."""
    return joins.nearest_join(
        *read_searches_and_articles(spark, data_dir),
        *HIT_KEY_COLUMNS,
        metric=L2,
        limit=20,
        offset=20,
    )


def nearest_join_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by inner product, keeping only scores above 0.5."""
    matches = joins.nearest_join(
        *read_searches_and_articles(spark, data_dir),
        *HIT_KEY_COLUMNS,
        metric=INNER_PRODUCT,
        max_distance=-0.5,
    )
    return matches.selectExpr("*", "-distance AS inner_product")


def nearest_join_half_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by L1 distance between half-precision image embeddings."""
    return joins.nearest_join(
        *read_searches_and_articles(spark, data_dir, IMAGE_EMBEDDING),
        *HIT_KEY_COLUMNS,
        metric=L1,
    )


def nearest_join_sparse_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by keyword inner product. Pairs with no shared keywords score 0."""
    return joins.nearest_join(
        *read_searches_and_articles(spark, data_dir, KEYWORDS),
        *HIT_KEY_COLUMNS,
        metric=INNER_PRODUCT,
    )


def nearest_join_sparse_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by Euclidean distance between nonzero keyword vectors."""
    searches = read_nonzero_vectors(
        spark, data_dir, "saved_searches", "search_id", by=KEYWORDS
    )
    articles = read_nonzero_vectors(
        spark, data_dir, "articles", "article_id", by=KEYWORDS
    )
    return joins.nearest_join(searches, articles, *HIT_KEY_COLUMNS, metric=L2)


def nearest_join_hamming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by Hamming distance between fingerprints."""
    matches = joins.nearest_join(
        *read_searches_and_articles(spark, data_dir, FINGERPRINT),
        *HIT_KEY_COLUMNS,
        metric=HAMMING,
    )
    return matches.withColumn("distance", col("distance").cast("int"))


def nearest_join_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per saved search by Jaccard distance between fingerprints."""
    return joins.nearest_join(
        *read_searches_and_articles(spark, data_dir, FINGERPRINT),
        *HIT_KEY_COLUMNS,
        metric=JACCARD,
    )


def within_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles within the match radius of each saved search, without a limit."""
    matches = joins.within_distance_join(
        *read_searches_and_articles(spark, data_dir),
        *HIT_KEY_COLUMNS,
        max_distance=MATCH_RADIUS,
    )
    return matches.withColumn("similarity", similarity_of("distance"))


def route_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to its nearest saved search within the match radius, keeping unmatched articles."""
    searches, articles = read_searches_and_articles(spark, data_dir)
    options = {"max_distance": MATCH_RADIUS, "keep_unmatched": True}
    return assign(articles, searches, "article_id", "search_id", EMBEDDING, **options)


def _read_articles_and_first_query(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[float]]:
    """Return the articles and the embedding of the first valid saved search.

    If there is no valid saved search, return an empty DataFrame and a zero vector.
    """
    articles = read_table(spark, data_dir, "articles")
    first_search = (
        read_nonzero_vectors(spark, data_dir, "saved_searches", "search_id")
        .orderBy("search_id")
        .first()
    )
    return (
        (articles, first_search.embedding)
        if first_search
        else (articles.limit(0), [0.0] * EMBEDDING.dimensions)
    )
