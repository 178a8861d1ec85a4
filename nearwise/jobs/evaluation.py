"""Jobs that evaluate search and vector quality to guide the choice of columns, metrics and re-ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from nearwise.columns import DEFAULT_LIMIT
from nearwise.functions import (
    dimensions,
    is_well_formed,
    norm,
    normalize,
    rounded,
    well_formed_or_null,
)
from nearwise.functions.sql import register_functions
from nearwise.jobs.common import HIT_KEY_COLUMNS, read_searches_and_articles
from nearwise.kernels.exclusions import ExcludeSelf
from nearwise.kernels.ranking import RankingSpec
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.operators.joins import nearest_join
from nearwise.operators.totals import vector_totals
from nearwise.plans.ranked import ranked_join
from nearwise.plans.sizing import prefilter_by_keys, collect_or_materialize
from nearwise.plans.workspace import materialize
from nearwise.sources.catalog import (
    ARTICLE_VECTORS,
    EMBEDDING,
    FINGERPRINT,
    IMAGE_EMBEDDING,
    KEYWORDS,
    read_table,
)

_RANKING_FEATURES = """
    SELECT search_id, article_id, rank, distance,
        round(l2_distance(s.image_embedding, a.image_embedding), 9) AS image_l2,
        round(sparse_l2_distance(s.keywords, a.keywords), 9) AS keyword_l2,
        round(sparse_l1_distance(s.keywords, a.keywords), 9) AS keyword_l1,
        round(sparse_inner_product(s.keywords, a.keywords), 9) AS keyword_product,
        round(sparse_cosine_similarity(s.keywords, a.keywords), 9) AS keyword_similarity,
        hamming_distance(s.fingerprint, a.fingerprint) AS hamming_distance,
        round(jaccard_distance(s.fingerprint, a.fingerprint), 9) AS jaccard_distance
    FROM {hits} JOIN {searches} s USING (search_id) JOIN {articles} a USING (article_id)
"""


def search_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an article's ten nearest same-tenant neighbors share its category, per column and metric.

    The query articles are those referenced by id in more-like-this requests. Only articles with a category
    and a valid, non-zero vector in the column are included. All combinations are computed in one pass.
    """
    measures = {
        f"{c.name} {metric}": DistanceMeasure(c.name, c, metric)
        for c in ARTICLE_VECTORS
        for metric in c.metrics
    }
    exploded_measures = explode(lit(list(measures))).alias("measure")
    vector_columns = [
        well_formed_or_null(column, keep_zero=False).alias(column.name)
        for column in ARTICLE_VECTORS
    ]
    labeled = read_table(spark, data_dir, "articles").filter("category IS NOT NULL")
    labeled = labeled.select("article_id", "tenant_id", "category", *vector_columns)
    requested_ids = (
        read_table(spark, data_dir, "related_requests")
        .selectExpr("record_id AS article_id")
        .distinct()
    )
    queries = materialize(labeled.join(requested_ids, "article_id", "left_semi"))
    queries = queries.withColumnsRenamed(
        {"article_id": "source_id", "category": "wanted"}
    ).select("*", exploded_measures)
    ranking = RankingSpec(
        measures=measures,
        measure_by="measure",
        query_key=("source_id", "measure"),
        key="article_id",
        query_outputs=("source_id", "measure", "wanted"),
        table_outputs=("article_id", "category"),
        limit=DEFAULT_LIMIT,
        exclude=(ExcludeSelf("source_id", "article_id"),),
    )
    per_query = ranked_join(queries, labeled, ranking, on=["tenant_id"]).groupBy(
        "source_id", "measure"
    )
    per_query = per_query.agg(
        expr("count(*) AS neighbors"),
        expr("count_if(category = wanted) AS hits"),
        expr("max(IF(category = wanted, 1 / rank, 0)) AS reciprocal_rank"),
    )
    # Add a placeholder row per measure so that measures with no eligible queries still appear in the report.
    return (
        per_query.unionByName(
            spark.range(1).select(exploded_measures), allowMissingColumns=True
        )
        .groupBy(
            expr("split_part(measure, ' ', 1) AS by_column"),
            expr("split_part(measure, ' ', 2) AS metric"),
        )
        .agg(
            expr("count(source_id) AS n_sources"),
            expr("zeroifnull(sum(neighbors)) AS n_neighbors"),
            expr("zeroifnull(sum(hits)) AS n_hits"),
            expr("avg(reciprocal_rank) AS mean_reciprocal_rank"),
        )
    )


def passage_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's coherence, from 0 to 1, as the norm of the mean of its normalized passage embeddings.

    Embeddings of any dimensionality are included, with one output row per article and dimensionality.
    """
    passages = read_table(spark, data_dir, "passages").filter(
        is_well_formed(EMBEDDING.sized(None))
    )
    with_dimensions = passages.dropDuplicates(["passage_id"]).withColumn(
        "dimensions", dimensions("embedding")
    )
    return vector_totals(
        with_dimensions, ["article_id", "dimensions"], normalize("embedding")
    ).select(
        "article_id",
        "dimensions",
        "n_vectors",
        col("vector_sum").alias("direction_sum"),
        col("vector_mean").alias("mean_direction"),
        rounded(norm("vector_mean")).alias("coherence"),
    )


def sql_ranking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute re-ranking features in SQL for each saved search's 20 nearest articles, using their other vectors."""
    register_functions(spark)
    hits = collect_or_materialize(
        nearest_join(
            *read_searches_and_articles(spark, data_dir), *HIT_KEY_COLUMNS, limit=20
        )
    )
    other_vectors = [
        well_formed_or_null(column).alias(column.name)
        for column in (IMAGE_EMBEDDING, KEYWORDS, FINGERPRINT)
    ]
    searches = read_table(spark, data_dir, "saved_searches").select(
        "search_id", *other_vectors
    )
    articles = prefilter_by_keys(
        read_table(spark, data_dir, "articles"), hits.select("article_id")
    )
    return spark.sql(
        _RANKING_FEATURES,
        hits=hits,
        searches=searches,
        articles=articles.select("article_id", *other_vectors),
    )
