"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.evaluation``."""

from nearwise.jobs import sql_terms as t
from nearwise.jobs.serving_sql import COLUMNS

_VALID_VECTOR_FILTERS = {
    "embedding": t.is_nonzero_dense("embedding"),
    "image_embedding": t.is_nonzero_dense("image_embedding", 32),
    "keywords": t.HAS_KEYWORDS,
    "fingerprint": t.HAS_FINGERPRINT,
}


def _search_quality_sql(column: str, metric: str) -> str:
    metrics, _, vector_expr = COLUMNS[column]
    labeled_sql = f"(SELECT *, {vector_expr} AS v FROM articles WHERE category IS NOT NULL AND {_VALID_VECTOR_FILTERS[column]})"
    pairs_sql = f"""
        SELECT s.article_id AS source, a.article_id, s.category = a.category AS hit,
            {metrics[metric]("s.v", "a.v")} AS apart
        FROM {labeled_sql} s JOIN {labeled_sql} a ON s.tenant_id = a.tenant_id AND s.article_id <> a.article_id
        WHERE s.article_id IN (SELECT record_id FROM related_requests)"""
    return f"""
        SELECT '{column}' AS by_column, '{metric}' AS metric, count(*) AS n_sources,
            coalesce(sum(neighbors), 0)::BIGINT AS n_neighbors, coalesce(sum(hits), 0)::BIGINT AS n_hits,
            avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank
        FROM (
            SELECT count(*) AS neighbors, count_if(hit) AS hits, min(rank) FILTER (hit) AS first_hit
            FROM {t.top_n_per_group(pairs_sql, "source", "apart, article_id")} GROUP BY source
        )"""


SEARCH_QUALITY_REPORT = " UNION ALL ".join(
    _search_quality_sql(column, metric)
    for column, (metrics, _, _) in COLUMNS.items()
    for metric in metrics
)

_PASSAGE_UNIT_VECTORS = f"""(
    SELECT article_id, len(e)::INT AS dimensions, list_transform(e, lambda x: x / size) AS v
    FROM (
        SELECT DISTINCT passage_id, article_id, embedding::DOUBLE[] AS e,
            coalesce(nullif(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))), 0), 1) AS size
        FROM passages WHERE len(embedding) > 0 AND {t.finite("embedding")}
    )
)"""

PASSAGE_COHERENCE = f"""
    SELECT *, round({t.length("mean_direction")}, 9) AS coherence
    FROM (
        SELECT article_id, dimensions, n AS n_vectors, v AS direction_sum,
            list_transform(v, lambda x: x / n) AS mean_direction
        FROM {t.aggregate_vectors(_PASSAGE_UNIT_VECTORS, "article_id, dimensions", "sum")}
    )"""

_OTHER_VECTORS = ", ".join(
    f"{COLUMNS[name][2]} AS {name}"
    for name in ("image_embedding", "keywords", "fingerprint")
)
_KEYWORD_OPERANDS = ("s.keywords", "a.keywords")
_KEYWORD_INNER_PRODUCT = t.sparse_sum(*_KEYWORD_OPERANDS, "{x} * {y}")

SQL_RANKING_FEATURES = f"""
    SELECT search_id, article_id, rank, distance,
        {t.l2("s.image_embedding", "a.image_embedding")} AS image_l2,
        {t.sparse_l2(*_KEYWORD_OPERANDS)} AS keyword_l2,
        {t.sparse_l1(*_KEYWORD_OPERANDS)} AS keyword_l1,
        round({_KEYWORD_INNER_PRODUCT}, 9) AS keyword_product,
        round({_KEYWORD_INNER_PRODUCT} / ({" * ".join(map(t.sparse_length, _KEYWORD_OPERANDS))}), 9) AS keyword_similarity,
        {t.hamming("s.fingerprint", "a.fingerprint")} AS hamming_distance,
        round({t.jaccard("s.fingerprint", "a.fingerprint")}, 9) AS jaccard_distance
    FROM {t.nearest_articles(limit=20)}
    JOIN (SELECT search_id, {_OTHER_VECTORS} FROM saved_searches) s USING (search_id)
    JOIN (SELECT article_id, {_OTHER_VECTORS} FROM articles) a USING (article_id)"""
