"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.searches``."""

from nearwise.jobs import sql_terms as t

_COSINE = t.cosine("s.v", "a.v")


def _nearest_including_zeros(
    distance_fn, vector_column: str = "embedding", dimensions: int = 64, limit: int = 10
) -> str:
    searches = t.vectors(
        "saved_searches", "search_id", vector_column, dimensions, zeros=True
    )
    articles = t.vectors(
        "articles", "article_id", vector_column, dimensions, zeros=True
    )
    return t.nearest_articles(distance_fn("s.v", "a.v"), searches, articles, limit)


def nearest_where(
    distance_expr: str, vector_column: str, predicate: str, limit: int = 10
) -> str:
    """Build a subquery for the nearest articles by ``vector_column``, filtering both tables with ``predicate``."""
    join_inputs = (
        f"(SELECT *, {vector_column} AS v FROM {table} WHERE {predicate})"
        for table in ("saved_searches", "articles")
    )
    return t.nearest_articles(distance_expr, *join_inputs, limit)


_FIRST_SEARCH_DISTANCES = f"""(
    SELECT search_id, article_id, title, published, {_COSINE} AS distance
    FROM (SELECT * FROM {t.SEARCHES} ORDER BY search_id LIMIT 1) s, {t.ARTICLES} a
)"""

NEAREST_ONE_VECTOR = f"""
    SELECT article_id, rank, title, distance, round(1 - distance, 9) AS similarity
    FROM {t.top_n_per_group(f"SELECT * FROM {_FIRST_SEARCH_DISTANCES} WHERE published", "search_id", "distance, article_id", 20)}
    WHERE similarity >= 0.8"""

WITHIN_DISTANCE_ONE_VECTOR = f"SELECT article_id, title, distance FROM {_FIRST_SEARCH_DISTANCES} WHERE distance < 0.4"

SIMILAR_TO_ONE_RECORD = f"""
    WITH source AS (SELECT vec_id AS source_id, embedding::DOUBLE[] AS q FROM embeddings ORDER BY vec_id LIMIT 1),
    measured AS (
        SELECT vec_id, label,
            CASE WHEN {t.is_dense("embedding", "len(q)")} THEN {t.cosine("q", "embedding::DOUBLE[]")} END AS distance
        FROM embeddings, source WHERE vec_id <> source_id AND len(q) > 0 AND {t.finite("q")}
    )
    SELECT vec_id, (row_number() OVER (ORDER BY distance, vec_id))::INT AS rank, label
    FROM measured QUALIFY rank <= 10"""

_FILTERED_ARTICLES = f"""(
    SELECT * FROM {t.ARTICLES}
    WHERE published AND category NOT IN ('law', 'weather') AND coalesce(lang, 'en') IN ('en', 'de', 'fr')
        AND title <> 'Untitled' AND NOT starts_with(title, 'Draft')
        AND (word_count BETWEEN 300 AND 1999 OR contains(lower(title), 'café') AND word_count BETWEEN 101 AND 5000)
)"""

NEAREST_WITH_PREDICATES = (
    f"SELECT * FROM {t.nearest_articles(articles=_FILTERED_ARTICLES)}"
)

NEAREST_JOIN_COSINE = (
    f"SELECT *, round(1 - distance, 9) AS similarity FROM {t.nearest_articles()}"
)

NEAREST_JOIN_L2_PAGE = (
    f"SELECT * FROM {_nearest_including_zeros(t.l2, limit=40)} WHERE rank > 20"
)

NEAREST_JOIN_INNER_PRODUCT = f"""
    SELECT *, -distance AS inner_product FROM {_nearest_including_zeros(t.negated_dot)} WHERE distance < -0.5"""

NEAREST_JOIN_HALF_L1 = (
    f"SELECT * FROM {_nearest_including_zeros(t.l1, 'image_embedding', 32)}"
)

NEAREST_JOIN_SPARSE_INNER_PRODUCT = f"""
    SELECT * FROM {nearest_where(t.sparse_negated_dot("s.v", "a.v"), "keywords", t.is_sparse("keywords"))}"""

NEAREST_JOIN_SPARSE_L2 = f"SELECT * FROM {nearest_where(t.sparse_l2('s.v', 'a.v'), 'keywords', t.HAS_KEYWORDS)}"

NEAREST_JOIN_HAMMING = f"""
    SELECT * FROM {nearest_where(t.hamming("s.v", "a.v"), "fingerprint", t.is_bits("fingerprint"))}"""

NEAREST_JOIN_JACCARD = f"""
    SELECT * FROM {nearest_where(f"round({t.jaccard('s.v', 'a.v')}, 9)", "fingerprint", t.is_bits("fingerprint"))}"""

WITHIN_DISTANCE_JOIN = f"""
    SELECT search_id, article_id, {_COSINE} AS distance, round(1 - distance, 9) AS similarity
    FROM {t.SEARCHES} s, {t.ARTICLES} a WHERE distance < 0.4"""

ROUTE_ARTICLES = f"""
    SELECT article_id, search_id, distance
    FROM articles
    LEFT JOIN {t.top_n_per_group(WITHIN_DISTANCE_JOIN, "article_id", "distance, search_id", 1)} USING (article_id)"""
