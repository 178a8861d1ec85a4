"""DuckDB reference queries for ``nearwise.jobs.summaries``."""

from nearwise.jobs import sql_terms as t

_VALID_ARTICLE_VECTORS = t.vectors("articles", "*", zeros=True)

TENANT_CENTROIDS = f"""
    SELECT tenant_id, n_articles, coalesce(n, 0) AS n_vectors, v AS centroid
    FROM (SELECT tenant_id, count(*) AS n_articles FROM articles GROUP BY tenant_id)
    LEFT JOIN {t.aggregate_vectors(_VALID_ARTICLE_VECTORS, "tenant_id")} USING (tenant_id)"""

VECTOR_SUM_ROLLUP = f"""
    WITH grains AS (
        SELECT 'category_lang' AS grain, category, lang, embedding FROM articles
        UNION ALL SELECT 'category', category, NULL, embedding FROM articles
        UNION ALL SELECT 'total', NULL, NULL, embedding FROM articles
    )
    SELECT g.*, coalesce(n, 0) AS n_vectors, v AS vector_sum
    FROM (SELECT DISTINCT grain, category, lang FROM grains) g
    LEFT JOIN {t.aggregate_vectors(t.vectors("grains", "*", zeros=True), "grain, category, lang", "sum")} s
    ON s.grain = g.grain AND s.category IS NOT DISTINCT FROM g.category AND s.lang IS NOT DISTINCT FROM g.lang"""

WIDE_CENTROIDS = f"""
    SELECT g.category, coalesce(n, 0) AS n_vectors, v AS vector_sum, list_transform(v, lambda x: x / n) AS centroid
    FROM (SELECT DISTINCT category FROM manuals) g
    LEFT JOIN {t.aggregate_vectors(t.vectors("manuals", "category", size=1536, zeros=True), "category", "sum")} s
    ON s.category IS NOT DISTINCT FROM g.category"""

_PASSAGES = t.vectors(
    "(SELECT DISTINCT ON (passage_id) * FROM passages)", "article_id", zeros=True
)

POOL_PASSAGES = f"""
    SELECT article_id, coalesce(n, 0) AS n_passages, {t.unit("p.v")} AS pooled,
        nullif({t.cosine("p.v", "a.v")}, 'NaN') AS distance
    FROM (SELECT DISTINCT article_id FROM passages)
    LEFT JOIN {t.aggregate_vectors(_PASSAGES, "article_id")} p USING (article_id)
    LEFT JOIN {t.ARTICLES} a USING (article_id)"""

DIMENSION_STATISTICS = f"""
    SELECT i::INT AS position_no, count(*) AS n_vectors, avg(x) AS mean_value, stddev_pop(x) AS stddev_value,
        min(x) AS min_value, max(x) AS max_value, avg((x > 0)::INT) AS positive_share
    FROM (SELECT unnest(v) AS x, generate_subscripts(v, 1) AS i FROM {_VALID_ARTICLE_VECTORS}) GROUP BY i"""

_MONTHLY_VECTORS = f"""(
    SELECT category, date_trunc('month', make_timestamp(epoch_us(updated_at)))::DATE AS month_start, v
    FROM {_VALID_ARTICLE_VECTORS} WHERE category IS NOT NULL
)"""

CENTROID_DRIFT = f"""
    SELECT category, month_start, n AS n_vectors, previous_month, nullif({t.cosine("v", "earlier")}, 'NaN') AS drift
    FROM (
        SELECT *, lag(month_start) OVER months AS previous_month, lag(v) OVER months AS earlier
        FROM {t.aggregate_vectors(_MONTHLY_VECTORS, "category, month_start")}
        WINDOW months AS (PARTITION BY category ORDER BY month_start)
    )"""

_TENANT_CENTROID_DISTANCES = f"""
    SELECT article_id, tenant_id, {t.l2("a.v", "m.v")} AS distance
    FROM {t.ARTICLES} a JOIN {t.aggregate_vectors(t.ARTICLES, "tenant_id")} m USING (tenant_id)"""

CENTROID_OUTLIERS = f"""
    SELECT article_id, tenant_id, rank, distance
    FROM {t.top_n_per_group(_TENANT_CENTROID_DISTANCES, "tenant_id", "distance DESC, article_id")}"""
