"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.maintenance``."""

from nearwise.jobs import sql_terms as t

MERGE_VECTOR_CHANGES = f"SELECT * FROM {t.ARTICLES_AFTER_CHANGES}"

REFRESH_SAVED_RESULTS = f"""
    SELECT search_id, article_id, earlier.rank AS old_rank, later.rank AS new_rank
    FROM {t.nearest_articles()} earlier
    FULL JOIN {t.nearest_articles(articles=t.vectors(t.ARTICLES_AFTER_CHANGES, "article_id"))} later
    USING (search_id, article_id)"""

REFRESH_TENANT_CENTROIDS = f"""
    SELECT tenant_id, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after, later.v AS centroid
    FROM {t.aggregate_vectors(t.vectors("articles", "tenant_id", zeros=True), "tenant_id")} earlier
    FULL JOIN {t.aggregate_vectors(t.vectors(t.ARTICLES_AFTER_CHANGES, "tenant_id", zeros=True), "tenant_id")} later
    USING (tenant_id)"""
