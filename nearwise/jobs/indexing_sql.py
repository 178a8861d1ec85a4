"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.indexing`` that do not depend on learned centroids."""

from nearwise.jobs import sql_terms as t
from nearwise.jobs.loading_sql import LOAD_SPARSE_LITERALS

_ARTICLES_AFTER_UPLOADS = f"""(
    SELECT article_id, coalesce(newest, keywords) AS keywords
    FROM articles LEFT JOIN (
        SELECT article_id, arg_max(struct_pack(dimensions := 30000, indices, weights), upload_id) AS newest
        FROM ({LOAD_SPARSE_LITERALS}) WHERE status = 'ok' GROUP BY article_id
    ) USING (article_id)
)"""


def _nearest_by_keywords(articles: str) -> str:
    subqueries = (
        f"(SELECT *, keywords AS v FROM {table} WHERE {t.HAS_KEYWORDS})"
        for table in ("saved_searches", articles)
    )
    return f"SELECT * FROM {t.nearest_articles(t.sparse_cosine('s.v', 'a.v'), *subqueries)} WHERE distance < 1"


SPARSE_INDEX_SEARCH = _nearest_by_keywords("articles")

SPARSE_INDEX_UPDATE = _nearest_by_keywords(_ARTICLES_AFTER_UPLOADS)
