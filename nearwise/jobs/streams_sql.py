"""DuckDB reference queries for the final results of ``nearwise.jobs.streams``."""

from nearwise.jobs import sql_terms as t
from nearwise.jobs.serving_sql import paged_results

_UPSERTS = "(SELECT DISTINCT ON (change_id) * FROM vector_changes WHERE op = 'upsert')"

STREAM_NEAREST_REQUESTS = f"SELECT request_id, article_id, rank, distance FROM {paged_results('nearest', 'embedding')}"

STREAM_MERGE_CHANGES = f"SELECT * EXCLUDE (outcome) FROM {t.ARTICLES_AFTER_CHANGES}"

STREAM_SEARCH_ALERTS = f"""
    SELECT change_id, search_id, article_id, changed_at, round(1 - {t.cosine("s.v", "c.v")}, 9) AS similarity
    FROM {t.SEARCHES} s, {t.vectors(_UPSERTS, "*")} c WHERE similarity >= 0.8"""

_PASSAGE_PAIRS = f"""
    SELECT DISTINCT search_id, passage_id, article_id, {t.cosine("s.v", "p.v")} AS distance
    FROM {t.SEARCHES} s, {t.vectors("passages", "passage_id, article_id")} p"""

STREAM_RUNNING_TOP_K = f"""
    SELECT search_id, passage_id, article_id, rank, distance
    FROM {t.top_n_per_group(_PASSAGE_PAIRS, "search_id", "distance, passage_id")}"""

_DAILY = t.vectors(
    _UPSERTS,
    "tenant_id, make_timestamp(epoch_us(changed_at))::DATE AS change_day",
    zeros=True,
)

STREAM_DAILY_CENTROIDS = f"""
    SELECT tenant_id, change_day, n AS n_vectors, v AS centroid
    FROM {t.aggregate_vectors(_DAILY, "tenant_id, change_day")}"""

_CLOSE_PRINTS = f"""
    SELECT change_id, a.article_id AS match_id, {t.hamming("c.fingerprint", "a.fingerprint")} AS distance
    FROM (SELECT * FROM {_UPSERTS} WHERE {t.HAS_FINGERPRINT}) c, (SELECT * FROM articles WHERE {t.HAS_FINGERPRINT}) a
    WHERE a.article_id <> c.article_id AND distance < 8"""

STREAM_FINGERPRINT_MATCHES = f"""
    SELECT change_id, match_id, rank, distance FROM {t.top_n_per_group(_CLOSE_PRINTS, "change_id", "distance, match_id")}"""

_LIKED_VECTORS = f"{t.LIKES} JOIN {t.vectors('articles', 'article_id', zeros=True)} USING (article_id)"

STREAM_READER_PROFILES = f"""
    SELECT tenant_id, reader_id, n AS n_liked, v AS taste
    FROM {t.aggregate_vectors(_LIKED_VECTORS, "tenant_id, reader_id")}"""

_TAG_CANDIDATES = f"""
    SELECT change_id, article_id, category, {t.cosine("m.v", "c.v")} AS distance
    FROM {t.vectors(_UPSERTS, "*")} c, {t.CATEGORY_MEANS} m WHERE {t.non_zero("m.v")}"""

STREAM_CATEGORY_TAGGING = f"""
    SELECT * EXCLUDE (rank) FROM {t.top_n_per_group(_TAG_CANDIDATES, "change_id", "distance, category", 1)}"""
