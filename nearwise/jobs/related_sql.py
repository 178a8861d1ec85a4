"""DuckDB SQL equivalents of the exact jobs in ``nearwise.jobs.related``."""

from nearwise.jobs import sql_terms as t


def _nearest_neighbors_sql(relation: str, key: str) -> str:
    pairs = f"""
        SELECT a.{key}, b.{key} AS neighbor_id, {t.cosine("a.v", "b.v")} AS distance
        FROM {relation} a JOIN {relation} b ON a.tenant_id = b.tenant_id AND a.{key} <> b.{key}"""
    return f"SELECT {key}, neighbor_id, rank, distance FROM {t.top_n_per_group(pairs, key, 'distance, neighbor_id')}"


SIMILAR_TO_ALL = _nearest_neighbors_sql(t.ARTICLES, "article_id")

SIMILAR_MANUALS = _nearest_neighbors_sql(
    t.vectors("manuals", "manual_id, tenant_id", size=1536), "manual_id"
)

RADIUS_PAIRS = f"""
    SELECT a.article_id AS left_id, b.article_id AS right_id, a.tenant_id, {t.l2("a.v", "b.v")} AS distance
    FROM {t.ARTICLES} a JOIN {t.ARTICLES} b ON a.tenant_id = b.tenant_id AND a.article_id < b.article_id
    WHERE distance < 0.35"""

RADIUS_GROUPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({RADIUS_PAIRS}),
    links AS (SELECT left_id AS here, right_id AS there FROM pairs UNION ALL SELECT right_id, left_id FROM pairs),
    reached AS (
        SELECT article_id, article_id AS here FROM {t.ARTICLES}
        UNION
        SELECT article_id, there FROM reached JOIN links USING (here)
    )
    SELECT article_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY article_id"""

HAMMING_PAIRS = f"""
    WITH prints AS MATERIALIZED (
        SELECT article_id, fingerprint::BIT AS v FROM articles WHERE {t.HAS_FINGERPRINT}
    )
    SELECT a.article_id AS left_id, b.article_id AS right_id, {t.hamming("a.v", "b.v")} AS distance
    FROM prints a JOIN prints b ON a.article_id < b.article_id WHERE distance < 8"""

SPARSE_SIMILARITY_PAIRS = f"""
    WITH entries AS (
        SELECT article_id, unnest(keywords.indices) AS i,
            unnest(keywords.weights)::DOUBLE / {t.sparse_length("keywords")} AS x
        FROM articles WHERE {t.HAS_KEYWORDS}
    )
    SELECT a.article_id AS left_id, b.article_id AS right_id, round(sum(a.x * b.x), 9) AS similarity
    FROM entries a JOIN entries b ON a.i = b.i AND a.article_id < b.article_id
    GROUP BY left_id, right_id HAVING similarity >= 0.8"""
