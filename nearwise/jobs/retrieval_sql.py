"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.retrieval``."""

from functools import reduce

from nearwise.jobs import sql_terms as t
from nearwise.jobs.searches_sql import WITHIN_DISTANCE_JOIN, nearest_where

_COSINE = t.cosine("s.v", "a.v")
_SIGN_HAMMING_DISTANCE = (
    "len(list_filter(s.v, lambda x, i: (x > 0) <> (a.v[i] > 0)))::INT"
)


def _rerank(pairs: str, key: str, shortlist_size: int) -> str:
    candidates = t.top_n_per_group(
        pairs, "search_id", f"short_distance, {key}", shortlist_size
    )
    return t.top_n_per_group(
        f"SELECT * EXCLUDE (rank) FROM {candidates}", "search_id", f"distance, {key}"
    )


def _filter_nonzero_prefix(relation: str, prefix_length: int) -> str:
    return f"(SELECT * FROM {relation} WHERE {t.non_zero(f'v[1:{prefix_length}]')})"


_BINARY_PAIRS = f"""
    SELECT search_id, article_id, {_SIGN_HAMMING_DISTANCE} AS short_distance, {_COSINE} AS distance
    FROM {t.SEARCHES} s, {t.ARTICLES} a"""

BINARY_RERANK_SEARCH = f"""
    SELECT search_id, article_id, rank, short_distance AS hamming_distance, distance
    FROM {_rerank(_BINARY_PAIRS, "article_id", 100)}"""

_MANUAL_PAIRS = f"""
    SELECT search_id, manual_id, {t.cosine("s.v[1:256]", "a.v[1:256]")} AS short_distance, {_COSINE} AS distance
    FROM {_filter_nonzero_prefix(t.vectors("saved_searches", "search_id", "manual_embedding", 1536), 256)} s,
        {_filter_nonzero_prefix(t.vectors("manuals", "manual_id", size=1536), 256)} a"""

SUBVECTOR_RERANK_SEARCH = f"""
    SELECT search_id, manual_id, rank, short_distance, distance FROM {_rerank(_MANUAL_PAIRS, "manual_id", 20)}"""

_BY_KEYWORDS = nearest_where(
    t.sparse_negated_dot("s.v", "a.v"), "keywords", t.is_sparse("keywords"), 50
)

_FUSED = f"""
    SELECT search_id, article_id, d.rank AS dense_rank, k.rank AS sparse_rank,
        round(coalesce(1 / (60 + d.rank), 0) + coalesce(1 / (60 + k.rank), 0), 9) AS score
    FROM {t.nearest_articles(limit=50)} d
    FULL JOIN (SELECT * FROM {_BY_KEYWORDS} WHERE distance < 0) k USING (search_id, article_id)"""

HYBRID_SEARCH = f"""
    SELECT search_id, article_id, rank, dense_rank, sparse_rank, score
    FROM {t.top_n_per_group(_FUSED, "search_id", "score DESC, article_id")}"""


def _concat_embeddings(table: str) -> str:
    return f"""(
        SELECT *, {t.unit("embedding::DOUBLE[]")} || {t.unit("image_embedding::DOUBLE[]")} AS v FROM {table}
        WHERE {t.is_nonzero_dense("embedding")} AND {t.is_nonzero_dense("image_embedding", 32)}
    )"""


CONCAT_SEARCH = f"""
    SELECT *
    FROM {t.nearest_articles(t.l2("s.v", "a.v"), _concat_embeddings("saved_searches"), _concat_embeddings("articles"))}"""


def _standardized(relation: str) -> str:
    scaled = "list_transform(v, lambda x, i: (x - means[i]) * if(spreads[i] = 0, 0, 1 / spreads[i]))"
    return f"(SELECT * FROM (SELECT r.* REPLACE ({scaled} AS v) FROM {relation} r, scales) WHERE {t.non_zero('v')})"


STANDARDIZED_SEARCH = f"""
    WITH positions AS (
        SELECT i, avg(x) AS mean, stddev_pop(x) AS spread
        FROM (SELECT unnest(v) AS x, generate_subscripts(v, 1) AS i FROM {t.ARTICLES}) GROUP BY i
    ),
    scales AS (SELECT list(mean ORDER BY i) AS means, list(spread ORDER BY i) AS spreads FROM positions)
    SELECT * FROM {t.nearest_articles(_COSINE, _standardized(t.SEARCHES), _standardized(t.ARTICLES))}"""

_BEST_PASSAGES = f"""
    SELECT DISTINCT ON (search_id, article_id) search_id, article_id, passage_id, {_COSINE} AS distance
    FROM {t.SEARCHES} s, {t.vectors("passages", "passage_id, article_id")} a
    WHERE article_id IN (SELECT article_id FROM articles WHERE published)
    ORDER BY search_id, article_id, distance, passage_id"""

PASSAGE_SEARCH = f"""
    SELECT search_id, article_id, passage_id, rank, distance
    FROM {t.top_n_per_group(_BEST_PASSAGES, "search_id", "distance, article_id")}"""

_LIKED_VECTORS = (
    f"{t.LIKES} JOIN {t.vectors('articles', 'article_id')} USING (article_id)"
)

_UNSEEN_ARTICLE_DISTANCES = f"""
    SELECT tenant_id, reader_id, article_id, {_COSINE} AS distance
    FROM {t.aggregate_vectors(_LIKED_VECTORS, "tenant_id, reader_id")} s JOIN {t.ARTICLES} a USING (tenant_id)
    ANTI JOIN reactions USING (tenant_id, reader_id, article_id)
    WHERE published AND {t.non_zero("s.v")}"""

READER_RECOMMENDATIONS = f"""
    SELECT tenant_id, reader_id, article_id, rank, distance
    FROM {t.top_n_per_group(_UNSEEN_ARTICLE_DISTANCES, "tenant_id, reader_id", "distance, article_id")}"""

FACETED_SEARCH = f"""
    SELECT search_id, category, count(*) AS n_matches, count(DISTINCT tenant_id) AS n_tenants,
        first(article_id ORDER BY distance, article_id) AS best_article_id, min(distance) AS best_distance
    FROM ({WITHIN_DISTANCE_JOIN}) JOIN articles USING (article_id) GROUP BY search_id, category"""


def _apply_feedback(queries: str, _step: int) -> str:
    top_match_vectors = f"""(
        SELECT search_id, {t.unit("v")} AS v
        FROM {t.nearest_articles(searches=queries, limit=5)} JOIN {t.ARTICLES} USING (article_id)
    )"""
    return f"""(
        SELECT * FROM (
            SELECT search_id, list_transform({t.unit("s.v")}, lambda y, i: y + m.v[i]) AS v
            FROM {t.SEARCHES} s JOIN {t.aggregate_vectors(top_match_vectors, "search_id")} m USING (search_id)
        ) WHERE {t.non_zero("v")}
    )"""


FEEDBACK_SEARCH = f"SELECT * FROM {t.nearest_articles(searches=reduce(_apply_feedback, range(3), t.SEARCHES))}"

DIVERSE_SEARCH = f"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT search_id, article_id, rank, round(1 - distance, 9) AS similarity, v
        FROM {t.nearest_articles(limit=50)} JOIN {t.ARTICLES} USING (article_id)
    ),
    gains AS MATERIALIZED (
        SELECT search_id, s.article_id, a.article_id AS rival, round(s.similarity - (1 - {_COSINE}), 9) AS gain
        FROM candidates s JOIN candidates a USING (search_id)
    ),
    turns AS (
        SELECT search_id, [article_id] AS picks FROM candidates WHERE rank = 1
        UNION ALL
        SELECT search_id, list_append(picks, first(article_id ORDER BY gain DESC, article_id))
        FROM (
            SELECT search_id, picks, article_id, min(gain) AS gain FROM turns JOIN gains USING (search_id)
            WHERE len(picks) < 10 AND list_contains(picks, rival) AND NOT list_contains(picks, article_id)
            GROUP BY ALL
        ) GROUP BY search_id, picks
    )
    SELECT c.search_id, article_id, len(picks)::INT AS rank, similarity
    FROM turns JOIN candidates c ON c.search_id = turns.search_id AND article_id = picks[-1]"""

_VARIANTS = {
    "first_16": t.cosine("s.v[1:16]", "a.v[1:16]"),
    "first_32": t.cosine("s.v[1:32]", "a.v[1:32]"),
    "binary": _SIGN_HAMMING_DISTANCE,
}
_NONZERO_PREFIX_INPUTS = (
    _filter_nonzero_prefix(t.SEARCHES, 16),
    _filter_nonzero_prefix(t.ARTICLES, 16),
)
_VARIANT_LISTS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS variant_name FROM {t.nearest_articles(distance_expr, *_NONZERO_PREFIX_INPUTS)}"
    for name, distance_expr in _VARIANTS.items()
)

COMPRESSION_RECALL_REPORT = f"""
    SELECT search_id, variant_name, count(exact.rank)::INT AS n_found, count(exact.rank) / count(*) AS recall
    FROM ({_VARIANT_LISTS})
    LEFT JOIN {t.nearest_articles(_COSINE, *_NONZERO_PREFIX_INPUTS)} exact USING (search_id, article_id)
    GROUP BY search_id, variant_name"""
