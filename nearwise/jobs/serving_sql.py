"""DuckDB reference queries for ``nearwise.jobs.serving``."""

from nearwise.jobs import sql_terms as t

_REQUESTS = """(
    SELECT DISTINCT ON (request_id)
        r.* REPLACE (coalesce(metric, default_metric, 'cosine') AS metric),
        coalesce(row_limit, default_limit, 10)::BIGINT AS page_size, coalesce(row_offset, 0) AS skipped,
        coalesce(check_finite, true) AS check_finite, coalesce(check_dimensions, true) AS check_dimensions
    FROM search_requests r LEFT JOIN search_profiles USING (profile_id)
)"""

_DENSE = {"cosine": t.cosine, "l2": t.l2, "l1": t.l1, "innerProduct": t.negated_dot}
_SPARSE = {
    "cosine": t.sparse_cosine,
    "l2": t.sparse_l2,
    "l1": t.sparse_l1,
    "innerProduct": t.sparse_negated_dot,
}
_BITS = {"hamming": t.hamming, "jaccard": lambda a, b: f"round({t.jaccard(a, b)}, 9)"}

# Maps each vector column to (supported metrics, validated query vector, validated stored vector).
COLUMNS = {
    "embedding": (
        _DENSE,
        t.dense_or_null("dense_vector"),
        t.dense_or_null("embedding"),
    ),
    "image_embedding": (
        _DENSE,
        t.dense_or_null("dense_vector", 32),
        t.dense_or_null("image_embedding", 32),
    ),
    "keywords": (
        _SPARSE,
        t.sparse_or_null("sparse_vector"),
        t.sparse_or_null("keywords"),
    ),
    "fingerprint": (_BITS, t.bits_or_null("bit_vector"), t.bits_or_null("fingerprint")),
}


def _distance(metrics: dict) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {distance_fn('q', 'v')}"
        for name, distance_fn in metrics.items()
    )
    return f"CASE metric {cases} END"


def _paginate(pairs: str) -> str:
    ranked = t.top_n_per_group(
        pairs, "request_id", "distance, article_id", "skipped + page_size"
    )
    return f"SELECT * FROM {ranked} WHERE rank > skipped"


def candidates(
    call_name: str, *columns: str, articles: str = "articles", where: str = "true"
) -> str:
    """Build a query for all candidate articles of ``call_name`` requests on the given columns."""

    def build_pairs_query(column: str) -> str:
        metrics, query_vector, stored_vector = COLUMNS[column]
        return f"""
            SELECT request_id, metric, page_size, skipped, max_distance, min_similarity, by_column,
                a.* EXCLUDE (v), {_distance(metrics)} AS distance
            FROM (SELECT *, {query_vector} AS q FROM {_REQUESTS})
            JOIN (SELECT COLUMNS(lambda c: c NOT IN {tuple(COLUMNS)}), {stored_vector} AS v FROM {articles}) a
            USING (tenant_id)
            WHERE call_name = '{call_name}' AND by_column = '{column}' AND q IS NOT NULL
                AND metric IN {tuple(metrics)} AND (min_similarity IS NULL OR metric = 'cosine')
                AND page_size >= 0 AND skipped >= 0 AND (call_name = 'nearest' OR max_distance IS NOT NULL)
                AND (published_only IS NOT TRUE OR published) AND {where}"""

    return f"""
        SELECT * FROM ({" UNION ALL ".join(map(build_pairs_query, columns))})
        WHERE (max_distance IS NULL OR distance < max_distance)
            AND (min_similarity IS NULL OR NOT isnan(distance) AND round(1 - distance, 9) >= min_similarity)"""


def paged_results(call_name: str, *columns: str, **options: str) -> str:
    """Build a subquery that applies each request's offset and limit to ``candidates``."""
    return f"({_paginate(candidates(call_name, *columns, **options))})"


NEAREST_DENSE_REQUESTS = f"""
    SELECT request_id, article_id, rank, title, distance,
        CASE WHEN metric = 'cosine' THEN round(1 - distance, 9) END AS similarity
    FROM {paged_results("nearest", "embedding", "image_embedding")}"""

NEAREST_SPARSE_REQUESTS = f"SELECT request_id, article_id, rank, distance FROM {paged_results('nearest', 'keywords')}"

NEAREST_BIT_REQUESTS = f"SELECT request_id, article_id, rank, distance FROM {paged_results('nearest', 'fingerprint')}"

WITHIN_DISTANCE_REQUESTS = f"SELECT request_id, article_id, rank, distance FROM {paged_results('withinDistance', *COLUMNS)}"

RECORD_CANDIDATES = f"""
    WITH stored AS (SELECT *, {t.dense_or_null("embedding")} AS v FROM articles),
    sourced AS (
        SELECT DISTINCT ON (request_id) r.* REPLACE (coalesce(metric, 'cosine') AS metric), v AS q,
            coalesce(row_limit, 10)::BIGINT AS page_size, coalesce(row_offset, 0) AS skipped
        FROM related_requests r, stored
        WHERE (record_id IS NULL OR record_id = article_id) AND (record_title IS NULL OR record_title = title)
            AND (record_category IS NULL OR record_category = category)
            AND coalesce(record_id::VARCHAR, record_title, record_category) IS NOT NULL
        ORDER BY request_id, article_id
    )
    SELECT request_id, metric, page_size, skipped, article_id, title, {_distance(_DENSE)} AS distance
    FROM sourced JOIN stored USING (tenant_id)
    WHERE q IS NOT NULL AND metric IN {tuple(_DENSE)} AND page_size >= 0 AND skipped >= 0
        AND (published_only IS NOT TRUE OR published)
        AND (record_id <> article_id OR record_title <> title OR record_category <> category)"""

SIMILAR_TO_REQUESTS = (
    f"SELECT request_id, article_id, rank, title FROM ({_paginate(RECORD_CANDIDATES)})"
)

VALIDATE_REQUESTS = f"""
    SELECT request_id, metric, CASE
        WHEN kind IS NULL THEN 'column'
        WHEN kind = 'bits' AND metric NOT IN {tuple(_BITS)} THEN 'metric'
        WHEN kind <> 'bits' AND metric NOT IN {tuple(_DENSE)} THEN 'metric'
        WHEN min_similarity IS NOT NULL AND metric <> 'cosine' THEN 'min_similarity'
        WHEN kind = 'dense' AND dense_vector IS NULL OR kind = 'sparse' AND sparse_vector IS NULL
            OR kind = 'bits' AND bit_vector IS NULL THEN 'no_vector'
        WHEN kind = 'dense' AND check_finite AND NOT {t.finite("dense_vector")} THEN 'finite'
        WHEN kind = 'dense' AND check_dimensions
            AND len(dense_vector) <> if(by_column = 'embedding', 64, 32) THEN 'dimensions'
        WHEN kind = 'sparse' AND check_dimensions AND sparse_vector.dimensions IS DISTINCT FROM 30000 THEN 'dimensions'
        WHEN kind = 'sparse' AND check_finite AND NOT {t.finite("sparse_vector.weights")} THEN 'finite'
        WHEN kind = 'sparse' AND NOT {t.valid_indices("sparse_vector")} THEN 'indices'
        WHEN kind = 'bits' AND NOT {t.is_bits("bit_vector")} THEN 'bits'
        WHEN row_limit < 0 OR row_offset < 0 THEN 'paging'
        WHEN call_name = 'withinDistance' AND max_distance IS NULL THEN 'radius'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, CASE by_column
            WHEN 'embedding' THEN 'dense' WHEN 'image_embedding' THEN 'dense'
            WHEN 'keywords' THEN 'sparse' WHEN 'fingerprint' THEN 'bits' END AS kind
        FROM {_REQUESTS}
    )"""

_VERSIONS = f"""(
    WITH versions AS (
        SELECT article_id, tenant_id, published, embedding,
            'upsert' AS op, NULL AS change_id, '-infinity'::TIMESTAMPTZ AS begins
        FROM articles
        UNION
        SELECT article_id, c.tenant_id, published, c.embedding, op, change_id, changed_at
        FROM vector_changes c LEFT JOIN articles USING (article_id)
        WHERE (op = 'delete' OR op = 'upsert' AND {t.is_dense("c.embedding")})
            AND (changed_at > updated_at) IS NOT FALSE
    )
    SELECT *, lead(begins, 1, 'infinity') OVER (PARTITION BY article_id ORDER BY begins, change_id) AS ends
    FROM versions
)"""

_CURRENT = "op = 'upsert' AND begins <= requested_at AND requested_at < ends"

REPLAY_REQUESTS_AS_OF = " UNION ALL ".join(
    f"""SELECT request_id, article_id, rank, distance, change_id
    FROM {paged_results(call_name, "embedding", articles=_VERSIONS, where=_CURRENT)}"""
    for call_name in ("nearest", "withinDistance")
)
