"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.features``."""

from nearwise.jobs import sql_terms as t


def to_half_precision(list_expr: str) -> str:
    """Build SQL that rounds each list element to the nearest multiple of the float16 spacing at its magnitude."""
    spacing = "pow(2, floor(log2(greatest(abs(x), pow(2, -14)))) - 10)"
    rounded = f"CASE WHEN abs(x) < 65520 THEN round_even(x / {spacing}, 0) * {spacing} ELSE 'inf'::DOUBLE END"
    return f"list_transform({list_expr}::DOUBLE[], lambda x: {rounded})::FLOAT[]"


def _linked(vector_expr: str) -> str:
    return f"""(
        WITH ends AS MATERIALIZED (SELECT article_id, {vector_expr} AS v FROM articles)
        SELECT source_id, target_id, source.v AS a, target.v AS b
        FROM (SELECT DISTINCT * FROM article_links)
        JOIN ends source ON source.article_id = source_id JOIN ends target ON target.article_id = target_id
    )"""


def _link_distances_sql(vector_expr: str, l2, l1, negated_dot, cosine) -> str:
    return f"""
        SELECT source_id, target_id, {l2("a", "b")} AS l2_distance, {l1("a", "b")} AS l1_distance,
            -{negated_dot("a", "b")} AS inner_product, {negated_dot("a", "b")} AS negative_inner_product,
            round(1 - {cosine("a", "b")}, 9) AS cosine_similarity, {cosine("a", "b")} AS cosine_distance
        FROM {_linked(vector_expr)}"""


DENSE_LINK_DISTANCES = _link_distances_sql(
    t.dense_or_null("embedding"), t.l2, t.l1, t.negated_dot, t.cosine
)

SPARSE_LINK_DISTANCES = _link_distances_sql(
    t.sparse_or_null("keywords"),
    t.sparse_l2,
    t.sparse_l1,
    t.sparse_negated_dot,
    t.sparse_cosine,
)

BIT_LINK_DISTANCES = f"""
    SELECT source_id, target_id, {t.hamming("a", "b")} AS hamming_distance, {t.jaccard("a", "b")} AS jaccard_distance
    FROM {_linked(t.bits_or_null("fingerprint"))}"""

VECTOR_ARITHMETIC = f"""
    SELECT source_id, target_id,
        CASE WHEN b IS NOT NULL THEN list_transform(a, lambda x, i: x + b[i]) END AS added,
        CASE WHEN b IS NOT NULL THEN list_transform(a, lambda x, i: x - b[i]) END AS subtracted,
        CASE WHEN b IS NOT NULL THEN list_transform(a, lambda x, i: x * b[i]) END AS multiplied,
        CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a || b END AS concatenated
    FROM {_linked(t.dense_or_null("embedding"))}"""

NORMALIZE_EMBEDDINGS = f"""
    SELECT passage_id, dimensions, {t.length("v")} AS norm, {t.unit("v")} AS unit_embedding
    FROM (
        SELECT DISTINCT ON (passage_id) passage_id, len(embedding)::INT AS dimensions,
            CASE WHEN len(embedding) > 0 AND {t.finite("embedding")} THEN embedding::DOUBLE[] END AS v
        FROM passages
    )"""

NORMALIZE_KEYWORDS = f"""
    SELECT article_id, dimensions, norm, list_transform(entries, lambda entry: entry[1]) AS indices,
        list_transform(entries, lambda entry: entry[2]::DOUBLE / norm) AS weights
    FROM articles LEFT JOIN (
        SELECT article_id, keywords.dimensions, {t.sparse_length("keywords")} AS norm,
            list_sort(list_filter(list_zip(keywords.indices, keywords.weights), lambda entry: entry[2] <> 0)) AS entries
        FROM articles WHERE {t.is_sparse("keywords")}
    ) USING (article_id)"""

_MANUALS = f"(SELECT manual_id, {t.dense_or_null('embedding', 1536)} AS v FROM manuals)"

SHORTEN_WIDE_EMBEDDINGS = f"""
    SELECT manual_id, {t.unit("head")} AS short_embedding, {t.length("head")} / nullif({t.length("v")}, 0) AS kept_share
    FROM (SELECT *, v[1:256] AS head FROM {_MANUALS})"""

BINARY_QUANTIZE_EMBEDDINGS = f"""
    SELECT article_id, array_to_string(list_transform(v, lambda x: if(x > 0, '1', '0')), '') AS bits,
        len(list_filter(v, lambda x: x > 0))::INT AS n_ones
    FROM (SELECT article_id, {t.dense_or_null("embedding")} AS v FROM articles)"""

STORE_HALF_PRECISION = f"""
    SELECT manual_id, CASE WHEN {t.finite("half")} THEN half END AS half_embedding,
        sqrt({t.dense_sum("v", "half_embedding", "pow({x} - {y}, 2)")}) AS l2_error
    FROM (SELECT *, {to_half_precision("v")} AS half FROM {_MANUALS})"""
