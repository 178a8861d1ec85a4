"""SQL fragments for the DuckDB reference queries that compute the jobs' expected results by brute force."""

from __future__ import annotations


def finite(values: str) -> str:
    return f"(len(list_filter({values}, lambda x: isfinite(x))) = len({values}))"


def non_zero(values: str) -> str:
    return f"(len(list_filter({values}, lambda x: x <> 0)) > 0)"


def is_dense(vector: str, size: int | str = 64) -> str:
    return f"coalesce(len({vector}) = {size} AND {finite(vector)}, false)"


def is_nonzero_dense(vector: str, size: int = 64) -> str:
    return f"({is_dense(vector, size)} AND {non_zero(vector)})"


def valid_indices(vector: str) -> str:
    in_range = f"list_filter({vector}.indices, lambda i: i BETWEEN 1 AND 30000)"
    return (
        f"coalesce(len(list_distinct({in_range})) = len({vector}.indices) "
        f"AND len({vector}.indices) = len({vector}.weights), false)"
    )


def is_sparse(vector: str) -> str:
    return f"coalesce({vector}.dimensions = 30000 AND {valid_indices(vector)} AND {finite(f'{vector}.weights')}, false)"


def is_bits(vector: str) -> str:
    return f"coalesce(regexp_full_match({vector}, '[01]{{128}}'), false)"


def dense_or_null(vector: str, size: int = 64) -> str:
    return f"(CASE WHEN {is_dense(vector, size)} THEN {vector}::DOUBLE[] END)"


def sparse_or_null(vector: str) -> str:
    return f"(CASE WHEN {is_sparse(vector)} THEN {vector} END)"


def bits_or_null(vector: str) -> str:
    return f"(CASE WHEN {is_bits(vector)} THEN {vector} END)"


def dense_sum(a: str, b: str, term: str) -> str:
    """Build an expression that sums ``term``, a template over ``{x}`` and ``{y}``, across all dimensions."""
    return f"list_sum(list_transform({a}, lambda e, p: {term.format(x='e', y=f'({b})[p]')}))"


def dot(a: str, b: str) -> str:
    return dense_sum(a, b, "{x} * {y}")


def length(a: str) -> str:
    return f"sqrt({dot(a, a)})"


def unit(a: str) -> str:
    return f"list_transform({a}, lambda x: x / coalesce(nullif({length(a)}, 0), 1))"


def cosine(a: str, b: str) -> str:
    """Build a cosine distance expression. A zero vector yields NaN (0 / 0)."""
    return f"round(1 - {dot(a, b)} / ({length(a)} * {length(b)}), 9)"


def l2(a: str, b: str) -> str:
    return f"round(sqrt({dense_sum(a, b, 'pow({x} - {y}, 2)')}), 9)"


def l1(a: str, b: str) -> str:
    return f"round({dense_sum(a, b, 'abs({x} - {y})')}, 9)"


def negated_dot(a: str, b: str) -> str:
    return f"round(-{dot(a, b)}, 9)"


def sparse_sum(a: str, b: str, term: str) -> str:
    """Build an expression that sums ``term``, a template over ``{x}`` and ``{y}``, across indices in either vector."""
    x, y = (
        f"coalesce({v}.weights[list_position({v}.indices, i)]::DOUBLE, 0)"
        for v in (a, b)
    )
    terms = f"list_transform(list_distinct({a}.indices || {b}.indices), lambda i: {term.format(x=x, y=y)})"
    return f"(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN coalesce(list_sum({terms}), 0) END)"


def sparse_length(a: str) -> str:
    return f"sqrt(coalesce(list_sum(list_transform({a}.weights, lambda x: x::DOUBLE * x::DOUBLE)), 0))"


def sparse_cosine(a: str, b: str) -> str:
    return f"round(1 - {sparse_sum(a, b, '{x} * {y}')} / ({sparse_length(a)} * {sparse_length(b)}), 9)"


def sparse_l2(a: str, b: str) -> str:
    return f"round(sqrt({sparse_sum(a, b, 'pow({x} - {y}, 2)')}), 9)"


def sparse_l1(a: str, b: str) -> str:
    return f"round({sparse_sum(a, b, 'abs({x} - {y})')}, 9)"


def sparse_negated_dot(a: str, b: str) -> str:
    return f"round(-{sparse_sum(a, b, '{x} * {y}')}, 9)"


def hamming(a: str, b: str) -> str:
    return f"bit_count(xor({a}::BIT, {b}::BIT))::INT"


def jaccard(a: str, b: str) -> str:
    return f"(1 - bit_count({a}::BIT & {b}::BIT) / greatest(bit_count({a}::BIT | {b}::BIT), 1))"


def vectors(
    table: str,
    columns: str,
    vector: str = "embedding",
    size: int = 64,
    *,
    zeros: bool = False,
) -> str:
    """Build a subquery that selects ``columns`` and the vector (as ``v``) from rows with a well-formed vector."""
    is_valid = is_dense(vector, size) if zeros else is_nonzero_dense(vector, size)
    return f"(SELECT {columns}, {vector}::DOUBLE[] AS v FROM {table} WHERE {is_valid})"


def top_n_per_group(
    query: str, partition_by: str, order_by: str, limit: int | str = 10
) -> str:
    """Build a subquery for the first ``limit`` rows of each group, with the row number as ``rank``."""
    ranked = f"SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank FROM ({query})"
    return f"(SELECT * FROM ({ranked}) WHERE rank <= {limit})"


def aggregate_vectors(source: str, keys: str, agg_func: str = "avg") -> str:
    """Build a subquery for each group's vector count ``n`` and element-wise aggregate ``v``."""
    elements = (
        f"SELECT {keys}, unnest(v) AS x, generate_subscripts(v, 1) AS i FROM {source}"
    )
    dimension_aggs = f"SELECT {keys}, i, count(*) AS n, {agg_func}(x) AS x FROM ({elements}) GROUP BY {keys}, i"
    return f"(SELECT {keys}, max(n) AS n, list(x ORDER BY i) AS v FROM ({dimension_aggs}) GROUP BY {keys})"


HAS_KEYWORDS = f"{is_sparse('keywords')} AND {non_zero('keywords.weights')}"
HAS_FINGERPRINT = f"{is_bits('fingerprint')} AND contains(fingerprint, '1')"

SEARCHES = vectors("saved_searches", "search_id")
ARTICLES = vectors("articles", "* EXCLUDE (embedding)")
CATEGORY_MEANS = aggregate_vectors(f"{ARTICLES} WHERE category IS NOT NULL", "category")


def nearest_articles(
    distance: str = cosine("s.v", "a.v"),
    searches: str = SEARCHES,
    articles: str = ARTICLES,
    limit: int = 10,
) -> str:
    """Build a subquery for the nearest articles (alias ``a``) to each search (alias ``s``)."""
    pairs = f"SELECT s.search_id, a.article_id, {distance} AS distance FROM {searches} s, {articles} a"
    nearest = top_n_per_group(pairs, "search_id", "distance, article_id", limit)
    return f"(SELECT search_id, article_id, rank, distance FROM {nearest})"


_LATEST_CHANGES = top_n_per_group(
    f"SELECT * FROM vector_changes WHERE op = 'delete' OR op = 'upsert' AND {is_dense('embedding')}",
    "article_id",
    "changed_at DESC, change_id DESC",
    1,
)

ARTICLES_AFTER_CHANGES = f"""(
    WITH applied AS (
        SELECT c.*, CASE WHEN a.article_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
        FROM {_LATEST_CHANGES} c LEFT JOIN articles a ON a.article_id = c.article_id
        WHERE a.article_id IS NULL OR c.changed_at > a.updated_at
    )
    SELECT article_id, tenant_id, embedding, updated_at, 'kept' AS outcome
    FROM articles ANTI JOIN applied USING (article_id)
    UNION ALL
    SELECT article_id, tenant_id, embedding, changed_at, outcome FROM applied WHERE op = 'upsert'
)"""

_LATEST_VOTES = top_n_per_group(
    "SELECT * FROM reactions WHERE reader_id IS NOT NULL AND liked IS NOT NULL",
    "tenant_id, reader_id, article_id",
    "reacted_at DESC, reaction_id DESC",
    1,
)

LIKES = f"(SELECT tenant_id, reader_id, article_id FROM {_LATEST_VOTES} WHERE liked)"
