"""DuckDB equivalents of the ``reports`` that can be expressed in plain SQL."""

EMBEDDING_NEIGHBORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_LEAKS = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark
), shingles AS (
    SELECT DISTINCT item_id, words,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM items
    WHERE len(words) > 0
), spelled AS (
    SELECT doc_id, ' ' || array_to_string(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+'), ' ') || ' ' AS text
    FROM documents
)
SELECT doc_id, item_id, count(*) AS n_shingles,
    count(*) FILTER (contains(text, ' ' || shingle || ' ')) AS n_shared,
    n_shared / n_shingles AS containment
FROM spelled, shingles
GROUP BY doc_id, item_id, words
HAVING 100 * n_shared >= 75 * n_shingles
"""
