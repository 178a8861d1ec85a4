"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.loading``."""

from nearwise.jobs import sql_terms as t
from nearwise.jobs.features_sql import to_half_precision

_NUMBER = r" *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity) *"
_ENTRY = f" *-?[0-9]+ *:{_NUMBER}"

# DuckDB rejects casts that overflow, so fall back to infinity. The sign is irrelevant to the finiteness check.
_CAST_TO_FLOAT_LAMBDA = "lambda token: coalesce(try_cast(token AS FLOAT), 'inf'::FLOAT)"

LOAD_DENSE_LITERALS = rf"""
    WITH parsed AS (
        SELECT DISTINCT upload_id, article_id, by_column,
            CASE WHEN regexp_full_match(vector_text, ' *\[({_NUMBER}(,{_NUMBER})*| *)\] *')
            THEN list_transform(regexp_extract_all(vector_text, '[^\[\], ]+'), {_CAST_TO_FLOAT_LAMBDA}) END AS floats
        FROM vector_uploads WHERE by_column IN ('embedding', 'image_embedding')
    ),
    rounded AS (
        SELECT *, CASE WHEN by_column = 'embedding' THEN floats ELSE {to_half_precision("floats")} END AS v FROM parsed
    )
    SELECT upload_id, article_id, by_column,
        CASE WHEN v IS NULL THEN 'syntax' WHEN NOT {t.finite("v")} THEN 'finite'
            WHEN len(v) <> if(by_column = 'embedding', 64, 32) THEN 'dimensions' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN v END AS embedding
    FROM rounded"""

LOAD_SPARSE_LITERALS = rf"""
    WITH parsed AS (
        SELECT DISTINCT upload_id, article_id,
            regexp_full_match(vector_text, ' *\{{({_ENTRY}(,{_ENTRY})*| *)\}} */ *-?[0-9]+ *') AS readable,
            struct_pack(
                dimensions := try_cast(trim(split_part(vector_text, '/', 2)) AS INT),
                indices := list_transform(
                    regexp_extract_all(vector_text, '(-?[0-9]+) *:', 1), lambda token: try_cast(token AS INT)),
                weights := list_transform(regexp_extract_all(vector_text, ': *([^,}} ]+)', 1), {_CAST_TO_FLOAT_LAMBDA})
            ) AS v
        FROM vector_uploads WHERE by_column = 'keywords'
    ),
    judged AS (
        SELECT *, list_sort(list_filter(list_zip(v.indices, v.weights), lambda entry: entry[2] <> 0)) AS entries,
            CASE WHEN readable IS NOT TRUE THEN 'syntax' WHEN v.dimensions IS DISTINCT FROM 30000 THEN 'dimensions'
                WHEN NOT {t.finite("v.weights")} THEN 'finite' WHEN NOT {t.valid_indices("v")} THEN 'indices'
                ELSE 'ok' END AS status
        FROM parsed
    )
    SELECT upload_id, article_id, status,
        CASE WHEN status = 'ok' THEN list_transform(entries, lambda entry: entry[1]) END AS indices,
        CASE WHEN status = 'ok' THEN list_transform(entries, lambda entry: entry[2]) END AS weights
    FROM judged"""

BACKFILL_FINGERPRINTS = f"""
    SELECT article_id, coalesce(newest, fingerprint) AS fingerprint, upload_id
    FROM articles LEFT JOIN (
        SELECT article_id, arg_max(vector_text, upload_id) AS newest, max(upload_id) AS upload_id
        FROM vector_uploads WHERE by_column = 'fingerprint' AND {t.is_bits("vector_text")} GROUP BY article_id
    ) USING (article_id)"""

_DENSE_STATUS = f"""CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 64 THEN 'wrong_size'
    WHEN NOT {t.finite("embedding")} THEN 'bad_value' WHEN NOT {t.non_zero("embedding")} THEN 'zero' ELSE 'ok' END"""

_BITS_STATUS = f"""CASE WHEN fingerprint IS NULL THEN 'null' WHEN length(fingerprint) <> 128 THEN 'wrong_size'
    WHEN NOT {t.is_bits("fingerprint")} THEN 'bad_value'
    WHEN NOT contains(fingerprint, '1') THEN 'zero' ELSE 'ok' END"""

_SPARSE_STATUS = f"""CASE WHEN sparse_vector IS NULL THEN 'null'
    WHEN sparse_vector.dimensions IS DISTINCT FROM 30000 THEN 'wrong_size'
    WHEN NOT {t.finite("sparse_vector.weights")} THEN 'bad_value'
    WHEN NOT {t.valid_indices("sparse_vector")} THEN 'bad_index'
    WHEN NOT {t.non_zero("sparse_vector.weights")} THEN 'zero' ELSE 'ok' END"""

_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (class = '{name}') AS n_{name}"
    for name in ("null", "wrong_size", "bad_value", "bad_index", "zero", "ok")
)

AUDIT_INCOMING_VECTORS = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS vector_source, count(*) AS n_rows, {_STATUS_COUNTS}
        FROM (SELECT {status_expr} AS class FROM {table})"""
    for table, column, status_expr in (
        ("passages", "embedding", _DENSE_STATUS),
        ("vector_changes", "embedding", _DENSE_STATUS),
        ("vector_changes", "fingerprint", _BITS_STATUS),
        ("search_requests", "sparse_vector", _SPARSE_STATUS),
    )
)
