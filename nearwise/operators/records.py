"""Validate and execute a log of more-like-this requests, which identify a stored record by its fields.

``fields`` maps request columns to the table columns they are compared with; unspecified fields
are null in the request. One of the fields must map to the table's key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from nearwise.columns import DEFAULT_LIMIT, DEFAULT_METRIC, VectorColumn, quote
from nearwise.functions.validity import well_formed_or_null
from nearwise.kernels.exclusions import ExcludeUnflagged, ExcludeMatchingRecord
from nearwise.kernels.ranking import RankingSpec
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.plans.hot_keys import salted_join, join_detail_columns
from nearwise.plans.ranked import ranked_join
from nearwise.plans.sizing import prefilter_by_keys


def validate_record_requests(
    requests: DataFrame,
    table: DataFrame,
    key: str,
    column: VectorColumn,
    fields: Mapping[str, str],
) -> DataFrame:
    """Fill in request defaults, then add the source record's vector and a ``verdict``.

    The source is the row with the smallest key that matches all specified fields. The verdict is ok or
    the first failed check: record (no field specified), metric, paging, no_source, no_vector.
    """
    with_defaults = requests.fillna(
        {"metric": DEFAULT_METRIC, "row_limit": DEFAULT_LIMIT, "row_offset": 0}
    )
    stored_exprs = [
        expr(_comparison_key_sql(table, name)).alias(f"_stored_{i}")
        for i, name in enumerate(fields.values())
    ]
    sources = table.select(
        col(quote(key)).alias("_source"),
        *stored_exprs,
        well_formed_or_null(column).alias(column.name),
    )
    request_exprs = (_comparison_key_sql(requests, name) for name in fields)
    match_condition = " AND ".join(
        f"({value} IS NULL OR {value} = _stored_{i})"
        for i, value in enumerate(request_exprs)
    )
    verdict_sql = f"""CASE
        WHEN {" AND ".join(f"{quote(name)} IS NULL" for name in fields)} THEN 'record'
        WHEN metric NOT IN {column.metrics} THEN 'metric'
        WHEN row_limit < 0 OR row_offset < 0 THEN 'paging'
        WHEN ({match_condition}) IS NOT TRUE THEN 'no_source'
        WHEN {quote(column.name)} IS NULL THEN 'no_vector'
        ELSE 'ok'
    END AS verdict"""
    with_source = join_detail_columns(
        _with_source_key(with_defaults, table, key, fields),
        sources,
        "_source",
        sources.columns[1:],
    )
    return with_source.selectExpr(
        *map(quote, requests.columns), quote(column.name), verdict_sql
    )


def answer_record_requests(
    valid_requests: DataFrame,
    table: DataFrame,
    key: str,
    column: VectorColumn,
    fields: Mapping[str, str],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Run requests like ``execute_requests``, excluding every row that matches the request's record."""
    paging_cols = ("request_id", "metric", "row_limit", "row_offset")
    comparison_cols = {
        request_col: f"_stored_{stored_col}"
        for request_col, stored_col in fields.items()
    }
    ranking = RankingSpec(
        measures={
            metric: DistanceMeasure(column.name, column, metric)
            for metric in column.metrics
        },
        measure_by="metric",
        query_key=("request_id",),
        key=key,
        query_outputs=paging_cols,
        table_outputs=(key,),
        limit="row_limit",
        offset="row_offset",
        exclude=(
            ExcludeUnflagged("published_only", "published"),
            ExcludeMatchingRecord(comparison_cols),
        ),
        keep_undefined=True,
    )
    request_exprs = (
        f"{_comparison_key_sql(valid_requests, name)} AS {quote(name)}"
        for name in fields
    )
    stored_exprs = (
        f"{_comparison_key_sql(table, name)} AS {quote(f'_stored_{name}')}"
        for name in fields.values()
    )
    queries = valid_requests.selectExpr(
        *paging_cols,
        "tenant_id",
        *within,
        "published_only",
        *request_exprs,
        quote(column.name),
    )
    rows = table.selectExpr(
        quote(key), "tenant_id", *within, "published", *stored_exprs, quote(column.name)
    )
    results = ranked_join(
        queries, rows, ranking, on=["tenant_id", *within], fanned_out=bool(within)
    )
    return results.drop("row_limit", "row_offset")


def _comparison_key_sql(table: DataFrame, name: str) -> str:
    """Return the SQL for a field's comparison key. Strings are hashed because they can be long."""
    is_string = isinstance(table.schema[name].dataType, StringType)
    return f"unhex(sha2({quote(name)}, 224))" if is_string else quote(name)


def _with_source_key(
    requests: DataFrame, table: DataFrame, key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``_source``: the key given in the request, or else the smallest key matching its other fields.

    The smallest key is pre-aggregated per requested combination of values, so a common title or category
    contributes one row to the join no matter how many requests and articles share it.
    """
    request_key_col = quote(
        next(name for name, stored_col in fields.items() if stored_col == key)
    )
    non_key_exprs = {
        _comparison_key_sql(requests, name): _comparison_key_sql(table, stored_col)
        for name, stored_col in fields.items()
        if stored_col != key
    }
    resolved_by_key = requests.selectExpr("*", f"{request_key_col} AS _source")
    if not non_key_exprs:
        return resolved_by_key
    field_combinations = product(
        *((stored_expr, "NULL") for stored_expr in non_key_exprs.values())
    )
    join_key_exprs = [
        _struct_sql(values) for values in field_combinations if set(values) != {"NULL"}
    ]
    keyless_requests = requests.filter(f"{request_key_col} IS NULL").selectExpr(
        "*", f"{_struct_sql(non_key_exprs)} AS _record"
    )
    records = table.selectExpr(
        quote(key), f"explode(array({', '.join(join_key_exprs)})) AS _record"
    )
    min_keys = (
        prefilter_by_keys(records, keyless_requests.select("_record"))
        .groupBy("_record")
        .agg(F.min(quote(key)).alias("_source"))
    )
    resolved_by_fields = salted_join(keyless_requests, min_keys, "_record", "left")
    return resolved_by_key.filter("_source IS NOT NULL").unionByName(
        resolved_by_fields.drop("_record")
    )


def _struct_sql(values: Iterable[str]) -> str:
    return f"struct({', '.join(f'{value} AS field_{i}' for i, value in enumerate(values))})"
