"""Validate and execute a log of search requests, each with its own column, metric, thresholds and pagination.

A request specifies the table's vector column in ``by_column`` and holds its query in ``dense_vector``,
``sparse_vector`` or ``bit_vector``, depending on that column's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearwise.columns import (
    BIT,
    COSINE,
    DEFAULT_LIMIT,
    DEFAULT_METRIC,
    DENSE,
    HALF,
    SPARSE,
    VectorColumn,
    quote,
)
from nearwise.functions.validity import build_validation_predicates
from nearwise.kernels.exclusions import ExcludeUnflagged, ExcludeOutsidePeriod
from nearwise.kernels.ranking import RankingSpec
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.operators.history import PERIOD
from nearwise.plans.ranked import ranked_join

NEAREST = "nearest"
WITHIN_DISTANCE = "withinDistance"
ACCEPTED = "verdict = 'ok'"
REJECTED = "verdict != 'ok'"

QUERY_COLUMN = {
    DENSE: "dense_vector",
    HALF: "dense_vector",
    SPARSE: "sparse_vector",
    BIT: "bit_vector",
}


def judge_requests(
    requests: DataFrame,
    profiles: DataFrame,
    columns: Sequence[VectorColumn],
    *,
    strict: bool = True,
) -> DataFrame:
    """Fill in profile defaults and validate requests, adding a ``verdict``: ok, or the first failed check.

    Checks run in this order: column, metric, min_similarity, no_vector, then finite, dimensions,
    indices or bits depending on the vector type, then paging and radius. A profile can disable
    the finite and dimensions checks, but a vector that fails them still cannot be used as a query.
    ``strict`` is for requests about to be executed, so it enforces those checks regardless of the
    profile, and also rejects unknown calls.
    """
    metric = f"coalesce(metric, default_metric, '{DEFAULT_METRIC}')"
    checks = [
        (
            f"(by_column IN {_sql_list([column.name for column in columns])}) IS NOT TRUE",
            "column",
        ),
        *(
            (
                f"by_column = '{c.name}' AND {metric} NOT IN {_sql_list(c.metrics)}",
                "metric",
            )
            for c in columns
        ),
        (f"min_similarity IS NOT NULL AND {metric} != '{COSINE}'", "min_similarity"),
        *(
            (f"by_column = '{column.name}' AND {failure_condition}", verdict)
            for column in columns
            for failure_condition, verdict in _vector_checks(column, strict)
        ),
        ("row_limit < 0 OR row_offset < 0", "paging"),
        (f"call_name = '{WITHIN_DISTANCE}' AND max_distance IS NULL", "radius"),
        (
            f"{strict} AND call_name NOT IN {_sql_list([NEAREST, WITHIN_DISTANCE])}",
            "call",
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {failure_condition} THEN '{verdict}'"
        for failure_condition, verdict in checks
    )
    column_exprs = {
        "metric": metric,
        "row_limit": f"coalesce(row_limit, default_limit, {DEFAULT_LIMIT})",
        "row_offset": "coalesce(row_offset, 0)",
        "verdict": f"CASE {when_clauses} ELSE 'ok' END",
    }
    validated = requests.join(profiles, "profile_id", "left")
    validated = validated.withColumns(
        {name: expr(value) for name, value in column_exprs.items()}
    )
    return validated.drop(*(name for name in profiles.columns if name != "profile_id"))


def execute_requests(
    valid_requests: DataFrame,
    table: DataFrame,
    key: str,
    columns: Sequence[VectorColumn],
    *,
    within: Sequence[str] = (),
    as_of: str | None = None,
) -> DataFrame:
    """Return a page of results for each valid request: ``request_id``, ``metric``, key, ``rank``, ``distance``.

    A request searches rows with its ``tenant_id``, restricted to ``published`` rows if ``published_only``.
    All columns and metrics share one scan and one shuffle of the table.

    Args:
        within: Additional equi-join keys. A request has one row per combination of values it searches.
        as_of: The request's point-in-time column, if the table comes from ``build_row_history``.
            Results then include ``change_id``.
    """
    as_of_filters = () if as_of is None else (ExcludeOutsidePeriod(as_of, *PERIOD),)
    output_cols = (key, "change_id") if as_of_filters else (key,)
    request_cols = (
        "request_id",
        "tenant_id",
        "metric",
        "row_limit",
        "row_offset",
        "max_distance",
        "min_similarity",
    )
    queries = valid_requests.selectExpr(
        *request_cols,
        "published_only",
        *within,
        *(rule.instant for rule in as_of_filters),
        "concat(by_column, ' ', metric) AS _measure",
        *(
            f"IF(by_column = '{c.name}', {QUERY_COLUMN[c.kind]}, NULL) AS {quote(c.name)}"
            for c in columns
        ),
    )
    ranking = RankingSpec(
        measures={
            f"{c.name} {metric}": DistanceMeasure(c.name, c, metric)
            for c in columns
            for metric in c.metrics
        },
        measure_by="_measure",
        query_key=("request_id",),
        key=key,
        query_outputs=("request_id", "metric", "row_limit", "row_offset"),
        table_outputs=output_cols,
        limit="row_limit",
        offset="row_offset",
        max_distance="max_distance",
        min_similarity="min_similarity",
        exclude=(ExcludeUnflagged("published_only", "published"), *as_of_filters),
        keep_undefined=True,
    )
    required_cols = (
        *output_cols,
        "tenant_id",
        "published",
        *within,
        *(PERIOD if as_of_filters else ()),
        *(c.name for c in columns),
    )
    rows = table.select(*map(quote, required_cols))
    results = ranked_join(
        queries, rows, ranking, on=["tenant_id", *within], fanned_out=bool(within)
    )
    return results.drop("row_limit", "row_offset")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with ``verdict`` renamed to ``reason``."""
    return validated.filter(REJECTED).withColumnRenamed("verdict", "reason")


def _vector_checks(column: VectorColumn, strict: bool) -> list[tuple[str, str]]:
    predicates = build_validation_predicates(column.named(QUERY_COLUMN[column.kind]))
    null_check = (predicates.null, "no_vector")
    finite_check = (
        f"({strict} OR check_finite IS NOT FALSE) AND {predicates.bad_value}",
        "finite",
    )
    dimensions_check = (
        f"({strict} OR check_dimensions IS NOT FALSE) AND {predicates.wrong_size}",
        "dimensions",
    )
    if column.kind == BIT:
        return [null_check, (predicates.malformed, "bits")]
    if column.kind == SPARSE:
        return [
            null_check,
            dimensions_check,
            finite_check,
            (predicates.bad_index, "indices"),
        ]
    return [null_check, finite_check, dimensions_check]


def _sql_list(values: Sequence[str]) -> str:
    return f"({', '.join(map(repr, values))})"
