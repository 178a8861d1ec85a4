"""Change data capture (CDC): apply upserts and deletes that may be late, duplicated or out of order.

A feed has ``change_id``, ``op`` and ``changed_at`` in addition to the table's key and value columns. A
versioned table records the last applied change per key and keeps deleted rows as tombstones. Conflicts
are resolved by last-write-wins, so the result is independent of batching and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwise.columns import VectorColumn, quote
from nearwise.functions.validity import build_validation_predicates
from nearwise.plans.top import first_per_group
from nearwise.plans.workspace import materialize

_METADATA_COLUMNS = ("updated_at", "change_id", "deleted", "outcome")


def to_versioned_table(table: DataFrame) -> DataFrame:
    """Initialize a versioned table from a table that has an ``updated_at`` column."""
    return table.selectExpr(
        "*", "bigint(NULL) AS change_id", "false AS deleted", "'kept' AS outcome"
    )


def get_active_rows(versioned_table: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a versioned table, with ``outcome`` set to kept, updated or inserted."""
    return versioned_table.filter("NOT deleted").drop("change_id", "deleted")


def get_invalid_changes(feed: DataFrame, column: VectorColumn) -> DataFrame:
    """Return the changes that fail validation, with a ``reason``, deduplicated by ``change_id``."""
    validated = feed.selectExpr("*", f"{_reason_sql(column)} AS reason")
    return validated.filter("reason IS NOT NULL").dropDuplicates(["change_id"])


def get_valid_changes(feed: DataFrame, column: VectorColumn) -> DataFrame:
    """Return all deletes, plus the upserts that have a well-formed vector."""
    return feed.filter(f"{_reason_sql(column)} IS NULL")


def get_latest_changes(
    versioned_table: DataFrame, feed: DataFrame, key: str, column: VectorColumn
) -> DataFrame:
    """Return the latest valid change per key as a versioned row, if it is newer than the existing row.

    A change must be strictly later than a row's original ``updated_at``; ties between changes are
    broken by the larger ``change_id``. Deleted rows have a null vector.
    """
    latest = first_per_group(
        get_valid_changes(feed, column), [key], ["changed_at DESC", "change_id DESC"]
    )
    existing = versioned_table.selectExpr(
        quote(key), "updated_at", "change_id AS _stored_change", "outcome"
    )
    column_exprs = {
        name: quote(name)
        for name in versioned_table.columns
        if name not in _METADATA_COLUMNS
    } | {
        column.name: f"IF(op = 'upsert', {quote(column.name)}, NULL)",
        "updated_at": "changed_at",
        "change_id": "change_id",
        "deleted": "op = 'delete'",
        "outcome": "IF(outcome IN ('kept', 'updated'), 'updated', 'inserted')",
    }
    is_newer = "changed_at > updated_at OR changed_at = updated_at AND change_id > _stored_change"
    return (
        latest.join(existing, key, "left")
        .filter(f"updated_at IS NULL OR {is_newer}")
        .selectExpr(
            *(
                f"{column_exprs[name]} AS {quote(name)}"
                for name in versioned_table.columns
            )
        )
        .withMetadata(column.name, column.metadata)
    )


def merge_change_feed(
    versioned_table: DataFrame, feed: DataFrame, key: str, column: VectorColumn
) -> DataFrame:
    """Apply the change feed and return the full versioned table."""
    changes = materialize(get_latest_changes(versioned_table, feed, key, column))
    return versioned_table.join(changes, key, "left_anti").unionByName(changes)


def _reason_sql(column: VectorColumn) -> str:
    predicates = build_validation_predicates(column)
    return f"""(CASE
        WHEN op = 'delete' THEN NULL
        WHEN op IS DISTINCT FROM 'upsert' THEN 'op'
        WHEN {predicates.null} THEN 'no_vector'
        WHEN {predicates.wrong_size} THEN 'dimensions'
        WHEN {predicates.bad_value} THEN 'finite'
        WHEN {predicates.bad_index} THEN 'indices'
    END)"""
