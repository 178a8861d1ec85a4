"""Build a table's row history (SCD Type 2) from a change feed for point-in-time search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from nearwise.columns import VectorColumn, quote
from nearwise.operators.changes import get_valid_changes
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.workspace import materialize

PERIOD = VALID_FROM, VALID_UNTIL = ("valid_from", "valid_until")


def build_row_history(
    table: DataFrame,
    change_feed: DataFrame,
    key: str,
    column: VectorColumn,
    update_cols: Sequence[str],
) -> DataFrame:
    """Return one row per version, with its ``change_id`` and validity period. Null bounds are open-ended.

    The base row has a null ``change_id`` and is valid until the first change after its ``updated_at``.
    An upsert overwrites ``update_cols``, takes the other columns from the base row, and is valid until
    the key's next change. For changes with the same timestamp, the highest ``change_id`` takes precedence.
    """
    preserved_cols = [quote(name) for name in table.columns if name not in update_cols]
    changes = get_valid_changes(change_feed, column).select(
        "change_id", "op", "changed_at", *map(quote, (key, *update_cols))
    )
    changes = salted_join(
        changes, table.select(*preserved_cols), key, "left", counted=change_feed
    )
    changes = changes.filter("updated_at IS NULL OR changed_at > updated_at")
    changes = materialize(
        changes.withColumn("_hour", expr("floor(unix_seconds(changed_at) / 3600)"))
    )

    # To limit window skew on hot keys, sort changes within hourly buckets and order the buckets separately.
    hours = changes.groupBy(quote(key), "_hour").agg(
        F.min("changed_at").alias("_first")
    )
    hours = hours.withColumn(
        "_next", lead("_first").over(Window.partitionBy(quote(key)).orderBy("_hour"))
    )
    next_change = lead("changed_at").over(
        Window.partitionBy(quote(key), "_hour").orderBy("changed_at", "change_id")
    )
    upserts = (
        changes.join(hours, [key, "_hour"])
        .withColumns(
            {VALID_FROM: col("changed_at"), VALID_UNTIL: coalesce(next_change, "_next")}
        )
        .filter(f"op = 'upsert' AND {VALID_FROM} IS DISTINCT FROM {VALID_UNTIL}")
        .select(*map(quote, table.columns), "change_id", *PERIOD)
    )
    first_changes = changes.groupBy(quote(key)).agg(
        F.min("changed_at").alias(VALID_UNTIL)
    )
    return upserts.unionByName(
        table.join(first_changes, key, "left"), allowMissingColumns=True
    )
