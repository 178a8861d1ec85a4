"""Skew-aware joins for cases where a few hot keys account for a large share of the rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import AtomicType

from nearwise.columns import quote
from nearwise.plans.sizing import (
    block_rows,
    prefilter_by_keys,
    get_shuffle_partitions,
    worth_narrowing,
)
from nearwise.plans.workspace import materialize

_ROW_BYTES = 256
_LOG = logging.getLogger(__name__)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counted: DataFrame | None = None,
    weight: str = "1",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run ``rows.join(table, key, how)`` with hot keys salted. Supports inner and all left joins.

    A key is hot if its rows exceed one block. The salt is a hash of a row's atomic columns, so it is
    deterministic across task retries. Matching ``table`` rows are replicated for each salt value. At most
    as many keys as there are shuffle partitions are salted, since any other key holds fewer rows than
    an average partition.

    Pass ``counted`` to count keys in a DataFrame that is cheaper to read than ``rows``; ``weight`` is a SQL
    expression for the number of rows each of its rows represents. A ``table`` that fits in one block is left
    for Spark to broadcast, and ``rows`` that fit in one block need no salting. Uses only built-in functions.

    ``hot`` is a precomputed result of ``find_hot_keys``. Joins to the same table with the same ``hot``
    reuse that table's shuffle.
    """
    if hot is None and worth_narrowing(table) and worth_narrowing(rows):
        hot = find_hot_keys(rows if counted is None else counted, key, weight)
    if hot is None or hot.isEmpty():
        return rows.join(table, key, how)
    quoted_key = quote(key)
    _LOG.info("Splitting the hot values of %s", key)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(broadcast(hot), expr(f"{quoted_key} <=> _hot"), "left")
        return (
            joined_df.fillna(1, "_parts")
            .withColumn("_salt", expr(salt_expr))
            .drop("_hot", "_parts")
        )

    atomic_columns = ", ".join(
        quote(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    salted_df = add_salt(
        rows, f"pmod(xxhash64({atomic_columns or quoted_key}), _parts)"
    )
    return salted_df.join(
        add_salt(table, "explode(sequence(0L, _parts - 1))"), [key, "_salt"], how
    ).drop("_salt")


def find_hot_keys(rows: DataFrame, key: str, weight: str = "1") -> DataFrame:
    """Return the keys that exceed one block and their salt bucket counts, capped at the shuffle partition count."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_size = block_rows(rows.sparkSession, _ROW_BYTES)
    by_key = rows.groupBy(col(quote(key)).alias("_hot"))
    hot_keys = by_key.agg(expr(f"sum({weight}) AS _rows")).filter(
        f"_rows > {block_size}"
    )
    top_keys = hot_keys.orderBy(desc("_rows")).limit(num_partitions)
    return materialize(
        top_keys.selectExpr(
            "_hot", f"least(ceil(_rows / {block_size}), {num_partitions}) AS _parts"
        )
    )


def join_detail_columns(
    hits: DataFrame, table: DataFrame, key: str, detail_columns: Sequence[str]
) -> DataFrame:
    """Join columns of ``table`` onto search hits, so that they need not be carried through the search itself."""
    table = table.select(*map(quote, (key, *detail_columns)))
    if worth_narrowing(table):
        hits = materialize(hits)
        table = prefilter_by_keys(table, hits.select(quote(key)))
    return salted_join(hits, table, key, "left").select(
        *map(quote, (*hits.columns, *detail_columns))
    )
