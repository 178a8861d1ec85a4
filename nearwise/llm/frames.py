"""DataFrame and column helpers shared by the corpus operators. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import fits_broadcast, row_bytes_sql
from nearwise.plans.workspace import materialize

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_ROW_OVERHEAD_BYTES = 64


def is_small(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, based on its measured size."""
    total_bytes = (
        df.selectExpr(f"sum({row_bytes_sql(df)} + {_ROW_OVERHEAD_BYTES})").first()[0]
        or 0
    )
    return fits_broadcast(df.sparkSession, total_bytes, 1)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; otherwise return it unchanged."""
    return broadcast(df) if is_small(df) else df


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", **salt_options
) -> DataFrame:
    """Join on a key that may be skewed in ``df``: broadcast the materialized ``lookup_df`` if small, otherwise salt."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, **salt_options)


def add_row_index(df: DataFrame, order_by: Column, index_col: str) -> DataFrame:
    """Add a 0-based row index via range partitions, collecting only their sizes. ``order_by`` must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id())
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    local_index = row_number().over(Window.partitionBy("_range").orderBy(order_by)) - 1
    return partitioned_df.withColumn(index_col, partition_offset + local_index).drop(
        "_range"
    )


def document_key() -> Column:
    """Return a non-null document key: ``doc_id``, falling back to a hash of the text."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def indices(stop: Column, step: int = 1) -> Column:
    """Return the array 0, step, 2 * step, ... up to but excluding ``stop``; empty unless ``stop`` is positive."""
    sequence = F.sequence(lit(0), stop - 1, lit(step))
    return when(stop > 0, sequence).otherwise(array().cast("array<int>"))
