"""Select the top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearwise.columns import quote


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    k: int | str,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    ``order_by`` holds SQL sort expressions and ``k`` is an integer or a SQL expression. For an integer, Spark
    keeps only ``k`` rows per group in each task before the shuffle, which limits skew from hot groups.
    """
    window = f"PARTITION BY {', '.join(map(quote, partition_by))} ORDER BY {', '.join(order_by)}"
    return df.withColumn(rank_column, expr(f"row_number() OVER ({window})")).filter(
        f"{quote(rank_column)} <= {k}"
    )


def first_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, partition_by, order_by, 1, "_place").drop("_place")
