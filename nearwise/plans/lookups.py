"""Filter rows by a set of lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwise.columns import quote


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` on all columns of ``keys_df``, preserving the column order of ``df``."""
    return df.join(keys_df, keys_df.columns, "left_semi").select(
        *map(quote, df.columns)
    )
