"""Shared logic for self-joins that generate candidate pairs from signatures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from nearwise.columns import VectorColumn
from nearwise.operators.copies import MEMBERS, bundle_duplicates, unbundle_pairs
from nearwise.plans.buckets import BucketJoin
from nearwise.plans.grid import Grid


def signature_pairs(
    rows: DataFrame,
    key: str,
    column: VectorColumn,
    join: BucketJoin,
    finalize_pairs: Callable[[DataFrame, DataFrame], DataFrame],
    one_sided: str = "false",
) -> DataFrame:
    """Self-join ``rows`` using ``join``; ``finalize_pairs(matches, rows)`` produces one row per pair.

    For symmetric matches, only the one with the smaller key on the left is kept.
    ``one_sided`` is a SQL predicate for matches that occur in only one direction.

    Duplicate vectors share all their signatures. If they make a bucket oversized, they are bundled
    before the join, and only the matching bundle pairs are expanded back to their members.
    """

    def find_pairs(df: DataFrame, comparison_op: str, grid: Grid) -> DataFrame:
        ordered_join = replace(
            join,
            condition=f"(left_id {comparison_op} right_id OR {one_sided}) AND {join.condition}",
        )
        return finalize_pairs(ordered_join.run(df, df, grid), df)

    grid = join.measure(rows, rows)
    bundles = None if grid.crowded is None else bundle_duplicates(rows, key, column)
    if bundles is None:
        return find_pairs(rows, "<", grid)
    rows = bundles.drop(MEMBERS)
    return unbundle_pairs(
        find_pairs(rows, "<=", join.measure(rows, rows)), bundles, key
    )
