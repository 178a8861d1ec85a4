"""Deduplicate large groups of identical vectors into bundles so that self-joins process each bundle once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearwise.columns import VectorColumn, quote
from nearwise.plans.sizing import BUCKET_ROWS, deal_out, prepare_lookup, get_int_setting
from nearwise.plans.workspace import materialize

MEMBERS = "_members"

_SAMPLED_PER_FULL_BUNDLE = 64


def bundle_duplicates(
    table: DataFrame, key: str, column: VectorColumn, on: Sequence[str] = ()
) -> DataFrame | None:
    """Collapse each large group of duplicates into a few representative rows, or return None if there is no such group.

    ``MEMBERS`` holds the keys a row represents in ascending order, starting with its own. Each group
    is split into enough bundles to keep these arrays small, so it is never collected in a single task.
    """
    spark = table.sparkSession
    bundle_size = get_int_setting(spark, BUCKET_ROWS)
    dedup_cols = [*map(quote, on), quote(column.name)]
    key = quote(key)
    rows = table.selectExpr(
        key, *dedup_cols, f"xxhash64({', '.join(dedup_cols)}) AS _digest"
    )
    rows = rows.filter(f"{quote(column.name)} IS NOT NULL")
    # Detect large groups from a sample. Sampling only affects how the work is split, not the result.
    fraction = min(1.0, _SAMPLED_PER_FULL_BUNDLE / bundle_size)
    counts = rows.sample(fraction=fraction, seed=0).groupBy("_digest").count()
    hot_keys = counts.filter(f"count > {max(1, fraction * bundle_size // 4)}")
    hot_keys = prepare_lookup(
        hot_keys.selectExpr(
            "_digest", f"ceil(count / {fraction * bundle_size}D) AS _bundles"
        )
    )
    if hot_keys is None:
        return None
    bundles = (
        rows.join(hot_keys, "_digest")
        .groupBy(*dedup_cols, expr(f"pmod(xxhash64({key}), _bundles) AS _bundle"))
        .agg(
            expr(f"min({key}) AS {key}"),
            expr(f"sort_array(collect_list({key})) AS {MEMBERS}"),
        )
        .drop("_bundle")
    )
    singletons = rows.join(hot_keys, "_digest", "left_anti").selectExpr(
        key, *dedup_cols, f"array({key}) AS {MEMBERS}"
    )
    return materialize(singletons.unionByName(bundles))


def get_bundle_memberships(bundles: DataFrame, key: str) -> DataFrame:
    """Map each original ``key`` to the key of its representative row, ``_bundle``."""
    return bundles.selectExpr(f"{quote(key)} AS _bundle", MEMBERS).selectExpr(
        "_bundle", f"explode({MEMBERS}) AS {quote(key)}"
    )


def unbundle_pairs(pairs: DataFrame, bundles: DataFrame, key: str) -> DataFrame:
    """Expand bundle pairs with ``left_id <= right_id`` into pairs of their members."""
    passthrough_cols = [
        quote(name) for name in pairs.columns if name not in ("left_id", "right_id")
    ]
    for side in ("left", "right"):
        members = bundles.selectExpr(
            f"{quote(key)} AS {side}_id", f"{MEMBERS} AS _{side}_members"
        )
        pairs = pairs.join(members, f"{side}_id")
    return (
        deal_out(pairs, "left_id", "right_id")
        .selectExpr("*", "explode(_left_members) AS _left")
        .selectExpr("*", "explode(_right_members) AS _right")
        .filter("left_id != right_id OR _left < _right")
        .selectExpr(
            "least(_left, _right) AS left_id",
            "greatest(_left, _right) AS right_id",
            *passthrough_cols,
        )
    )
