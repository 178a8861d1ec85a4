"""Apply a ``RankingSpec`` to two DataFrames: rank within each tile, then merge the per-tile results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from nearwise.columns import quote
from nearwise.kernels.ranking import RankingSpec, rank_tile
from nearwise.plans.grid import Grid
from nearwise.plans.tiles import QUERIES, Pairing, VisitResult
from nearwise.plans.top import first_per_group, top_k

# Above this many tiles per query, per-tile results are merged in two stages.
_MERGE_FAN_IN = 64


def ranked_join(
    queries: DataFrame,
    table: DataFrame,
    ranking: RankingSpec,
    *,
    on: Sequence[str] = (),
    small: str | None = None,
    grid: Grid | None = None,
    fanned_out: bool = False,
) -> DataFrame:
    """Return each query's results: the ranking's output columns, ``distance`` and, if a limit is set, ``rank``.

    Set ``fanned_out`` if ``queries`` has one row for each group that a query searches.
    """
    results, tiles_per_query = tile_winners(
        queries, table, ranking, on=on, small=small, grid=grid
    )
    if ranking.limit is None:
        return results
    if fanned_out or tiles_per_query != 1:
        merge = _merge_across_tasks if tiles_per_query and not fanned_out else _merge
        if (tiles_per_query or 0) > _MERGE_FAN_IN:
            bucket = pmod(
                xxhash64(lit(1), quote(ranking.key)), math.isqrt(tiles_per_query)
            )
            results = merge(
                results.withColumn("_part", bucket), ranking, ["_part"]
            ).drop("_part")
        results = merge(results, ranking)
        if ranking.keep_unmatched:
            is_matched = f"{quote(ranking.key)} IS NOT NULL"
            results = results.filter(f"{is_matched} OR rank = 1")
            results = results.withColumn("rank", expr(f"IF({is_matched}, rank, NULL)"))
    return (
        results.filter(f"rank > {_sql(ranking.offset)}") if ranking.offset else results
    )


def tile_winners(
    queries: DataFrame,
    table: DataFrame,
    ranking: RankingSpec,
    *,
    on: Sequence[str] = (),
    small: str | None = None,
    grid: Grid | None = None,
) -> VisitResult:
    """Return the unmerged candidates, ranked per tile. They are a superset of each query's final results."""
    if ranking.limit is None and (
        ranking.offset or ranking.one_per or ranking.keep_unmatched
    ):
        raise ValueError("`offset`, `one_per` and `keep_unmatched` need a limit.")
    if ranking.keep_unmatched and ranking.offset:
        raise ValueError("`keep_unmatched` cannot be combined with an offset.")
    if ranking.keep_unmatched and small == QUERIES:
        # Don't broadcast the queries: scanning an empty table would never emit them as unmatched.
        small = None
    schema = _build_output_schema(queries, table, ranking)
    row_bytes = sum(
        column.typical_bytes
        for column in {measure.column for measure in ranking.measures.values()}
    )
    join_sides = Pairing(
        queries, table, ranking.query_key, ranking.key, row_bytes, on, small, grid
    )
    return join_sides.visit(partial(rank_tile, ranking), schema)


def _build_output_schema(
    queries: DataFrame, table: DataFrame, ranking: RankingSpec
) -> StructType:
    fields = [queries.schema[name] for name in ranking.query_outputs]
    fields += [table.schema[name] for name in ranking.table_outputs]
    if ranking.limit is not None:
        fields.append(StructField("rank", IntegerType()))
    fields += [StructField(name, DoubleType()) for name in ("distance", *ranking.also)]
    names = [field.name for field in fields]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"The result would have the columns {duplicates} twice; rename or drop them first."
        )
    return StructType(fields)


def _merge(
    found: DataFrame, ranking: RankingSpec, within: Sequence[str] = ()
) -> DataFrame:
    partition_by = [*ranking.query_key, *within]
    order_by = [
        f"{quote(name)} NULLS LAST" for name in ("distance", *ranking.tie_break)
    ]
    if ranking.one_per:
        found = first_per_group(found, [*partition_by, ranking.one_per], order_by)
    return top_k(
        found,
        partition_by,
        order_by,
        f"bigint({_sql(ranking.limit)}) + {_sql(ranking.offset)}",
    )


def _merge_across_tasks(
    found: DataFrame, ranking: RankingSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Repartition, then merge. A grid spreads a query's tiles across tasks, so a map-side top-k would drop nothing."""
    return _merge(
        found.repartition(*map(quote, (*ranking.query_key, *within))), ranking, within
    )


def _sql(value: int | str) -> str:
    return quote(value) if isinstance(value, str) else str(value)
