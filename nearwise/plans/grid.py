"""Skew handling for many-to-many joins.

A group with too many queries or rows for one task is hash-partitioned by key into blocks on both sides.
Each (query block, row block) combination forms a tile, so every pair is compared exactly once,
task size does not grow with the group, and block assignment is deterministic across task retries.
In a self-join, each pair of blocks shares one tile and is compared in both directions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nearwise.columns import quote
from nearwise.plans.sizing import (
    broadcast_rows,
    collect_if_small,
    get_shuffle_partitions,
)
from nearwise.plans.workspace import materialize

TILE = "_tile"
AS_QUERY = "_as_query"
SIDE = "_side"

_BLOCK_COUNT_COLUMNS = ("_query_blocks", "_row_blocks")
_MAX_TASKS = 200_000
# Limit on replicating a self-join group purely for parallelism; beyond this, the overhead outweighs the gain.
_MAX_SPREAD_REPLICATION = 4
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class TileShape:
    """The maximum number of queries and rows per tile.

    Large tiles minimize row replication. If the join would have fewer than ``busy_tiles`` tiles, large
    groups are split further, down to ``least_pairs`` pairs per tile, to keep the cluster utilized.
    """

    queries: float
    rows: float
    busy_tiles: int = 1
    least_pairs: float = math.inf

    def crowded(self, sizes: DataFrame, tile_pairs: float) -> DataFrame:
        """Return the groups whose ``_queries`` and ``_rows`` require multiple tiles, with block counts per side."""
        row_blocks = f"greatest(1, ceil(_rows / {self.rows}D))"
        target_tiles = (
            f"least({self.busy_tiles}, _queries / double('{tile_pairs}') * _rows)"
        )
        query_blocks = f"greatest(1, ceil(_queries / {self.queries}D), ceil({target_tiles} / {row_blocks}))"
        block_counts = sizes.withColumns(
            {"_query_blocks": expr(query_blocks), "_row_blocks": expr(row_blocks)}
        )
        return block_counts.filter("_query_blocks > 1 OR _row_blocks > 1")


@dataclass(frozen=True)
class Grid:
    """The skewed groups of a join and their block counts for each side.

    ``only`` is a SQL predicate on the block counts; groups that do not satisfy it are excluded from the join.
    """

    on: tuple[str, ...]
    crowded: DataFrame | None = None
    most_query_blocks: int = 1
    most_row_blocks: int = 1
    crowded_tiles: int = 0
    only: str = "true"

    @classmethod
    def measure(
        cls, queries: DataFrame, table: DataFrame, on: Sequence[str], shape: TileShape
    ) -> Grid:
        """Build a grid that fits ``shape`` from both sides' per-group row counts. Reads only the ``on`` columns."""
        spark = table.sparkSession
        group_hash = hash_sql(on)
        sizes = (
            queries.selectExpr(f"{group_hash} AS _group", "true AS asks")
            .union(table.selectExpr(group_hash, "false"))
            .groupBy("_group")
            .agg(
                expr("count_if(asks) AS _queries"), expr("count_if(NOT asks) AS _rows")
            )
        )
        collected = collect_if_small(shape.crowded(sizes, shape.least_pairs))
        if collected is None:
            # With this many large groups, full-size tiles provide enough parallelism for any cluster.
            skewed_groups = materialize(
                shape.crowded(sizes, math.inf).select("_group", *_BLOCK_COUNT_COLUMNS)
            )
            agg_exprs = (
                "max(_query_blocks)",
                "max(_row_blocks)",
                "sum(_query_blocks * _row_blocks)",
            )
            return cls(
                tuple(on),
                skewed_groups,
                *(count or 1 for count in skewed_groups.selectExpr(*agg_exprs).first()),
            )
        pairs_per_tile = (
            collected["_queries"].to_numpy()
            / shape.busy_tiles
            @ collected["_rows"].to_numpy()
        )
        if len(collected) > 1 and pairs_per_tile > shape.least_pairs:
            collected = shape.crowded(
                spark.createDataFrame(collected), pairs_per_tile
            ).toArrow()
        if not len(collected):
            return cls(tuple(on))
        query_blocks = collected["_query_blocks"].to_numpy()
        row_blocks = collected["_row_blocks"].to_numpy()
        _LOG.info(
            "Cutting %d crowded groups by %s into %d tiles",
            len(collected),
            list(on),
            query_blocks @ row_blocks,
        )
        skewed_groups = broadcast_rows(
            spark, collected.select(["_group", *_BLOCK_COUNT_COLUMNS])
        )
        return cls(
            tuple(on),
            skewed_groups,
            int(query_blocks.max()),
            int(row_blocks.max()),
            int(query_blocks @ row_blocks),
        )

    @property
    def first_tile(self) -> str:
        """The SQL expression for the ID of a group's first tile. Most groups have only one tile."""
        return f"shiftright({hash_sql(self.on)}, 1)"

    def parts(self) -> list[Grid]:
        """Split into one grid for groups with a single row block and one for groups with several."""
        if self.most_row_blocks == 1 or not self.on:
            return [self]
        return [
            replace(self, only="_row_blocks = 1", most_row_blocks=1),
            replace(self, only="_row_blocks > 1"),
        ]

    def place_queries(self, queries: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``TILE``, replicating each query once per row block in its group."""
        return self._place(
            queries, "_row_blocks", f"pmod({hash_sql(key)}, _query_blocks)", "_copy"
        )

    def place_rows(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``TILE``, replicating each row once per query block in its group."""
        return self._place(
            table, "_query_blocks", "_copy", f"pmod({hash_sql(key)}, _row_blocks)"
        )

    def place_both(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Assign rows to tiles for a self-join, with one tile per unordered pair of row blocks.

        ``SIDE`` is -1 or 1 for a tile's two blocks, or 0 when a block is joined with itself. Rows flagged
        ``AS_QUERY`` search the opposite side. When queries are split more finely than rows, the tile is
        replicated and each replica uses a different subset of its rows as queries.
        """
        key_hash = hash_sql(key)
        replicas = f"greatest(1, least(_query_blocks, {_MAX_SPREAD_REPLICATION}) DIV _row_blocks)"
        own_block = f"pmod({key_hash}, _row_blocks)"
        other_block = "(_copy % _row_blocks)"
        replica = "(_copy DIV _row_blocks)"
        low = f"least({own_block}, {other_block})"
        high = f"greatest({own_block}, {other_block})"
        tile_offset = f"({high} * ({high} + 1) DIV 2 + {low}) * {replicas} + {replica}"
        is_query = (
            f"pmod({key_hash}, _row_blocks * {replicas}) DIV _row_blocks = {replica}"
        )
        role_exprs = (
            f"{is_query} AS {AS_QUERY}",
            f"int(sign({own_block} - {other_block})) AS {SIDE}",
        )
        return self._place(
            table, f"_row_blocks * {replicas}", "0", tile_offset, *role_exprs
        )

    def tasks(self, spark: SparkSession, tiles_per_task: int = 1) -> int:
        """Return the number of tasks to use. Full tiles are compute-heavy for their size, so they get extra tasks."""
        return get_shuffle_partitions(spark) + min(
            self.crowded_tiles // tiles_per_task, _MAX_TASKS
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by tile. A group's tiles have consecutive IDs, so they go to different tasks."""
        if self.crowded is None:
            return df.repartition(TILE)
        num_tasks = self.tasks(df.sparkSession)
        return df.repartitionById(num_tasks, expr(f"int(pmod({TILE}, {num_tasks}))"))

    def _place(
        self,
        df: DataFrame,
        num_copies: str,
        query_block: str,
        row_block: str,
        *extra_exprs: str,
    ) -> DataFrame:
        """Replicate each row ``num_copies`` times, indexed by ``_copy``, and derive ``TILE`` from the given blocks."""
        if self.crowded is None:
            replicated = df.selectExpr(
                "*", "1L AS _query_blocks", "1L AS _row_blocks", "0L AS _copy"
            )
        else:
            filtered = self._with_blocks(df).filter(self.only)
            replicated = filtered.selectExpr(
                "*", f"explode(sequence(0L, {num_copies} - 1)) AS _copy"
            )
        tile_expr = (
            f"{self.first_tile} + {query_block} * _row_blocks + {row_block} AS {TILE}"
        )
        return replicated.selectExpr(*map(quote, df.columns), tile_expr, *extra_exprs)

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        if not self.on:
            counts = (self.most_query_blocks, self.most_row_blocks)
            return df.selectExpr(
                "*",
                *(
                    f"{count}L AS {name}"
                    for count, name in zip(counts, _BLOCK_COUNT_COLUMNS)
                ),
            )
        with_group_hash = df.selectExpr("*", f"{hash_sql(self.on)} AS _group")
        return with_group_hash.join(self.crowded, "_group", "left").fillna(
            1, list(_BLOCK_COUNT_COLUMNS)
        )


def hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote, columns))})" if columns else "0L"
