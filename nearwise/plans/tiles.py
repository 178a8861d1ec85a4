"""Co-locate queries and table rows in bounded-size tiles without materializing a pairwise join.

If one side passes a size check, it is broadcast and the other is scanned without a shuffle. Otherwise
both are shuffled once by group, with oversized groups split by a ``Grid``; a self-join reads and
shuffles its table only once. In both cases a visitor function receives each tile as two Arrow tables
and emits only the rows it selects.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearwise.columns import quote
from nearwise.kernels.tile import Tile
from nearwise.plans.grid import AS_QUERY, SIDE, TILE, Grid, TileShape
from nearwise.plans.sizing import block_rows, collect_if_small
from nearwise.plans.workspace import share

QUERIES, TABLE = "queries", "table"

_TILES_PER_CORE = 4
# Minimum tile size that justifies a separate task, as a fraction of the pairs in a full tile.
_LEAST_SHARE_OF_PAIRS = 1 / 32
# Small tiles are batched only up to this fraction of a block, since a full tile may still be appended.
_GATHERED_SHARE = 1 / 8

_LOG = logging.getLogger(__name__)

Visitor = Callable[[Tile], Iterable[pa.Table]]
Splitter = Callable[[pa.Table], Iterator[tuple[pa.Table, pa.Table]]]


class VisitResult(NamedTuple):
    """A visitor's output and, if known, the maximum number of tiles that one query spans."""

    frame: DataFrame
    tiles_per_query: int | None


@dataclass(frozen=True)
class Pairing:
    """The two sides of a vector join.

    Attributes:
        query_key, key: The columns used to split each side of an oversized group into blocks.
        row_bytes: The size of the vectors in one row. Also applies to queries unless ``query_bytes`` is set.
        on: Equi-join keys present on both sides. Null keys never match.
        small: The side to broadcast if it passes the size check: ``QUERIES``, ``TABLE`` or None.
        grid: The result of ``measure_groups``, if the caller already has it.
        whole_groups: Never split a group's table rows, because their count is bounded and a query needs them all.
    """

    queries: DataFrame
    table: DataFrame
    query_key: Sequence[str]
    key: str
    row_bytes: int
    on: Sequence[str] = ()
    small: str | None = None
    grid: Grid | None = None
    query_bytes: int | None = None
    whole_groups: bool = False

    def __post_init__(self) -> None:
        if self.small not in (QUERIES, TABLE, None):
            raise ValueError(
                f"`small` must be {QUERIES!r}, {TABLE!r} or None, not {self.small!r}."
            )
        for name in self.on:
            if self.queries.schema[name].dataType != self.table.schema[name].dataType:
                raise ValueError(
                    f"Column {name!r} must have the same type on both sides of the join."
                )

    def visit(self, visitor: Visitor, schema: StructType) -> VisitResult:
        """Run ``visitor`` on every tile. Columns of ``schema`` missing from its output are filled with nulls."""
        schema = schema.toNullable()
        emit = _with_output_schema(visitor, to_arrow_schema(schema))
        query_bytes = self.query_bytes or self.row_bytes
        if (
            self.small == TABLE
            and (rows := collect_if_small(self.table, self.row_bytes)) is not None
        ):
            return VisitResult(
                self._scan(self.queries, query_bytes, rows, emit, schema), 1
            )
        if (
            self.small == QUERIES
            and (queries := collect_if_small(self.queries, query_bytes)) is not None
        ):
            scan_df = self.table if len(queries) else self.table.limit(0)
            return VisitResult(
                self._scan(scan_df, self.row_bytes, queries, emit, schema), None
            )
        if self.small:
            _LOG.info(
                "Shuffling both sides, because the %s would exceed the broadcast limit",
                self.small,
            )
        sizing_df = self.table.limit(0) if self.whole_groups else self.table
        grid = self.grid or measure_groups(
            self.queries, sizing_df, self.on, self.row_bytes, query_bytes
        )
        return VisitResult(self._shuffle(grid, emit, schema), grid.most_row_blocks)

    def _scan(
        self,
        large: DataFrame,
        row_bytes: int,
        small: pa.Table,
        emit: Callable,
        schema: StructType,
    ) -> DataFrame:
        block_size = block_rows(large.sparkSession, row_bytes)
        broadcast = share(large.sparkSession, small.combine_chunks())
        on = tuple(self.on)
        is_query_broadcast = self.small == QUERIES

        def scan_against_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in gather(batches, block_size):
                sides = (
                    (broadcast.value, block)
                    if is_query_broadcast
                    else (block, broadcast.value)
                )
                yield from emit(Tile(*sides, on))

        return large.mapInArrow(scan_against_broadcast, schema)

    def _shuffle(self, grid: Grid, emit: Callable, schema: StructType) -> DataFrame:
        target_rows = math.ceil(
            _GATHERED_SHARE * block_rows(self.table.sparkSession, self.row_bytes)
        )
        tiled_df, split_sides = (
            self._place_once(grid) if self._is_self_join() else self._place_each(grid)
        )
        on = (*self.on, TILE)

        def visit_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rebatch_by_tile(batches, target_rows):
                for sides in split_sides(block):
                    yield from emit(Tile(*sides, on))

        return (
            grid.distribute(tiled_df)
            .sortWithinPartitions(TILE)
            .mapInArrow(visit_tiles, schema)
        )

    def _is_self_join(self) -> bool:
        """Return whether both sides have the same logical plan, ignoring column names."""
        return self.queries.sameSemantics(self.table)

    def _place_each(self, grid: Grid) -> tuple[DataFrame, Splitter]:
        queries = _nest_columns(
            grid.place_queries(self.queries, self.query_key),
            self.queries.columns,
            "query",
        )
        rows = _nest_columns(
            grid.place_rows(self.table, [self.key]), self.table.columns, "row"
        )

        def split_sides(block: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
            yield _flatten_struct(block, "query"), _flatten_struct(block, "row")

        return queries.unionByName(rows, allowMissingColumns=True), split_sides

    def _place_once(self, grid: Grid) -> tuple[DataFrame, Splitter]:
        query_columns = [*self.queries.columns, TILE]
        table_columns = [*self.table.columns, TILE]

        def split_sides(block: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
            rows = block.select(table_columns)
            is_query = block[AS_QUERY].to_numpy()
            sides = block[SIDE].to_numpy()
            for side in np.unique(sides):
                queries = rows.filter(is_query & (sides == side)).combine_chunks()
                yield queries.rename_columns(query_columns), rows.filter(
                    sides == -side
                ).combine_chunks()

        return grid.place_both(self.table, [self.key]), split_sides


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column so that two sides derived from the same DataFrame are still detected as a self-join."""
    return df.toDF(*(new_name if name == old_name else name for name in df.columns))


def measure_groups(
    queries: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_bytes: int,
    query_bytes: int | None = None,
) -> Grid:
    """Return a ``Grid`` describing the groups that are too large for one tile."""
    spark = table.sparkSession
    max_queries = block_rows(spark, query_bytes or row_bytes)
    max_rows = block_rows(spark, row_bytes)
    target_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    shape = TileShape(
        max_queries,
        max_rows,
        target_tiles,
        max_queries * max_rows * _LEAST_SHARE_OF_PAIRS,
    )
    return Grid.measure(queries, table, on, shape)


def gather(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into blocks of ``size`` rows. The last block may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        while row_count + len(batch) >= size:
            yield pa.Table.from_batches([*buffer, batch.slice(0, size - row_count)])
            buffer, row_count, batch = [], 0, batch.slice(size - row_count)
        buffer.append(batch)
        row_count += len(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into blocks of about ``size`` rows without splitting a tile."""
    buffer, row_count = [], 0
    for batch in batches:
        if row_count >= size:
            split_index = int(
                batch[TILE]
                .to_numpy()
                .searchsorted(buffer[-1][TILE][-1].as_py(), "right")
            )
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
                buffer = []
                row_count = 0
                batch = batch.slice(split_index)
        buffer.append(batch)
        row_count += len(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)


def _nest_columns(tiled_df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    return tiled_df.select(
        TILE, expr(f"struct({', '.join(map(quote, columns))}) AS {name}")
    )


def _flatten_struct(block: pa.Table, name: str) -> pa.Table:
    rows = block.select([name, TILE]).drop_null()
    return pa.table(
        [*rows[name].flatten(), rows[TILE]], [*rows[name].type.names, TILE]
    ).combine_chunks()


def _with_output_schema(
    visitor: Visitor, schema: pa.Schema
) -> Callable[[Tile], Iterator[pa.RecordBatch]]:
    def emit(tile: Tile) -> Iterator[pa.RecordBatch]:
        for result in visitor(tile):
            columns_by_name = dict(zip(result.column_names, result.columns))
            columns = [
                columns_by_name.get(field.name, pa.nulls(len(result))).cast(field.type)
                for field in schema
            ]
            yield from pa.table(columns, schema=schema).combine_chunks().to_batches()

    return emit
