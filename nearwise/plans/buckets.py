"""Equi-joins on signatures, which find pairs without comparing all rows in a group."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearwise.plans.grid import TILE, Grid, TileShape
from nearwise.plans.sizing import BUCKET_ROWS, get_int_setting

BUCKET = "_bucket"

# Shuffling and sorting one signature costs about as much as testing this many pairs in a join.
PAIRS_PER_SIGNATURE = 100

_SAMPLED_PER_FULL_BUCKET = 32
_TILES_PER_TASK = 32

SignatureFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketJoin:
    """An equi-join on ``BUCKET``, defined by a signature function per side and a SQL condition on matched rows.

    Bucket values are integers. ``sign_left`` must output row IDs as ``left_id``, and ``sign_right`` as ``right_id``.
    """

    sign_left: SignatureFn
    sign_right: SignatureFn
    condition: str

    def measure(self, left: DataFrame, right: DataFrame) -> Grid:
        """Detect skewed buckets from a sample. Sampling affects only the partitioning, not the join result."""
        block_size = get_int_setting(left.sparkSession, BUCKET_ROWS)
        fraction = min(1.0, _SAMPLED_PER_FULL_BUCKET / block_size)
        left, right = (side.sample(fraction=fraction, seed=0) for side in (left, right))
        shape = TileShape(block_size * fraction, block_size * fraction)
        return Grid.measure(
            self.sign_left(left), self.sign_right(right), [BUCKET], shape
        )

    def run(self, left: DataFrame, right: DataFrame, grid: Grid) -> DataFrame:
        """Return the pairs that satisfy ``condition``, once per shared bucket."""
        num_tasks = grid.tasks(left.sparkSession, _TILES_PER_TASK)
        left = grid.place_queries(self.sign_left(left), ["left_id"])
        right = grid.place_rows(self.sign_right(right), ["right_id"])
        # Use the bucket value as its first tile's ID, since it often takes fewer shuffle bytes than its hash.
        tile_id = expr(f"IF({TILE} = {grid.first_tile}, {BUCKET}, {TILE})")
        left, right = (
            side.withColumn(TILE, tile_id).drop(BUCKET).repartition(num_tasks, TILE)
            for side in (left, right)
        )
        # Force a sort-merge join: Spark's size estimates ignore the signatures per row, so broadcasting is unsafe.
        return left.join(right.hint("merge"), TILE).filter(self.condition).drop(TILE)
