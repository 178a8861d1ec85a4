"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from nearwise.kernels.forests import UnionFind
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import BLOCK_BYTES, get_int_setting
from nearwise.plans.tiles import gather
from nearwise.plans.workspace import materialize, materialize_result

_LINK_BYTES = 16


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be a materialized edge list with two key columns. Roots and isolated nodes are
    omitted from the result. The number of iterations is logarithmic in the longest path, and each
    iteration is materialized to the shared directory.
    """
    edges = (
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .filter("node != root")
    )
    block_size = max(2, get_int_setting(edges.sparkSession, BLOCK_BYTES) // _LINK_BYTES)
    num_partitions = edges.count() // block_size + 1

    def contract(forests: DataFrame) -> DataFrame:
        return _flatten(
            _small_star(materialize(_large_star(forests))), block_size, num_partitions
        )

    edges = materialize(_flatten(edges, block_size, num_partitions))
    while not _has_converged(edges):
        edges = materialize_result(contract, edges)
    return edges


def _flatten(edges: DataFrame, block_size: int, num_partitions: int) -> DataFrame:
    """Run union-find on each block of edges, linking every node directly to its root within the block."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in gather(batches, block_size):
            forest = UnionFind(block["node"], block["root"])
            forest.link(forest.left, forest.right)
            yield from forest.table().select(["node", "root"]).cast(
                block.schema
            ).to_batches()

    # Co-located edges tend to share nodes, so blocks are formed without a shuffle. Blocks depend on
    # row order, so the result must be materialized before any further step.
    return (
        edges.coalesce(num_partitions)
        .mapInArrow(build_forests, edges.schema)
        .filter("node != root")
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbor of its root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return salted_join(edges, min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    edges = salted_join(edges, _min_root_per_node(edges), "node")
    return edges.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_node, as_root)"
    )
    counts = roles.groupBy("node").agg(expr("sum(as_node) + max(as_root) AS roles"))
    return counts.filter("roles > 1").isEmpty()
