"""k-means on Spark: assign rows to centroids and update each centroid to the mean of its cluster.

A centroid table has a key column and a vector column with the same name as the input table's. With the
cosine metric, rows and centroids are compared by direction only. Bit centroids use a per-bit majority vote.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, split, zeroifnull
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from nearwise.columns import BIT, COSINE, DENSE, VectorColumn, quote
from nearwise.functions.transforms import normalize
from nearwise.functions.validity import has_direction
from nearwise.kernels.arrays import to_list_array, normalize_rows
from nearwise.kernels.kmeans import compute_cluster_sums, update_centroids
from nearwise.kernels.ranking import RankingSpec, rank_tile
from nearwise.kernels.tile import Tile
from nearwise.kernels.vectors import decode
from nearwise.operators.joins import build_ranking, nearest_join
from nearwise.operators.totals import centroids as mean_vectors
from nearwise.plans.centroids import group_centroids
from nearwise.plans.sizing import (
    collect_if_small,
    create_local_frame,
    collect_or_materialize,
)
from nearwise.plans.tiles import QUERIES, TABLE, Pairing
from nearwise.plans.workspace import materialize, materialize_result, temporary_steps

_SUMS_SCHEMA = (
    StructType().add("centroid", IntegerType()).add("sums", ArrayType(DoubleType()))
)


def assign(
    table: DataFrame,
    centroids: DataFrame,
    key: str,
    centroid_key: str,
    column: VectorColumn,
    **options,
) -> DataFrame:
    """Assign each row to its nearest centroid and add the ``distance``. See ``nearest_join`` for options."""
    assignments = nearest_join(
        table, centroids, key, centroid_key, by=column, limit=1, small=TABLE, **options
    )
    return assignments.drop("rank")


def seed_centroids(
    table: DataFrame,
    key: str,
    centroid_key: str,
    column: VectorColumn,
    metric: str,
    count: int,
) -> DataFrame:
    """Initialize ``count`` centroids from all rows, numbered from 0, or fewer if there are too few distinct vectors."""
    row_count = table.count()
    points = table.selectExpr(
        "*", "0L AS _all", f"{row_count}L AS _rows", f"{count} AS _centroids"
    )
    fitted = group_centroids(
        points, "_all", key, column, spherical=metric == COSINE, most_rows=row_count
    )
    vector_sql = _majority_sql("centroid") if column.kind == BIT else "centroid"
    centroids = fitted.selectExpr(
        f"number AS {quote(centroid_key)}", f"{vector_sql} AS {quote(column.name)}"
    )
    return collect_or_materialize(centroids, 2 * column.typical_bytes)


def refine(
    table: DataFrame,
    centroids: DataFrame,
    key: str,
    centroid_key: str,
    column: VectorColumn,
    *,
    metric: str,
    passes: float = math.inf,
    tolerance: float = 0.0,
) -> DataFrame:
    """Refine the centroids with up to ``passes`` iterations of Lloyd's algorithm.

    Stops early once the relative decrease in total distance is at most ``tolerance``. Each iteration
    scans the table once, with every task computing partial sums per centroid. Falls back to joins if
    the centroids are too large to broadcast. Centroids of empty clusters are left unchanged.
    """
    row_bytes = 2 * column.typical_bytes
    previous_cost = math.inf
    while passes > 0:
        centroids = collect_or_materialize(centroids, row_bytes)
        step = (
            _step_by_joins
            if collect_if_small(centroids, row_bytes) is None
            else _step_by_broadcast
        )
        centroids, cost = step(table, centroids, key, centroid_key, column, metric)
        if cost == previous_cost or (
            tolerance and not cost < (1 - tolerance) * previous_cost
        ):
            break
        passes, previous_cost = passes - 1, cost
    return centroids


@temporary_steps()
def _step_by_broadcast(
    table: DataFrame,
    centroids: DataFrame,
    key: str,
    centroid_key: str,
    column: VectorColumn,
    metric: str,
) -> tuple[DataFrame, float]:
    collected = collect_if_small(centroids, 2 * column.typical_bytes)
    ranking = build_ranking(
        table,
        centroids,
        key,
        centroid_key,
        by=column,
        metric=metric,
        limit=1,
        carry=QUERIES,
    )
    join_sides = Pairing(
        table, centroids, [key], centroid_key, column.typical_bytes, small=TABLE
    )
    partial_sums = join_sides.visit(partial(_sum_members, ranking), _SUMS_SCHEMA).frame
    totals = (
        partial_sums.selectExpr("centroid", "posexplode(sums)")
        .groupBy("centroid", "pos")
        .sum("col")
    )
    centroid_index, position, total = (
        values.to_numpy() for values in totals.toArrow().columns
    )
    sums = np.zeros((len(collected), column.dimensions + 2))
    sums[centroid_index, position] = total
    updated = update_centroids(
        decode(collected[column.name], column).matrix,
        sums[:, 1:],
        spherical=metric == COSINE,
    )
    updated = pa.table(
        {centroid_key: collected[centroid_key], column.name: _encode(updated, column)}
    )
    return create_local_frame(table.sparkSession, updated), sums[:, 0].sum()


def _sum_members(ranking: RankingSpec, tile: Tile) -> Iterator[pa.Table]:
    """Yield the total distance, vector sum and count of the points assigned to each centroid index."""
    (measure,) = ranking.measures.values()
    for members in rank_tile(ranking, tile):
        points = decode(members[measure.query_column], measure.column).matrix
        points = normalize_rows(points) if measure.metric == COSINE else points
        terms = np.column_stack([members["distance"].to_numpy(), points])
        sums = compute_cluster_sums(
            terms,
            pc.index_in(members[ranking.key], tile.rows[ranking.key]).to_numpy(),
            len(tile.rows),
        )
        nonempty_clusters = np.flatnonzero(sums[:, -1])
        yield pa.table(
            {
                "centroid": nonempty_clusters,
                "sums": to_list_array(sums[nonempty_clusters]),
            }
        )


def _majority_sql(bit_means: str) -> str:
    return f"array_join(transform({bit_means}, share -> IF(share > 0.5, '1', '0')), '')"


def _encode(centroids: np.ndarray, column: VectorColumn) -> pa.Array:
    if column.kind == BIT:
        return pa.array(
            ["".join(bits) for bits in np.where(centroids > 0.5, "1", "0")], pa.string()
        )
    return to_list_array(centroids.astype(np.float64))


def _step_by_joins(
    table: DataFrame,
    centroids: DataFrame,
    key: str,
    centroid_key: str,
    column: VectorColumn,
    metric: str,
) -> tuple[DataFrame, float]:
    vector = quote(column.name)
    dense_column = VectorColumn(column.name, DENSE, column.dimensions)
    point_expr = centroid_expr = normalize(vector) if metric == COSINE else col(vector)
    if column.kind == BIT:
        point_expr = split(vector, "").cast("array<float>")
        centroid_expr = expr(_majority_sql(vector))

    def aggregate_clusters() -> DataFrame:
        members = materialize(
            assign(
                table,
                centroids,
                key,
                centroid_key,
                column,
                metric=metric,
                carry=QUERIES,
            )
        )
        distances = members.groupBy(quote(centroid_key)).agg(
            F.sum("distance").alias("distance")
        )
        points = members.withColumn(column.name, point_expr)
        return distances.join(
            mean_vectors(points, [centroid_key], dense_column), centroid_key, "left"
        )

    means = materialize_result(aggregate_clusters)
    cost = means.agg(zeroifnull(F.sum("distance"))).first()[0]
    if metric == COSINE:
        means = means.filter(has_direction(dense_column))
    updated = centroids.join(
        means.select(quote(centroid_key), centroid_expr.alias("_moved")),
        centroid_key,
        "left",
    )
    return (
        updated.selectExpr(
            quote(centroid_key), f"coalesce(_moved, {vector}) AS {vector}"
        ),
        cost,
    )
