"""Per-group k-means over all rows, computed for many groups at once by merging coresets (Guha et al., 2003).

Each group is hash-partitioned into chunks of bounded size, and each chunk is reduced to a small set of
weighted means. These are merged and reduced eight chunks at a time until one chunk remains, on which the
centroids are fitted. The result depends only on the rows, not on input partitioning or memory settings.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearwise.columns import DENSE, VectorColumn, quote
from nearwise.kernels.arrays import to_list_array, normalize_rows
from nearwise.kernels.kmeans import fit_centroids, build_coreset
from nearwise.kernels.vectors import decode
from nearwise.plans.sizing import deal_out

_CHUNK_ROWS = 4096
_MEANS_PER_CENTROID = 4
_FAN_IN = 8
_CHUNK_COLUMNS = ("_group", "_centroids", "_chunks", "_chunk")
_SCHEMA = f"{', '.join(f'{name} bigint' for name in _CHUNK_COLUMNS)}, number int, centroid array<double>, weight double"


def group_centroids(
    rows: DataFrame,
    group: str,
    key: str,
    column: VectorColumn,
    *,
    spherical: bool,
    most_rows: int,
) -> DataFrame:
    """Fit centroids for each group and return ``group, number, centroid, weight``.

    ``weight`` approximates the number of rows nearest to the centroid. Each input row must provide its group's
    size in ``_rows`` (at most ``most_rows``) and the requested number of centroids in ``_centroids``.
    Malformed vectors are excluded, as are zero vectors if ``spherical`` is set.
    """
    num_chunks_sql = f"ceil(_rows / {_CHUNK_ROWS})"
    points = rows.selectExpr(
        f"{group} AS _group",
        "bigint(_centroids) AS _centroids",
        f"{num_chunks_sql} AS _chunks",
        f"pmod(xxhash64({quote(key)}), {num_chunks_sql}) AS _chunk",
        f"{quote(column.name)} AS centroid",
    )
    max_chunks = -(-most_rows // _CHUNK_ROWS)
    while True:
        points = _reduce_by_chunk(points, partial(_reduce_chunk, column, spherical))
        if max_chunks <= 1:
            return points.selectExpr(
                f"_group AS {group}", "number", "centroid", "weight"
            )
        merge_exprs = (
            f"ceil(_chunks / {_FAN_IN}) AS _chunks",
            f"_chunk DIV {_FAN_IN} AS _chunk",
        )
        points = points.selectExpr(
            "_group", "_centroids", *merge_exprs, "centroid", "weight"
        )
        max_chunks = -(-max_chunks // _FAN_IN)


def _reduce_by_chunk(points: DataFrame, reduce_chunk: partial) -> DataFrame:
    chunks = deal_out(points, "_group", "_chunk").groupBy("_group", "_chunk")
    return chunks.applyInArrow(lambda chunk: reduce_chunk(chunk), _SCHEMA)


def _reduce_chunk(column: VectorColumn, spherical: bool, chunk: pa.Table) -> pa.Table:
    if "weight" in chunk.column_names:
        points = decode(
            chunk["centroid"], VectorColumn("centroid", DENSE, column.dimensions)
        ).matrix
        weights = chunk["weight"].to_numpy()
    else:
        vectors = decode(chunk["centroid"], column)
        points = (
            normalize_rows(vectors.matrix[vectors.matrix.any(axis=1)])
            if spherical
            else vectors.matrix[vectors.usable]
        )
        weights = np.ones(len(points))
    num_centroids = chunk["_centroids"][0].as_py()
    if chunk["_chunks"][0].as_py() == 1:
        points, weights = fit_centroids(
            points, weights, num_centroids, spherical=spherical
        )
    else:
        points, weights = build_coreset(
            points,
            weights,
            max(_MEANS_PER_CENTROID * num_centroids, _CHUNK_ROWS // _FAN_IN),
        )
    metadata = {name: pa.repeat(chunk[name][0], len(points)) for name in _CHUNK_COLUMNS}
    centroid_ids = np.arange(len(points), dtype=np.int32)
    return pa.table(
        metadata
        | {
            "number": centroid_ids,
            "centroid": to_list_array(points),
            "weight": weights.astype(np.float64),
        }
    )
