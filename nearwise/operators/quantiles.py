"""Quantiles of the cosine distances from each query to all rows of a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array
from pyspark.sql.types import IntegerType, LongType

from nearwise.columns import COSINE, VectorColumn, quote, resolve_with_dimensions
from nearwise.functions.validity import has_direction
from nearwise.kernels.arrays import iter_chunks
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.kernels.tile import Tile
from nearwise.plans.tiles import QUERIES, Pairing

_BINS = 2048
_HISTOGRAM_PASSES = 2
_COSINE_RANGE = 2.0
_SCORES_PER_CHUNK = 1 << 19


def cosine_quantiles(
    queries: DataFrame,
    table: DataFrame,
    query_key: str,
    key: str,
    per_mille: Sequence[int],
    *,
    by: str | VectorColumn | None = None,
) -> DataFrame:
    """Return ``n_rows`` and the ``distance`` quantile, accurate to 1e-6, for each query and ``per_mille`` value.

    The first scan builds a distance histogram per query, and a second scan refines the bins containing
    the quantiles. Only histograms are shuffled, so shuffle size does not grow with the number of pairs.
    """
    column = resolve_with_dimensions(table, by)
    column.require_metric(COSINE)
    vector = quote(column.name)
    queries = queries.filter(has_direction(column)).select(quote(query_key), vector)
    table = table.filter(has_direction(column)).select(quote(key), vector)
    ranges = queries.selectExpr(
        "*", "0D AS low", f"array({', '.join(map(str, per_mille))}) AS wanted"
    )
    width = _COSINE_RANGE
    for _ in range(_HISTOGRAM_PASSES):
        width /= _BINS
        quantile_bins = _find_quantile_bins(
            ranges, table, query_key, key, column, width
        )
        ranges = quantile_bins.groupBy(quote(query_key), "low").agg(
            collect_list("per_mille").alias("wanted")
        )
        ranges = ranges.withColumn("wanted", sort_array("wanted")).join(
            queries, query_key
        )
    midpoint_sql = (
        f"greatest(0D, least({_COSINE_RANGE}D, low + {width / 2}D)) AS distance"
    )
    return quantile_bins.selectExpr(
        quote(query_key), "per_mille", "n_rows", midpoint_sql
    )


def _find_quantile_bins(
    ranges: DataFrame,
    table: DataFrame,
    query_key: str,
    key: str,
    column: VectorColumn,
    width: float,
) -> DataFrame:
    """Return the lower edge of each requested quantile's bin, in a histogram starting at its range's ``low``."""
    schema = (
        ranges.drop(column.name)
        .schema.add("bin", IntegerType())
        .add("count", LongType())
    )
    join_sides = Pairing(
        ranges, table, [query_key], key, column.typical_bytes, small=QUERIES
    )
    counts = join_sides.visit(
        partial(_build_histograms, DistanceMeasure(column.name, column, COSINE), width),
        schema,
    ).frame
    group_cols = (quote(query_key), "low", "wanted")
    window = f"PARTITION BY {quote(query_key)}, low"
    return (
        counts.groupBy(*group_cols, "bin")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "*",
            f"sum(count) OVER ({window} ORDER BY bin) AS reached",
            f"sum(count) OVER ({window}) AS n_rows",
        )
        .selectExpr("*", "explode(wanted) AS per_mille")
        .filter(
            "greatest(1, (per_mille * n_rows + 999) DIV 1000) BETWEEN reached - count + 1 AND reached"
        )
        .selectExpr(
            quote(query_key), "per_mille", "n_rows", f"low + bin * {width}D AS low"
        )
    )


def _build_histograms(
    measure: DistanceMeasure, width: float, tile: Tile
) -> Iterator[pa.Table]:
    """Yield the non-empty bins of each range, using bin -1 for underflow and bin ``_BINS`` for overflow."""
    num_ranges = len(tile.queries)
    num_rows = len(tile.rows)
    if not num_ranges or not num_rows:
        return
    space = measure.space(*tile.vectors(measure))
    lower_bounds = tile.queries["low"].to_numpy()
    counts = np.empty((num_ranges, _BINS + 2), np.int32)
    for chunk in iter_chunks(slice(0, num_ranges), _SCORES_PER_CHUNK // num_rows):
        for range_index, scores in enumerate(
            space.estimate(chunk, slice(0, num_rows)), chunk.start
        ):
            bins = (
                np.floor((scores - float(lower_bounds[range_index])) / width).clip(
                    -1, _BINS
                )
                + 1
            )
            counts[range_index] = np.bincount(bins.astype(np.intp), minlength=_BINS + 2)
    range_index, bin_index = np.nonzero(counts)
    ranges = tile.queries.drop_columns(measure.query_column).take(range_index)
    yield ranges.append_column("bin", pa.array(bin_index - 1)).append_column(
        "count", pa.array(counts[range_index, bin_index])
    )
