"""Size limits, size estimates and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from nearwise.columns import VectorColumn, quote
from nearwise.plans.lookups import semi_join
from nearwise.plans.workspace import materialize

# Session settings and their defaults.
BROADCAST_BYTES = "spark.nearwise.broadcastBytes"
BLOCK_BYTES = "spark.nearwise.blockBytes"
BUCKET_ROWS = "spark.nearwise.bucketRows"
PARTITION_BYTES = "spark.nearwise.partitionBytes"
_DEFAULTS = {
    BROADCAST_BYTES: 32 << 20,
    BLOCK_BYTES: 8 << 20,
    BUCKET_ROWS: 1024,
    PARTITION_BYTES: 128 << 20,
}

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Rows up to this multiple of their expected size are collected before the total size is known.
_ROW_SIZE_SLACK = 4

_BUSY_CORE_BYTES = 64 << 20
_BYTES_WORTH_WRITING = 32 << 20

# Arrow tables backing the DataFrames from ``create_local_frame``, cached to avoid collecting them again.
_HELD: WeakKeyDictionary[DataFrame, pa.Table] = WeakKeyDictionary()


def get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def block_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return the number of rows of the given size that one task holds in memory at a time."""
    return max(1, get_int_setting(spark, BLOCK_BYTES) // max(row_bytes, 256))


@contextmanager
def block_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python at one block, unless the session already sets a byte limit."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(
        ARROW_BATCH_BYTES,
        min(max(1, get_int_setting(spark, BLOCK_BYTES)), _DEFAULTS[BLOCK_BYTES]),
    )
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES)


def collect_if_small(df: DataFrame, row_bytes: int = 64) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it fits the broadcast limit; otherwise return None.

    The first pass measures each row and nulls out the values of rows far larger than ``row_bytes``. This
    bounds driver memory whatever the data. Oversized rows are collected only once the total is known to fit.
    """
    if df in _HELD:
        return _HELD[df]
    max_bytes = get_int_setting(df.sparkSession, BROADCAST_BYTES)
    row_bytes = max(row_bytes, 64)
    max_rows = max_bytes // row_bytes
    max_row_bytes = _ROW_SIZE_SLACK * row_bytes
    guarded_exprs = (
        f"IF(_bytes <= {max_row_bytes}, {name}, NULL) AS {name}"
        for name in map(quote, df.columns)
    )
    sized_df = df.selectExpr("*", f"{row_bytes_sql(df)} AS _bytes")
    rows = sized_df.selectExpr(*guarded_exprs, "_bytes").limit(max_rows + 1).toArrow()
    row_sizes = rows["_bytes"].to_numpy()
    if len(rows) > max_rows or row_sizes.sum() > max_bytes:
        return None
    return (
        rows.drop_columns("_bytes")
        if (row_sizes <= max_row_bytes).all()
        else df.limit(max_rows).toArrow()
    )


def row_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates each row's size in bytes and is never null."""
    return " + ".join(
        _bytes_sql(quote(field.name), field.dataType) for field in df.schema
    )


def _bytes_sql(expr: str, shape: DataType, depth: int = 0) -> str:
    if isinstance(shape, (StringType, BinaryType)):
        return f"bigint(coalesce(octet_length({expr}), 0))"
    if isinstance(shape, StructType):
        return " + ".join(
            [
                "0L",
                *(
                    _bytes_sql(f"{expr}.{quote(f.name)}", f.dataType, depth)
                    for f in shape
                ),
            ]
        )
    if isinstance(shape, MapType):
        entry_type = (
            StructType().add("key", shape.keyType).add("value", shape.valueType)
        )
        return _bytes_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    if not isinstance(shape, ArrayType):
        return "4L" if isinstance(shape, (FloatType, IntegerType)) else "8L"
    element_bytes = _bytes_sql(f"_x{depth}", shape.elementType, depth + 1)
    if isinstance(shape.elementType, NumericType):
        return f"{element_bytes} * coalesce(array_size({expr}), 0)"
    return f"coalesce(aggregate({expr}, 0L, (_n{depth}, _x{depth}) -> _n{depth} + {element_bytes}), 0)"


def fits_broadcast(spark: SparkSession, rows: int, row_bytes: int) -> bool:
    """Return whether the given number of fixed-size rows fits the broadcast limit."""
    return rows * row_bytes <= get_int_setting(spark, BROADCAST_BYTES)


def broadcast_rows(spark: SparkSession, rows: pa.Table) -> DataFrame:
    """Convert rows from ``collect_if_small`` to a DataFrame with a broadcast join hint."""
    return broadcast(spark.createDataFrame(rows))


def prepare_lookup(df: DataFrame, row_bytes: int = 64) -> DataFrame | None:
    """Compute ``df`` once for use in joins: broadcast it if small, otherwise materialize it. Return None if empty."""
    rows = collect_if_small(df, row_bytes)
    if rows is None:
        return materialize(df)
    return broadcast_rows(df.sparkSession, rows) if len(rows) else None


def create_local_frame(
    spark: SparkSession, rows: pa.Table, schema: StructType | None = None
) -> DataFrame:
    """Create a single-partition DataFrame from an Arrow table whose size has already been checked."""
    df = spark.createDataFrame(rows, schema).coalesce(1)
    _HELD[df] = rows
    return df


def collect_or_materialize(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Compute ``df`` once and truncate its lineage: collect it to the driver if small, otherwise materialize it."""
    rows = collect_if_small(df, row_bytes)
    return (
        materialize(df)
        if rows is None
        else create_local_frame(df.sparkSession, rows, df.schema)
    )


def localize_if_small(stored_df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Return a driver-local copy of a stored table if it is small; otherwise return it unchanged."""
    rows = collect_if_small(stored_df, row_bytes)
    return (
        stored_df
        if rows is None
        else create_local_frame(stored_df.sparkSession, rows, stored_df.schema)
    )


def worth_narrowing(table: DataFrame) -> bool:
    """Return whether the table exceeds one block. A smaller table is cheaper to join in full than to prefilter."""
    return estimated_bytes(table) > get_int_setting(table.sparkSession, BLOCK_BYTES)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``table`` with ``keys_df`` if the table is large enough to benefit and the keys can be broadcast."""
    keys = collect_if_small(keys_df.distinct()) if worth_narrowing(table) else None
    return (
        table
        if keys is None
        else semi_join(table, broadcast_rows(table.sparkSession, keys))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data explicitly, since Spark would choose too few tasks based on size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_if_needed(df: DataFrame, *keys: str, passes: int = 1) -> DataFrame:
    """Rebalance a scan before ``passes`` of expensive per-row work. Large or balanced inputs are left unchanged.

    Parquet splits only at row group boundaries, so a small input could leave most cores idle. Such an input is
    repartitioned by ``keys`` and, for multiple passes, materialized, unless it is too small to justify the cost.
    """
    if has_work_for_all_cores(df) or (
        passes > 1 and passes * estimated_bytes(df) < _BYTES_WORTH_WRITING
    ):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_partition = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    if max(rows_per_partition, default=0) * num_cores <= 2 * sum(rows_per_partition):
        return df
    return (
        df.repartition(num_cores, *keys)
        if passes == 1
        else materialize(df.repartition(num_cores, *keys))
    )


def has_work_for_all_cores(df: DataFrame) -> bool:
    """Return whether the estimated size can keep every core busy. Use for performance tuning, never safety checks."""
    return (
        estimated_bytes(df)
        > _BUSY_CORE_BYTES * df.sparkSession.sparkContext.defaultParallelism
    )


def choose_distance_operand(table: DataFrame, column: VectorColumn) -> VectorColumn:
    """Keep the column's dimension, which enables codegen for the distance sum, only if the table size justifies it."""
    return column if has_work_for_all_cores(table) else column.sized(None)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
