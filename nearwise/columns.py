"""Vector column kinds, their supported metrics, and column resolution from a table's schema."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

DENSE = "dense"
HALF = "half"
SPARSE = "sparse"
BIT = "bit"
VECTOR_KINDS = (DENSE, HALF, SPARSE, BIT)

# Metric names as they appear in requests.
COSINE = "cosine"
L2 = "l2"
L1 = "l1"
INNER_PRODUCT = "innerProduct"
HAMMING, JACCARD = "hamming", "jaccard"
NUMERIC_METRICS = (COSINE, L2, L1, INNER_PRODUCT)
BIT_METRICS = (HAMMING, JACCARD)

DEFAULT_METRIC = COSINE
DEFAULT_LIMIT = 10

# Searches round distances to this precision so that floating-point summation order does not affect ranking.
DECIMALS = 9

_SPARSE_FIELDS = ["dimensions", "indices", "weights"]


@dataclass(frozen=True)
class VectorColumn:
    """The name, kind and dimensions of a vector column.

    Dense and half vectors are arrays of numbers, bit vectors are strings of 0 and 1, and sparse
    vectors are structs of ``dimensions``, one-based ``indices`` and their ``weights``.
    """

    name: str
    kind: str = DENSE
    dimensions: int | None = None

    def __post_init__(self) -> None:
        if self.kind not in VECTOR_KINDS:
            raise ValueError(
                f"Unknown vector kind {self.kind!r}; choose one of {VECTOR_KINDS}."
            )
        if self.dimensions is not None and self.dimensions < 1:
            raise ValueError(f"Column {self.name!r} needs at least one dimension.")

    @property
    def metrics(self) -> tuple[str, ...]:
        return BIT_METRICS if self.kind == BIT else NUMERIC_METRICS

    @property
    def metadata(self) -> dict:
        """Field metadata that declares this vector column; Spark persists it in Parquet files."""
        dimension_metadata = (
            {} if self.dimensions is None else {"dimensions": self.dimensions}
        )
        return {"vector_kind": self.kind, **dimension_metadata}

    @property
    def typical_bytes(self) -> int:
        """Estimated bytes per vector, used to size row blocks to fit in memory."""
        if self.kind == SPARSE or self.dimensions is None:
            return 512
        return self.dimensions if self.kind == BIT else 4 * self.dimensions

    def named(self, name: str) -> VectorColumn:
        """Return a copy with the given column name."""
        return replace(self, name=name)

    def sized(self, dimensions: int | None) -> VectorColumn:
        return replace(self, dimensions=dimensions)

    def require_metric(self, metric: str) -> None:
        if metric not in self.metrics:
            raise ValueError(
                f"Metric {metric!r} does not suit the {self.kind} column {self.name!r}; "
                f"choose one of {self.metrics}."
            )


def quote(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def declare(table: DataFrame, *columns: VectorColumn) -> DataFrame:
    """Record the kind and dimensions of vector columns in the table's schema metadata."""
    for column in columns:
        table = table.withMetadata(column.name, column.metadata)
    return table


def vector_columns(table: DataFrame) -> list[VectorColumn]:
    """Return the table's vector columns. String columns are included only if declared as bit vectors."""
    field_kinds = ((field, _infer_vector_kind(field)) for field in table.schema.fields)
    return [
        VectorColumn(field.name, kind, field.metadata.get("dimensions"))
        for field, kind in field_kinds
        if kind
    ]


def resolve_vector_column(
    table: DataFrame, by: str | VectorColumn | None = None
) -> VectorColumn:
    """Return the vector column specified by ``by``, defaulting to the table's only vector column."""
    name = by.name if isinstance(by, VectorColumn) else by
    if name and name not in table.columns:
        raise ValueError(f"Unknown column {name!r}; the table has {table.columns}.")
    if isinstance(by, VectorColumn):
        return by
    columns_by_name = {column.name: column for column in vector_columns(table)}
    if name:
        if name not in columns_by_name:
            raise ValueError(f"Column {name!r} is not a vector column.")
        return columns_by_name[name]
    if not columns_by_name:
        raise ValueError("The table has no vector column.")
    if len(columns_by_name) > 1:
        raise ValueError(
            f"The table has several vector columns; name one of {list(columns_by_name)} as `by`."
        )
    return next(iter(columns_by_name.values()))


def resolve_with_dimensions(
    table: DataFrame, by: str | VectorColumn | None = None
) -> VectorColumn:
    """Resolve a vector column, inferring undeclared dimensions from its non-empty vectors, whose sizes must match."""
    column = resolve_vector_column(table, by)
    if column.dimensions is not None:
        return column
    sizes = table.selectExpr(f"nullif({dimensions_sql(column)}, 0) AS size")
    min_size, max_size = sizes.selectExpr("min(size)", "max(size)").first()
    if min_size != max_size:
        raise ValueError(
            f"Column {column.name!r} holds vectors of {min_size} to {max_size} dimensions; declare the size to use."
        )
    return column.sized(max_size or 1)


def dimensions_sql(column: VectorColumn) -> str:
    """Return a SQL expression for the number of dimensions of each vector in the column."""
    quoted_name = quote(column.name)
    if column.kind == SPARSE:
        return f"{quoted_name}.dimensions"
    return (
        f"length({quoted_name})" if column.kind == BIT else f"array_size({quoted_name})"
    )


def _infer_vector_kind(field: StructField) -> str | None:
    data_type = field.dataType
    if "vector_kind" in field.metadata:
        return field.metadata["vector_kind"]
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, (FloatType, DoubleType)
    ):
        return DENSE
    if isinstance(data_type, StructType) and data_type.names == _SPARSE_FIELDS:
        return SPARSE
    return None
