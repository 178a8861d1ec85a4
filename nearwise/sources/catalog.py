"""Table schemas and readers for a multi-tenant search service.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``. Explicit
schemas avoid reading footers, fail fast on incompatible files, and give the operators the kind
and dimension of every vector column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nearwise.columns import BIT, DENSE, HALF, SPARSE, VectorColumn
from nearwise.functions.validity import has_direction
from nearwise.sources.files import Folder

EMBEDDING = VectorColumn("embedding", DENSE, 64)
IMAGE_EMBEDDING = VectorColumn("image_embedding", HALF, 32)
KEYWORDS = VectorColumn("keywords", SPARSE, 30000)
FINGERPRINT = VectorColumn("fingerprint", BIT, 128)
MANUAL_EMBEDDING = VectorColumn("embedding", DENSE, 1536)
ARTICLE_VECTORS = (EMBEDDING, IMAGE_EMBEDDING, KEYWORDS, FINGERPRINT)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_INSTANT = TimestampType()
_FLOATS = ArrayType(FloatType())
_STORAGE_TYPES = {
    DENSE: _FLOATS,
    HALF: _FLOATS,
    SPARSE: StructType()
    .add("dimensions", _INT)
    .add("indices", ArrayType(_INT))
    .add("weights", _FLOATS),
    BIT: _TEXT,
}


def _build_schema(**columns: DataType | VectorColumn) -> StructType:
    return StructType(
        [
            (
                StructField(
                    name,
                    _STORAGE_TYPES[column_type.kind],
                    metadata=column_type.metadata,
                )
                if isinstance(column_type, VectorColumn)
                else StructField(name, column_type)
            )
            for name, column_type in columns.items()
        ]
    )


SCHEMAS = {
    "articles": _build_schema(
        article_id=_ID,
        tenant_id=_ID,
        title=_TEXT,
        category=_TEXT,
        lang=_TEXT,
        published=_FLAG,
        word_count=_INT,
        updated_at=_INSTANT,
        embedding=EMBEDDING,
        image_embedding=IMAGE_EMBEDDING,
        keywords=KEYWORDS,
        fingerprint=FINGERPRINT,
    ),
    "passages": _build_schema(passage_id=_ID, article_id=_ID, embedding=EMBEDDING),
    "manuals": _build_schema(
        manual_id=_ID, tenant_id=_ID, category=_TEXT, embedding=MANUAL_EMBEDDING
    ),
    "article_links": _build_schema(source_id=_ID, target_id=_ID),
    "vector_changes": _build_schema(
        change_id=_ID,
        article_id=_ID,
        tenant_id=_ID,
        op=_TEXT,
        changed_at=_INSTANT,
        embedding=EMBEDDING,
        fingerprint=FINGERPRINT,
    ),
    "vector_uploads": _build_schema(
        upload_id=_ID, article_id=_ID, by_column=_TEXT, vector_text=_TEXT
    ),
    "search_requests": _build_schema(
        request_id=_ID,
        tenant_id=_ID,
        profile_id=_ID,
        requested_at=_INSTANT,
        call_name=_TEXT,
        by_column=_TEXT,
        metric=_TEXT,
        dense_vector=_STORAGE_TYPES[DENSE],
        sparse_vector=_STORAGE_TYPES[SPARSE],
        bit_vector=_STORAGE_TYPES[BIT],
        max_distance=_DOUBLE,
        min_similarity=_DOUBLE,
        row_limit=_INT,
        row_offset=_INT,
        published_only=_FLAG,
    ),
    "related_requests": _build_schema(
        request_id=_ID,
        tenant_id=_ID,
        record_id=_ID,
        record_title=_TEXT,
        record_category=_TEXT,
        metric=_TEXT,
        row_limit=_INT,
        row_offset=_INT,
        published_only=_FLAG,
    ),
    "reactions": _build_schema(
        reaction_id=_ID,
        tenant_id=_ID,
        reader_id=_ID,
        article_id=_ID,
        liked=_FLAG,
        reacted_at=_INSTANT,
    ),
    "search_profiles": _build_schema(
        profile_id=_ID,
        default_metric=_TEXT,
        default_limit=_INT,
        check_finite=_FLAG,
        check_dimensions=_FLAG,
    ),
    "saved_searches": _build_schema(
        search_id=_ID,
        embedding=EMBEDDING,
        image_embedding=IMAGE_EMBEDDING,
        keywords=KEYWORDS,
        fingerprint=FINGERPRINT,
        manual_embedding=MANUAL_EMBEDDING,
    ),
    "embeddings": _build_schema(vec_id=_ID, embedding=_FLOATS, label=_INT),
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, or all columns if none are given."""
    schema = SCHEMAS[table_name]
    if columns:
        schema = StructType([schema[column] for column in columns])
    df = spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
    return df if df.columns == schema.names else df.select(schema.names)


def read_nonzero_vectors(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    by: VectorColumn = EMBEDDING,
) -> DataFrame:
    """Read the given columns plus the vector column ``by``, keeping only rows with a valid, nonzero vector."""
    return read_table(spark, data_dir, table_name, *columns, by.name).filter(
        has_direction(by)
    )


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of the files that arrive in its directory."""
    source_path = f"{table_name}.parquet"
    if Folder(spark, data_dir).is_file(source_path):
        # The streaming file source requires a directory or glob, so wrap a single file in a glob pattern.
        source_path = f"{{{source_path}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{source_path}")
