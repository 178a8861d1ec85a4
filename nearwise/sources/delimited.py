"""Read and write delimited text files compatible with database bulk loaders."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tab-separated with a header; \N marks a null to distinguish it from an empty string.
_CSV_OPTIONS = {"sep": "\t", "header": True, "nullValue": r"\N"}


def write_delimited(df: DataFrame, base_dir: str) -> str:
    """Write ``df`` to a new timestamped subdirectory of ``base_dir`` and return its path. Earlier exports are kept."""
    path = f"{base_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.options(**_CSV_OPTIONS).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a delimited export. The explicit schema prevents bit strings from being inferred as numbers."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST").csv(path)
