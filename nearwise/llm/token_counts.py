"""Count tokens per document in flat, unindexed token files.

Each file is a single array of token ids, with an end-of-document id after each document. Files of any
size are split into blocks, and tasks find each block's separators with one vectorized comparison. A
document may span many blocks, so a prefix scan gives each block the position of the last preceding
separator and the number of preceding documents. Tokens are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from nearwise.plans.sizing import deal_out
from nearwise.plans.workspace import materialize

# The prefix scan has two levels, so that no task holds all blocks of a very large file.
_BLOCKS_PER_GROUP = 1024


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``path, length`` for the files in a directory or matching a glob, without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr("_metadata.file_path AS path", "length")
    )


def count_tokens(
    files: DataFrame, separator: int, *, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count tokens per document in ``files(path, length)``, a table of Arrow-readable URIs and sizes in bytes.

    ``dtype`` is the NumPy dtype of a token id. Returns ``path, doc_no, start, n_tokens, terminated``: each
    document's zero-based index and token offset within its file, and its token count excluding the separator.
    Consecutive separators produce an empty document. Tokens after a file's last separator form a document
    that is not ``terminated``, and a trailing partial token is ignored. Empty files and rows with a null
    produce no documents, duplicate rows are scanned once, and other columns are ignored.
    """
    token = np.dtype(dtype)
    if (
        token.kind not in "iu"
        or not np.iinfo(token).min <= separator <= np.iinfo(token).max
        or block_tokens < 1
    ):
        raise ValueError(
            "dtype must be an integer type that holds the separator, and block_tokens 1 or more."
        )
    files = files.filter(col("path").isNotNull() & (col("length") >= token.itemsize))
    files = files.groupBy("path").agg(
        expr(f"max(length) DIV {token.itemsize} AS file_tokens")
    )
    blocks = files.withColumn(
        "block", expr(f"explode(sequence(0, (file_tokens - 1) DIV {block_tokens}))")
    )
    scan_blocks = partial(_add_document_ends, separator, token, block_tokens)
    scanned_blocks = deal_out(blocks, "path", "block").mapInArrow(
        scan_blocks, f"{blocks.schema.toDDL()}, ends array<long>"
    )
    scanned_blocks = materialize(scanned_blocks.filter("size(ends) > 0"))

    previous_ends = F.slice(concat(array("end_before"), "ends"), 1, size("ends")).alias(
        "previous"
    )
    bounds = posexplode(arrays_zip(previous_ends, "ends")).alias("place", "bounds")
    return (
        _add_prefix_aggregates(scanned_blocks)
        .select("path", "file_tokens", "docs_before", bounds)
        .selectExpr(
            "path",
            "docs_before + place AS doc_no",
            "bounds.previous + 1 AS start",
            "bounds.ends - bounds.previous - 1 AS n_tokens",
            "bounds.ends < file_tokens AS terminated",
        )
    )


def _add_document_ends(
    separator: int,
    token: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each block's document end offsets: its separators, plus EOF if the last document is unterminated."""
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            count = min(block_tokens, block["file_tokens"] - start)
            filesystem, path = pyarrow.fs.FileSystem.from_uri(block["path"])
            with filesystem.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(count * token.itemsize, start * token.itemsize),
                    token,
                    count,
                )
            ends = start + np.flatnonzero(tokens == separator)
            if start + count == block["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, start + count)
            yield batch.slice(row_idx, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def _add_prefix_aggregates(blocks: DataFrame) -> DataFrame:
    """Add ``docs_before`` and ``end_before``: the document count and last end offset of a file's preceding blocks."""
    blocks = blocks.withColumn("group", expr(f"block DIV {_BLOCKS_PER_GROUP}"))
    doc_count = F.sum(size("ends"))
    last_end = F.max(element_at("ends", -1))
    preceding_groups = (
        Window.partitionBy("path")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy("path", "group")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    groups = blocks.groupBy("path", "group").agg(
        doc_count.alias("docs"), last_end.alias("end")
    )
    groups = groups.withColumns(
        {
            "docs": F.sum("docs").over(preceding_groups),
            "end": F.max("end").over(preceding_groups),
        }
    )
    return blocks.join(groups, ["path", "group"]).withColumns(
        {
            "docs_before": zeroifnull("docs")
            + zeroifnull(doc_count.over(preceding_blocks)),
            "end_before": coalesce(last_end.over(preceding_blocks), "end", lit(-1)),
        }
    )
