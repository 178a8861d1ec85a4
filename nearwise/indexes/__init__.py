"""Approximate nearest neighbor (ANN) indexes, stored as tables and searched by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwise.indexes.base import SearchIndex
from nearwise.indexes.graph import GraphIndex
from nearwise.indexes.groups import GroupIndex
from nearwise.indexes.lists import ListIndex
from nearwise.indexes.postings import PostingIndex

__all__ = [
    "GraphIndex",
    "GroupIndex",
    "ListIndex",
    "PostingIndex",
    "hnsw",
    "ivfflat",
    "vector_index",
]

ivfflat = ListIndex.build
hnsw = GraphIndex.build


def vector_index(
    table: DataFrame, path: str, key: str, *, using: str, **options
) -> SearchIndex:
    """Build an index with the method named by ``using``: ``ivfflat``, ``hnsw`` or ``postings``."""
    index_classes = {
        index_cls.method: index_cls
        for index_cls in (ListIndex, GraphIndex, PostingIndex)
    }
    if using not in index_classes:
        raise ValueError(
            f"Unknown index method {using!r}; choose one of {list(index_classes)}."
        )
    return index_classes[using].build(table, path, key, **options)
