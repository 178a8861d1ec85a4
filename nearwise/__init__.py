"""Vector search and vector analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from nearwise.columns import (
    BIT,
    DENSE,
    HALF,
    SPARSE,
    VectorColumn,
    declare,
    vector_columns,
)
from nearwise.functions.sql import register_functions
from nearwise.indexes import (
    GraphIndex,
    GroupIndex,
    ListIndex,
    PostingIndex,
    hnsw,
    ivfflat,
    vector_index,
)
from nearwise.operators.audit import check_vectors
from nearwise.operators.bit_pairs import hamming_join, hamming_pairs, jaccard_pairs
from nearwise.operators.joins import nearest_join, rerank_join, within_distance_join
from nearwise.operators.neighbors import (
    approximate_join,
    approximate_neighbors,
    similar_to_join,
)
from nearwise.operators.query_vectors import SparseVector
from nearwise.operators.radius import radius_groups, radius_pairs
from nearwise.operators.search import (
    SearchSettings,
    nearest,
    similar_to,
    within_distance,
)
from nearwise.operators.sparse_pairs import sparse_cosine_pairs
from nearwise.operators.totals import vector_totals
from nearwise.plans.workspace import temporary_steps
from nearwise.sources.tables import Table

__version__ = "0.2.0"

__all__ = [
    "BIT",
    "DENSE",
    "HALF",
    "SPARSE",
    "GraphIndex",
    "GroupIndex",
    "ListIndex",
    "PostingIndex",
    "SearchSettings",
    "SparseVector",
    "Table",
    "VectorColumn",
    "approximate_join",
    "approximate_neighbors",
    "check_vectors",
    "declare",
    "hamming_join",
    "hamming_pairs",
    "hnsw",
    "ivfflat",
    "jaccard_pairs",
    "nearest",
    "nearest_join",
    "radius_groups",
    "radius_pairs",
    "register_functions",
    "rerank_join",
    "similar_to",
    "similar_to_join",
    "sparse_cosine_pairs",
    "temporary_steps",
    "vector_columns",
    "vector_index",
    "vector_totals",
    "within_distance",
    "within_distance_join",
]

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
