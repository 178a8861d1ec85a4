"""Column expressions on vectors, for use in any batch or streaming DataFrame."""

from nearwise.functions.aggregates import avg_vector, sum_vector
from nearwise.functions.arithmetic import add, concat, divide, multiply, subtract
from nearwise.functions.distances import (
    all_measures,
    cosine_distance,
    cosine_similarity,
    distance,
    hamming_distance,
    inner_product,
    jaccard_distance,
    l1_distance,
    l2_distance,
    negative_inner_product,
    pack_bits,
    packed_hamming_distance,
    packed_jaccard_distance,
    rounded,
    similarity_of,
)
from nearwise.functions.literals import (
    format_dense,
    format_sparse,
    parse_dense,
    parse_sparse,
)
from nearwise.functions.operands import dimensions
from nearwise.functions.transforms import (
    binary_quantize,
    canonical_sparse,
    norm,
    normalize,
    subvector,
    to_half,
)
from nearwise.functions.validity import (
    condition,
    has_direction,
    is_well_formed,
    well_formed_or_null,
)

__all__ = [
    "add",
    "all_measures",
    "avg_vector",
    "binary_quantize",
    "canonical_sparse",
    "concat",
    "condition",
    "cosine_distance",
    "cosine_similarity",
    "dimensions",
    "distance",
    "divide",
    "format_dense",
    "format_sparse",
    "hamming_distance",
    "has_direction",
    "inner_product",
    "is_well_formed",
    "jaccard_distance",
    "l1_distance",
    "l2_distance",
    "multiply",
    "negative_inner_product",
    "norm",
    "normalize",
    "pack_bits",
    "packed_hamming_distance",
    "packed_jaccard_distance",
    "parse_dense",
    "parse_sparse",
    "rounded",
    "similarity_of",
    "subtract",
    "subvector",
    "sum_vector",
    "to_half",
    "well_formed_or_null",
]
