"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a table of bounded size. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from nearwise.columns import quote

# A filter has at most 2 ** 20 64-bit words, or 16 MiB including their indices. Each key sets four bits in one word.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``keys_df``, plus some false positives, without shuffling ``df``.

    The false positive rate is about 1 in 5,000 with a million keys in the filter, and 1 in 20 with ten million.
    """
    hash_sql = f"xxhash64({quote(key)})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _WORD_INDEX_BITS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
