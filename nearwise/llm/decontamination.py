"""Detect benchmark items in documents using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is tiny even if the document contains the whole
item, so the search uses containment: the fraction of the item's shingles found in the document. Each of
an item's smallest hashes occurs in the document with exactly that probability (Broder, 1997). As in LSH
Ensemble (Zhu et al., 2016), items are partitioned by size, and a partition's upper bound determines the
signature length and the number of allowed misses. These are chosen to guarantee no false negatives
at the threshold. Candidates are then verified against the shingle text.
Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from nearwise.llm.bloom_filter import bloom_prefilter
from nearwise.llm.frames import (
    bind,
    broadcast_if_small,
    document_key,
    indices,
    is_small,
    join_skewed,
)
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.workspace import materialize, materialize_result

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Signature length beyond the allowed misses. With two, a single common phrase does not produce a candidate.
_WITNESSES = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
) -> DataFrame:
    """Find all pairs from ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` where the document contains the item.

    A match needs at least ``min_percent`` percent of the item's distinct shingles. Words are runs of letters
    and digits, compared in lowercase; an item shorter than a shingle must appear as a contiguous phrase.

    Returns ``doc_id, item_id, n_shingles, n_shared, containment``. Texts that are null, empty or have no words
    never match. Null ids are preserved, duplicate rows yield one pair, other columns are ignored, and
    the result is empty if either input is empty. Long texts are not truncated.
    """
    return _find_contamination(docs, benchmark, shingle_words, min_percent).drop("key")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = materialize_result(
        lambda: _find_contamination(docs, benchmark, shingle_words, min_percent)
        .select("key")
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key() == contaminated_keys["key"],
        "left_anti",
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be 1 or more, and min_percent between 1 and 100."
        )
    docs = docs.select(document_key().alias("key"), "doc_id", "text")
    tokenized = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    tokenized = tokenized.withColumn("item", unhex(md5(_join_words(col("words")))))
    items = materialize(
        _sign(
            tokenized.select("item", "words").dropDuplicates(["item"]),
            shingle_words,
            min_percent,
        )
    )

    # Collects one row per shingle width: the maximum hash in any signature of that width.
    max_hashes = dict(
        items.groupBy("width").agg(F.max(array_max("signature"))).collect()
    ) or {shingle_words: 0}
    candidates = materialize(_candidates(docs, items, max_hashes))
    overlap_counts = _count_shared_shingles(candidates, docs, items, list(max_hashes))
    matches = overlap_counts.filter(
        100 * col("n_shared") >= min_percent * col("n_shingles")
    )
    item_ids = materialize(tokenized.select("item", "item_id").distinct())
    return join_skewed(matches, item_ids, "item", counted=candidates).selectExpr(
        "key",
        "doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0)


def _join_words(words: Column) -> Column:
    return array_join(words, " ")


def _build_shingles(
    words: Column, width: Column | int, form: Callable[[Column], Column]
) -> Column:
    return transform(
        indices(size(words) - width + 1),
        lambda start: form(F.slice(words, start + 1, width)),
    )


def _sign(items: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Compute each item's shingles, bottom-k signature and minimum number of signature hits for a match."""
    items = items.withColumn("width", least(size("words"), lit(shingle_words)))
    make_shingles = partial(_build_shingles, col("words"), col("width"))
    items = items.withColumn("shingles", array_distinct(make_shingles(_join_words)))
    # Size partitions have upper bounds 1, 2, 3, 4, 6, 8, 12, 16, ...: two per doubling.
    upper_bound = ceil(F.pow(lit(2.0), ceil(2 * log2(size("shingles"))) / 2))
    items = items.withColumn("upper_bound", upper_bound)
    max_misses = expr(f"int(upper_bound * {100 - min_percent} DIV 100)")
    signature = F.slice(
        sort_array(array_distinct(make_shingles(xxhash64))), 1, max_misses + _WITNESSES
    )
    items = items.withColumn("signature", signature)
    min_hits = greatest(size("signature") - max_misses, lit(1))
    return items.select(
        "item", "width", "shingles", "signature", min_hits.alias("needed")
    )


def _candidates(
    docs: DataFrame, items: DataFrame, max_hashes: dict[int, int]
) -> DataFrame:
    """Find candidate pairs where the document's sketch contains enough of the item's signature."""

    def build_sketch(words: Column, width: int) -> Column:
        return F.filter(
            _build_shingles(words, width, xxhash64),
            lambda value: value <= max_hashes[width],
        )

    sketch = bind(
        _words(),
        lambda words: concat(*(build_sketch(words, width) for width in max_hashes)),
    )
    probes = docs.select("key", "doc_id", explode(sketch).alias("value"))
    index = materialize(
        items.select("item", "needed", explode("signature").alias("value"))
    )
    hits = _join_benchmark_shingles(probes, index, "value").groupBy(
        "key", "doc_id", "item", "needed"
    )
    return (
        hits.agg(count_distinct("value").alias("hits"))
        .filter("hits >= needed")
        .select("key", "doc_id", "item")
    )


def _join_benchmark_shingles(
    doc_shingles: DataFrame, item_shingles: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join document shingles to benchmark shingles. For a large benchmark, a Bloom filter reduces the shuffle."""
    if is_small(item_shingles):
        return doc_shingles.join(broadcast(item_shingles), key, how)
    return salted_join(
        materialize(bloom_prefilter(doc_shingles, item_shingles, key)),
        item_shingles,
        key,
        how,
    )


def _count_shared_shingles(
    candidates: DataFrame, docs: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Count shared shingles, joining on document and shingle to avoid skew from frequent items or long documents."""
    item_shingles = items.selectExpr(
        "item", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )
    item_shingles = materialize(item_shingles)
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    shingles = bind(
        _words(),
        lambda words: concat(
            *(_build_shingles(words, width, _join_words) for width in widths)
        ),
    )
    doc_shingles = _join_benchmark_shingles(
        candidate_docs.select("key", explode(shingles).alias("shingle")),
        item_shingles,
        "shingle",
        "left_semi",
    )
    shared = join_skewed(candidates, item_shingles, "item").join(
        doc_shingles.distinct(), ["key", "shingle"], "left_semi"
    )
    return shared.groupBy("key", "doc_id", "item", "n_shingles").agg(
        count("*").alias("n_shared")
    )
