"""Connect all similar sets by prefix filtering (Xiao et al., 2008), without enumerating every pair.

Shingles are ordered by ascending document frequency. The overlap of two sets is bounded by the number of
shingles each has from their first shared one onward, so similar sets must share one of their rarest
shingles. A passage found in thousands of documents sorts last, and only connects documents that contain
little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, row_number

from nearwise.llm.frames import join_skewed
from nearwise.llm.shingles import ShingleSets
from nearwise.llm.text import iter_text_chunks
from nearwise.plans.sizing import deal_out
from nearwise.plans.workspace import materialize


def possible_links(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Return candidate edges ``(a, b)`` for ``docs(doc_id, text)``.

    Any two documents that are at least ``min_percent`` similar are connected by a path.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = ShingleSets.of(chunk["text"], shingle_words)
            ids = np.repeat(chunk["doc_id"].to_numpy(), sets.sizes)
            sizes = np.repeat(sets.sizes, sets.sizes)
            yield pa.record_batch(
                {"doc_id": ids, "size": sizes, "shingle": sets.hashes.view(np.int64)}
            )

    texts = materialize(deal_out(docs, "doc_id").dropDuplicates(["doc_id"]))
    shingles = texts.mapInArrow(
        explode_shingles, "doc_id long, size long, shingle long"
    )
    doc_freqs = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    ranked = join_skewed(shingles, doc_freqs, "shingle").withColumn(
        "rest", row_number().over(frequency_window)
    )

    # ``reach`` is the maximum size of a similar set, assuming this is the first shingle they share.
    max_size_expr = (
        f"(bigint(rest) * {100 + min_percent}) DIV {min_percent} - size AS reach"
    )
    prefixes = ranked.selectExpr("shingle", "doc_id", "size", max_size_expr)
    prefixes = materialize(prefixes.filter(f"100 * reach >= {min_percent} * size"))

    # The smaller set of a similar pair always satisfies ``reach >= size``.
    hubs = prefixes.filter("reach >= size").groupBy("shingle")
    hubs = hubs.agg(
        expr("min(doc_id) AS hub"),
        expr("min(size) AS smallest"),
        expr("max(reach) AS farthest"),
    )
    candidates = join_skewed(prefixes, materialize(hubs), "shingle")
    candidates = candidates.filter(
        "reach >= smallest AND size <= farthest AND doc_id != hub"
    )
    return candidates.selectExpr("hub AS a", "doc_id AS b").distinct()
