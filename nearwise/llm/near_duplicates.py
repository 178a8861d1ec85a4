"""Near-duplicate clustering using an LSH forest for candidates and full shingle sets for verification.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Candidate pairs from the forest group the representatives into connected components (neighborhoods).
   Where a prefix has more leaves than the forest pairs up, an exact join on their rarest shingles adds
   the missing edges.
3. Neighborhoods are split into blocks of bounded size. Each candidate pair is assigned to the tile for
   its two blocks. A tile intersects the full sets of all its documents and emits a spanning forest
   rather than every matching pair.
4. In a multi-block neighborhood, documents still outside the largest cluster are compared with every
   block, so the forest's neighbor limit loses no links within a neighborhood.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from nearwise.kernels.forests import UnionFind
from nearwise.llm.frames import broadcast_if_small, join_skewed
from nearwise.llm.lsh_forest import LshForest
from nearwise.llm.rare_shingles import possible_links
from nearwise.llm.shingles import ShingleSets
from nearwise.operators.components import find_component_roots
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import deal_out, get_shuffle_partitions
from nearwise.plans.workspace import materialize, materialize_result

# Block size is the average load per task, clamped to these shingle counts. Short documents count
# as _LEAST_WEIGHT shingles, which also bounds the size of a tile's pairwise matrix.
_SMALLEST_BLOCK, _LARGEST_BLOCK = 1 << 16, 1 << 19
_LEAST_WEIGHT = 512
_ROWS_PER_SLAB = 256
_TILE = ("neighborhood", "low", "high")


def find_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Assign each document in ``docs(doc_id, text)`` to a near-duplicate cluster.

    Two documents are linked if the Jaccard similarity of their word shingles meets the threshold of
    ``forest``, by default 75% on five-word shingles. Words are split on ASCII whitespace, with A-Z
    lowercased; a text with too few words forms a single shingle. Texts are never truncated.

    Returns ``doc_id, n_shingles, component_id, kept, n_rows``. ``component_id`` is the smallest id in the
    cluster, ``kept`` marks the document with that id, and ``n_rows`` counts the input rows per id.
    Duplicate rows count as one document, and rows with a null id are dropped. Null, empty and blank
    texts never match. Other columns are ignored, and empty input gives an empty result.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string")).filter(
        "doc_id IS NOT NULL"
    )
    signed = materialize(forest.sign(docs))
    by_set = signed.filter("n_shingles > 0").groupBy("set_id")
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "paths", "sketch")
    ]
    pairs = materialize(
        forest.walk(by_set.agg(F.min("doc_id").alias("doc_id"), *signature_aggs))
    )
    overflow = docs.join(
        broadcast_if_small(pairs.filter("a = b").selectExpr("a AS doc_id")),
        "doc_id",
        "left_semi",
    )
    extra_edges = materialize_result(
        possible_links, overflow, forest.shingle_words, forest.min_percent
    )
    roots = _find_verified_roots(
        pairs.filter("a != b"), extra_edges, docs, signed, forest
    )

    clusters = by_set.agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    ).join(roots, "node", "left")
    clusters = clusters.filter("copies > 1 OR root < node")
    clusters = materialize(
        clusters.selectExpr("set_id", "coalesce(root, node) AS root")
    )
    documents = join_skewed(
        signed.select("doc_id", "n_shingles", "set_id"), clusters, "set_id", "left"
    )
    return documents.groupBy("doc_id").agg(
        expr("max(n_shingles) AS n_shingles"),
        expr("min(coalesce(root, doc_id)) AS component_id"),
        expr("min(coalesce(root, doc_id)) = doc_id AS kept"),
        expr("count(*) AS n_rows"),
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one full row of ``docs`` per ``find_near_duplicates`` cluster, plus all rows with a null id."""
    affected = materialize_result(
        lambda: find_near_duplicates(docs, forest)
        .filter("NOT kept OR n_rows > 1")
        .select("doc_id", "kept")
    )
    affected = broadcast_if_small(affected)
    deduplicated = docs.join(
        affected.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return docs.join(
        affected, docs["doc_id"] == affected["doc_id"], "left_anti"
    ).unionByName(deduplicated)


def _find_verified_roots(
    candidates: DataFrame,
    extra_edges: DataFrame,
    docs: DataFrame,
    signed: DataFrame,
    forest: LshForest,
) -> DataFrame:
    """Return ``node, root`` for each representative connected to a smaller id by verified links.

    ``extra_edges`` extend the neighborhoods formed by ``candidates``.
    """
    connected = find_component_roots(candidates.union(extra_edges))
    connected = connected.selectExpr(
        "explode(array(node, root)) AS doc_id", "root AS neighborhood"
    )
    members = connected.join(signed.select("doc_id", "n_shingles"), "doc_id").groupBy(
        "doc_id", "neighborhood"
    )
    members = materialize(
        members.agg(greatest(F.max("n_shingles"), lit(_LEAST_WEIGHT)).alias("weight"))
    )
    texts = docs.join(
        broadcast_if_small(members), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])

    loads = members.groupBy("neighborhood").agg(F.sum("weight").alias("load"))
    total_load, max_load = loads.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max("load"))
    ).first()
    block_size = min(
        max(total_load // get_shuffle_partitions(docs.sparkSession), _SMALLEST_BLOCK),
        _LARGEST_BLOCK,
    )
    if max_load <= block_size:
        # Each neighborhood fits in one tile, so its spanning forest is final.
        return _verify_links(
            members.selectExpr("neighborhood", "0 AS low", "0 AS high", "doc_id"),
            texts,
            forest,
        )

    texts = materialize(texts)
    doc_blocks = salted_join(members, loads, "neighborhood").withColumn(
        "block", _hash_to_block(ceil(col("load") / block_size))
    )
    roots = find_component_roots(
        _verify_links(
            _assign_candidate_tiles(candidates, materialize(doc_blocks)), texts, forest
        )
    )
    oversized = salted_join(
        members,
        materialize(loads.filter(col("load") > block_size)),
        "neighborhood",
        "left_semi",
    )
    return find_component_roots(
        roots.union(
            _verify_links(
                _assign_unmerged_tiles(oversized, roots, block_size), texts, forest
            )
        )
    )


def _hash_to_block(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks)


def _assign_candidate_tiles(candidates: DataFrame, doc_blocks: DataFrame) -> DataFrame:
    """Assign each candidate pair to the tile for its two blocks, and each member to its block's diagonal tile."""
    diagonal = doc_blocks.selectExpr(
        "neighborhood", "block AS low", "block AS high", "doc_id"
    )
    doc_blocks = broadcast_if_small(doc_blocks)
    pairs = candidates.join(
        doc_blocks.selectExpr("doc_id AS a", "block AS block_a", "neighborhood"), "a"
    )
    pairs = pairs.join(doc_blocks.selectExpr("doc_id AS b", "block AS block_b"), "b")
    assignments = pairs.selectExpr(
        "neighborhood",
        "least(block_a, block_b) AS low",
        "greatest(block_a, block_b) AS high",
        "explode(array(a, b)) AS doc_id",
    )
    return assignments.union(diagonal).distinct()


def _assign_unmerged_tiles(
    members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Assign tiles that compare members outside their neighborhood's largest cluster with all other blocks."""
    members = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = materialize(members.withColumn("root", coalesce("root", "doc_id")))
    clusters = members.groupBy("neighborhood", "root").agg(
        F.sum("weight").alias("load")
    )
    block_counts = clusters.groupBy("neighborhood").agg(
        expr("max(struct(load, root)).root AS largest"),
        ceil(F.max("load") / block_size).alias("settled_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_size).alias("straggler_blocks"),
    )
    members = salted_join(
        members, block_counts.filter("straggler_blocks > 0"), "neighborhood"
    )

    # Unmerged blocks come first and pair with all others; the largest cluster's blocks pair only with those.
    n_unmerged = col("straggler_blocks")
    n_merged = col("settled_blocks")
    is_merged = col("root") == col("largest")
    block_id = when(is_merged, n_unmerged + _hash_to_block(n_merged)).otherwise(
        _hash_to_block(n_unmerged)
    )
    partners = sequence(
        lit(0), when(is_merged, n_unmerged).otherwise(n_unmerged + n_merged) - 1
    )
    assignments = members.select(
        "neighborhood",
        "doc_id",
        block_id.alias("own"),
        explode(partners).alias("partner"),
    )
    return assignments.filter("own != partner").selectExpr(
        "neighborhood",
        "least(own, partner) AS low",
        "greatest(own, partner) AS high",
        "doc_id",
    )


def _verify_links(
    assignments: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Return each tile's spanning forest of pairs that meet the Jaccard threshold, as ``node, root``."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(tile["text"], forest.shingle_words)
        intersections = sets.intersections()
        union_find = UnionFind(tile["doc_id"], tile["doc_id"])
        for start in range(0, len(tile), _ROWS_PER_SLAB):
            rows = slice(start, start + _ROWS_PER_SLAB)
            overlap = intersections[rows].astype(np.int64)
            union = sets.sizes[rows, None] + sets.sizes - overlap
            left, right = np.nonzero(
                (overlap > 0) & (100 * overlap >= forest.min_percent * union)
            )
            union_find.link(union_find.left[start + left], union_find.right[right])
        return union_find.table().select(["node", "root"])

    tiles = deal_out(assignments.join(texts, "doc_id"), *_TILE).groupBy(*_TILE)
    return materialize(
        tiles.applyInArrow(cluster_tile, "node long, root long").filter("node != root")
    )
