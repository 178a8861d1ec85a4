"""Jobs that use an approximate nearest-neighbor index of the articles, stored as ``index`` in the output directory.

The two build jobs always rebuild the index. The others reuse an existing index, fail if its settings differ,
and build one only if none exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearwise.columns import (
    COSINE,
    HAMMING,
    INNER_PRODUCT,
    JACCARD,
    L1,
    L2,
    resolve_vector_column,
)
from nearwise.functions import parse_sparse, well_formed_or_null
from nearwise.indexes import GraphIndex, ListIndex, PostingIndex
from nearwise.indexes.base import SearchIndex
from nearwise.indexes.lists import DEFAULT_LISTS, DEFAULT_PROBES
from nearwise.jobs.common import HIT_KEY_COLUMNS, MATCH_RADIUS, read_articles_for_reuse
from nearwise.operators.changes import get_invalid_changes
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.top import first_per_group
from nearwise.plans.workspace import materialize, run_concurrently
from nearwise.sources.catalog import EMBEDDING, KEYWORDS, read_table
from nearwise.sources.tables import Output
from nearwise.streaming.upkeep import record_changes

# Minimum cosine similarity for a keyword match.
_SHARED_KEYWORDS = 0.05


def ivf_index_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    column: str = "embedding",
    metric: str = COSINE,
    lists: int = DEFAULT_LISTS,
) -> DataFrame:
    """Build an IVF index on an article vector column and return a summary of its lists."""
    index = _open_or_build_index(
        ListIndex,
        spark,
        data_dir,
        out_dir,
        column,
        anew=True,
        metric=metric,
        lists=lists,
    )
    return index.describe().withColumnRenamed("n_rows", "n_articles")


def ivf_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Return the top ten articles per saved search by cosine distance, from the ``probes`` nearest of 100 IVF lists."""
    return _run_saved_searches(
        _open_or_build_index(ListIndex, spark, data_dir, out_dir, "embedding"),
        data_dir,
        probes=probes,
    )


def ivf_filtered_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return ten published Japanese articles per saved search, probing as many IVF lists as needed."""
    index = _open_or_build_index(ListIndex, spark, data_dir, out_dir, "embedding")
    return _run_saved_searches(
        index,
        data_dir,
        table=read_table(spark, data_dir, "articles"),
        where="published AND lang = 'ja'",
    )


def ivf_within_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, probes: int = 20
) -> DataFrame:
    """Return all articles within the match radius of each saved search, from its ``probes`` nearest IVF lists."""
    index = _open_or_build_index(ListIndex, spark, data_dir, out_dir, "embedding")
    return _run_saved_searches(
        index, data_dir, probes=probes, limit=None, max_distance=MATCH_RADIUS
    )


def ivf_half_l2_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top ten articles per saved search by image embedding L2 distance, using an IVF index."""
    return _run_saved_searches(
        _open_or_build_index(
            ListIndex, spark, data_dir, out_dir, "image_embedding", metric=L2
        ),
        data_dir,
    )


def ivf_inner_product_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top ten articles per saved search by maximum inner product, using an IVF index."""
    return _run_saved_searches(
        _open_or_build_index(
            ListIndex, spark, data_dir, out_dir, "embedding", metric=INNER_PRODUCT
        ),
        data_dir,
    )


def ivf_hamming_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top ten articles per saved search by fingerprint Hamming distance, using an IVF index."""
    hits = _run_saved_searches(
        _open_or_build_index(
            ListIndex, spark, data_dir, out_dir, "fingerprint", metric=HAMMING
        ),
        data_dir,
    )
    return hits.withColumn("distance", col("distance").cast("int"))


def ivf_recall_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report recall against the fraction of articles scanned, for tuning the number of IVF lists to probe."""
    index = _open_or_build_index(ListIndex, spark, data_dir, out_dir, "embedding")
    searches = read_table(spark, data_dir, "saved_searches", "search_id", "embedding")
    curve = index.recall_curve(searches, "search_id", probes=(1, 2, 5, 10, 20, 50, 100))
    return curve.withColumnRenamed("n_queries", "n_searches")


def ivf_index_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a stored IVF index, keeping its centroids, and report old and new list assignments.

    An index already in the output directory (e.g. from ``ivf_index_build``) is reused; otherwise one is built.
    """
    index = _apply_change_feed(ListIndex, spark, data_dir, out_dir)
    original_entries = index.entries(as_built=True).selectExpr(
        "article_id", "updated_at AS indexed_at", "list_no AS old_list_no"
    )
    changed_expr = "updated_at IS DISTINCT FROM indexed_at AS changed"
    assignments = index.entries().join(original_entries, "article_id", "left")
    return assignments.selectExpr(
        "article_id", changed_expr, "updated_at", "list_no", "old_list_no"
    )


def hnsw_index_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    column: str = "embedding",
    metric: str = COSINE,
) -> DataFrame:
    """Build an HNSW index with 16 neighbors per node and a construction beam width of 64, and return its nodes."""
    return _open_or_build_index(
        GraphIndex, spark, data_dir, out_dir, column, anew=True, metric=metric
    ).nodes()


def hnsw_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the approximate top ten articles per saved search by cosine distance, using HNSW."""
    return _run_saved_searches(
        _open_or_build_index(GraphIndex, spark, data_dir, out_dir, "embedding"),
        data_dir,
    )


def hnsw_filtered_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return ten published English articles per saved search by cosine distance, using HNSW over all articles."""
    index = _open_or_build_index(GraphIndex, spark, data_dir, out_dir, "embedding")
    return _run_saved_searches(
        index,
        data_dir,
        table=read_table(spark, data_dir, "articles"),
        where="published AND lang = 'en'",
    )


def hnsw_half_l1_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the approximate top ten articles per saved search by image L1 distance, which only HNSW can index."""
    return _run_saved_searches(
        _open_or_build_index(
            GraphIndex, spark, data_dir, out_dir, "image_embedding", metric=L1
        ),
        data_dir,
    )


def hnsw_jaccard_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the approximate top ten articles per saved search by fingerprint Jaccard distance, using HNSW."""
    return _run_saved_searches(
        _open_or_build_index(
            GraphIndex, spark, data_dir, out_dir, "fingerprint", metric=JACCARD
        ),
        data_dir,
    )


def hnsw_index_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a stored HNSW index, relinking only affected shards, then run the saved searches.

    An index already in the output directory (e.g. from ``hnsw_index_build``) is reused; otherwise one is built.
    """
    return _run_saved_searches(
        _apply_change_feed(GraphIndex, spark, data_dir, out_dir), data_dir
    )


def sparse_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return up to ten articles per saved search by keyword cosine distance, using an inverted index."""
    return _run_saved_searches(
        _open_or_build_index(PostingIndex, spark, data_dir, out_dir, "keywords"),
        data_dir,
    )


def sparse_index_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each article's latest valid keyword upload into a stored inverted index, then run the saved searches.

    The index's ledger tracks the latest upload per article, so stale uploads in later runs have no effect.
    """
    index = _open_or_build_index(PostingIndex, spark, data_dir, out_dir, "keywords")
    uploads = read_table(spark, data_dir, "vector_uploads").filter(
        "by_column = 'keywords'"
    )
    uploads = materialize(
        salted_join(
            uploads,
            read_table(spark, data_dir, "articles", "article_id"),
            "article_id",
            "left_semi",
        )
        .withColumn("keywords", parse_sparse("vector_text"))
        .select(
            "article_id", "upload_id", well_formed_or_null(KEYWORDS).alias("keywords")
        )
    ).filter("keywords IS NOT NULL")
    ledger = index.ledger
    affected_ids = uploads.select("article_id")
    if ledger.exists():
        uploads = uploads.unionByName(ledger.lookup(affected_ids))
    ledger.upsert(
        first_per_group(uploads, ["article_id"], ["upload_id DESC"]), ["article_id"]
    )
    index.update(ledger.lookup(affected_ids))
    return _run_saved_searches(index, data_dir)


def indexed_search_options(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    where: str = "published",
    offset: int = 5,
    limit: int = 20,
) -> DataFrame:
    """Return a filtered, thresholded page of hits with titles per saved search from IVF, HNSW and sparse indexes.

    Each index is stored in an output subdirectory named after its ``index_kind``.
    """
    output = Output(spark, out_dir)
    search_options = {
        "where": where,
        "offset": offset,
        "limit": limit,
        "select": ["title"],
        "similarity": True,
    }

    def search_index(
        index_kind: str, method: type[SearchIndex], by: str, **threshold: float
    ) -> DataFrame:
        index = _open_or_build_index(
            method, spark, data_dir, output.folder(index_kind), by
        )
        hits = _run_saved_searches(
            index,
            data_dir,
            table=read_table(spark, data_dir, "articles"),
            **search_options,
            **threshold,
        )
        return hits.select(
            lit(index_kind).alias("index_kind"),
            *HIT_KEY_COLUMNS,
            "rank",
            "title",
            "distance",
            "similarity",
        )

    result_pages = run_concurrently(
        spark,
        lambda: search_index(
            "lists", ListIndex, "embedding", max_distance=MATCH_RADIUS
        ),
        lambda: search_index(
            "graph", GraphIndex, "embedding", max_distance=MATCH_RADIUS
        ),
        lambda: search_index(
            "sparse", PostingIndex, "keywords", min_similarity=_SHARED_KEYWORDS
        ),
    )
    return reduce(DataFrame.union, result_pages)


def _apply_change_feed[Index: SearchIndex](
    method: type[Index], spark: SparkSession, data_dir: str, out_dir: str | None
) -> Index:
    """Apply the change feed to the stored embedding index, quarantine invalid changes, and return the index.

    Changes are merged into the ledger first, then the index is updated from the ledger record of each article
    in the feed. Feeds can therefore arrive in any order, and rerunning an interrupted job completes it.
    """
    output = Output(spark, out_dir)
    feed = read_table(spark, data_dir, "vector_changes")
    articles = read_table(
        spark, data_dir, "articles", "article_id", "updated_at", "embedding"
    )
    index = _open_or_build_index(method, spark, data_dir, output.path, "embedding")
    run_concurrently(
        spark,
        lambda: record_changes(index.ledger, articles, feed, "article_id", EMBEDDING),
        lambda: output.table("quarantine").upsert(
            get_invalid_changes(feed, EMBEDDING), ["change_id"]
        ),
    )
    index.update(
        index.ledger.lookup(feed.select("article_id")).select(articles.columns)
    )
    return index


def _open_or_build_index[Index: SearchIndex](
    method: type[Index],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    by: str,
    anew: bool = False,
    **options,
) -> Index:
    articles = read_table(spark, data_dir, "articles")
    path = Output(spark, out_dir).folder("index")
    options["by"] = resolve_vector_column(articles, by)
    if anew or not method.exists(spark, path):
        return method.build(
            read_articles_for_reuse(spark, data_dir, "updated_at", by),
            path,
            "article_id",
            **options,
        )
    return method.open_or_build(articles, path, "article_id", **options)


def _run_saved_searches(index: SearchIndex, data_dir: str, **options) -> DataFrame:
    searches = read_table(
        index.spark, data_dir, "saved_searches", "search_id", index.column.name
    )
    return index.search(searches, "search_id", **options)
