"""Jobs that apply the change feed to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwise.columns import DEFAULT_LIMIT
from nearwise.functions import divide
from nearwise.jobs.common import HIT_KEY_COLUMNS, article_versions
from nearwise.operators.changes import (
    get_invalid_changes,
    get_active_rows,
    merge_change_feed,
)
from nearwise.operators.joins import nearest_join
from nearwise.operators.refresh import refresh_nearest, refresh_totals
from nearwise.operators.totals import vector_totals
from nearwise.plans.workspace import run_concurrently
from nearwise.sources.catalog import EMBEDDING, read_nonzero_vectors, read_table
from nearwise.sources.tables import Output, Table
from nearwise.streaming.upkeep import merge_changes, record_changes


def merge_vector_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's upserts and deletes into the stored vectors, and quarantine invalid changes.

    The first run writes the merged articles as a table; later runs rewrite the partitions that change.
    """
    output = Output(spark, out_dir)
    change_feed = read_table(spark, data_dir, "vector_changes")
    vectors = output.table("vectors")
    quarantine = output.table("quarantine")
    if vectors.exists():
        merge_changes(vectors, quarantine, change_feed, "article_id", EMBEDDING)
    else:
        run_concurrently(
            spark,
            lambda: vectors.replace(
                merge_change_feed(
                    article_versions(spark, data_dir),
                    change_feed,
                    "article_id",
                    EMBEDDING,
                )
            ),
            lambda: quarantine.replace(get_invalid_changes(change_feed, EMBEDDING)),
        )
    return get_active_rows(vectors.read())


def refresh_saved_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored top 10 for each saved search and return the initial and current ranks.

    The articles are scanned once per search to store a shortlist that extends past the top 10. Later runs
    record the change feed and search only changed articles, unless a shortlist is exhausted.
    """
    searches = read_nonzero_vectors(spark, data_dir, "saved_searches", "search_id")
    articles = read_table(spark, data_dir, "articles", "article_id", "embedding")
    output = Output(spark, out_dir)
    shortlist_size = 4 * DEFAULT_LIMIT
    shortlists = output.table("shortlists")
    results = output.table("results")
    new_searches = (
        searches.join(shortlists.read(), "search_id", "left_anti")
        if shortlists.exists()
        else searches
    )
    _, change_table = run_concurrently(
        spark,
        lambda: shortlists.append(
            nearest_join(new_searches, articles, *HIT_KEY_COLUMNS, limit=shortlist_size)
        ),
        lambda: _record_latest_changes(output, data_dir),
    )
    initial = shortlists.read().filter(f"rank <= {DEFAULT_LIMIT}")
    stored = (results if results.exists() else results.replace(initial)).read()
    refreshed = refresh_nearest(
        shortlists.read(),
        searches,
        articles,
        change_table.read(),
        *HIT_KEY_COLUMNS,
        EMBEDDING,
        depth=shortlist_size,
    )
    updates = refreshed.join(
        stored.toDF(*HIT_KEY_COLUMNS, "old_rank", "old_distance"),
        HIT_KEY_COLUMNS,
        "full",
    )
    updates = updates.filter(
        "NOT (rank <=> old_rank AND distance <=> old_distance)"
    ).select(stored.columns)
    results.upsert(updates, HIT_KEY_COLUMNS, remove="rank IS NULL")
    new_ranks = results.read().selectExpr(*HIT_KEY_COLUMNS, "rank AS new_rank")
    return initial.selectExpr(*HIT_KEY_COLUMNS, "rank AS old_rank").join(
        new_ranks, HIT_KEY_COLUMNS, "full"
    )


def refresh_tenant_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each tenant's vector count and sum, and return centroids with initial and current counts.

    Only the first run aggregates all articles. The summary tracks the last change table version applied,
    so each change is counted exactly once, even if it is redelivered or a run is interrupted.
    """
    articles = read_table(
        spark, data_dir, "articles", "article_id", "tenant_id", "embedding"
    )
    output = Output(spark, out_dir)
    summary = output.table("summary")
    change_table = _record_latest_changes(output, data_dir)
    if not summary.exists():
        totals = vector_totals(articles, ["tenant_id"]).filter("n_vectors > 0")
        summary.replace(totals.select("tenant_id", "n_vectors", "vector_sum"), batch=0)
    if applied_version := summary.last_batch:
        applied_changes = change_table.read(applied_version).select(articles.columns)
        articles = articles.join(applied_changes, "article_id", "left_anti").union(
            applied_changes
        )
    pending_changes = change_table.read().filter(f"recorded_in > {applied_version}")
    refreshed = refresh_totals(
        summary.read(),
        articles,
        pending_changes,
        "article_id",
        ["tenant_id"],
        EMBEDDING,
    )
    return (
        summary.upsert(refreshed, ["tenant_id"], batch=change_table.version)
        .read()
        .join(
            summary.read(1).selectExpr("tenant_id", "n_vectors AS n_before"),
            "tenant_id",
            "left",
        )
        .filter("n_before > 0 OR n_vectors > 0")
        .withColumn("centroid", divide("vector_sum", "n_vectors"))
        .selectExpr(
            "tenant_id",
            "coalesce(n_before, 0) AS n_before",
            "n_vectors AS n_after",
            "centroid",
        )
    )


def _record_latest_changes(output: Output, data_dir: str) -> Table:
    """Update and return the ``changes`` table, which holds the latest change per article across all feeds so far."""
    articles = read_table(
        output.spark,
        data_dir,
        "articles",
        "article_id",
        "tenant_id",
        "embedding",
        "updated_at",
    )
    change_table = output.table("changes")
    record_changes(
        change_table,
        articles,
        read_table(output.spark, data_dir, "vector_changes"),
        "article_id",
        EMBEDDING,
    )
    return change_table
