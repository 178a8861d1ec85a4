"""Per-batch incremental updates for tables fed by a stream. Each operation is safe to replay."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwise.columns import DEFAULT_LIMIT, VectorColumn, quote
from nearwise.operators.changes import (
    get_invalid_changes,
    to_versioned_table,
    get_latest_changes,
)
from nearwise.operators.joins import nearest_join
from nearwise.operators.tastes import READER_KEY, VOTE_KEY, build_taste_profiles
from nearwise.plans.sizing import prefilter_by_keys
from nearwise.plans.top import top_k
from nearwise.plans.workspace import run_concurrently
from nearwise.sources.tables import Table


def merge_changes(
    target: Table,
    quarantine: Table,
    changes_df: DataFrame,
    key: str,
    column: VectorColumn,
    batch: int | None = None,
) -> None:
    """Merge a change feed into a versioned table, rewriting only affected partitions, and quarantine invalid changes."""

    def upsert_latest_changes() -> None:
        existing_df = target.lookup(changes_df.select(quote(key)))
        target.upsert(
            get_latest_changes(existing_df, changes_df, key, column), [key], batch=batch
        )

    def quarantine_invalid_changes() -> None:
        quarantine.upsert(
            get_invalid_changes(changes_df, column), ["change_id"], batch=batch
        )

    run_concurrently(
        changes_df.sparkSession, upsert_latest_changes, quarantine_invalid_changes
    )


def record_changes(
    changelog: Table,
    base_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    column: VectorColumn,
) -> None:
    """Upsert the latest change per key across all feeds into ``changelog``, leaving ``base_df`` unchanged.

    Changes are compared with the key's changelog entry if there is one, so feed order does not matter.
    ``recorded_in`` is the changelog version that added the row.
    """
    current_df = to_versioned_table(
        prefilter_by_keys(base_df, changes_df.select(quote(key)))
    )
    if changelog.exists():
        recorded_df = changelog.lookup(changes_df.select(quote(key))).drop(
            "recorded_in"
        )
        current_df = current_df.join(recorded_df, key, "left_anti").unionByName(
            recorded_df
        )
    latest_df = get_latest_changes(current_df, changes_df, key, column)
    changelog.upsert(
        latest_df.selectExpr("*", f"{changelog.version + 1} AS recorded_in"), [key]
    )


def merge_nearest(
    neighbors: Table,
    queries_df: DataFrame,
    incoming_df: DataFrame,
    query_key: str,
    key: str,
    *,
    limit: int = DEFAULT_LIMIT,
    batch: int | None = None,
    **options,
) -> None:
    """Merge incoming rows into the stored top-k nearest neighbors of each query.

    No other state is needed: a redelivered row is either already in the top k or is outranked again.
    """
    nearest_df = nearest_join(
        queries_df,
        incoming_df.dropDuplicates([key]),
        query_key,
        key,
        limit=limit,
        **options,
    )
    if neighbors.exists():
        candidates_df = (
            nearest_df.unionByName(neighbors.read())
            .repartition(quote(query_key))
            .dropDuplicates([query_key, key])
        )
        nearest_df = top_k(candidates_df, [query_key], ["distance", quote(key)], limit)
    neighbors.replace(nearest_df, batch=batch)


def merge_votes(
    likes: Table,
    profiles: Table,
    votes_df: DataFrame,
    articles_df: DataFrame,
    column: VectorColumn,
    batch: int | None = None,
) -> None:
    """Upsert the latest votes and refresh the affected readers' profiles, deleting any that become empty.

    Each affected profile is recomputed from the reader's current likes, so errors never accumulate.
    """
    likes.upsert(
        votes_df, VOTE_KEY, remove="NOT liked", cluster_by=READER_KEY, batch=batch
    )
    readers_df = votes_df.select(*READER_KEY).distinct()
    likes_df = likes.lookup(readers_df)
    profiles_df = build_taste_profiles(
        likes_df, prefilter_by_keys(articles_df, likes_df.select("article_id")), column
    )
    profiles.upsert(
        readers_df.join(profiles_df, READER_KEY, "left"),
        READER_KEY,
        remove="n_liked IS NULL",
        batch=batch,
    )
