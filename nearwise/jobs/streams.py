"""Structured Streaming jobs that process a table incrementally.

Each processes the files that have arrived since its last run with the same output folder, then stops
and returns its table. Duplicates and late rows may arrive after any delay, so no watermark is set and
state is retained indefinitely. The state store is RocksDB unless the session configures another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from nearwise.columns import DEFAULT_LIMIT
from nearwise.functions import (
    avg_vector,
    condition,
    has_direction,
    is_well_formed,
    similarity_of,
)
from nearwise.indexes import ListIndex
from nearwise.jobs.common import (
    HIGH_SIMILARITY_THRESHOLD,
    NEAR_DUPLICATE_BITS,
    article_versions,
    category_centroids,
    utc_date,
)
from nearwise.operators.bit_pairs import (
    probe_hamming_signatures,
    store_hamming_signatures,
)
from nearwise.operators.changes import get_active_rows
from nearwise.operators.clustering import assign
from nearwise.operators.joins import within_distance_join
from nearwise.operators.requests import (
    ACCEPTED,
    NEAREST,
    execute_requests,
    judge_requests,
    get_rejected_requests,
)
from nearwise.operators.tastes import get_latest_votes
from nearwise.plans.sizing import prefilter_by_keys
from nearwise.plans.tiles import TABLE
from nearwise.plans.top import top_k
from nearwise.plans.workspace import materialize, run_concurrently
from nearwise.sources.catalog import (
    EMBEDDING,
    FINGERPRINT,
    read_nonzero_vectors,
    read_stream,
    read_table,
)
from nearwise.sources.tables import Output, Table
from nearwise.streaming.batches import drain
from nearwise.streaming.upkeep import merge_changes, merge_nearest, merge_votes


def stream_nearest_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve incoming nearest-neighbor requests on the embeddings, each exactly once."""
    output = Output(spark, out_dir)
    results = output.table("results")
    rejected = output.table("rejected")
    articles = read_table(spark, data_dir, "articles")
    profiles = read_table(spark, data_dir, "search_profiles")

    def search(accepted: DataFrame) -> DataFrame:
        candidates = prefilter_by_keys(articles, accepted.select("tenant_id"))
        hits = execute_requests(accepted, candidates, "article_id", [EMBEDDING])
        return hits.select("request_id", "article_id", "rank", "distance")

    def process_batch(requests: DataFrame, batch_id: int | None) -> None:
        validated = judge_requests(requests, profiles, [EMBEDDING])
        run_concurrently(
            spark,
            lambda: results.append(search(validated.filter(ACCEPTED)), batch=batch_id),
            lambda: rejected.append(get_rejected_requests(validated), batch=batch_id),
        )

    request_stream = read_stream(spark, data_dir, "search_requests").filter(
        f"call_name = '{NEAREST}' AND by_column = 'embedding'"
    )
    drain(
        request_stream.dropDuplicates(["request_id"]), process_batch, output.checkpoint
    )
    return results.read()


def stream_merge_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a stream of upserts and deletes into the stored vectors, handling out-of-order changes."""
    output = Output(spark, out_dir)
    vectors = _stored_vectors(output, data_dir)
    quarantine = output.table("quarantine")
    drain(
        read_stream(spark, data_dir, "vector_changes"),
        lambda changes, batch_id: merge_changes(
            vectors, quarantine, changes, "article_id", EMBEDDING, batch_id
        ),
        output.checkpoint,
    )
    return get_active_rows(vectors.read()).drop("outcome")


def stream_index_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply streaming upserts and deletes to a stored list index, keeping it searchable, and return its entries.

    Conflicts are resolved in the vectors table; the affected articles' merged state is then copied to the index.
    """
    output = Output(spark, out_dir)
    vectors = _stored_vectors(output, data_dir)
    quarantine = output.table("quarantine")
    index_columns = ["article_id", "tenant_id", "updated_at", "embedding"]
    index = ListIndex.open_or_build(
        vectors.read().select(index_columns), output.folder("index"), "article_id"
    )

    def process_batch(changes: DataFrame, batch_id: int | None) -> None:
        merge_changes(vectors, quarantine, changes, "article_id", EMBEDDING, batch_id)
        affected_rows = vectors.lookup(changes.select("article_id"))
        index.update(materialize(affected_rows.select(index_columns)), batch=batch_id)

    drain(
        read_stream(spark, data_dir, "vector_changes"), process_batch, output.checkpoint
    )
    return index.entries().select("article_id", "tenant_id", "updated_at", "list_no")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever an incoming embedding's similarity to a saved search meets the threshold."""
    output = Output(spark, out_dir)
    alerts = output.table("alerts")
    quarantine = output.table("quarantine")
    searches = read_table(spark, data_dir, "saved_searches", "search_id", "embedding")

    def find_matches(upserts: DataFrame) -> DataFrame:
        id_columns = ("change_id", "search_id")
        matches = within_distance_join(
            upserts,
            searches,
            *id_columns,
            min_similarity=HIGH_SIMILARITY_THRESHOLD,
            small=TABLE,
        )
        return matches.select(
            *id_columns,
            "article_id",
            "changed_at",
            similarity_of("distance").alias("similarity"),
        )

    def process_batch(upserts: DataFrame, batch_id: int | None) -> None:
        malformed = upserts.filter(~is_well_formed(EMBEDDING)).withColumn(
            "reason", condition(EMBEDDING)
        )
        run_concurrently(
            spark,
            lambda: alerts.append(find_matches(upserts), batch=batch_id),
            lambda: quarantine.append(malformed, batch=batch_id),
        )

    drain(
        _read_upsert_stream(spark, data_dir, "article_id", "changed_at", "embedding"),
        process_batch,
        output.checkpoint,
    )
    return alerts.read()


def stream_running_top_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the ten nearest passages seen so far for every saved search."""
    output = Output(spark, out_dir)
    nearest = output.table("nearest_passages")
    searches = read_table(spark, data_dir, "saved_searches", "search_id", "embedding")
    drain(
        read_stream(spark, data_dir, "passages"),
        lambda passages, batch_id: merge_nearest(
            nearest, searches, passages, "search_id", "passage_id", batch=batch_id
        ),
        output.checkpoint,
    )
    return nearest.read()


def stream_daily_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the mean incoming embedding per tenant and day; late rows update the mean for their event date."""
    output = Output(spark, out_dir)
    daily_centroids = output.table("daily_centroids")
    keys = ["tenant_id", "change_day"]
    means = (
        _read_upsert_stream(spark, data_dir, "tenant_id", "changed_at", "embedding")
        .filter(is_well_formed(EMBEDDING))
        .withColumn("change_day", utc_date("changed_at"))
        .groupBy(*keys)
        .agg(count("*").alias("n_vectors"), avg_vector(EMBEDDING).alias("centroid"))
    )
    drain(
        means,
        lambda updates, batch_id: daily_centroids.upsert(updates, keys, batch=batch_id),
        output.checkpoint,
        output_mode="update",
    )
    return daily_centroids.read()


def stream_fingerprint_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match every incoming fingerprint to its ten closest near-duplicate articles, excluding self-matches.

    The first run stores the articles' signatures, and every micro-batch probes them.
    """
    output = Output(spark, out_dir)
    matches = output.table("matches")
    signatures = output.table("signatures")
    if not signatures.exists():
        # Identical fingerprints tie on distance, so keep only the first ten articles, plus one in case of a self-match.
        articles = read_nonzero_vectors(
            spark, data_dir, "articles", "article_id", by=FINGERPRINT
        )
        candidates = materialize(
            top_k(articles, ["fingerprint"], ["article_id"], DEFAULT_LIMIT + 1)
        )
        store_hamming_signatures(
            candidates, signatures, "article_id", NEAR_DUPLICATE_BITS, FINGERPRINT
        )

    def process_batch(upserts: DataFrame, batch_id: int | None) -> None:
        incoming = upserts.selectExpr(
            "struct(change_id, article_id) AS change", "fingerprint"
        )
        hits = probe_hamming_signatures(
            incoming, signatures, "change", "match_id", FINGERPRINT
        )
        near_duplicates = hits.filter("match_id != change.article_id").select(
            "change.change_id", "match_id", "distance"
        )
        nearest = top_k(
            near_duplicates, ["change_id"], ["distance", "match_id"], DEFAULT_LIMIT
        )
        matches.append(
            nearest.select("change_id", "match_id", "rank", "distance"), batch=batch_id
        )

    upserts = _read_upsert_stream(spark, data_dir, "article_id", "fingerprint").filter(
        has_direction(FINGERPRINT)
    )
    drain(upserts, process_batch, output.checkpoint)
    return matches.read()


def stream_reader_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update every reader's preference vector from their reactions, retracting likes that are later reversed."""
    output = Output(spark, out_dir)
    likes = output.table("likes")
    profiles = output.table("profiles")
    articles = read_table(spark, data_dir, "articles", "article_id", "embedding")
    drain(
        get_latest_votes(read_stream(spark, data_dir, "reactions")),
        lambda votes, batch_id: merge_votes(
            likes, profiles, votes, articles, EMBEDDING, batch_id
        ),
        output.checkpoint,
        output_mode="update",
    )
    return profiles.read()


def stream_category_tagging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag every incoming embedding with the nearest category centroid; the first run computes the centroids."""
    output = Output(spark, out_dir)
    centroids = output.table("centroids")
    tags = output.table("tags")
    if not centroids.exists():
        centroids.replace(
            category_centroids(spark, data_dir).filter(has_direction(EMBEDDING))
        )

    def process_batch(upserts: DataFrame, batch_id: int | None) -> None:
        tags.append(
            assign(upserts, centroids.read(), "change_id", "category", EMBEDDING),
            batch=batch_id,
        )

    drain(
        _read_upsert_stream(spark, data_dir, "article_id", "embedding"),
        process_batch,
        output.checkpoint,
    )
    return tags.read()


def _stored_vectors(output: Output, data_dir: str) -> Table:
    """Return the job's versioned table of article embeddings, initializing it on the first run."""
    vectors = output.table("vectors")
    return (
        vectors
        if vectors.exists()
        else vectors.replace(article_versions(output.spark, data_dir))
    )


def _read_upsert_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the stream of upserts, deduplicated by ``change_id``."""
    changes = read_stream(spark, data_dir, "vector_changes")
    return (
        changes.filter("op = 'upsert'")
        .select("change_id", *columns)
        .dropDuplicates(["change_id"])
    )
