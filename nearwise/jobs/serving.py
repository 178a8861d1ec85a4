"""Jobs that process the service's request logs. Each writes its ``results`` and its ``rejected`` requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from nearwise.columns import COSINE, HAMMING, L2, VectorColumn
from nearwise.functions import similarity_of
from nearwise.indexes import GroupIndex
from nearwise.operators.changes import get_invalid_changes
from nearwise.operators.history import build_row_history
from nearwise.operators.records import answer_record_requests, validate_record_requests
from nearwise.operators.requests import (
    ACCEPTED,
    NEAREST,
    QUERY_COLUMN,
    REJECTED,
    WITHIN_DISTANCE,
    execute_requests,
    judge_requests,
    get_rejected_requests,
)
from nearwise.plans.hot_keys import join_detail_columns
from nearwise.plans.sizing import prefilter_by_keys
from nearwise.plans.workspace import cached, materialize, run_concurrently
from nearwise.sources.catalog import (
    ARTICLE_VECTORS,
    EMBEDDING,
    FINGERPRINT,
    IMAGE_EMBEDDING,
    KEYWORDS,
    read_table,
)
from nearwise.sources.tables import Output

RECORD_FIELDS = {
    "record_id": "article_id",
    "record_title": "title",
    "record_category": "category",
}
INDEXED_METRICS = {
    EMBEDDING: COSINE,
    KEYWORDS: COSINE,
    IMAGE_EMBEDDING: L2,
    FINGERPRINT: HAMMING,
}

_HIT = ("request_id", "article_id", "rank")


def nearest_dense_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve logged nearest-neighbor requests on the text and image embeddings, including article titles."""
    similarity = when(col("metric") == COSINE, similarity_of("distance")).alias(
        "similarity"
    )
    columns = (EMBEDDING, IMAGE_EMBEDDING)
    articles = read_table(spark, data_dir, "articles")

    def search(accepted: DataFrame) -> DataFrame:
        hits = execute_requests(
            accepted,
            prefilter_by_keys(articles, accepted.select("tenant_id")),
            "article_id",
            columns,
        )
        return _with_titles(hits, articles).select(
            *_HIT, "title", "distance", similarity
        )

    return _serve_requests(
        _read_validated_requests(
            spark, data_dir, _build_request_filter(NEAREST, columns)
        ),
        search,
        Output(spark, out_dir),
    )


def nearest_sparse_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve logged nearest-neighbor requests on the sparse keyword vectors."""
    return _serve_distance_requests(
        spark, data_dir, out_dir, _build_request_filter(NEAREST, [KEYWORDS]), [KEYWORDS]
    )


def nearest_bit_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve logged nearest-neighbor requests on the fingerprints."""
    return _serve_distance_requests(
        spark,
        data_dir,
        out_dir,
        _build_request_filter(NEAREST, [FINGERPRINT]),
        [FINGERPRINT],
    )


def within_distance_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve logged radius requests on any vector column: exclusive radius, nearest first, up to the row limit."""
    return _serve_distance_requests(
        spark, data_dir, out_dir, f"call_name = '{WITHIN_DISTANCE}'", ARTICLE_VECTORS
    )


def similar_to_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve logged more-like-this requests, excluding every article that matches the request's record fields."""
    articles = read_table(spark, data_dir, "articles")

    def search(accepted: DataFrame) -> DataFrame:
        candidates = prefilter_by_keys(articles, accepted.select("tenant_id"))
        hits = answer_record_requests(
            accepted, candidates, "article_id", EMBEDDING, RECORD_FIELDS
        )
        return _with_titles(hits, articles).select(*_HIT, "title")

    return _serve_requests(
        _read_validated_record_requests(spark, data_dir), search, Output(spark, out_dir)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each logged search's first validation failure, if any, skipping checks disabled by its profile."""
    with cached(
        _read_validated_requests(spark, data_dir, "true", strict=False)
    ) as validated:
        accepted, rejected = Output(spark, out_dir).write_all(
            accepted=validated.filter(ACCEPTED), quarantine=validated.filter(REJECTED)
        )
    return accepted.union(rejected).select("request_id", "metric", "verdict")


def serve_mixed_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve all requests in both logs, resuming from any previous run.

    Each log's results are appended to its table atomically, and requests that already have
    results there are skipped. The job can therefore process a growing log incrementally.
    """
    output = Output(spark, out_dir)
    articles = read_table(spark, data_dir, "articles")

    def serve_log(
        log_name: str, validated: DataFrame, search: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        results = output.table(f"{log_name}/results")
        with cached(validated):
            pending = validated.filter(ACCEPTED)
            if results.exists():
                pending = pending.join(
                    results.read().select("request_id").distinct(),
                    "request_id",
                    "left_anti",
                )
            run_concurrently(
                spark,
                lambda: results.append(search(pending)),
                lambda: output.write(
                    f"{log_name}/rejected", get_rejected_requests(validated)
                ),
            )
        return results.read().select(
            lit(log_name).alias("request_log"), *_HIT, "metric", "distance"
        )

    def serve_search_requests() -> DataFrame:
        return serve_log(
            "search_requests",
            _read_validated_requests(spark, data_dir, "true"),
            lambda pending: execute_requests(
                pending, articles, "article_id", ARTICLE_VECTORS
            ),
        )

    def serve_record_requests() -> DataFrame:
        return serve_log(
            "related_requests",
            _read_validated_record_requests(spark, data_dir),
            lambda pending: answer_record_requests(
                pending, articles, "article_id", EMBEDDING, RECORD_FIELDS
            ),
        )

    search_results, record_results = run_concurrently(
        spark, serve_search_requests, serve_record_requests
    )
    return search_results.union(record_results)


def serve_indexed_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    index_dir: str = "",
) -> DataFrame:
    """Serve both request logs, using a stored index when its column and metric match and exact search otherwise.

    Indexes are stored in ``index_dir`` (by default under the output folder) and built if missing. An
    ``indexed`` request may miss true neighbors, but returns as many results as an exact search would.
    """
    output = Output(spark, out_dir)
    articles = read_table(spark, data_dir, "articles")
    search_requests, record_requests, *indexes = run_concurrently(
        spark,
        lambda: materialize(_read_validated_requests(spark, data_dir, "true")),
        lambda: materialize(_read_validated_record_requests(spark, data_dir)),
        *(
            partial(
                _tenant_index, articles, index_dir or output.folder("indexes"), column
            )
            for column in INDEXED_METRICS
        ),
    )
    index_filters = {
        index: f"by_column = '{index.column.name}' AND metric = '{index.metric}'"
        for index in indexes
    }
    embedding_index = next(index for index in indexes if index.column == EMBEDDING)
    record_index_filter = f"metric = '{embedding_index.metric}'"

    def search_by_vector(
        columns: Sequence[VectorColumn],
        requests: DataFrame,
        candidates: DataFrame,
        within: Sequence[str],
    ) -> DataFrame:
        hits = execute_requests(
            requests, candidates, "article_id", columns, within=within
        )
        return hits.withColumn("request_log", lit("search_requests"))

    def search_by_record(
        requests: DataFrame, candidates: DataFrame, within: Sequence[str]
    ) -> DataFrame:
        hits = answer_record_requests(
            requests, candidates, "article_id", EMBEDDING, RECORD_FIELDS, within=within
        )
        return hits.withColumn("request_log", lit("related_requests"))

    def search_index(index: GroupIndex) -> DataFrame:
        requests = search_requests.filter(ACCEPTED).filter(index_filters[index])
        return index.serve(
            requests,
            QUERY_COLUMN[index.column.kind],
            partial(search_by_vector, [index.column]),
        )

    unindexed_filter = " AND ".join(
        f"NOT ({condition})" for condition in index_filters.values()
    )
    *indexed_hits, exact_search_hits, exact_record_hits = run_concurrently(
        spark,
        *(partial(search_index, index) for index in indexes),
        lambda: embedding_index.serve(
            record_requests.filter(ACCEPTED).filter(record_index_filter),
            EMBEDDING.name,
            search_by_record,
        ),
        lambda: search_by_vector(
            ARTICLE_VECTORS,
            search_requests.filter(ACCEPTED).filter(unindexed_filter),
            articles,
            (),
        ),
        lambda: search_by_record(
            record_requests.filter(ACCEPTED).filter(f"NOT {record_index_filter}"),
            articles,
            (),
        ),
    )
    hits = reduce(DataFrame.unionByName, indexed_hits).withColumn("indexed", lit(True))
    hits = hits.unionByName(
        exact_search_hits.unionByName(exact_record_hits).withColumn(
            "indexed", lit(False)
        )
    )
    rejected_dfs = (
        get_rejected_requests(validated).select(
            lit(log_name).alias("request_log"), "request_id", "reason"
        )
        for log_name, validated in (
            ("search_requests", search_requests),
            ("related_requests", record_requests),
        )
    )
    results = _with_titles(hits, articles).select(
        "request_log", *_HIT, "metric", "indexed", "title", "distance"
    )
    return output.write_all(
        results=results, rejected=reduce(DataFrame.union, rejected_dfs)
    )[0]


def replay_requests_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay every logged embedding search against the articles as of its request time.

    All versions are searched in one pass, each only by requests within its validity interval. ``change_id``
    identifies the upsert that produced a result. Invalid changes are written to ``quarantine``.
    """
    output = Output(spark, out_dir)
    changes = read_table(spark, data_dir, "vector_changes")
    article_columns = (
        "article_id",
        "tenant_id",
        "published",
        "updated_at",
        "embedding",
    )
    articles = read_table(spark, data_dir, "articles", *article_columns)
    history, _ = run_concurrently(
        spark,
        lambda: materialize(
            build_row_history(
                articles, changes, "article_id", EMBEDDING, ["tenant_id", "embedding"]
            )
        ),
        lambda: output.write("quarantine", get_invalid_changes(changes, EMBEDDING)),
    )

    def search(accepted: DataFrame) -> DataFrame:
        hits = execute_requests(
            accepted, history, "article_id", [EMBEDDING], as_of="requested_at"
        )
        return hits.select(*_HIT, "distance", "change_id")

    return _serve_requests(
        _read_validated_requests(spark, data_dir, "by_column = 'embedding'"),
        search,
        output,
    )


def _tenant_index(
    articles: DataFrame, index_dir: str, column: VectorColumn
) -> GroupIndex:
    """Open or build the index for ``column``, including the columns that requests can filter on."""
    filter_columns = (
        ["published", "title", "category"] if column == EMBEDDING else ["published"]
    )
    rows = articles.select("article_id", "tenant_id", *filter_columns, column.name)
    return GroupIndex.open_or_build(
        rows, f"{index_dir}/{column.name}", "article_id", metric=INDEXED_METRICS[column]
    )


def _with_titles(hits: DataFrame, articles: DataFrame) -> DataFrame:
    return join_detail_columns(hits, articles, "article_id", ["title"])


def _build_request_filter(call_name: str, columns: Sequence[VectorColumn]) -> str:
    return f"call_name = '{call_name}' AND by_column IN ({', '.join(repr(column.name) for column in columns)})"


def _read_validated_requests(
    spark: SparkSession, data_dir: str, wanted: str, *, strict: bool = True
) -> DataFrame:
    requests = (
        read_table(spark, data_dir, "search_requests")
        .filter(wanted)
        .dropDuplicates(["request_id"])
    )
    return judge_requests(
        requests,
        read_table(spark, data_dir, "search_profiles"),
        ARTICLE_VECTORS,
        strict=strict,
    )


def _read_validated_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "related_requests").distinct()
    articles = read_table(spark, data_dir, "articles")
    return validate_record_requests(
        requests, articles, "article_id", EMBEDDING, RECORD_FIELDS
    )


def _serve_distance_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    wanted: str,
    columns: Sequence[VectorColumn],
) -> DataFrame:
    def search(accepted: DataFrame) -> DataFrame:
        articles = read_table(spark, data_dir, "articles")
        return execute_requests(accepted, articles, "article_id", columns).select(
            *_HIT, "distance"
        )

    return _serve_requests(
        _read_validated_requests(spark, data_dir, wanted),
        search,
        Output(spark, out_dir),
    )


def _serve_requests(
    validated: DataFrame, search: Callable[[DataFrame], DataFrame], output: Output
) -> DataFrame:
    with cached(validated):
        results, _ = run_concurrently(
            output.spark,
            lambda: output.write("results", search(validated.filter(ACCEPTED))),
            lambda: output.write("rejected", get_rejected_requests(validated)),
        )
    return results
