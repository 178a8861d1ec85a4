"""Ingestion and export jobs: load vectors from text, export them, and audit incoming data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from nearwise.columns import VectorColumn, declare
from nearwise.functions import (
    canonical_sparse,
    format_dense,
    format_sparse,
    is_well_formed,
    parse_dense,
    parse_sparse,
    to_half,
    well_formed_or_null,
)
from nearwise.functions.validity import build_validation_predicates
from nearwise.operators.audit import check_vectors
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import repartition_if_needed
from nearwise.plans.top import first_per_group
from nearwise.plans.workspace import cached
from nearwise.sources.catalog import (
    EMBEDDING,
    FINGERPRINT,
    IMAGE_EMBEDDING,
    KEYWORDS,
    read_table,
)
from nearwise.sources.delimited import read_delimited, write_delimited
from nearwise.sources.tables import Output

_LOADED = "status = 'ok'"
_REFUSED = "status != 'ok'"


def load_dense_literals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploaded text and image embeddings into separate typed tables, and quarantine invalid uploads."""
    is_image = f"by_column = '{IMAGE_EMBEDDING.name}'"
    expected_size = (
        f"IF({is_image}, {IMAGE_EMBEDDING.dimensions}, {EMBEDDING.dimensions})"
    )
    predicates = build_validation_predicates(VectorColumn("vector"))
    uploads = (
        _read_uploads(spark, data_dir, EMBEDDING, IMAGE_EMBEDDING)
        .withColumn("vector", parse_dense("vector_text"))
        .withColumn(
            "vector", when(expr(is_image), to_half("vector")).otherwise(col("vector"))
        )
        .withColumn(
            "status",
            _validation_status(
                syntax=predicates.null,
                finite=predicates.bad_value,
                dimensions=f"size(vector) != {expected_size}",
            ),
        )
    )
    metadata_columns = ("upload_id", "article_id", "by_column", "status")

    def select_valid_uploads(column: VectorColumn) -> DataFrame:
        valid_uploads = uploads.filter(f"{_LOADED} AND by_column = '{column.name}'")
        return declare(
            valid_uploads.selectExpr(*metadata_columns, f"vector AS {column.name}"),
            column,
        )

    with cached(uploads):
        text_embeddings, image_embeddings, quarantined = Output(
            spark, out_dir
        ).write_all(
            embedding=select_valid_uploads(EMBEDDING),
            image_embedding=select_valid_uploads(IMAGE_EMBEDDING),
            quarantine=uploads.filter(_REFUSED).drop("vector"),
        )
    return text_embeddings.union(image_embeddings).union(
        quarantined.selectExpr(*metadata_columns, "NULL")
    )


def load_sparse_literals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploaded keywords into a typed table, sorted and without zeros, and quarantine invalid uploads."""
    predicates = build_validation_predicates(KEYWORDS)
    status = _validation_status(
        syntax=predicates.null,
        dimensions=predicates.wrong_size,
        finite=predicates.bad_value,
        indices=predicates.bad_index,
    )
    uploads = _read_uploads(spark, data_dir, KEYWORDS).withColumn(
        "keywords", parse_sparse("vector_text")
    )
    metadata_columns = ("upload_id", "article_id", "status")
    with cached(uploads.withColumn("status", status)) as uploads:
        valid_uploads = uploads.filter(_LOADED).select(
            *metadata_columns, canonical_sparse("keywords").alias("keywords")
        )
        loaded, quarantined = Output(spark, out_dir).write_all(
            keywords=declare(valid_uploads, KEYWORDS),
            quarantine=uploads.filter(_REFUSED).drop("keywords"),
        )
    report = loaded.select(*metadata_columns, "keywords.indices", "keywords.weights")
    return report.unionByName(
        quarantined.select(*metadata_columns), allowMissingColumns=True
    )


def backfill_fingerprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the articles, updating each with its latest valid uploaded fingerprint, if any."""
    articles = read_table(spark, data_dir, "articles")
    uploads = read_table(spark, data_dir, "vector_uploads").filter(
        f"by_column = '{FINGERPRINT.name}'"
    )
    is_valid = is_well_formed(FINGERPRINT.named("vector_text"))
    latest_uploads = first_per_group(
        uploads.filter(is_valid), ["article_id"], ["upload_id DESC"]
    )
    merged = (
        articles.join(
            latest_uploads.select("article_id", "upload_id", "vector_text"),
            "article_id",
            "left",
        )
        .withColumn("fingerprint", coalesce("vector_text", "fingerprint"))
        .drop("vector_text")
    )
    malformed = uploads.filter(~is_valid).selectExpr("*", "'bits' AS reason")
    orphaned = salted_join(
        uploads.filter(is_valid),
        articles.select("article_id"),
        "article_id",
        "left_anti",
    )
    orphaned = orphaned.selectExpr("*", "'article' AS reason")
    stored_articles, _ = Output(spark, out_dir).write_all(
        articles=declare(merged, FINGERPRINT),
        quarantine=malformed.unionByName(orphaned).distinct(),
    )
    return stored_articles.select("article_id", "fingerprint", "upload_id")


def export_vector_literals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every article's vectors as delimited text that a vector database can load, and read it back."""
    literals = repartition_if_needed(
        read_table(spark, data_dir, "articles"), "article_id"
    ).select(
        "article_id",
        format_dense(well_formed_or_null(EMBEDDING)).alias("embedding_text"),
        format_sparse(well_formed_or_null(KEYWORDS)).alias("keywords_text"),
        well_formed_or_null(FINGERPRINT).alias("fingerprint_text"),
    )
    export_dir = write_delimited(literals, Output(spark, out_dir).folder("literals"))
    return read_delimited(spark, export_dir, literals.schema)


def audit_incoming_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, wrong-dimension, malformed and zero vectors in each source not already validated by a database."""
    unvalidated_sources = {
        "passages": [EMBEDDING],
        "vector_changes": [EMBEDDING, FINGERPRINT],
        "search_requests": [KEYWORDS.named("sparse_vector")],
    }
    reports = (
        check_vectors(read_table(spark, data_dir, table), *columns).selectExpr(
            f"concat('{table}.', column_name) AS vector_source",
            "* EXCEPT (column_name)",
        )
        for table, columns in unvalidated_sources.items()
    )
    return reduce(lambda a, b: a.union(b), reports)


def _read_uploads(
    spark: SparkSession, data_dir: str, *columns: VectorColumn
) -> DataFrame:
    uploads = read_table(spark, data_dir, "vector_uploads")
    return uploads.filter(
        col("by_column").isin([column.name for column in columns])
    ).distinct()


def _validation_status(**checks: str) -> Column:
    """Return a column with the name of the first check whose SQL failure predicate is true, or ``ok``."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in checks.items()
    )
    return expr(f"CASE {cases} ELSE 'ok' END")
