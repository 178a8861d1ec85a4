"""Reader taste profiles and article recommendations based on reactions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from nearwise.columns import DEFAULT_LIMIT, VectorColumn, quote
from nearwise.kernels.exclusions import ExcludeListedKeys
from nearwise.operators.joins import build_ranking
from nearwise.operators.totals import vector_totals
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.ranked import ranked_join
from nearwise.plans.sizing import block_rows, prepare_lookup
from nearwise.plans.workspace import materialize

READER_KEY = ["tenant_id", "reader_id"]
VOTE_KEY = [*READER_KEY, "article_id"]


def get_latest_votes(reactions: DataFrame) -> DataFrame:
    """Return each identified reader's latest vote per article as ``liked``. Also supports streaming input."""
    votes = reactions.filter("reader_id IS NOT NULL AND liked IS NOT NULL")
    return votes.groupBy(*VOTE_KEY).agg(
        expr("max(struct(reacted_at, reaction_id, liked)).liked AS liked")
    )


def build_taste_profiles(
    votes: DataFrame, articles: DataFrame, column: VectorColumn
) -> DataFrame:
    """Return the count (``n_liked``) and mean vector (``taste``) of each reader's liked articles.

    Only articles with well-formed vectors are included. Readers with none are omitted.
    """
    liked = salted_join(
        votes.filter("liked"),
        articles.select("article_id", quote(column.name)),
        "article_id",
    )
    totals = vector_totals(liked, READER_KEY, column).filter("n_vectors > 0")
    return totals.selectExpr(
        *READER_KEY, "n_vectors AS n_liked", "vector_mean AS taste"
    )


def recommend(
    profiles: DataFrame,
    reactions: DataFrame,
    articles: DataFrame,
    column: VectorColumn,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the articles in each reader's tenant nearest to their ``taste``, excluding those they reacted to.

    Each tenant's articles are hash-partitioned into blocks. Seen articles are grouped by reader and block,
    then excluded from that block's search. Each block therefore returns at most ``limit`` rows per reader,
    and a reader's full history never has to be collected in one place.
    """
    rows = articles.select("tenant_id", "article_id", quote(column.name))
    block_size = block_rows(articles.sparkSession, column.typical_bytes)
    block_counts = prepare_lookup(
        rows.groupBy("tenant_id").agg(
            expr(f"ceil(2 * count(*) / {block_size}) AS _blocks")
        )
    )
    if block_counts is None:
        block_counts = rows.selectExpr("tenant_id", "1L AS _blocks")

    def assign_blocks(df: DataFrame, key_count_source: DataFrame) -> DataFrame:
        joined = salted_join(df, block_counts, "tenant_id", counted=key_count_source)
        return joined.withColumn(
            "_block", expr("pmod(xxhash64(article_id), _blocks)")
        ).drop("_blocks")

    article_tenants = rows.selectExpr("article_id", "tenant_id AS _owner")
    seen = salted_join(
        reactions.filter("reader_id IS NOT NULL").select(*VOTE_KEY),
        article_tenants,
        "article_id",
    )
    seen = assign_blocks(seen.filter("tenant_id = _owner"), reactions)
    seen = seen.groupBy(*READER_KEY, "_block").agg(
        collect_set("article_id").alias("_seen")
    )
    explode_blocks = "explode(sequence(0, _blocks - 1)) AS _block"
    reader_blocks = salted_join(
        profiles, block_counts, "tenant_id", counted=reactions
    ).selectExpr(*READER_KEY, "taste", explode_blocks)
    queries = materialize(reader_blocks.join(seen, [*READER_KEY, "_block"], "left"))
    rows = assign_blocks(rows, rows)
    join_keys = ["tenant_id", "_block"]
    options = {
        "by": column,
        "query_by": "taste",
        "limit": limit,
        "exclude": (ExcludeListedKeys("_seen", "article_id"),),
    }
    ranking = build_ranking(
        queries, rows, READER_KEY, "article_id", on=join_keys, **options
    )
    ranking = replace(ranking, query_outputs=tuple(READER_KEY))
    return ranked_join(queries, rows, ranking, on=join_keys, fanned_out=True)
