"""What jobs leave in their output folder, and what happens when they run again."""

from pathlib import Path

import numpy as np
import pytest

from nearwise import (
    BIT,
    DENSE,
    HALF,
    GraphIndex,
    ListIndex,
    Table,
    VectorColumn,
    cli,
    vector_columns,
)
from nearwise.jobs import (
    JOBS,
    features,
    indexing,
    loading,
    maintenance,
    serving,
    serving_sql,
    sql_terms,
)
from nearwise.jobs.indexing_sql import SPARSE_INDEX_UPDATE
from nearwise.jobs.maintenance_sql import (
    MERGE_VECTOR_CHANGES,
    REFRESH_SAVED_RESULTS,
    REFRESH_TENANT_CENTROIDS,
)
from nearwise.plans import sizing
from nearwise.plans.hot_keys import join_detail_columns
from nearwise.plans.sizing import BLOCK_BYTES
from nearwise.plans.tiles import Pairing
from nearwise.sources.catalog import (
    ARTICLE_VECTORS,
    EMBEDDING,
    FINGERPRINT,
    IMAGE_EMBEDDING,
    KEYWORDS,
    read_table,
)
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, get_query_plan, collect_rows, run_sql


@pytest.mark.parametrize(
    ("name", "table", "column", "reasons"),
    [
        (
            "nearest_bit_requests",
            "rejected",
            "reason",
            "metric min_similarity no_vector bits paging",
        ),
        (
            "similar_to_requests",
            "rejected",
            "reason",
            "record metric paging no_source no_vector",
        ),
        (
            "load_sparse_literals",
            "quarantine",
            "status",
            "syntax dimensions finite indices",
        ),
        ("backfill_fingerprints", "quarantine", "reason", "bits article"),
        (
            "merge_vector_changes",
            "quarantine",
            "reason",
            "op no_vector dimensions finite",
        ),
    ],
)
def test_bad_rows_are_set_aside_with_a_reason_and_a_rerun_alters_nothing(
    spark, awkward_dir, tmp_path, name, table, column, reasons
):
    first = collect_rows(JOBS[name](spark, awkward_dir, str(tmp_path)))
    set_aside = Table(spark, str(tmp_path / table))
    counts = collect_rows(set_aside.read().groupBy(column).count())
    assert {reason for reason, _ in counts} == set(reasons.split())
    assert_same_rows(JOBS[name](spark, awkward_dir, str(tmp_path)), first)
    assert_same_rows(set_aside.read().groupBy(column).count(), counts)


@pytest.mark.parametrize(
    "job", [maintenance.refresh_tenant_centroids, maintenance.refresh_saved_results]
)
def test_a_second_refresh_counts_no_change_twice(spark, awkward_dir, tmp_path, job):
    first = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first)


def run_with_split_feed(
    spark, awkward, folder: Path, job, feed: str, order: tuple[int, int]
):
    """The job's result after the older and the newer half of a feed, in the given order."""
    rows = sorted(
        awkward[feed], key=lambda row: row.get("changed_at") or row["upload_id"]
    )
    halves = (rows[: len(rows) // 2], rows[len(rows) // 2 :])
    for part in order:
        tables = {name: awkward[name] for name in ("articles", "saved_searches")} | {
            feed: halves[part]
        }
        result = job(
            spark,
            made_up.write_tables(folder / f"feed-{part}", tables),
            str(folder / "out"),
        )
    return result


BOTH_ORDERS = pytest.mark.parametrize(
    "order", [(0, 1), (1, 0)], ids=["in order", "reversed"]
)


@BOTH_ORDERS
@pytest.mark.parametrize(
    ("job", "feed", "sql"),
    [
        (maintenance.merge_vector_changes, "vector_changes", MERGE_VECTOR_CHANGES),
        (
            maintenance.refresh_tenant_centroids,
            "vector_changes",
            REFRESH_TENANT_CENTROIDS,
        ),
        (maintenance.refresh_saved_results, "vector_changes", REFRESH_SAVED_RESULTS),
        (indexing.sparse_index_update, "vector_uploads", SPARSE_INDEX_UPDATE),
    ],
    ids=["merge", "centroids", "results", "postings"],
)
def test_two_half_feeds_equal_one_whole_feed(
    spark, awkward, awkward_dir, tmp_path, job, feed, sql, order
):
    assert_same_rows(
        run_with_split_feed(spark, awkward, tmp_path, job, feed, order),
        run_sql(awkward_dir, sql),
    )


@BOTH_ORDERS
@pytest.mark.parametrize(
    ("job", "method"),
    [(indexing.ivf_index_update, ListIndex), (indexing.hnsw_index_update, GraphIndex)],
)
def test_two_half_feeds_leave_the_merged_vectors_indexed(
    spark, awkward, awkward_dir, tmp_path, job, method, order
):
    run_with_split_feed(spark, awkward, tmp_path, job, "vector_changes", order)
    expected = run_sql(
        awkward_dir,
        f"FROM {sql_terms.vectors(sql_terms.ARTICLES_AFTER_CHANGES, 'article_id')}",
    )
    assert_same_rows(
        method.open(spark, str(tmp_path / "out/index")).vectors(), expected
    )


@pytest.mark.parametrize(
    "job", [serving.nearest_dense_requests, serving.similar_to_requests]
)
def test_titles_do_not_travel_with_the_searched_rows(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(sizing, "worth_narrowing", lambda _: True)
    visit, carried = Pairing.visit, set()

    def noting_columns(pairing, *arguments):
        carried.update(kind for _, kind in pairing.table.dtypes)
        return visit(pairing, *arguments)

    monkeypatch.setattr(Pairing, "visit", noting_columns)
    assert_same_rows(
        job(spark, awkward_dir),
        run_sql(awkward_dir, getattr(serving_sql, job.__name__.upper())),
    )
    assert carried and "string" not in carried


def test_details_are_narrowed_to_the_winners_before_any_shuffle(
    spark, configure, sample_dir
):
    configure({BLOCK_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    articles = read_table(spark, sample_dir, "articles")
    titled = join_detail_columns(
        articles.select("article_id").limit(3), articles, "article_id", ["title"]
    )
    assert (
        "BroadcastHashJoin LeftSemi" in get_query_plan(titled)
        and titled.dropna().count() == 3
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (loading.load_dense_literals, "image_embedding", IMAGE_EMBEDDING),
        (loading.load_sparse_literals, "keywords", KEYWORDS),
        (
            features.shorten_wide_embeddings,
            "short_embeddings",
            VectorColumn("short_embedding", DENSE, 256),
        ),
        (
            features.binary_quantize_embeddings,
            "bit_embeddings",
            VectorColumn("bits", BIT, 64),
        ),
        (
            features.store_half_precision,
            "half_embeddings",
            VectorColumn("half_embedding", HALF, 1536),
        ),
    ],
)
def test_written_vectors_record_their_kind_and_dimensions(
    spark, awkward_dir, tmp_path, job, table, column
):
    job(spark, awkward_dir, str(tmp_path))
    (files,) = (tmp_path / table).glob("data-*")
    assert vector_columns(Table(spark, str(tmp_path / table)).read()) == [column]
    assert vector_columns(spark.read.parquet(str(files))) == [column]


def test_mixed_serving_resumes_and_answers_every_request_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(serving, "answer_record_requests", lambda *_: 1 / 0)
        serving.serve_mixed_requests(spark, awkward_dir, str(tmp_path))
    assert Table(spark, str(tmp_path / "search_requests/results")).exists()

    served = serving.serve_mixed_requests(spark, awkward_dir, str(tmp_path))
    columns = [column.name for column in ARTICLE_VECTORS]
    logs = [
        ("search_requests", serving_sql.paged_results(call, *columns))
        for call in ("nearest", "withinDistance")
    ]
    logs.append(("related_requests", f"({serving_sql.SIMILAR_TO_REQUESTS})"))
    sql = " UNION ALL ".join(
        f"SELECT '{log}', request_id, article_id, rank FROM {hits}"
        for log, hits in logs
    )
    assert_same_rows(served.drop("metric", "distance"), run_sql(awkward_dir, sql))


def test_exported_text_spells_every_well_formed_vector_and_nothing_else(
    spark, awkward, awkward_dir
):
    def digits(number: float) -> str:
        return np.format_float_positional(np.float32(number + 0.0), trim="-")

    expected = []
    for article in awkward["articles"]:
        dense, sparse, bits = (
            brute_force.positions(article[c.name], c)
            for c in (EMBEDDING, KEYWORDS, FINGERPRINT)
        )
        entries = ",".join(
            f"{index}:{digits(weight)}"
            for index, weight in sorted((sparse or {}).items())
        )
        texts = (
            dense and f"[{','.join(map(digits, dense.values()))}]",
            None if sparse is None else f"{{{entries}}}/30000",
            bits and article["fingerprint"],
        )
        expected.append((article["article_id"], *texts))
    assert_same_rows(loading.export_vector_literals(spark, awkward_dir), expected)


def test_an_updated_index_holds_the_changed_articles_in_consistent_lists(
    spark, awkward, awkward_dir, tmp_path
):
    def direction(vector) -> tuple | None:
        return (
            tuple(vector)
            if any((brute_force.positions(vector, EMBEDDING) or {}).values())
            else None
        )

    result = collect_rows(indexing.ivf_index_update(spark, awkward_dir, str(tmp_path)))
    before = {
        article["article_id"]: direction(article["embedding"])
        for article in awkward["articles"]
    }
    merged = [
        row
        for row in collect_rows(run_sql(awkward_dir, MERGE_VECTOR_CHANGES))
        if direction(row[2])
    ]
    after = {row[0]: direction(row[2]) for row in merged}
    assert_same_rows(
        [row[:3] for row in result],
        [(row[0], row[4] != "kept", row[3]) for row in merged],
    )
    list_of = {None: None}
    for key, _, _, new_list, old_list in result:
        assert (
            new_list is not None
            and list_of.setdefault(after[key], new_list) == new_list
        )
        assert list_of.setdefault(before.get(key), old_list) == old_list
    assert_same_rows(
        indexing.ivf_index_update(spark, awkward_dir, str(tmp_path)), result
    )


def test_the_command_line_passes_locations_and_options(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    locations = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(
        [
            "ivf_index_build",
            *locations,
            "--column",
            "fingerprint",
            "--metric",
            "jaccard",
            "--lists",
            "3",
        ]
    )
    assert Table(spark, str(tmp_path / "report")).read().count() == 3
    recorded = (
        Table(spark, str(tmp_path / "index/centroids"))
        .read()
        .select("column_name", "metric", "lists")
    )
    assert_same_rows(recorded, [("fingerprint", "jaccard", 3)] * 3)


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in documentation] == []
