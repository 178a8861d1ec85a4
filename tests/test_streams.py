"""Test that streaming jobs produce the same table regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from nearwise import ListIndex, Table
from nearwise.jobs import streams, streams_sql
from nearwise.sources.catalog import EMBEDDING
from nearwise.streaming.batches import drain
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows, run_sql

SOURCE_TABLE_BY_JOB = {
    streams.stream_nearest_requests: "search_requests",
    streams.stream_merge_changes: "vector_changes",
    streams.stream_search_alerts: "vector_changes",
    streams.stream_running_top_k: "passages",
    streams.stream_daily_centroids: "vector_changes",
    streams.stream_fingerprint_matches: "vector_changes",
    streams.stream_reader_profiles: "reactions",
    streams.stream_category_tagging: "vector_changes",
}


def drain_but_stop_before_the_commit(stream, handle, checkpoint, **options):
    def write_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    drain(stream, write_then_fail, checkpoint, **options)


def interrupt_second_batch(
    spark, tables, tmp_path, monkeypatch, job, source_name: str
) -> tuple[str, str]:
    """Stream the table ``source_name`` as two overlapping files, failing the second batch before its commit.

    Return the input and output directories.
    """
    out_dir = str(tmp_path / "out")
    data_dir = made_up.write_tables(
        tmp_path / "in",
        {name: rows for name, rows in tables.items() if name != source_name},
    )
    source_dir = tmp_path / "in" / f"{source_name}.parquet"
    midpoint = len(tables[source_name]) // 2

    made_up.write_rows(
        source_dir / "first.parquet", source_name, tables[source_name][:midpoint]
    )
    job(spark, data_dir, out_dir)
    made_up.write_rows(
        source_dir / "second.parquet", source_name, tables[source_name][midpoint - 20 :]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(streams, "drain", drain_but_stop_before_the_commit)
        job(spark, data_dir, out_dir)
    return data_dir, out_dir


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, job
):
    source_name = SOURCE_TABLE_BY_JOB[job]
    data_dir, out_dir = interrupt_second_batch(
        spark, awkward, tmp_path, monkeypatch, job, source_name
    )
    assert_same_rows(
        job(spark, data_dir, out_dir),
        run_sql(data_dir, getattr(streams_sql, job.__name__.upper())),
    )
    for dead_letter_table in (
        Table(spark, f"{out_dir}/{name}") for name in ("quarantine", "rejected")
    ):
        if dead_letter_table.exists():
            keys = dead_letter_table.read().toArrow()[
                "request_id" if source_name == "search_requests" else "change_id"
            ]
            assert 0 < len(keys) == len(keys.unique())


def test_streaming_index_assigns_merged_articles_to_nearest_lists(
    spark, awkward, tmp_path, monkeypatch
):
    job = streams.stream_index_changes
    data_dir, out_dir = interrupt_second_batch(
        spark, awkward, tmp_path, monkeypatch, job, "vector_changes"
    )
    entries_df = job(spark, data_dir, out_dir)
    centroids = collect_rows(ListIndex.open(spark, f"{out_dir}/index").centroids)
    expected = [
        (key, tenant, updated_at, list_no)
        for key, tenant, vector, updated_at in collect_rows(
            run_sql(data_dir, streams_sql.STREAM_MERGE_CHANGES)
        )
        for list_no, _, _ in brute_force.nearest(
            vector, centroids, EMBEDDING, "cosine"
        )[:1]
    ]
    assert_same_rows(entries_df, expected)


def test_empty_stream_returns_empty_table(spark, tmp_path):
    (tmp_path / "vector_changes.parquet").mkdir()
    assert streams.stream_daily_centroids(spark, str(tmp_path)).count() == 0
