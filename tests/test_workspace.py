"""Test that intermediate tables are cleaned up after use without affecting other data."""

import pytest

from nearwise import GraphIndex, ListIndex, temporary_steps
from nearwise.plans.workspace import (
    CHECKPOINT_DIR,
    materialize,
    materialize_result,
    share,
    run_concurrently,
)
from nearwise.session import ROCKSDB, STATE_STORE
from nearwise.sources.files import Folder
from nearwise.streaming.batches import drain


@pytest.fixture
def new_steps(spark):
    """Return a function that counts the tables the test has added to the shared checkpoint directory."""
    checkpoint_dir = Folder(spark, spark.conf.get(CHECKPOINT_DIR))
    existing_tables = set(checkpoint_dir.names())
    return lambda: len(set(checkpoint_dir.names()) - existing_tables)


def test_scope_cleans_up_only_its_own_tables_across_threads_on_error(spark, new_steps):
    outer_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), temporary_steps():
        run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert new_steps() == 3
        raise InterruptedError("stopped by the test")
    assert new_steps() == 1 and outer_df.count() == 3


def test_scope_destroys_only_its_own_broadcasts(spark):
    outer_broadcast = share(spark, [1])
    with temporary_steps():
        scoped_broadcast = share(spark, [2])
    assert (
        outer_broadcast._jbroadcast.isValid()
        and not scoped_broadcast._jbroadcast.isValid()
    )


def test_result_outlives_intermediate_tables_but_not_enclosing_scope(spark, new_steps):
    with temporary_steps():
        result_df = materialize_result(
            lambda num_rows: materialize(materialize(spark.range(num_rows))), 5
        )
        assert new_steps() == 1 and result_df.count() == 5
    assert new_steps() == 0


@pytest.mark.parametrize(
    ("kind", "options"), [(ListIndex, {"lists": 2}), (GraphIndex, {"shard_rows": 32})]
)
def test_open_index_stays_usable_after_updates_clean_up_intermediate_tables(
    spark, request, tmp_path, kind, options
):
    vectors_df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "array(float(cos(id)), float(sin(id))) AS embedding"
    )
    kind.build(vectors_df.filter("id < 40"), str(tmp_path), "id", **options)
    request.getfixturevalue("no_broadcasts")
    count_new_tables = request.getfixturevalue("new_steps")
    index = kind.open(spark, str(tmp_path))
    index.update(vectors_df.filter("id BETWEEN 40 AND 49"))
    index.update(vectors_df.filter("id >= 50"))
    assert count_new_tables() == 0 and index.vectors().count() == 60


def test_stream_cleans_up_intermediate_tables_and_defaults_to_rocksdb_state_store(
    spark, tmp_path, new_steps
):
    spark.range(4).coalesce(1).write.parquet(str(tmp_path / "in"))
    stream_df = (
        spark.readStream.schema("id long")
        .parquet(str(tmp_path / "in"))
        .dropDuplicates()
    )
    counts = []
    spark.conf.unset(STATE_STORE)
    try:
        drain(
            stream_df,
            lambda batch_df, _: counts.append(materialize(batch_df).count()),
            str(tmp_path / "progress"),
        )
        assert spark.conf.get(STATE_STORE, None) is None
    finally:
        spark.conf.set(STATE_STORE, ROCKSDB)
    assert counts == [4] and new_steps() == 0
    assert ROCKSDB in (tmp_path / "progress" / "offsets" / "0").read_text()
