from types import SimpleNamespace

import pytest

from nearwise import Table
from nearwise.plans.sizing import PARTITION_BYTES
from nearwise.plans.workspace import materialize, get_checkpoint_dir
from tests.comparing import assert_same_rows, get_query_plan


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(id, value)"
    ).coalesce(1)


def test_replace_append_and_time_travel(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "a"))).append(rows((2, "b"))).replace(
        table.read().filter("id > 1")
    )
    reopened = Table(spark, str(tmp_path))
    assert reopened.version == 3
    assert_same_rows(reopened.read(), [(2, "b")])
    assert_same_rows(reopened.read(2), [(1, "a"), (2, "b")])


def test_upsert_applies_latest_change_per_key(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path)).replace(rows((1, "a"), (2, "b"), (3, "c")))
    for changes in (
        [(1, "x"), (2, "gone")],
        [(4, "gone"), (1, "y")],
        [(5, "e")],
        [(4, "back")],
    ):
        table.upsert(rows(*changes), ["id"], remove="value = 'gone'")
    expected = [(1, "y"), (3, "c"), (4, "back"), (5, "e")]
    assert_same_rows(Table(spark, str(tmp_path)).read(), expected)
    assert_same_rows(table.compact().read(), expected)
    assert len(table.unused_folders()) == len(list(tmp_path.glob("data-*"))) - 1
    assert table.upsert(table.read(), ["id"], remove="true").read().isEmpty()


def test_upsert_and_lookup_access_only_matching_partitions(spark, configure, tmp_path):
    def make_range_df(start: int, end: int, value_expr: str = "md5(string(id))"):
        return spark.range(start, end, 1, 1).selectExpr("id", f"{value_expr} AS value")

    configure({PARTITION_BYTES: 8000})
    table = Table(spark, str(tmp_path)).replace(make_range_df(0, 1))
    for start, end in ((1, 2), (2, 3000), (0, 1)):
        table.upsert(make_range_df(start, end), ["id"])
    for key in range(3):
        files_before = set(table.read().inputFiles())
        files_after = set(
            table.upsert(make_range_df(key, key + 1, "'new'"), ["id"])
            .read()
            .inputFiles()
        )
        assert (
            len(files_before) > 5
            and len(files_before - files_after) == len(files_after - files_before) == 1
        )
    assert "Join" not in get_query_plan(table.read()) and table.read().count() == 3000
    result_df = table.lookup(make_range_df(2, 3).select("id"))
    assert len(result_df.inputFiles()) == 1
    assert_same_rows(result_df, [(2, "new")])
    assert table.lookup(make_range_df(0, 0).select("id")).isEmpty()


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path)).replace(rows((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "int(id)", "IF(id < 7, 'b', raise_error('stopped')) AS value"
            )
        )
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(1, "a")])


def test_batch_replay_is_idempotent(spark, rows, tmp_path):
    for batch_id in (0, 0, 1, 1):
        Table(spark, str(tmp_path)).append(rows((batch_id, "a")), batch=batch_id)
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(0, "a"), (1, "a")])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
