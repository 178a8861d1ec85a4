import pytest
from pyspark.accumulators import AddingAccumulatorParam

from nearwise import GraphIndex
from nearwise.plans import tiles
from nearwise.plans.sizing import BLOCK_BYTES
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import DENSE_COLUMN, Vectors, frame

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS = Vectors(DENSE_COLUMN).rows(600, odd=0, copies=0)
QUERIES = Vectors(DENSE_COLUMN, seed=1).rows(20, odd=0, copies=0)
BLOCK, FULL_SHARD = 4096, 8192


def build_index(spark, index_dir) -> GraphIndex:
    return GraphIndex.build(
        frame(spark, ROWS, DENSE_COLUMN), str(index_dir), "id", shard_rows=64
    )


@pytest.fixture
def assert_walks_in_blocks(spark, configure, monkeypatch):
    """Assert that a task scanning the whole index receives block-sized batches and returns the same rows."""
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    gather = tiles.gather

    def record_size(batch):
        batch_sizes.add([batch.nbytes] if "members" in batch.schema.names else [])
        return batch

    def check(index: GraphIndex, **options) -> None:
        queries_df = frame(spark, QUERIES, DENSE_COLUMN, "q")
        expected = collect_rows(index.search(queries_df, "q", **options))
        configure({BLOCK_BYTES: BLOCK, "spark.sql.files.minPartitionNum": 1})
        monkeypatch.setattr(
            tiles,
            "gather",
            lambda batches, size: gather(map(record_size, batches), size),
        )
        assert_same_rows(index.search(queries_df, "q", **options), expected)
        assert len(expected) == 10 * len(QUERIES)
        assert max(batch_sizes.value) < BLOCK + FULL_SHARD < sum(batch_sizes.value) / 4
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None

    return check


def test_search_after_update_reads_bounded_batches(
    spark, tmp_path, assert_walks_in_blocks
):
    index = build_index(spark, tmp_path)
    index.update(frame(spark, Vectors(DENSE_COLUMN, seed=2).rows(40), DENSE_COLUMN))
    assert_walks_in_blocks(index)


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory) -> GraphIndex:
    return build_index(spark, tmp_path_factory.mktemp("graph"))


def test_filtered_search_reads_bounded_batches(spark, graph, assert_walks_in_blocks):
    assert_walks_in_blocks(
        graph, table=frame(spark, ROWS, DENSE_COLUMN), where="id % 3 = 0"
    )


def test_unfiltered_search_reads_bounded_batches(graph, assert_walks_in_blocks):
    assert_walks_in_blocks(graph)


def test_search_preserves_session_batch_limit(spark, graph, configure):
    configure({MAX_BATCH_BYTES_KEY: "1m"})
    graph.search(frame(spark, QUERIES, DENSE_COLUMN, "q"), "q")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
