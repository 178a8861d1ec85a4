import numpy as np
import pyarrow as pa

from nearwise.indexes import graph
from nearwise.indexes.base import LIST_NO
from nearwise.kernels.arrays import to_list_array
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.kernels.tile import Tile
from nearwise.plans.grid import TILE
from tests.made_up import DENSE_COLUMN
from tests.memory import measure_peak_memory

MEASURE = DistanceMeasure("v", DENSE_COLUMN.sized(64), "cosine")
QUERY_VECTORS = np.random.default_rng(0).normal(size=(30_000, 64)).astype(np.float32)
NUM_LISTS = 10_000


def profile_shard_search(list_no: int, keys: np.ndarray) -> tuple[list[tuple], int]:
    """Search one shard built from a subset of the query vectors; return the top-1 results and peak memory."""
    shard_data = {
        "id": keys,
        "v": to_list_array(QUERY_VECTORS[keys]),
        LIST_NO: [list_no] * len(keys),
        TILE: [0] * len(keys),
    }
    query_ids = np.arange(len(QUERY_VECTORS))
    probes = pa.table(
        {
            "q": query_ids,
            "v": to_list_array(QUERY_VECTORS),
            LIST_NO: query_ids % NUM_LISTS,
        }
    )
    tile = Tile(
        probes,
        graph._build_shard(pa.table(shard_data), MEASURE, "id", 16, 64),
        (LIST_NO,),
    )
    batches, peak_bytes = measure_peak_memory(
        lambda: list(graph._search_shards(MEASURE, "id", 1, 40, tile))
    )
    return [
        (row["q"], row["id"], row["distance"])
        for batch in batches
        for row in batch.to_pylist()
    ], peak_bytes


def test_shard_search_decodes_only_queries_probing_its_lists():
    results, peak_bytes = profile_shard_search(
        7, np.arange(7, len(QUERY_VECTORS), 1000)
    )
    assert results == [(7, 7, 0), (10_007, 10_007, 0), (20_007, 20_007, 0)]
    assert peak_bytes < QUERY_VECTORS.nbytes / 10


def test_unprobed_shard_returns_no_rows():
    assert profile_shard_search(NUM_LISTS, np.arange(30))[0] == []
