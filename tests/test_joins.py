import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearwise import (
    approximate_join,
    approximate_neighbors,
    nearest_join,
    similar_to_join,
    within_distance_join,
)
from nearwise.operators import neighbors
from nearwise.operators.quantiles import cosine_quantiles
from nearwise.operators.tastes import recommend
from nearwise.plans import ranked
from nearwise.plans.sizing import (
    BROADCAST_BYTES,
    collect_if_small,
    repartition_if_needed,
)
from nearwise.plans.tiles import Pairing, measure_groups
from tests import brute_force
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.made_up import BIT_COLUMN, DENSE_COLUMN, SPARSE_COLUMN, Vectors, frame


def get_tenant_id(key: int) -> int | None:
    """Return a skewed tenant ID: half of all keys map to tenant 0, and a few map to None."""
    return 0 if key % 2 else None if key % 26 == 0 else key % 7 + 1


def with_tenants(spark, rows, column, key="id"):
    return frame(
        spark,
        rows,
        column,
        key,
        tenant=pa.array([get_tenant_id(row[0]) for row in rows], pa.int64()),
    )


def exclude_key(key: int, rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] != key]


def filter_same_tenant(key: int, rows: list[tuple]) -> list[tuple]:
    return [
        row
        for row in rows
        if get_tenant_id(key) is not None
        and get_tenant_id(row[0]) == get_tenant_id(key)
    ]


def assert_recall(
    result: list[tuple], exact: dict[int, list[tuple]], limit: int, min_recall: float
) -> None:
    """Assert unique pairs, correct distances and minimum recall, counting ties with the last exact top-k result."""
    distances = {
        (key, neighbor): distance
        for key, hits in exact.items()
        for neighbor, _, distance in hits
    }
    assert len({row[:2] for row in result}) == len(result)
    assert all(
        distance == pytest.approx(distances[key, neighbor], abs=2e-9)
        for key, neighbor, _, distance in result
    )
    num_correct = sum(
        distance <= exact[key][:limit][-1][2] for key, _, _, distance in result
    )
    assert num_correct >= min_recall * sum(len(hits[:limit]) for hits in exact.values())


@pytest.mark.parametrize("small", ["queries", "table", None])
@pytest.mark.parametrize(
    ("column", "metric"),
    [(DENSE_COLUMN, "l2"), (SPARSE_COLUMN, "cosine"), (BIT_COLUMN, "jaccard")],
)
def test_paginated_join_matches_brute_force_for_each_strategy(
    spark, small_blocks, column, metric, small
):
    generator = Vectors(column)
    rows = generator.rows(400, copies=0.33)
    queries = generator.rows(50)
    sides = (
        with_tenants(spark, queries, column, "q"),
        with_tenants(spark, rows, column),
    )
    result = nearest_join(
        *sides, "q", "id", on=["tenant"], metric=metric, limit=4, offset=2, small=small
    )
    expected = [
        (q, get_tenant_id(q), *hit)
        for q, query in queries
        for hit in brute_force.nearest(
            query, filter_same_tenant(q, rows), column, metric
        )[2:6]
    ]
    assert_same_rows(result, expected)
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)


def test_inputs_too_large_to_broadcast_are_tiled_and_merged_in_stages(
    spark, small_blocks, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(ranked, "_MERGE_FAN_IN", 2)
    generator = Vectors(DENSE_COLUMN)
    rows = generator.rows(600)
    queries = generator.rows(30, odd=0.3)
    sides = (frame(spark, queries, DENSE_COLUMN, "q"), frame(spark, rows, DENSE_COLUMN))
    result = nearest_join(*sides, "q", "id", max_distance=0.02, keep_unmatched=True)
    expected = []
    for q, query in queries:
        hits = [
            hit
            for hit in brute_force.nearest(query, rows, DENSE_COLUMN, "cosine")[:10]
            if hit[2] < 0.02
        ]
        expected += [(q, *hit) for hit in hits or [(None, None, None)]]
    assert_same_rows(result, expected)


def test_radius_join_returns_all_matches_for_streaming_input(spark, tmp_path):
    generator = Vectors(DENSE_COLUMN)
    rows = generator.rows(200)
    queries = generator.rows(30)
    queries_df = frame(spark, queries, DENSE_COLUMN, "q")
    queries_df.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(queries_df.schema).parquet(str(tmp_path / "in"))
    result = within_distance_join(
        stream,
        frame(spark, rows, DENSE_COLUMN),
        "q",
        "id",
        min_similarity=0.5,
        small="table",
    )
    writer = result.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    expected = [
        (q, key, distance)
        for q, query in queries
        for key, _, distance in brute_force.nearest(query, rows, DENSE_COLUMN, "cosine")
        if distance <= 0.5
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"metric": "jaccard"}, "does not suit"),
        ({"metric": "l2", "min_similarity": 0.5}, "cosine"),
        ({"offset": -1}, "negative"),
        ({"limit": None, "offset": 1}, "need a limit"),
        ({"query_by": "nope"}, "no column"),
        ({"small": "both"}, "`small`"),
    ],
)
def test_rejects_invalid_join_options(spark, options, message):
    with pytest.raises(ValueError, match=message):
        nearest_join(
            frame(spark, [], DENSE_COLUMN, "q"),
            frame(spark, [], DENSE_COLUMN),
            "q",
            "id",
            **options,
        )


def test_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="twice"):
        nearest_join(
            frame(spark, [], DENSE_COLUMN), frame(spark, [], DENSE_COLUMN), "id", "id"
        )


def test_skewed_group_is_split_into_bounded_tiles_covering_each_pair_once(
    spark, small_blocks
):
    queries, table = (
        spark.range(count).selectExpr("id", "IF(id % 3 = 0, 0, id) AS tenant")
        for count in (1500, 3000)
    )

    def count_group_rows(tile):
        counts = [
            np.bincount(groups, minlength=len(tile.queries) + len(tile.rows))
            for groups in tile.groups
        ]
        yield pa.table(counts, ["asking", "stored"])

    schema = StructType().add("asking", "long").add("stored", "long")
    tiles = (
        Pairing(queries, table, ["id"], "id", 256, ["tenant"])
        .visit(count_group_rows, schema)
        .frame
    )
    max_queries, max_rows, num_pairs = tiles.selectExpr(
        "max(asking)", "max(stored)", "sum(asking * stored)"
    ).first()
    assert max(max_queries, max_rows) <= 1.5 * 128
    assert num_pairs == queries.join(table, "tenant").count()


def test_groups_are_subdivided_only_when_join_has_too_few_tiles(spark, small_blocks):
    def build_grid(num_groups: int):
        df = spark.range(120 * num_groups).selectExpr(f"id % {num_groups} AS tenant")
        return measure_groups(df, df, ["tenant"], 256)

    assert build_grid(2).crowded_tiles > 2
    assert build_grid(5 * spark.sparkContext.defaultParallelism).crowded is None


@pytest.mark.parametrize(("count", "copies"), [(90, 4), (200, 4), (1000, 8)])
def test_self_join_limits_replication_and_covers_each_pair_once(
    spark, small_blocks, count, copies
):
    df = spark.range(count).selectExpr("id", "0 AS tenant")
    grid = measure_groups(df, df, ["tenant"], 256)
    assert grid.place_both(df, ["id"]).count() <= copies * count

    def emit_pairs(tile):
        assert max(len(tile.queries), len(tile.rows)) <= 1.5 * 128
        query_idx, row_idx = np.nonzero(np.equal.outer(*tile.groups))
        yield pa.table(
            [tile.queries["id"].take(query_idx), tile.rows["id"].take(row_idx)],
            ["asking", "stored"],
        )

    schema = StructType().add("asking", "long").add("stored", "long")
    pairs_df = (
        Pairing(df, df, ["id"], "id", 256, ["tenant"], grid=grid)
        .visit(emit_pairs, schema)
        .frame
    )
    assert tuple(
        pairs_df.selectExpr("count(*)", "count(DISTINCT asking, stored)").first()
    ) == (count**2, count**2)


def test_repartitions_only_small_inputs_that_underutilize_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        spark.range(0, 1000, 1, num_files).write.parquet(str(tmp_path / str(num_files)))
    single_df, split_df = (
        spark.read.parquet(str(tmp_path / str(num_files)))
        for num_files in (1, num_cores)
    )
    assert (
        repartition_if_needed(split_df, "id") is split_df
        and repartition_if_needed(single_df, "id", passes=2) is single_df
    )
    for passes in (1, 10**6):
        result = repartition_if_needed(single_df, "id", passes=passes)
        assert_same_rows(result, single_df)
        assert num_cores <= 2 or result.rdd.getNumPartitions() == num_cores


def test_collect_if_small_respects_broadcast_threshold(spark, configure):
    configure({BROADCAST_BYTES: 6400})
    assert len(collect_if_small(spark.range(100))) == 100
    assert collect_if_small(spark.range(101)) is None
    assert collect_if_small(spark.range(2).selectExpr("repeat('x', 4000)")) is None
    nested_df = spark.range(2).selectExpr(
        "array(struct(repeat('x', 1000 * int(id)) AS title)) AS nested"
    )
    assert collect_if_small(nested_df) == nested_df.toArrow()


@pytest.mark.parametrize(
    ("copies", "sources"), [(0, None), (0.33, None), (0.33, "id > 500")]
)
def test_similar_to_join_returns_exact_neighbors(spark, small_blocks, copies, sources):
    rows = Vectors(DENSE_COLUMN).rows(300, copies=copies, odd=0.05)
    result = similar_to_join(
        with_tenants(spark, rows, DENSE_COLUMN),
        "id",
        on=["tenant"],
        limit=3,
        sources=sources,
    )
    expected = [
        (key, *hit)
        for key, vector in rows
        if sources is None or key > 500
        for hit in brute_force.nearest(
            vector,
            exclude_key(key, filter_same_tenant(key, rows)),
            DENSE_COLUMN,
            "cosine",
        )[:3]
    ]
    assert_same_rows(result, expected)


def test_self_join_scans_and_shuffles_table_once(spark, tmp_path):
    with_tenants(spark, Vectors(DENSE_COLUMN).rows(50), DENSE_COLUMN).write.parquet(
        str(tmp_path / "t")
    )
    plan = get_query_plan(
        similar_to_join(spark.read.parquet(str(tmp_path / "t")), "id", on=["tenant"])
    )
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1


def test_tile_top_k_is_not_reranked_before_shuffle(spark, small_blocks):
    plan = get_query_plan(
        similar_to_join(
            frame(
                spark, Vectors(DENSE_COLUMN).rows(300, copies=0, odd=0), DENSE_COLUMN
            ),
            "id",
        )
    )
    assert plan.count(") WindowGroupLimit") == 1


@pytest.mark.parametrize("copies", [0, 0.2])
def test_merges_partial_results_only_for_multi_block_groups(
    spark, small_blocks, monkeypatch, copies
):
    merge_inputs, original_merge = [], ranked._merge
    monkeypatch.setattr(
        ranked,
        "_merge",
        lambda df, *args: merge_inputs.append(df) or original_merge(df, *args),
    )
    rows = Vectors(DENSE_COLUMN).rows(400, copies=copies, odd=0)
    tenants = [0] * 300 + [1 + i % 10 for i in range(100)]
    result = similar_to_join(
        frame(spark, rows, DENSE_COLUMN, tenant=tenants), "id", on=["tenant"], limit=3
    )
    assert result.count() == 3 * 400
    assert [collect_rows(df.select("tenant").distinct()) for df in merge_inputs] == [
        [(0,)]
    ]


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([-1, -2, -3], [(-1, -2, 1, 1.0), (-2, -1, 1, 1.0), (-3, -2, 1, 2.0)]),
        ([-1, -2, -1], [(-1, -2, 1, 1.0), (-2, -1, 1, 1.0)]),
        ([None, -2, None], [(None, -2, 1, 1.0), (-2, None, 1, 1.0)]),
    ],
)
def test_edge_case_rows_alongside_skewed_group_yield_one_neighbor_list_per_key(
    spark, small_blocks, keys, expected
):
    column = DENSE_COLUMN.sized(1)
    # Synthetic rows: three valid, two with a null or empty vector, and two with a null tenant.
    edge_cases = [
        *zip(keys, [[1.0], [2.0], [4.0]]),
        (-4, None),
        (-5, []),
        (-6, [1.0]),
        (-7, [2.0]),
    ]
    rows = [(key, [float(key)]) for key in range(300)] + edge_cases
    table = frame(spark, rows, column, tenant=[0] * 300 + [1] * 5 + [None] * 2)
    options = {"on": ["tenant"], "metric": "l2", "limit": 1}
    assert_same_rows(
        similar_to_join(table, "id", **options).filter("id < 0 OR id IS NULL"), expected
    )
    assert similar_to_join(table.limit(0), "id", **options).isEmpty()


@pytest.mark.parametrize(
    ("metric", "copies", "worthwhile"),
    [("cosine", 0, 1.0), ("l1", 0.2, 1.0), ("l2", 0, 0.0)],
)
def test_neighbors_are_exact_with_or_without_cell_pruning(
    spark, small_blocks, monkeypatch, metric, copies, worthwhile
):
    monkeypatch.setattr(neighbors, "_BLOCKS_WORTH_PRUNING", 2)
    monkeypatch.setattr(neighbors, "_MOST_VISITED_SHARE", worthwhile)
    rows = Vectors(DENSE_COLUMN).rows(400, copies=copies, odd=0.05)
    result = similar_to_join(
        with_tenants(spark, rows, DENSE_COLUMN),
        "id",
        on=["tenant"],
        limit=3,
        metric=metric,
    )
    expected = [
        (key, *hit)
        for key, vector in rows
        for hit in brute_force.nearest(
            vector,
            exclude_key(key, filter_same_tenant(key, rows)),
            DENSE_COLUMN,
            metric,
        )[:3]
    ]
    assert_same_rows(result, expected)
    assert ("_stops" in get_query_plan(result)) == bool(worthwhile)


@pytest.mark.parametrize(
    ("metric", "copies", "topics"), [("cosine", 0.33, 6), ("l2", 0, 500)]
)
def test_approximate_neighbors_meet_target_recall_with_exact_distances(
    spark, metric, copies, topics
):
    rows = Vectors(DENSE_COLUMN, topics=topics).rows(500, copies=copies, odd=0.02)
    result = collect_rows(
        approximate_neighbors(
            frame(spark, rows, DENSE_COLUMN), "id", metric=metric, limit=5
        )
    )
    exact = {
        key: brute_force.nearest(v, exclude_key(key, rows), DENSE_COLUMN, metric)
        for key, v in rows
    }
    assert_recall(result, exact, 5, 0.85)


def test_approximate_neighbors_stay_within_their_group(spark):
    rows = Vectors(DENSE_COLUMN).rows(500, copies=0.2, odd=0.05)
    result = approximate_neighbors(
        with_tenants(spark, rows, DENSE_COLUMN), "id", on=["tenant"], limit=5
    )
    exact = {
        key: brute_force.nearest(
            v, exclude_key(key, filter_same_tenant(key, rows)), DENSE_COLUMN, "cosine"
        )
        for key, v in rows
    }
    assert "_stops" in get_query_plan(result)
    assert_recall(collect_rows(result), exact, 5, 0.85)


@pytest.mark.parametrize(("metric", "topics"), [("cosine", 6), ("l2", 500)])
def test_approximate_join_meets_target_recall(spark, metric, topics):
    generator = Vectors(DENSE_COLUMN, topics=topics)
    rows = generator.rows(600)
    queries = generator.rows(200)
    sides = (
        with_tenants(spark, queries, DENSE_COLUMN, "q"),
        with_tenants(spark, rows, DENSE_COLUMN),
    )
    result = approximate_join(
        *sides, "q", "id", metric=metric, on=["tenant"], limit=5
    ).drop("tenant")
    exact = {
        q: brute_force.nearest(query, filter_same_tenant(q, rows), DENSE_COLUMN, metric)
        for q, query in queries
    }
    assert "_stops" in get_query_plan(result)
    assert_recall(collect_rows(result), exact, 5, 0.85)


@pytest.mark.parametrize("copies", [0, 0.33])
def test_approximate_neighbors_are_independent_of_plan_and_memory_settings(
    spark, request, monkeypatch, copies
):
    table = frame(
        spark,
        Vectors(DENSE_COLUMN, topics=500).rows(600, copies=copies, odd=0.02),
        DENSE_COLUMN,
    )
    baseline_df = approximate_neighbors(table, "id", limit=5, reach=0.1)
    assert "_stops" in get_query_plan(baseline_df) and "_bound" not in get_query_plan(
        baseline_df
    )
    expected = collect_rows(baseline_df)
    request.getfixturevalue("small_blocks")
    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(neighbors, "_LEVELS_WORTH_A_BOUND", 1)
    bounded_df = approximate_neighbors(table.repartition(3), "id", limit=5, reach=0.1)
    assert "_bound" in get_query_plan(bounded_df)
    assert_same_rows(bounded_df, expected)


@pytest.fixture
def shuffled(monkeypatch) -> list[tuple[int, int]]:
    """Record, for each join, the number of query rows sent to tiles and the number of top-k rows returned."""
    counts = []
    original_tile_winners = ranked.tile_winners

    def spy_tile_winners(queries, *args, **kwargs):
        tile_results = original_tile_winners(queries, *args, **kwargs)
        counts.append((queries.count(), tile_results.frame.count()))
        return tile_results

    monkeypatch.setattr(ranked, "tile_winners", spy_tile_winners)
    return counts


def test_row_probing_many_colocated_cells_is_shuffled_once(spark, shuffled):
    rows = Vectors(DENSE_COLUMN).rows(400, odd=0, copies=0)
    result = approximate_neighbors(
        frame(spark, rows, DENSE_COLUMN), "id", limit=3, reach=1e30
    )
    exact = {
        key: brute_force.nearest(vector, exclude_key(key, rows), DENSE_COLUMN, "cosine")
        for key, vector in rows
    }
    assert_same_rows(
        result, [(key, *hit) for key, hits in exact.items() for hit in hits[:3]]
    )
    assert shuffled == [(400, 3 * 400)]


def test_join_probing_many_cell_groups_runs_in_bounded_passes(
    spark, small_blocks, shuffled
):
    generator = Vectors(DENSE_COLUMN)
    rows = generator.rows(500, odd=0)
    queries = generator.rows(1500, odd=0)
    sides = (frame(spark, queries, DENSE_COLUMN, "q"), frame(spark, rows, DENSE_COLUMN))
    result = collect_rows(approximate_join(*sides, "q", "id", limit=3, reach=1e30))
    assert (
        len(shuffled) > 1
        and max(num_queries for num_queries, _ in shuffled) <= 1.1 * 32 * 128
    )
    assert_same_rows(result, nearest_join(*sides, "q", "id", limit=3))


def test_recommend_limits_rows_per_block_when_most_articles_are_seen(
    spark, small_blocks, monkeypatch
):
    rows = Vectors(DENSE_COLUMN).rows(400, odd=0)
    output_counts = []
    original_tile_winners = ranked.tile_winners

    def spy_tile_winners(*args, **kwargs):
        tile_results = original_tile_winners(*args, **kwargs)
        output_counts.append(tile_results.frame.count())
        return tile_results

    monkeypatch.setattr(ranked, "tile_winners", spy_tile_winners)
    articles = frame(spark, rows, DENSE_COLUMN, "article_id", tenant_id=[1] * 400)
    reactions = spark.createDataFrame(
        [(1, 7, key) for key, _ in rows[:300]], ["tenant_id", "reader_id", "article_id"]
    )
    profiles = spark.createDataFrame(
        [(1, 7, rows[0][1])], "tenant_id long, reader_id long, taste array<double>"
    )
    expected = [
        (1, 7, *hit)
        for hit in brute_force.nearest(rows[0][1], rows[300:], DENSE_COLUMN, "cosine")[
            :5
        ]
    ]
    assert_same_rows(
        recommend(profiles, reactions, articles, DENSE_COLUMN, limit=5), expected
    )
    assert output_counts[0] <= 5 * 7


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_cosine_quantiles_match_brute_force(
    spark, configure, small_blocks, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    generator = Vectors(DENSE_COLUMN)
    quantiles = (0, 1, 100, 500, 1000)
    rows = generator.rows(300, copies=0.33)
    queries = generator.rows(8, odd=0.3)
    result = collect_rows(
        cosine_quantiles(
            frame(spark, queries, DENSE_COLUMN, "q"),
            frame(spark, rows, DENSE_COLUMN),
            "q",
            "id",
            quantiles,
        )
    )
    expected = {
        (q, per_mille, len(hits)): hits[max(0, -(-per_mille * len(hits) // 1000) - 1)][
            2
        ]
        for q, query in queries
        if (hits := brute_force.nearest(query, rows, DENSE_COLUMN, "cosine"))
        for per_mille in quantiles
    }
    assert len(result) == len(expected)
    assert {row[:3]: row[3] for row in result} == pytest.approx(expected, abs=1e-6)
