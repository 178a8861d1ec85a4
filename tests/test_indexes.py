import numpy as np
import pytest

from nearwise import GraphIndex, ListIndex, PostingIndex, hnsw, ivfflat, vector_index
from nearwise.operators.clustering import refine, seed_centroids
from nearwise.plans.sizing import BROADCAST_BYTES
from tests import brute_force
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.made_up import BIT_COLUMN, DENSE_COLUMN, SPARSE_COLUMN, Vectors, frame

ROWS = Vectors(DENSE_COLUMN).rows(400, copies=0.2)
QUERIES = Vectors(DENSE_COLUMN, seed=1).rows(20)
VALID_QUERY = Vectors(DENSE_COLUMN, seed=1).rows(1, odd=0, copies=0)[0]


def get_input_folders(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def exact(queries, rows, column, metric, limit=10) -> list[tuple]:
    return [
        (q, *hit)
        for q, query in queries
        for hit in brute_force.nearest(query, rows, column, metric)[:limit]
    ]


def assert_good_approximation(
    actual: list[tuple], queries, rows, column, metric, min_recall: float
) -> None:
    """Assert full pages ranked by true distance, with enough results at least as close as the exact tenth."""
    expected = exact(queries, rows, column, metric)
    vectors = dict(rows)
    query_vectors = dict(queries)
    max_distances = {q: dist for q, _, _, dist in expected}
    hits_by_query = {
        q: {row[1]: vectors[row[1]] for row in actual if row[0] == q}
        for q in max_distances
    }
    reranked = [
        (q, *hit)
        for q in max_distances
        for hit in brute_force.nearest(
            query_vectors[q], hits_by_query[q].items(), column, metric
        )
    ]
    assert_same_rows(actual, reranked)
    assert len(actual) == len(expected)
    assert sum(
        dist <= max_distances[q] for q, _, _, dist in actual
    ) >= min_recall * len(expected)


@pytest.fixture(scope="module")
def lists(spark, tmp_path_factory) -> ListIndex:
    path = str(tmp_path_factory.mktemp("lists"))
    ivfflat(
        frame(spark, ROWS, DENSE_COLUMN, rare=[key % 15 == 0 for key, _ in ROWS]),
        path,
        "id",
        lists=12,
    )
    return ListIndex.open(spark, path)


@pytest.fixture(scope="module")
def queries(spark):
    return frame(spark, QUERIES, DENSE_COLUMN, "q")


def test_valid_rows_are_assigned_to_nearest_centroid(lists):
    centroids = collect_rows(lists.centroids)
    ranked = {
        key: brute_force.nearest(vector, centroids, DENSE_COLUMN, "cosine")
        for key, vector in ROWS
    }
    assignments = [
        (key, list_no, dist)
        for key, hits in ranked.items()
        for list_no, _, dist in hits[:1]
    ]
    assert_same_rows(
        lists.entries().select("id", "list_no", "centroid_distance"), assignments
    )
    assert np.allclose(np.linalg.norm([vector for _, vector in centroids], axis=1), 1)
    distances = {
        list_no: [dist for _, assigned, dist in assignments if assigned == list_no]
        for list_no, _ in centroids
    }
    assert_same_rows(
        lists.describe(),
        [
            (list_no, v, len(distances[list_no]), np.mean(distances[list_no]))
            for list_no, v in centroids
        ],
    )


def test_probing_all_lists_is_exact_and_fewer_probes_prune_partitions(
    spark, lists, queries
):
    assert_same_rows(
        lists.search(queries, "q", probes=12),
        exact(QUERIES, ROWS, DENSE_COLUMN, "cosine"),
    )
    result_df = lists.search(queries, "q", probes=3)
    assert_good_approximation(
        collect_rows(result_df), QUERIES, ROWS, DENSE_COLUMN, "cosine", 0.9
    )
    assert (
        len(
            get_input_folders(
                lists.search(
                    frame(spark, [VALID_QUERY], DENSE_COLUMN, "q"), "q", probes=3
                )
            )
        )
        == 3
    )


def test_filtered_ivf_search_returns_full_pages(lists, queries):
    actual = collect_rows(lists.search(queries, "q", probes=1, where="rare"))
    assert_good_approximation(
        actual,
        QUERIES,
        [row for row in ROWS if row[0] % 15 == 0],
        DENSE_COLUMN,
        "cosine",
        0.9,
    )


def test_recall_curve_matches_search_results(lists, queries):
    curve = sorted(collect_rows(lists.recall_curve(queries, "q", (1, 3, 12))))
    expected = {row[:2] for row in exact(QUERIES, ROWS, DENSE_COLUMN, "cosine")}
    actual = {row[:2] for row in collect_rows(lists.search(queries, "q", probes=1))}
    assert curve[0][1:3] == (
        len(expected) // 10,
        pytest.approx(len(actual & expected) / len(expected)),
    )
    assert 0 < curve[0][3] < curve[1][3] < 1 and curve[2][2:] == (1.0, 1.0)


def test_ivf_upserts_and_deletes_are_idempotent(spark, queries, tmp_path):
    index = ivfflat(
        frame(spark, ROWS, DENSE_COLUMN), str(tmp_path), "id", metric="l2", lists=4
    )
    changes = Vectors(DENSE_COLUMN, seed=2).rows(150, odd=0.3)
    expected = exact(QUERIES, (dict(ROWS) | dict(changes)).items(), DENSE_COLUMN, "l2")
    for _ in range(2):
        index.update(frame(spark, changes, DENSE_COLUMN))
    assert_same_rows(
        ListIndex.open(spark, str(tmp_path)).search(queries, "q", probes=4), expected
    )
    index.table.compact()
    assert_same_rows(
        ListIndex.open(spark, str(tmp_path)).search(queries, "q", probes=4), expected
    )


def test_small_updates_rewrite_only_affected_lists_and_preserve_pruning(
    spark, tmp_path
):
    index = ivfflat(frame(spark, ROWS, DENSE_COLUMN), str(tmp_path), "id", lists=12)
    for change in Vectors(DENSE_COLUMN, seed=3).rows(3, odd=0):
        folders_before = get_input_folders(index.entries())
        index.update(frame(spark, [change], DENSE_COLUMN))
        assert 1 <= len(get_input_folders(index.entries()) - folders_before) <= 2
    assert (
        len(
            get_input_folders(
                index.search(
                    frame(spark, [VALID_QUERY], DENSE_COLUMN, "q"), "q", probes=2
                )
            )
        )
        == 2
    )


def test_existing_index_is_reused_only_when_settings_match(spark, lists):
    df = frame(spark, ROWS, DENSE_COLUMN)
    assert ListIndex.open_or_build(df, lists.path, "id", lists=12).table.version == 1
    for mismatched_options in (
        {},
        {"lists": 12, "metric": "l2"},
        {"lists": 12, "by": DENSE_COLUMN.sized(4)},
    ):
        with pytest.raises(ValueError, match="The index at"):
            ListIndex.open_or_build(df, lists.path, "id", **mismatched_options)


@pytest.mark.parametrize(
    ("using", "column", "options"),
    [
        ("ivfflat", DENSE_COLUMN, {"lists": 4}),
        ("hnsw", DENSE_COLUMN, {}),
        ("postings", SPARSE_COLUMN, {}),
    ],
)
def test_all_index_types_support_standard_search_options(
    spark, tmp_path, using, column, options
):
    generator = Vectors(column)
    rows = generator.rows(300, copies=0)
    query_rows = generator.rows(12)
    df, queries_df = frame(
        spark, rows, column, title=[f"#{key}" for key, _ in rows]
    ), frame(spark, query_rows, column, "q")
    index = vector_index(df.drop("title"), str(tmp_path), "id", using=using, **options)
    search_options = {
        "table": df,
        "where": "id % 7 = 0",
        "select": ["title"],
        "offset": 2,
        "limit": 4,
    }
    result_df = index.search(
        queries_df,
        "q",
        max_distance=0.6,
        min_similarity=0.5,
        similarity=True,
        **search_options,
    )
    nearest = exact(
        query_rows, [row for row in rows if row[0] % 7 == 0], column, "cosine", 6
    )
    expected = [
        (q, key, rank, dist, f"#{key}", 1 - dist)
        for q, key, rank, dist in nearest
        if rank > 2 and dist <= 0.5
    ]
    assert expected
    assert_same_rows(result_df, expected)


def test_similarity_options_require_cosine_index(spark, queries, tmp_path):
    index = hnsw(
        frame(spark, ROWS[:20], DENSE_COLUMN), str(tmp_path), "id", metric="l2"
    )
    for options in ({"similarity": True}, {"min_similarity": 0.5}):
        with pytest.raises(ValueError, match="cosine"):
            index.search(queries, "q", **options)


def test_graph_search_scans_sublinearly_and_respects_probes(spark, tmp_path):
    rows = Vectors(DENSE_COLUMN).rows(6000, odd=0, copies=0)
    query_df = frame(spark, [VALID_QUERY], DENSE_COLUMN, "q")
    scan_fractions = []
    for count in (400, 6000):
        index = hnsw(
            frame(spark, rows[:count], DENSE_COLUMN),
            str(tmp_path / str(count)),
            "id",
            m=4,
            shard_rows=12,
        )
        num_scanned = (
            index.entries().join(index.visits(query_df, "q"), "list_no").count()
        )
        scan_fractions.append(num_scanned / index.entries().count())
    assert scan_fractions[1] < scan_fractions[0] / 2 and len(index.tree.levels) > 1
    assert index.visits(query_df, "q", probes=1).count() == 1
    assert_good_approximation(
        collect_rows(index.search(query_df, "q")),
        [VALID_QUERY],
        rows,
        DENSE_COLUMN,
        "cosine",
        0.9,
    )
    assert_same_rows(
        index.search(query_df, "q", probes=1, limit=50),
        exact([VALID_QUERY], rows, DENSE_COLUMN, "cosine", 50),
    )


def test_failed_rebuild_preserves_previous_index(spark, tmp_path, monkeypatch):
    df = frame(spark, ROWS, DENSE_COLUMN)
    before = collect_rows(ivfflat(df, str(tmp_path), "id", lists=3).describe())
    monkeypatch.setattr(ListIndex, "publish", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ivfflat(df, str(tmp_path), "id", lists=7)
    assert_same_rows(ListIndex.open(spark, str(tmp_path)).describe(), before)


def test_centroid_count_is_capped_only_by_distinct_vector_count(spark):
    distinct_rows = [(i, [1.0, float(i), *[0.0] * 6]) for i in range(5)]
    df = frame(
        spark,
        distinct_rows + [(i, distinct_rows[0][1]) for i in range(5, 40_000)],
        DENSE_COLUMN,
    )
    assert seed_centroids(df, "id", "no", DENSE_COLUMN, "cosine", 4).count() == 4
    assert seed_centroids(df, "id", "no", DENSE_COLUMN, "cosine", 9).count() == 5
    assert seed_centroids(df, "id", "no", DENSE_COLUMN, "l2", 5000).count() == 5


@pytest.mark.parametrize(
    ("column", "metric"), [(DENSE_COLUMN, "cosine"), (BIT_COLUMN, "hamming")]
)
def test_refined_centroids_match_with_and_without_broadcast(
    spark, configure, column, metric
):
    df = frame(spark, Vectors(column).rows(200), column)
    seeds_df = seed_centroids(df.limit(20), "id", "no", column, metric, 5).select("*")
    expected = collect_rows(
        refine(df, seeds_df, "id", "no", column, metric=metric, passes=1)
    )
    configure({BROADCAST_BYTES: 0})
    assert_same_rows(
        refine(df, seeds_df, "id", "no", column, metric=metric, passes=1), expected
    )


@pytest.mark.parametrize(
    ("column", "metric", "broadcast_bytes"),
    [
        (DENSE_COLUMN, "cosine", 1 << 20),
        (DENSE_COLUMN, "l1", 0),
        (SPARSE_COLUMN, "l2", 1 << 20),
        (BIT_COLUMN, "jaccard", 1 << 20),
    ],
)
def test_graph_search_meets_recall_target(
    spark, configure, tmp_path, column, metric, broadcast_bytes
):
    generator = Vectors(column)
    rows = generator.rows(600, copies=0.33)
    query_rows = generator.rows(15)
    hnsw(
        frame(spark, rows, column),
        str(tmp_path),
        "id",
        metric=metric,
        m=6,
        ef_construction=20,
        shard_rows=150,
    )
    configure({BROADCAST_BYTES: broadcast_bytes})
    result_df = GraphIndex.open(spark, str(tmp_path)).search(
        frame(spark, query_rows, column, "q"), "q", ef_search=12
    )
    assert_good_approximation(
        collect_rows(result_df), query_rows, rows, column, metric, 0.9
    )


@pytest.mark.parametrize("count", [1, 4, 300])
def test_every_row_is_a_node_with_distinct_non_self_neighbors(spark, tmp_path, count):
    rows = Vectors(DENSE_COLUMN).rows(count, odd=0, copies=0)
    index = vector_index(
        frame(spark, rows, DENSE_COLUMN), str(tmp_path), "id", using="hnsw", m=5
    )
    nodes = index.nodes().collect()
    assert sorted(node.id for node in nodes) == sorted(key for key, _ in rows)
    assert all(
        len(set(node.neighbor_ids) - {node.id}) == min(5, count - 1) for node in nodes
    )
    assert index.search(frame(spark, rows[:1], DENSE_COLUMN, "q"), "q").count() == min(
        10, count
    )


@pytest.mark.parametrize(
    ("column", "metric"), [(DENSE_COLUMN, "cosine"), (SPARSE_COLUMN, "l1")]
)
def test_graph_upserts_and_deletes_are_idempotent(spark, tmp_path, column, metric):
    generator = Vectors(column)
    rows = generator.rows(400, copies=0.33)
    changes = generator.rows(150, odd=0.3)
    query_rows = generator.rows(15)
    index = hnsw(
        frame(spark, rows, column),
        str(tmp_path),
        "id",
        metric=metric,
        m=6,
        shard_rows=100,
    )
    for _ in range(2):
        index.update(frame(spark, changes, column))
    index = GraphIndex.open(spark, str(tmp_path))
    merged_rows = list((dict(rows) | dict(changes)).items())
    valid_keys = [
        (key,)
        for key, vector in merged_rows
        if brute_force.distance(metric, vector, vector, column) == 0
    ]
    assert_same_rows(index.nodes().select("id"), valid_keys)
    actual = collect_rows(index.search(frame(spark, query_rows, column, "q"), "q"))
    assert_good_approximation(actual, query_rows, merged_rows, column, metric, 0.9)


def test_graph_search_probes_enough_lists_for_unclustered_vectors(spark, tmp_path):
    generator = Vectors(BIT_COLUMN, topics=2000)
    rows, query_rows = (
        generator.rows(count, odd=0.02, copies=0, near=0) for count in (1000, 15)
    )
    hnsw(
        frame(spark, rows, BIT_COLUMN),
        str(tmp_path),
        "id",
        metric="hamming",
        shard_rows=40,
    )
    result_df = GraphIndex.open(spark, str(tmp_path)).search(
        frame(spark, query_rows, BIT_COLUMN, "q"), "q"
    )
    assert_good_approximation(
        collect_rows(result_df), query_rows, rows, BIT_COLUMN, "hamming", 0.9
    )


def test_filtered_graph_search_returns_full_pages(spark, queries, tmp_path):
    df = frame(spark, ROWS, DENSE_COLUMN)
    index = hnsw(df, str(tmp_path), "id")
    for step in (2, 5, 90):
        actual = collect_rows(
            index.search(queries, "q", table=df, where=f"id % {step} = 0")
        )
        assert_good_approximation(
            actual,
            QUERIES,
            [row for row in ROWS if row[0] % step == 0],
            DENSE_COLUMN,
            "cosine",
            0.9,
        )


def test_small_graph_update_rebuilds_only_affected_shard(spark, tmp_path):
    rows = Vectors(DENSE_COLUMN).rows(400, odd=0)
    index = hnsw(
        frame(spark, rows, DENSE_COLUMN), str(tmp_path), "id", m=4, shard_rows=100
    )
    index.update(frame(spark, [(rows[0][0], None)], DENSE_COLUMN))
    before, after = (
        set(collect_rows(index.entries(as_built=as_built).select("shard_id")))
        for as_built in (True, False)
    )
    assert len(before) > 5 and len(before - after) == len(after - before) == 1


def test_posting_index_applies_upserts_and_deletes(spark, tmp_path):
    generator = Vectors(SPARSE_COLUMN)
    rows = generator.rows(200)
    query_rows = generator.rows(10)
    batches = [generator.rows(80, odd=0.3) for _ in range(2)]
    index = PostingIndex.build(frame(spark, rows, SPARSE_COLUMN), str(tmp_path), "id")
    for changes in batches:
        index.update(frame(spark, changes, SPARSE_COLUMN))
    expected = exact(
        query_rows,
        dict(rows + batches[0] + batches[1]).items(),
        SPARSE_COLUMN,
        "cosine",
    )
    assert_same_rows(
        index.search(frame(spark, query_rows, SPARSE_COLUMN, "q"), "q"),
        [hit for hit in expected if hit[3] < 1],
    )


def test_posting_index_returns_exact_results_with_positive_inner_product(
    spark, tmp_path
):
    generator = Vectors(SPARSE_COLUMN)
    rows = generator.rows(200)
    query_rows = [*generator.rows(10), (99, (60, [9], [-1.0]))]
    vector_index(
        frame(spark, rows, SPARSE_COLUMN),
        str(tmp_path),
        "id",
        using="postings",
        metric="innerProduct",
    )
    result_df = PostingIndex.open(spark, str(tmp_path)).search(
        frame(spark, query_rows, SPARSE_COLUMN, "q"), "q"
    )
    assert get_query_plan(result_df).count(") Exchange") == 1
    assert_same_rows(
        result_df,
        [
            hit
            for hit in exact(query_rows, rows, SPARSE_COLUMN, "innerProduct")
            if hit[3] < 0
        ],
    )
    with pytest.raises(ValueError, match="postings"):
        ListIndex.open(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("column", "options"),
    [
        (DENSE_COLUMN, {"using": "ivfflat", "metric": "l1"}),
        (SPARSE_COLUMN, {"using": "ivfflat"}),
        (BIT_COLUMN, {"using": "ivfflat"}),
        (DENSE_COLUMN, {"using": "ivfflat", "lists": 0}),
        (DENSE_COLUMN, {"using": "hnsw", "metric": "hamming"}),
        (DENSE_COLUMN, {"using": "postings"}),
        (DENSE_COLUMN, {"using": "btree"}),
    ],
)
def test_invalid_index_options_are_rejected_before_writing(
    spark, tmp_path, column, options
):
    with pytest.raises(ValueError):
        vector_index(frame(spark, [], column), str(tmp_path), "id", **options)
    assert not list(tmp_path.iterdir())
