import random

import pyarrow as pa
import pytest

from nearwise import (
    hamming_join,
    hamming_pairs,
    jaccard_pairs,
    radius_groups,
    radius_pairs,
    sparse_cosine_pairs,
)
from nearwise.operators import bit_pairs, sparse_pairs
from nearwise.operators.bit_pairs import covering_masks, choose_minhash_bands
from nearwise.operators.components import find_component_roots
from nearwise.operators.copies import MEMBERS, bundle_duplicates
from nearwise.plans.buckets import BucketJoin
from nearwise.plans.cells import CellShape
from nearwise.plans.sizing import BLOCK_BYTES, BROADCAST_BYTES
from tests import brute_force
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.made_up import (
    BIT_COLUMN,
    DENSE_COLUMN,
    SPARSE_COLUMN,
    Vectors,
    make_arrow_table,
    frame,
)


@pytest.fixture
def deep_cells(small_blocks, monkeypatch):
    """Reduce the cell fan-out so that a few hundred rows require a multi-level tree."""
    monkeypatch.setattr(
        "nearwise.operators.radius.CellShape", lambda *_: CellShape(32, 32, "4")
    )


@pytest.mark.parametrize(
    ("metric", "radius", "copies"), [("l2", 0.5, 0.33), ("cosine", 0.08, 0)]
)
def test_cell_partitioning_finds_all_pairs_within_radius(
    spark, deep_cells, metric, radius, copies
):
    rows = Vectors(DENSE_COLUMN).rows(500, copies=copies)
    result = radius_pairs(frame(spark, rows, DENSE_COLUMN), "id", radius, metric=metric)
    assert_same_rows(
        result, brute_force.find_close_pairs(rows, DENSE_COLUMN, metric, radius)
    )


def test_sparse_radius_pairs_stay_within_their_group(spark, small_blocks):
    rows = Vectors(SPARSE_COLUMN).rows(150)
    result = radius_pairs(
        frame(spark, rows, SPARSE_COLUMN, odd=[key % 2 for key, _ in rows]),
        "id",
        6.0,
        on=["odd"],
    )
    pairs = brute_force.find_close_pairs(rows, SPARSE_COLUMN, "l2", 6.0)
    assert_same_rows(
        result, [(a, b, a % 2, distance) for a, b, distance in pairs if a % 2 == b % 2]
    )


def test_reduced_reach_finds_all_close_pairs_with_high_recall_on_the_rest(
    spark, small_blocks
):
    column = DENSE_COLUMN.sized(32)
    rows = Vectors(column).rows(300)
    result = {
        row[:2]
        for row in collect_rows(
            radius_pairs(frame(spark, rows, column), "id", 0.7, reach=0.2)
        )
    }
    exact = {
        (a, b): distance
        for a, b, distance in brute_force.find_close_pairs(rows, column, "l2", 0.7)
    }
    missed = exact.keys() - result
    assert result <= exact.keys() and all(exact[pair] >= 0.4 * 0.7 for pair in missed)
    assert len(missed) <= 0.05 * sum(
        distance >= 0.4 * 0.7 for distance in exact.values()
    )


def test_radius_groups_are_transitive_across_cells_and_duplicates(spark, small_blocks):
    chain = [
        (2000 + (step * 37) % 151, [0.2 * step + 9, *[0.0] * 7]) for step in range(151)
    ]
    rows = Vectors(DENSE_COLUMN).rows(300, copies=0.33) + chain
    valid_keys = [
        key
        for key, vector in rows
        if brute_force.positions(vector, DENSE_COLUMN) is not None
    ]
    expected = brute_force.connected_components(
        valid_keys, brute_force.find_close_pairs(rows, DENSE_COLUMN, "l2", 0.3)
    )
    assert_same_rows(
        radius_groups(frame(spark, rows, DENSE_COLUMN), "id", 0.3), expected
    )
    assert (2150, 2000, 151) in expected


def test_finds_connected_components_spanning_many_blocks(spark, configure):
    configure({BLOCK_BYTES: 40 * 16})
    path = random.Random(0).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        result, [(node, root) for node, root, _ in expected if node != root]
    )


def test_duplicates_are_grouped_into_bounded_lists(spark, small_blocks):
    rows = Vectors(DENSE_COLUMN).rows(400, odd=0, copies=0.5)
    members = [
        row[MEMBERS]
        for row in bundle_duplicates(
            frame(spark, rows, DENSE_COLUMN), "id", DENSE_COLUMN
        ).collect()
    ]
    assert sorted(key for keys in members for key in keys) == sorted(
        key for key, _ in rows
    )
    assert len(members) < 250 and max(map(len, members)) <= 2 * 16
    assert (
        bundle_duplicates(frame(spark, rows[:3], DENSE_COLUMN), "id", DENSE_COLUMN)
        is None
    )


@pytest.mark.parametrize("rows", [1, 10**6, 10**9, 10**12])
@pytest.mark.parametrize(
    ("dimensions", "differing"), [(128, 7), (70, 4), (5, 9), (16, 0)]
)
def test_at_least_one_covering_mask_excludes_all_flipped_bits(
    dimensions, differing, rows
):
    masks = covering_masks(dimensions, differing, rows)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = rng.sample(range(dimensions), min(differing, dimensions))
        assert any(all(mask[i] == "0" for i in flipped_bits) for mask in masks)


def test_signature_length_increases_with_row_count():
    lengths = [
        min(mask.count("1") for mask in covering_masks(128, 7, num_rows))
        for num_rows in (10**4, 10**7, 10**11)
    ]
    assert lengths == sorted(set(lengths))
    assert (
        choose_minhash_bands(0.8, 0.95, 10**4)[1]
        < choose_minhash_bands(0.8, 0.95, 10**9)[1]
    )


@pytest.mark.parametrize("copies", [0, 0.33])
def test_hamming_pairs_match_brute_force(spark, small_blocks, copies):
    rows = Vectors(BIT_COLUMN).rows(250, copies=copies, near=0.5)
    result = hamming_pairs(frame(spark, rows, BIT_COLUMN), "id", 6)
    assert_same_rows(
        result, brute_force.find_close_pairs(rows, BIT_COLUMN, "hamming", 6)
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_hamming_join_matches_brute_force(
    spark, configure, small_blocks, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    generator = Vectors(BIT_COLUMN)
    rows = generator.rows(200, copies=0.3)
    queries = generator.rows(60, near=0.6)
    result = hamming_join(
        frame(spark, queries, BIT_COLUMN, "q"),
        frame(spark, rows, BIT_COLUMN),
        "q",
        "id",
        5,
    )
    expected = [
        (q, key, distance)
        for q, query in queries
        for key, _, distance in brute_force.nearest(query, rows, BIT_COLUMN, "hamming")
        if distance < 5
    ]
    assert_same_rows(result, expected)


def test_pair_matching_all_bands_is_emitted_once_without_deduplication_shuffle(spark):
    pairs = jaccard_pairs(
        frame(spark, [(key, "01" * 35) for key in (1, 2)], BIT_COLUMN), "id", 0.2
    )
    assert collect_rows(pairs) == [(1, 2, 0.0)] and "Aggregate" not in get_query_plan(
        pairs
    )


def test_jaccard_pairs_include_all_duplicates_with_high_recall_and_no_false_positives(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(bit_pairs, "_BANDS_PER_PASS", 2)
    rows = Vectors(BIT_COLUMN).rows(300, copies=0.2, near=0.4)
    result = collect_rows(jaccard_pairs(frame(spark, rows, BIT_COLUMN), "id", 0.2))
    exact = brute_force.find_close_pairs(rows, BIT_COLUMN, "jaccard", 0.2)
    result_keys = {row[:2] for row in result}
    assert_same_rows(result, [pair for pair in exact if pair[:2] in result_keys])
    missed_distances = [pair[2] for pair in exact if pair[:2] not in result_keys]
    assert all(missed_distances) and len(missed_distances) <= 0.05 * sum(
        pair[2] > 0 for pair in exact
    )


@pytest.mark.parametrize(
    ("similarity", "longest_paired", "copies"),
    [(0.8, 24, 0.33), (0.5, 6, 0), (1.0, 24, 0.1)],
)
def test_sparse_pairs_match_brute_force(
    spark, small_blocks, monkeypatch, similarity, longest_paired, copies
):
    monkeypatch.setattr(sparse_pairs, "_LONGEST_PAIRED_PREFIX", longest_paired)
    dominant_term_rows = [
        (1000 + i, (60, [7, 10 + i], [9.0, 0.5 * i])) for i in range(12)
    ]
    rows = Vectors(SPARSE_COLUMN).rows(250, copies=copies) + dominant_term_rows
    pairs = brute_force.find_close_pairs(
        rows, SPARSE_COLUMN, "cosine", 1 - similarity + 5e-10
    )
    result = sparse_cosine_pairs(frame(spark, rows, SPARSE_COLUMN), "id", similarity)
    assert_same_rows(result, [(a, b, 1 - distance) for a, b, distance in pairs])


def test_probe_side_uses_fewer_than_half_of_sparse_signatures(spark, monkeypatch):
    signature_counts = []
    original_run = BucketJoin.run

    def spy_run(join, left, right, grid):
        signature_counts.extend(
            [join.sign_left(left).count(), join.sign_right(right).count()]
        )
        return original_run(join, left, right, grid)

    monkeypatch.setattr(BucketJoin, "run", spy_run)
    rows = [
        (key, (60, random.Random(key).sample(range(1, 61), 20), [1.0] * 20))
        for key in range(50)
    ]
    sparse_cosine_pairs(frame(spark, rows, SPARSE_COLUMN), "id", 0.8)
    assert 0 < signature_counts[0] < signature_counts[1] / 2


def test_sparse_signatures_store_quantized_upper_bounds():
    rows = Vectors(SPARSE_COLUMN).rows(200, odd=0, copies=0)
    vectors = sparse_pairs._sort_rarest_first(
        sparse_pairs.decode(make_arrow_table(rows, SPARSE_COLUMN)["v"], SPARSE_COLUMN),
        [],
    )
    signatures = sparse_pairs._build_signatures(
        pa.array(range(200)), vectors, SPARSE_COLUMN.dimensions, 0.8
    )
    single_terms = signatures.select(["id", "mass"]).drop_null()
    assert (
        len(signatures["length"].unique()) < 100
        and 0 < len(single_terms) < len(signatures) / 2
    )
    assert (
        single_terms["mass"].to_numpy()
        >= vectors.total(vectors.weights)[single_terms["id"].to_numpy()]
    ).all()


def test_low_overlap_candidates_are_pruned_before_joining_long_sparse_vectors(
    spark, monkeypatch
):
    join_inputs = []
    original_join = sparse_pairs.salted_join

    def spy_salted_join(pairs, *args, **kwargs):
        join_inputs.append(pairs)
        return original_join(pairs, *args, **kwargs)

    monkeypatch.setattr(sparse_pairs, "salted_join", spy_salted_join)
    column = SPARSE_COLUMN.sized(2000)
    rng = random.Random(0)
    rows = [
        (key, (2000, rng.sample(range(1, 2001), 100), [1.0] * 100)) for key in range(60)
    ]
    rows += [
        (100 + key, (2000, rows[key][1][1][: 62 + key], [1.0] * (62 + key)))
        for key in range(12)
    ]
    expected = [(key, 100 + key, ((62 + key) / 100) ** 0.5) for key in range(2, 12)]
    assert_same_rows(
        sparse_cosine_pairs(frame(spark, rows, column), "id", 0.8), expected
    )
    assert join_inputs[0].count() < 100


@pytest.mark.parametrize("similarity", [0.3, 0.6, 0.8])
def test_finds_all_long_sparse_vector_pairs_despite_duplicate_keys(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(sparse_pairs, "_LONGEST_PAIRED_PREFIX", 2)
    rows = Vectors(SPARSE_COLUMN).rows(200)
    pairs = brute_force.find_close_pairs(
        rows, SPARSE_COLUMN, "cosine", 1 - similarity + 5e-10
    )
    result = sparse_cosine_pairs(
        frame(spark, [(key // 2, vector) for key, vector in rows], SPARSE_COLUMN),
        "id",
        similarity,
    )
    assert_same_rows(
        result,
        [
            (a // 2, b // 2, 1 - distance)
            for a, b, distance in pairs
            if a // 2 != b // 2
        ],
    )


def test_sparse_pairs_skip_null_keys_and_invalid_vectors_but_keep_duplicate_keys(spark):
    short_vec = (60, [1, 2, 3], [1.0] * 3)
    long_vec = (60, [1, 2, 3, 4], [1.0] * 4)
    edge_cases = list(enumerate(Vectors(SPARSE_COLUMN).odd_values(), 10))
    table = frame(
        spark,
        [
            (1, long_vec),
            (2, short_vec),
            (2, short_vec),
            (3, long_vec),
            (None, short_vec),
            *edge_cases,
        ],
        SPARSE_COLUMN,
    )
    expected = [(1, 3, 1.0), *[(1, 2, 0.75**0.5), (2, 3, 0.75**0.5)] * 2]
    assert_same_rows(sparse_cosine_pairs(table, "id", 0.8), expected)
    assert sparse_cosine_pairs(table.limit(0), "id", 0.8).isEmpty()


def test_long_sparse_vectors_are_decoded_in_bounded_batches(spark, monkeypatch):
    column = SPARSE_COLUMN.sized(2000)
    original_decode = sparse_pairs.decode

    def decode_with_limit(values, vector_column):
        vectors = original_decode(values, vector_column)
        if len(vectors.indices) > 200_000:
            raise MemoryError(f"{len(vectors.indices)} entries at once")
        return vectors

    monkeypatch.setattr(sparse_pairs, "decode", decode_with_limit)
    monkeypatch.setattr(
        sparse_pairs, "deal_out", lambda pairs, *keys: pairs.repartition(1)
    )
    rows = [
        (key, (2000, list(range(1, 2001)), [key + 1.0] * 2000)) for key in range(30)
    ]
    result = sparse_cosine_pairs(frame(spark, [*rows, (30, None)], column), "id", 0.8)
    assert_same_rows(result, [(a, b, 1.0) for b in range(30) for a in range(b)])


@pytest.mark.parametrize(
    ("operator", "column", "threshold"),
    [
        (hamming_pairs, DENSE_COLUMN, 3),
        (jaccard_pairs, BIT_COLUMN, 1),
        (sparse_cosine_pairs, SPARSE_COLUMN, 0),
        (radius_groups, DENSE_COLUMN, 0),
    ],
)
def test_rejects_unsupported_columns_and_invalid_thresholds(
    spark, operator, column, threshold
):
    with pytest.raises(ValueError):
        operator(frame(spark, [], column), "id", threshold)
