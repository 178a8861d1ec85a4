import math

import numpy as np
import pytest

from nearwise.llm import exact_search, exact_top_k
from nearwise.llm.va_file import TopKAccumulator, Page
from tests.llm.samples import with_conflicting_columns


def brute_force(queries, rows, limit, exclude_own_id):
    def get_valid_vectors(records):
        finite_rows = (
            row
            for row in records
            if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
        )
        return {key: vector for key, vector in finite_rows if key is not None}

    candidates = get_valid_vectors(rows)
    for query_id, query in sorted(get_valid_vectors(queries).items()):
        scored = [
            (-np.dot(query, vector), key)
            for key, vector in candidates.items()
            if len(vector) == len(query) and not (exclude_own_id and key == query_id)
        ]
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:limit], 1)
        )


def search(spark, queries, rows, element_type, limit, **options):
    queries_df = spark.createDataFrame(
        queries, f"query_id long, embedding array<{element_type}>"
    )
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )
    return sorted(
        map(tuple, exact_top_k(queries_df, vectors_df, limit, **options).collect())
    )


@pytest.mark.parametrize("bits", [1, 5])
def test_integer_search_matches_brute_force_across_pages_and_shards(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(exact_search, "_PAGE_VALUES", 64 * 100)
    monkeypatch.setattr(exact_search, "_TILE_VALUES", 64 * 400)
    vectors = np.random.default_rng(0).integers(-40, 40, (1000, 6))
    vectors[::3], vectors[1::50] = vectors[0], 0
    rows = list(enumerate(vectors.tolist(), -100))
    actual = search(spark, rows[::7], rows, "long", 20, bits=bits, exclude_own_id=True)
    assert actual == list(brute_force(rows[::7], rows, 20, True))


def test_skips_invalid_rows_and_returns_all_matches_when_fewer_than_k(spark):
    rows = [
        (1, [0.5, 2.0]),
        (1, [0.5, 2.0]),
        (2, [-1.0, 0.25]),
        (3, [0.0, 0.0]),
        (4, [1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    for exclude_own_id in (False, True):
        actual = search(spark, rows, rows, "float", 5, exclude_own_id=exclude_own_id)
        assert actual == list(brute_force(rows, rows, 5, exclude_own_id))
    assert (
        search(spark, rows, [], "float", 5) == search(spark, [], rows, "float", 5) == []
    )


def test_score_bounds_are_valid_and_prune_most_vectors():
    vectors, queries = np.split(
        np.random.default_rng(1).normal(size=(2050, 64)), [2000]
    )
    page = Page.of(np.arange(2000), vectors, 5)
    accumulator = TopKAccumulator(None, queries, 10)
    lower, upper = page.score_bounds(queries)
    accumulator.visit(page)
    assert (lower <= queries @ vectors.T).all() and (queries @ vectors.T <= upper).all()
    assert np.array_equal(accumulator.ids, np.argsort(-queries @ vectors.T)[:, :10])
    assert accumulator.vectors_read < 0.1 * 2000 * 50
