import pytest

from nearwise import nearest_join, vector_totals
from nearwise.operators.refresh import refresh_nearest, refresh_totals
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import DENSE_COLUMN, Vectors, frame


@pytest.mark.parametrize("depth", [3, 12])
def test_refresh_matches_full_recompute_when_all_saved_candidates_are_deleted(
    spark, depth
):
    generator = Vectors(DENSE_COLUMN)
    rows = generator.rows(150)
    queries = generator.rows(10, odd=0)
    deletes = {
        key: None
        for key, _, _ in brute_force.nearest(
            queries[0][1], rows, DENSE_COLUMN, "cosine"
        )[:12]
    }
    changes = list((dict(generator.rows(8)) | deletes).items())
    queries_df = frame(spark, queries, DENSE_COLUMN, "q")
    table_df = frame(spark, rows, DENSE_COLUMN)
    candidates_df = nearest_join(queries_df, table_df, "q", "id", limit=depth)
    inputs = (candidates_df, queries_df, table_df, frame(spark, changes, DENSE_COLUMN))
    merged_rows = (dict(rows) | dict(changes)).items()
    expected = [
        (q, *hit)
        for q, query in queries
        for hit in brute_force.nearest(query, merged_rows, DENSE_COLUMN, "cosine")[:3]
    ]
    result = refresh_nearest(*inputs, "q", "id", DENSE_COLUMN, depth=depth, limit=3)
    assert_same_rows(result.select("q", "id", "rank", "distance"), expected)


def test_refresh_totals_preserves_precision_after_deleting_large_magnitude_vector(
    spark,
):
    def fill_vector(value: float) -> list[float]:
        return [value] * DENSE_COLUMN.dimensions

    rows = [
        (1, fill_vector(1e30)),
        (2, fill_vector(0.5)),
        (3, fill_vector(2.0)),
        (4, fill_vector(4.0)),
        (5, fill_vector(8.0)),
    ]
    table = frame(
        spark,
        rows,
        DENSE_COLUMN,
        tenant=["huge", "huge", "emptied", "grown", "untouched"],
    )
    changes = frame(
        spark,
        [(1, None), (3, fill_vector(1.0)), (9, fill_vector(3.0))],
        DENSE_COLUMN,
        tenant=["huge", "grown", "new"],
    )
    result = refresh_totals(
        vector_totals(table, ["tenant"]), table, changes, "id", ["tenant"], DENSE_COLUMN
    )
    expected = [
        ("huge", 1, fill_vector(0.5)),
        ("emptied", 0, None),
        ("grown", 2, fill_vector(5.0)),
        ("new", 1, fill_vector(3.0)),
    ]
    assert_same_rows(result, expected)
