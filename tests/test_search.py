import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from nearwise import (
    SearchSettings,
    SparseVector,
    VectorColumn,
    nearest,
    similar_to,
    within_distance,
)
from nearwise.plans import sizing
from tests import brute_force
from tests.comparing import assert_same_rows, get_query_plan
from tests.made_up import BIT_COLUMN, DENSE_COLUMN, SPARSE_COLUMN, Vectors, frame

UNIT_X = [1.0, 0.0]


@pytest.fixture(scope="module")
def compass(spark):
    rows = {
        1: ("East", UNIT_X),
        2: ("east again", [2.0, 0.0]),
        3: ("North-east", [4.0, 3.0]),
        4: (None, [0.0, 1.0]),
        5: ("West", [-1.0, 0.0]),
        6: ("Missing", None),
        7: ("Zero", [0.0, 0.0]),
        8: ("East", [1.0]),
    }
    vectors = [(key, vector) for key, (_, vector) in rows.items()]
    return frame(
        spark,
        vectors,
        VectorColumn("v", dimensions=2),
        title=[title for title, _ in rows.values()],
    )


def ids(search_fn, table, *args, **options) -> list[int]:
    return [
        row.id for row in search_fn(table, *args, tie_break=["id"], **options).collect()
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [1, 2, 3, 4, 5, 7, 6, 8]),
        ({"metric": "l2", "limit": 4}, [1, 2, 7, 4]),
        ({"limit": 3, "offset": 2}, [3, 4, 5]),
        ({"limit": 0}, []),
        ({"max_distance": 1.0}, [1, 2, 3]),
        ({"max_distance": 1.0, "offset": 1, "limit": None}, [2, 3]),
        ({"metric": "innerProduct", "max_distance": -1.0}, [3, 2]),
        ({"min_similarity": 0.8}, [1, 2, 3]),
        ({"min_similarity": -1.0}, [1, 2, 3, 4, 5]),
        ({"settings": SearchSettings(metric="innerProduct", limit=2)}, [3, 2]),
        (
            {
                "settings": SearchSettings(metric="innerProduct", limit=2),
                "metric": "l1",
                "limit": 1,
            },
            [1],
        ),
    ],
)
def test_ordering_pagination_thresholds_and_defaults(compass, options, expected):
    assert ids(nearest, compass, UNIT_X, **options) == expected


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        (lambda df: (df.id > 1) & (df.id <= 3) | (df.id == 5), [2, 3, 5]),
        (lambda df: (df.id >= 2) & (df.id < 5) & (df.id != 3), [2, 4]),
        (lambda df: df.title.like("East%"), [1, 8]),
        (lambda df: df.title.ilike("%EAST%") & ~df.id.isin(1, 8), [2, 3]),
        (lambda df: df.title.isNull(), [4]),
        (lambda df: df.title.isNotNull() & df.id.isin(4, 5), [5]),
        ("title != 'East' AND id < 5", [2, 3]),
    ],
)
def test_filters(compass, where, expected):
    assert ids(nearest, compass, UNIT_X, where=where) == expected


def test_select_and_include_control_output_columns(compass):
    assert nearest(compass, UNIT_X).columns == compass.columns
    projection = {
        "select": {"id": True, "title": False},
        "include": ["rank", "distance", "similarity"],
    }
    assert_same_rows(
        nearest(compass, UNIT_X, offset=2, limit=1, **projection), [(3, 3, 0.2, 0.8)]
    )


def test_accepts_column_expression_as_query(compass):
    assert ids(nearest, compass, expr("array(0D, 5D)"), limit=2) == [4, 3]


@pytest.mark.parametrize(
    ("vector", "options", "message"),
    [
        (UNIT_X, {"by": "title"}, "not a vector"),
        (UNIT_X, {"metric": "hamming"}, "does not suit"),
        (UNIT_X, {"metric": "l2", "min_similarity": 0.5}, "cosine"),
        (UNIT_X, {"metric": "l2", "include": {"similarity": True}}, "cosine"),
        ([1.0, math.nan], {}, "finite"),
        ([1.0, "2"], {}, "finite"),
        ([1.0, 2.0, 3.0], {}, "2 dimensions"),
        (UNIT_X, {"limit": -1}, "negative"),
        (UNIT_X, {"select": ["nope"]}, "unknown"),
        (UNIT_X, {"include": ["score"]}, "Cannot include"),
        (UNIT_X, {"limit": None, "include": ["rank"]}, "need a limit"),
        (
            "01x",
            {"by": VectorColumn("title", "bit", 3), "metric": "hamming"},
            "0 and 1",
        ),
        ("010", {"by": VectorColumn("title", "bit", 3)}, "does not suit"),
        (
            SparseVector(2, {3: 1.0}),
            {"by": VectorColumn("v", "sparse", 2)},
            "between 1 and 2",
        ),
    ],
)
def test_rejects_invalid_arguments_before_execution(compass, vector, options, message):
    with pytest.raises(ValueError, match=message):
        nearest(compass, vector, **options)


def test_rejects_query_type_mismatch_and_column_name_collision(compass):
    with pytest.raises(TypeError):
        nearest(compass, "01")
    with pytest.raises(ValueError, match="own columns"):
        nearest(
            compass.withColumnRenamed("title", "distance"), UNIT_X, include=["distance"]
        )


def test_invalid_query_reaches_spark_when_validation_is_disabled(compass):
    lenient_settings = SearchSettings(check_finite=False, check_dimensions=False)
    assert nearest(compass, [1.0, math.nan], settings=lenient_settings).count() == 8
    with pytest.raises(PySparkException, match="different dimensions"):
        nearest(compass, [1.0], settings=lenient_settings).collect()


def test_radius_search_excludes_boundary_and_respects_limit(compass):
    assert ids(within_distance, compass, UNIT_X, 1.0, metric="l2") == [1]
    assert ids(
        within_distance, compass, UNIT_X, 9.0, settings=SearchSettings(limit=2)
    ) == [1, 2]
    with pytest.raises(ValueError):
        within_distance(compass, UNIT_X, None)


@pytest.mark.parametrize(
    ("record", "options", "expected"),
    [
        ({"id": 1}, {"limit": 3}, [2, 3, 4]),
        ({"id": 1}, {"where": "id > 2", "offset": 1, "limit": 2}, [4, 5]),
        ({"title": "East"}, {}, [2, 3, 5, 7, 6]),
        ({"title": "East", "id": 1}, {}, [2, 3, 4, 5, 7, 6, 8]),
        ({"id": 7}, {}, [1, 2, 3, 4, 5, 6, 8]),
        ({"id": 6}, {}, []),
        ({"id": 99}, {}, []),
        ({"title": None}, {}, []),
    ],
)
def test_similar_to_excludes_all_rows_matching_record(
    compass, record, options, expected
):
    assert ids(similar_to, compass, record, **options) == expected


@pytest.mark.parametrize("record", [{}, {"nope": 1}])
def test_similar_to_rejects_empty_record_or_unknown_column(compass, record):
    with pytest.raises(ValueError, match="record"):
        similar_to(compass, record)


@pytest.mark.parametrize(
    "column", [DENSE_COLUMN, SPARSE_COLUMN, BIT_COLUMN], ids=lambda column: column.kind
)
def test_all_vector_kinds_and_metrics_match_brute_force(spark, column):
    generator = Vectors(column)
    query = generator.draw(odd=0)
    rows = generator.rows(60, odd=0.4)
    df = frame(spark, [(1000, query), *rows], column)
    options = {
        "limit": 60,
        "select": ["id"],
        "include": ["rank", "distance"],
        "tie_break": ["id"],
    }
    for metric in column.metrics:
        expected = brute_force.nearest(query, rows, column, metric, undefined=True)
        assert_same_rows(
            similar_to(df, {"id": 1000}, metric=metric, **options), expected
        )


def test_large_table_uses_compiled_sums_with_identical_results(
    spark, tmp_path, monkeypatch
):
    generator = Vectors(DENSE_COLUMN)
    frame(spark, generator.rows(80), DENSE_COLUMN).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    query = generator.draw(odd=0)
    options = {
        "select": ["id"],
        "include": ["rank", "distance"],
        "tie_break": ["id"],
        "limit": 80,
    }
    interpreted_df = nearest(df, query, **options)
    monkeypatch.setattr(sizing, "_BUSY_CORE_BYTES", 0)
    compiled_df = nearest(df, query, **options)
    assert "[7] as double" in get_query_plan(
        compiled_df
    ) and "[7] as double" not in get_query_plan(interpreted_df)
    assert_same_rows(compiled_df, interpreted_df)


def test_accepts_mapping_as_sparse_query(spark):
    df = frame(
        spark, [(1, (60, [1], [1.0])), (2, (60, [5, 3], [3.0, 2.0]))], SPARSE_COLUMN
    )
    assert ids(nearest, df, {"dimensions": 60, "values": {1: 1, 3: 2, 5: 3}}) == [2, 1]


def test_search_pushes_down_filters_and_prunes_columns_without_shuffle(
    spark, compass, tmp_path
):
    compass.write.parquet(str(tmp_path / "t"))
    plan = get_query_plan(
        nearest(
            spark.read.parquet(str(tmp_path / "t")),
            UNIT_X,
            where="id > 2",
            select=["id"],
        )
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "GreaterThan(id,2)" in plan and "title" not in plan
