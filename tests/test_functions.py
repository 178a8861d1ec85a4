import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array

from nearwise import SPARSE, VectorColumn, check_vectors, vector_totals
from nearwise import functions as V
from nearwise.kernels.vectors import decode
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, same_value
from tests.made_up import (
    ARROW_TYPES,
    BIT_COLUMN,
    DENSE_COLUMN,
    SPARSE_COLUMN,
    Vectors,
    make_arrow_table,
    frame,
)


@pytest.fixture(scope="module")
def evaluate(spark):
    df = spark.sql("""
        SELECT array(3F, 0F, -4F) AS a, array(1F, 2F, 2F) AS b, array(0F, 0F, 0F) AS zero, array(1F) AS short,
            CAST(NULL AS array<float>) AS nothing, '10110' AS p, '00111' AS q, '00000' AS blank,
            named_struct('dimensions', 5, 'indices', array(5, 2, 1), 'weights', array(4F, 0F, -3F)) AS s
    """)
    return lambda expression: df.select(expression).first()[0]


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (V.l2_distance, ("a", "b"), math.sqrt(44)),
        (V.l1_distance, ("a", "b"), 10.0),
        (V.inner_product, ("a", "b"), -5.0),
        (V.negative_inner_product, ("a", "b"), 5.0),
        (V.cosine_similarity, ("a", "b"), -1 / 3),
        (V.cosine_distance, ("a", "b"), 4 / 3),
        (V.cosine_distance, ("a", "zero"), math.nan),
        (V.cosine_distance, ("zero", "nothing"), None),
        (V.cosine_distance, (VectorColumn("a", dimensions=3), [6, 0, -8]), 0.0),
        (
            V.l2_distance,
            (VectorColumn("short", dimensions=3), VectorColumn("short", dimensions=3)),
            0.0,
        ),
        (V.l2_distance, ("a", "nothing"), None),
        (V.all_measures, ("a", "b"), (math.sqrt(44), 10.0, -5.0, 5.0, -1 / 3, 4 / 3)),
        (V.all_measures, ("a", "zero"), (5.0, 7.0, 0.0, 0.0, math.nan, math.nan)),
        (V.all_measures, ("s", "s", SPARSE), (0.0, 0.0, 25.0, -25.0, 1.0, 0.0)),
        (V.all_measures, ("a", "nothing"), None),
        (V.hamming_distance, ("p", "q"), 2),
        (V.jaccard_distance, ("p", "q"), 0.5),
        (V.jaccard_distance, ("blank", "blank"), 1.0),
        (V.add, ("a", "b"), [4.0, 2.0, -2.0]),
        (V.subtract, ("a", "b"), [2.0, -2.0, -6.0]),
        (V.multiply, ("a", [1, 2, 0.5]), [3.0, 0.0, -2.0]),
        (V.add, ("a", "nothing"), None),
        (V.concat, ("a", "short"), [3.0, 0.0, -4.0, 1.0]),
        (V.norm, ("a",), 5.0),
        (V.norm, (VectorColumn("a", dimensions=3),), 5.0),
        (V.norm, ("s", SPARSE), 5.0),
        (V.normalize, ("a",), [0.6, 0.0, -0.8]),
        (V.normalize, ("zero",), [0.0, 0.0, 0.0]),
        (V.normalize, ("nothing",), None),
        (V.normalize, ("s", SPARSE), (5, [5, 2, 1], [0.8, 0.0, -0.6])),
        (V.canonical_sparse, ("s",), (5, [1, 5], [-3.0, 4.0])),
        (V.dimensions, ("a",), 3),
        (V.dimensions, ("s", SPARSE), 5),
        (V.dimensions, ("p", "bit"), 5),
        (V.subvector, ("a", 2, 1), [0.0]),
        (V.subvector, ("a", 2, 9), [0.0, -4.0]),
        (V.binary_quantize, ("a",), "100"),
        (V.format_dense, ("a",), "[3,0,-4]"),
        (V.format_sparse, ("s",), "{1:-3,2:0,5:4}/5"),
    ],
)
def test_functions_match_hand_computed_values(evaluate, function, arguments, expected):
    assert same_value(evaluate(function(*arguments)), expected)


@pytest.mark.parametrize("function", [V.l2_distance, V.cosine_distance, V.add])
def test_dimension_mismatch_raises(evaluate, function):
    with pytest.raises(PySparkException, match="different dimensions"):
        evaluate(function("zero", "short"))


@pytest.mark.parametrize(
    "build",
    [
        lambda: V.subvector("a", 0, 1),
        lambda: V.subvector("a", 1, 0),
        lambda: V.distance("hamming", "a", "b"),
        lambda: V.norm("p", "bit"),
        lambda: V.avg_vector(SPARSE_COLUMN),
    ],
)
def test_invalid_arguments_fail_fast(spark, build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    "column", [DENSE_COLUMN, SPARSE_COLUMN, BIT_COLUMN], ids=lambda column: column.kind
)
def test_distances_match_brute_force_for_vector_columns_and_column_names(spark, column):
    valid_rows = [
        row
        for row in Vectors(column).rows(120, odd=0.3)
        if brute_force.positions(row[1], column) is not None
    ]
    other_vectors = [vector for _, vector in reversed(valid_rows)]
    df = frame(
        spark, valid_rows, column, w=pa.array(other_vectors, ARROW_TYPES[column.kind])
    )
    typed_exprs = [
        V.distance(metric, column, column.named("w")) for metric in column.metrics
    ]
    swapped_name_exprs = [
        V.distance(metric, "w", "v", column.kind) for metric in column.metrics
    ]
    expected = [
        (
            key,
            [
                brute_force.distance(metric, vector, other, column)
                for metric in column.metrics
            ]
            * 2,
        )
        for (key, vector), other in zip(valid_rows, other_vectors)
    ]
    assert_same_rows(
        df.select("id", array(*typed_exprs, *swapped_name_exprs)), expected
    )


@pytest.mark.parametrize(
    "column", [DENSE_COLUMN, SPARSE_COLUMN, BIT_COLUMN], ids=lambda column: column.kind
)
def test_expressions_and_kernels_agree_on_vector_validity(spark, column):
    generator = Vectors(column)
    rows = list(enumerate([*generator.odd_values(), generator.draw(odd=0)]))
    parsed_vectors = [brute_force.positions(vector, column) for _, vector in rows]
    expected = [
        (key, parsed is not None, any((parsed or {}).values()))
        for (key, _), parsed in zip(rows, parsed_vectors)
    ]
    df = frame(spark, rows, column)
    assert_same_rows(
        df.select("id", V.is_well_formed(column), V.has_direction(column)), expected
    )
    assert decode(make_arrow_table(rows, column)["v"], column).usable.tolist() == [
        row[1] for row in expected
    ]

    (report,) = check_vectors(df).collect()
    assert (report.n_rows, report.n_null, report.n_ok) == (
        len(rows),
        1,
        sum(row[2] for row in expected),
    )
    assert sum(report[2:]) == report.n_rows


def test_half_precision_matches_numpy_at_every_rounding_tie(spark):
    half_values = np.arange(0x7C00, dtype=np.uint16).view(np.float16).astype(np.float32)
    midpoints = (half_values + np.r_[half_values[1:], np.float32(65536)]) / 2
    values = np.r_[
        half_values,
        midpoints,
        np.nextafter(midpoints, np.float32(0)),
        np.nextafter(midpoints, np.float32(1e9)),
    ]
    values = np.r_[values, -values]
    df = spark.createDataFrame(pa.table({"v": [values]}))
    with np.errstate(over="ignore"):
        assert np.array_equal(
            collect_rows(df.select(V.to_half("v")))[0][0], values.astype(np.float16)
        )


def test_literals_use_shortest_positional_notation_and_round_trip(spark):
    random_floats = (
        np.random.default_rng(0)
        .integers(1 << 32, size=4000, dtype=np.uint32)
        .view(np.float32)
    )
    values = np.r_[
        random_floats[np.isfinite(random_floats)],
        np.float32([0.25, -1, 1e-4, 1e10, 2e-45, 0, -0.0]),
    ]
    expected_strings = [
        np.format_float_positional(value, trim="-") if value else "0"
        for value in values
    ]
    indices = list(range(len(values), 0, -1))
    sparse = [(len(values), indices, values.tolist()), (3, [], []), None]
    rows = [(0, values.tolist()), (1, [1.5]), (2, None)]
    formatted_df = frame(
        spark, rows, DENSE_COLUMN, s=pa.array(sparse, ARROW_TYPES[SPARSE])
    ).select(
        "*", V.format_dense("v").alias("dense"), V.format_sparse("s").alias("sparse")
    )
    long_row, short_row, null_row = (
        formatted_df.select("*", V.parse_dense("dense"), V.parse_sparse("sparse"))
        .orderBy("id")
        .collect()
    )
    assert long_row.dense == f"[{','.join(expected_strings)}]"
    assert long_row[-2] == long_row.v
    assert tuple(long_row[-1]) == (len(values), indices[::-1], long_row.v[::-1])
    assert (short_row.dense, short_row.sparse) == ("[1.5]", "{}/3")
    assert null_row[1:] == (None,) * 6


def test_aggregates_skip_nulls_and_support_cube(spark):
    column = VectorColumn("v", dimensions=2)
    df = frame(spark, [(1, [1.0, 2.0]), (1, [3.0, 6.0]), (1, None), (2, None)], column)
    totals_df = df.cube("id").agg(V.sum_vector(column), V.avg_vector(column))
    assert_same_rows(
        totals_df, [(1, [4, 8], [2, 4]), (2, None, None), (None, [4, 8], [2, 4])]
    )
    with pytest.raises(PySparkException, match="different dimensions"):
        df.agg(V.sum_vector(column.sized(3))).collect()


def test_aggregates_accept_expressions_and_infer_dimensions_per_group(spark):
    rows = [(1, [3.0, 4.0]), (1, [0.0, 2.0]), (1, None), (2, [0.0, 0.0, 5.0])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    normalized = V.normalize("v")
    expected = [(1, [0.6, 1.8], [0.3, 0.9]), (2, [0, 0, 1], [0, 0, 1])]
    assert_same_rows(
        df.groupBy("id").agg(V.sum_vector(normalized), V.avg_vector(normalized)),
        expected,
    )
    assert_same_rows(
        vector_totals(df, ["id"], normalized).drop("n_rows", "n_vectors"), expected
    )
    assert_same_rows(
        df.filter("v IS NULL").agg(V.avg_vector(normalized, dimensions=2)), [(None,)]
    )
    for mismatched_df in (df.agg(V.sum_vector(normalized)), vector_totals(df, [], "v")):
        with pytest.raises(Exception, match="different dimensions|Dimensions mismatch"):
            mismatched_df.collect()


def test_vector_totals_support_any_dimension_and_skip_malformed_vectors(spark):
    column = VectorColumn("v", dimensions=19)
    vector = np.arange(19.0)
    df = frame(
        spark,
        [(1, vector), (1, 3 * vector), (1, vector[1:]), (2, vector * np.nan)],
        column,
    )
    sum_and_mean = ((4 * vector).tolist(), (2 * vector).tolist())
    assert_same_rows(
        vector_totals(df, ["id"]), [(1, 3, 2, *sum_and_mean), (2, 1, 0, None, None)]
    )
    assert_same_rows(vector_totals(df, []), [(4, 2, *sum_and_mean)])


def test_distance_filter_works_on_streaming_dataframe(spark, tmp_path):
    rows = Vectors(DENSE_COLUMN).rows(40, odd=0)
    df = frame(spark, rows, DENSE_COLUMN)
    query = rows[0][1]
    df.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "in"))
    filtered_df = stream_df.select(
        "id", V.l2_distance(DENSE_COLUMN, query).alias("distance")
    ).filter("distance < 1")
    writer = filtered_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    expected = [
        (key, dist)
        for key, _, dist in brute_force.nearest(query, rows, DENSE_COLUMN, "l2")
        if dist < 1
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)
