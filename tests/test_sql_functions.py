"""Test that the Spark SQL functions return the same results as the column expressions."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from nearwise import functions as V
from nearwise import nearest, register_functions
from tests.comparing import assert_same_rows, get_query_plan
from tests.made_up import (
    ARROW_TYPES,
    BIT_COLUMN,
    DENSE_COLUMN,
    SPARSE_COLUMN,
    Vectors,
    frame,
)

CALLS = {
    DENSE_COLUMN: {
        "vector_dims(v)": (V.dimensions, "v"),
        "vector_norm(v)": (V.norm, "v"),
        "l2_normalize(v)": (V.normalize, "v"),
        "binary_quantize(v)": (V.binary_quantize, "v"),
        "subvector(v, 6, 5)": (V.subvector, "v", 6, 5),
        "vector_add(v, w)": (V.add, "v", "w"),
        "vector_subtract(v, w)": (V.subtract, "v", "w"),
        "vector_multiply(v, w)": (V.multiply, "v", "w"),
        "l2_distance(v, w)": (V.l2_distance, "v", "w"),
        "l1_distance(v, w)": (V.l1_distance, "v", "w"),
        "inner_product(v, w)": (V.inner_product, "v", "w"),
        "negative_inner_product(v, w)": (V.negative_inner_product, "v", "w"),
        "cosine_similarity(v, w)": (V.cosine_similarity, "v", "w"),
        "cosine_distance(v, w)": (V.cosine_distance, "v", "w"),
    },
    SPARSE_COLUMN: {
        "sparse_vector_dims(v)": (V.dimensions, SPARSE_COLUMN),
        "sparse_vector_norm(v)": (V.norm, SPARSE_COLUMN),
        "sparse_l2_normalize(v)": (V.normalize, SPARSE_COLUMN),
        "sparse_l2_distance(v, w)": (V.l2_distance, SPARSE_COLUMN, "w"),
        "sparse_l1_distance(v, w)": (V.l1_distance, SPARSE_COLUMN, "w"),
        "sparse_inner_product(v, w)": (V.inner_product, SPARSE_COLUMN, "w"),
        "sparse_negative_inner_product(v, w)": (
            V.negative_inner_product,
            SPARSE_COLUMN,
            "w",
        ),
        "sparse_cosine_similarity(v, w)": (V.cosine_similarity, SPARSE_COLUMN, "w"),
        "sparse_cosine_distance(v, w)": (V.cosine_distance, SPARSE_COLUMN, "w"),
    },
    BIT_COLUMN: {
        "hamming_distance(v, w)": (V.hamming_distance, "v", "w"),
        "jaccard_distance(v, w)": (V.jaccard_distance, "v", "w"),
    },
}


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    register_functions(spark)


@pytest.mark.parametrize("column", CALLS, ids=lambda column: column.kind)
def test_sql_functions_match_column_expressions_on_regular_null_and_zero_vectors(
    spark, column
):
    generator = Vectors(column)
    vectors = [*generator.odd_values()[:2], *(generator.draw(odd=0) for _ in range(5))]
    right_vectors = pa.array(
        [vector for vector in vectors for _ in vectors], ARROW_TYPES[column.kind]
    )
    pairs_df = frame(
        spark, list(enumerate(vectors * len(vectors))), column, w=right_vectors
    )
    expressions = [function(*args) for function, *args in CALLS[column].values()]
    assert_same_rows(
        pairs_df.selectExpr("id", *CALLS[column]), pairs_df.select("id", *expressions)
    )


@pytest.mark.parametrize(
    ("call", "message"),
    [
        ("cosine_distance(array(0), array(1, 2))", "different dimensions"),
        ("hamming_distance('1', '01')", "different dimensions"),
        ("subvector(array(1, 2), -1, 1)", "at least 1"),
    ],
)
def test_invalid_operands_raise_error(spark, call, message):
    with pytest.raises(PySparkException, match=message):
        spark.sql(f"SELECT {call}").collect()


def test_sql_search_uses_top_k_plan_without_python_udfs(spark, tmp_path):
    rows = Vectors(DENSE_COLUMN).rows(50, odd=0)
    frame(spark, rows, DENSE_COLUMN).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    query = rows[0][1]
    statement = "SELECT id, cosine_distance(v, :query) AS distance FROM {table} ORDER BY distance, id LIMIT 10"
    result_df = spark.sql(statement, {"query": query}, table=df)
    assert_same_rows(
        result_df,
        nearest(df, query, select=["id"], include=["distance"], tie_break=["id"]),
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)
