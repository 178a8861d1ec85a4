import pytest

from nearwise import BIT, DENSE, HALF, SPARSE, VectorColumn, declare, vector_columns
from nearwise.columns import resolve_vector_column, resolve_with_dimensions

SPARSE_TYPE = "struct<dimensions: int, indices: array<int>, weights: array<float>>"


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(
        [], f"id int, a array<float>, b {SPARSE_TYPE}, bits string, tags array<int>"
    )


def test_detects_vector_columns_by_type_and_strings_only_when_declared(table):
    assert vector_columns(table) == [
        VectorColumn("a", DENSE),
        VectorColumn("b", SPARSE),
    ]
    assert VectorColumn("bits", BIT, 4) in vector_columns(
        declare(table, VectorColumn("bits", BIT, 4))
    )


def test_resolves_single_vector_column_without_name(table):
    assert resolve_vector_column(table.drop("b")) == VectorColumn("a")


@pytest.mark.parametrize(
    ("dropped", "by", "message"),
    [
        ((), None, "several"),
        (("a", "b"), None, "no vector column"),
        ((), "nope", "Unknown"),
        ((), "id", "not a vector"),
    ],
)
def test_rejects_missing_or_ambiguous_column(table, dropped, by, message):
    with pytest.raises(ValueError, match=message):
        resolve_vector_column(table.drop(*dropped), by)


def test_parquet_round_trip_preserves_column_metadata(spark, tmp_path):
    half_column = VectorColumn("a", HALF, 2)
    declare(spark.sql("SELECT array(1F, 2F) AS a"), half_column).write.parquet(
        str(tmp_path / "t")
    )
    assert resolve_vector_column(spark.read.parquet(str(tmp_path / "t"))) == half_column


def test_infers_undeclared_dimensions_and_rejects_mixed_dimensions(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (array(1F)), (array(1F, 2F)), (NULL), (array()), (array(3F, 4F)) AS t(a)"
    )
    assert (
        resolve_with_dimensions(
            df.filter("array_size(a) IS DISTINCT FROM 1")
        ).dimensions
        == 2
    )
    with pytest.raises(ValueError, match="1 to 2 dimensions"):
        resolve_with_dimensions(df)


@pytest.mark.parametrize("arguments", [("v", "quantum"), ("v", DENSE, 0)])
def test_rejects_invalid_column_definition(arguments):
    with pytest.raises(ValueError):
        VectorColumn(*arguments)
