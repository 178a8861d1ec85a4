"""Test that joins stay correct and balanced without AQE when one hot key accounts for a third of the rows."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from nearwise import DENSE, VectorColumn
from nearwise.jobs import JOBS
from nearwise.operators.components import find_component_roots
from nearwise.operators.records import validate_record_requests
from nearwise.plans import hot_keys
from nearwise.plans.hot_keys import salted_join
from nearwise.plans.sizing import BLOCK_BYTES
from nearwise.plans.workspace import materialize
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.made_up import write_tables


@pytest.fixture
def sides(spark, configure, small_blocks, no_broadcasts):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END AS `the key`"
    skewed_df = spark.range(9000).selectExpr("id", key_expr, "map('made', id) AS up")
    return skewed_df, spark.range(6000).selectExpr(
        "id AS `the key`", "2 * id AS detail"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = salted_join(skewed_df, lookup_df, "the key", how)
    unsalted_df = skewed_df.join(lookup_df, "the key", how)
    assert (
        "_salt" in get_query_plan(salted_df) and salted_df.dtypes == unsalted_df.dtypes
    )
    assert salted_df.orderBy("id").collect() == unsalted_df.orderBy("id").collect()


def test_hot_and_null_keys_are_spread_across_partitions(sides):
    joined_df = salted_join(*sides, "the key", "left").withColumn(
        "task", spark_partition_id()
    )
    assert (
        joined_df.groupBy("task", "the key").count().agg(F.max("count")).first()[0]
        < 3000 / 2
    )


def test_uniform_keys_and_empty_input_are_not_salted(sides):
    skewed_df, lookup_df = sides
    for uniform_df in (skewed_df.filter("id % 3 = 1"), skewed_df.limit(0)):
        assert "_salt" not in get_query_plan(
            salted_join(uniform_df, lookup_df, "the key")
        )


def test_salted_join_accepts_precomputed_key_counts(sides):
    skewed_df, _ = sides
    counts_df = skewed_df.groupBy("the key").count()
    joined_df = salted_join(
        skewed_df, counts_df, "the key", counted=counts_df, weight="count"
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000


@pytest.fixture
def split_keys(request, monkeypatch, caplog):
    """Collect a DataFrame, treating keys with over four rows as hot; return its rows and the salted join keys."""

    def run(build_df) -> tuple[list[tuple], set[str]]:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(hot_keys, "worth_narrowing", lambda side: True)
        monkeypatch.setattr(hot_keys, "block_rows", lambda spark, row_bytes: 4)
        with caplog.at_level(logging.INFO, hot_keys.__name__):
            rows = collect_rows(build_df())
        return rows, {
            record.args[0]
            for record in caplog.records
            if record.name == hot_keys.__name__
        }

    return run


@pytest.mark.parametrize(
    ("job", "key"),
    [
        ("centroid_outliers", "tenant_id"),
        ("reader_recommendations", "tenant_id"),
        ("sparse_similarity_pairs", "left_id"),
    ],
)
def test_salting_does_not_change_job_output(spark, sample_dir, split_keys, job, key):
    expected = collect_rows(JOBS[job](spark, sample_dir))
    rows, salted_keys = split_keys(lambda: JOBS[job](spark, sample_dir))
    assert key in salted_keys
    assert_same_rows(rows, expected)


@pytest.fixture
def linked_dir(tmp_path, configure, no_broadcasts):
    """Write synthetic articles and links. Article 2 is duplicated; articles 3 and 4 have no valid vector."""
    configure({BLOCK_BYTES: 1, "spark.sql.adaptive.enabled": "false"})
    vectors = [(key, [float(key or 0)] * 64) for key in (0, 1, 2, 2, None)] + [
        (3, None),
        (4, [1.0]),
    ]

    def write_dataset(links: list[tuple]) -> str:
        article_rows = [
            {"article_id": key, "embedding": vector} for key, vector in vectors
        ]
        link_rows = [
            {"source_id": source, "target_id": target} for source, target in links
        ]
        return write_tables(
            tmp_path, {"articles": article_rows, "article_links": link_rows}
        )

    return write_dataset


def test_source_and_target_joins_reuse_vector_shuffle_despite_skew(spark, linked_dir):
    features_df = JOBS["vector_arithmetic"](
        spark, linked_dir([(source, 1) for source in range(20)])
    )
    plan_lines = (
        features_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    assert any("ReusedExchange" in line and "_salt" in line for line in plan_lines)


def test_link_features_for_hot_target_span_multiple_partitions(
    spark, configure, linked_dir
):
    configure({BLOCK_BYTES: 1 << 20})
    features_df = JOBS["vector_arithmetic"](
        spark, linked_dir([(source, 1) for source in range(5)])
    )
    assert features_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([], []),
        (
            [
                (0, 1),
                (0, 1),
                (1, 1),
                (2, 1),
                (3, 1),
                (1, 4),
                (9, 1),
                (1, 9),
                (None, 1),
                (0, None),
                (1, None),
            ],
            [
                (0, 1, -1.0),
                (1, 1, 0.0),
                (2, 1, 1.0),
                (2, 1, 1.0),
                (3, 1, None),
                (1, 4, None),
            ],
        ),
    ],
)
def test_edge_case_links_to_hot_target_return_one_row_per_matched_row_pair(
    spark, linked_dir, links, expected
):
    features_df = JOBS["vector_arithmetic"](spark, linked_dir(links))
    assert_same_rows(
        features_df.selectExpr("source_id", "target_id", "subtracted[0]"), expected
    )


def test_requests_for_same_record_use_salted_join(spark, split_keys):
    records_df = spark.range(10).selectExpr(
        "id", "string(id % 5) AS title", "'news' AS category", "array(float(id)) AS v"
    )
    null_exprs = (
        "bigint(NULL) AS record_id",
        "string(NULL) AS record_category",
        "string(NULL) AS metric",
    )
    requests_df = spark.range(60).selectExpr(
        "id", "'3' AS record_title", *null_exprs, "1 AS row_limit", "0 AS row_offset"
    )
    fields = {"record_id": "id", "record_title": "title", "record_category": "category"}
    column = VectorColumn("v", DENSE, 1)
    rows, salted_keys = split_keys(
        lambda: validate_record_requests(requests_df, records_df, "id", column, fields)[
            "v", "verdict"
        ]
    )
    assert "_record" in salted_keys
    assert rows == [([3.0], "ok")] * 60


def test_star_component_contraction_uses_salted_join(spark, configure, split_keys):
    configure({BLOCK_BYTES: 1024})
    edges_df = materialize(spark.range(300).selectExpr("id AS a", "300L AS b"))
    rows, salted_keys = split_keys(lambda: find_component_roots(edges_df))
    assert "root" in salted_keys
    assert sorted(rows) == [(node, 0) for node in range(1, 301)]
