from collections import Counter

import pytest

from nearwise.llm import mix_sources, plan_mix
from nearwise.llm.corpus import source_weights
from tests.llm.samples import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def allocate_targets(sizes, weights, total):
    targets, remaining_sources = {}, set(weights)
    while remaining_sources:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_sources = {
            source
            for source in remaining_sources
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], 2 * sizes[source])
            for source in capped_sources or remaining_sources
        }
        remaining_sources -= targets.keys()
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 6 + ["a", "b", "é", None, "unwanted"]
    return spark.createDataFrame(
        [(n, "w\t" * (1 + n * n % 90), sources[n % 11]) for n in range(3000)], SCHEMA
    )


WEIGHTS = {"hot": 5, "a": 5, "b": 1, "é": 0.3, None: 1.2}


def test_each_source_is_within_half_a_document_of_capped_target(docs):
    rows = plan_mix(docs, WEIGHTS, total_share=1.2, fan_in=8).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = allocate_targets(sizes, WEIGHTS, 1.2 * sizes.total()) | {"unwanted": 0}
    assert len(rows) == 3000 and targets["a"] == 2 * sizes["a"]
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 45 for source in targets)
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in rows)


def test_meets_target_when_one_document_is_a_third_of_its_source(spark):
    rows = [(n, "w " * (1000 if n < 4 else 10), f"source {n % 4}") for n in range(804)]
    weights = {f"source {n}": 1 for n in range(4)}
    plan_df = plan_mix(spark.createDataFrame(rows, SCHEMA), weights, total_share=1.5)
    assert [
        size for _, size in plan_df.groupBy("source").sum("taken").collect()
    ] == pytest.approx([4500] * 4, abs=5)


def test_assigns_weights_and_targets_to_many_sources_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {f"{n:03}": 1 + n**3 % 997 // (1 + n % 40) for n in range(400)}
    rows = [
        (n, "w " * size, source)
        for n, (source, size) in enumerate(reversed(sizes.items()))
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    plan_df = plan_mix(docs_df, source_weights(docs_df), total_share=1.5)
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sizes)}
    expected = allocate_targets(sizes, weights, 1.5 * sum(sizes.values()))
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = spark.createDataFrame(
        [(n, "w " * (1, 40)[n % 2], "only") for n in range(8000)], SCHEMA
    )
    rates = (
        plan_mix(docs_df, {"only": 1}, total_share=0.3)
        .groupBy("size")
        .avg("copies")
        .collect()
    )
    assert [rate for _, rate in rates] == pytest.approx([0.3, 0.3], abs=0.03)


def test_mix_matches_plan_regardless_of_partitioning(docs):
    expected_copies = {
        row.doc_id: row.copies
        for row in plan_mix(docs, WEIGHTS).collect()
        if row.copies
    }
    input_df = with_conflicting_columns(docs.repartition(5))
    mixed_df = mix_sources(input_df, WEIGHTS)
    assert mixed_df.columns == [*input_df.columns, "copy_no"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_handles_edge_case_rows_and_total_share_above_caps(spark):
    rows = [
        (1, None, "s"),
        (2, "", None),
        (3, "a b", "s"),
        (3, "a b", "s"),
        (None, "w " * 200_000, "s"),
    ]
    plan_df = plan_mix(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        {"s": 1, None: 1},
        total_share=9,
    )
    expected = [(None, 200_000, 400_000), (1, 0, 0), (2, 0, 0), (3, 2, 4), (3, 2, 4)]
    assert (
        list(
            map(
                tuple,
                plan_df.orderBy("doc_id").select("doc_id", "size", "taken").collect(),
            )
        )
        == expected
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), {"s": 1}).count() == 0


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(name,) for name in ["b", None, "é", "B", "b", "a"]], "source string"
    )
    assert dict(source_weights(sources_df).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }
