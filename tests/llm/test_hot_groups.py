"""With broadcasts disabled, operators split a hot key holding a third of the rows and return the same result."""

import logging

import pytest
from pyspark.sql.functions import expr

from nearwise import llm
from nearwise.llm.bloom_filter import bloom_prefilter
from nearwise.plans.sizing import BLOCK_BYTES
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.samples import documents, generate_text


@pytest.fixture
def split_keys(request, configure, caplog):
    """Check that forcing skew handling leaves an operator's result unchanged, and return the keys it split."""

    def get_split_keys(operator) -> set[str]:
        expected = collect_rows(operator())
        request.getfixturevalue("no_broadcasts")
        configure({BLOCK_BYTES: 256})
        with caplog.at_level(logging.INFO, "nearwise.plans.hot_keys"):
            assert_same_rows(operator(), expected)
        assert expected
        return {
            record.args[0]
            for record in caplog.records
            if record.name == "nearwise.plans.hot_keys"
        }

    return get_split_keys


@pytest.fixture
def docs(spark):
    texts = [generate_text(seed if seed % 3 else 0, 90) for seed in range(90)]
    return documents(spark, texts).withColumn(
        "source", expr("IF(doc_id % 3 = 1, NULL, string(doc_id % 20))")
    )


def test_splits_skewed_source(docs, split_keys):
    weights = {None: 5} | {str(source_id): 1 for source_id in range(20)}
    assert split_keys(lambda: llm.plan_mix(docs, weights)) == {"origin"}


def test_splits_skewed_duplicate_group(docs, split_keys):
    assert "set_id" in split_keys(lambda: llm.find_near_duplicates(docs))


def test_splits_skewed_passage(docs, split_keys):
    assert "piece" in split_keys(lambda: llm.remove_repeats(docs))


def test_splits_skewed_benchmark_item(spark, docs, split_keys):
    benchmark_df = spark.createDataFrame(
        [(seed, generate_text(seed, 30)) for seed in range(20)],
        "item_id long, text string",
    )
    assert split_keys(lambda: llm.find_contamination(docs, benchmark_df)) == {
        "value",
        "shingle",
        "item",
    }


def test_splits_skewed_host(spark, split_keys):
    urls = (f"https://site{n % 20 if n % 3 else ''}.example.org/{n}" for n in range(90))
    rows = [
        (
            n,
            url,
            f"<div class=a>Welcome</div><div class=b><p>{generate_text(n, 40)}</div>",
        )
        for n, url in enumerate(urls)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert split_keys(lambda: llm.extract_main_text(pages_df)) == {"host"}


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    filtered_df = bloom_prefilter(
        spark.range(2_000_000), spark.range(0, 2_000_000, 2), "id"
    )
    true_positives, false_positives = filtered_df.agg(
        expr("count_if(id % 2 = 0)"), expr("count_if(id % 2 = 1)")
    ).first()
    assert true_positives == 1_000_000 and false_positives < 400
    assert "BroadcastHashJoin" in get_query_plan(
        filtered_df
    ) and "SortMergeJoin" not in get_query_plan(filtered_df)
