"""The low-quality texts in these tests are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from nearwise.llm import filter_quality, score_quality, train_quality
from nearwise.llm.network import fit_temperature
from nearwise.llm.random_indexing import WordVectors
from nearwise.llm.training import sigmoid, training_sample
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"
LOW_QUALITY_GENERATORS = (
    lambda seed: " ".join(f"{word.upper()}!!" for word in words(seed, 60)),
    lambda seed: " ".join(word for word in words(seed, 4) for _ in range(15)),
    lambda seed: " | ".join(words(seed, 60)),
)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            generate_text(n, 30 + n % 90) if n % 4 else LOW_QUALITY_GENERATORS[n % 3](n)
            for n in range(900)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(600)] + [(None, 1), (700, None)],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality(with_conflicting_columns(docs), labels)


def test_filter_removes_only_low_quality_held_out_documents(docs, model):
    held_out_df = with_conflicting_columns(docs.filter("doc_id >= 600"))
    filtered_df = filter_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600, 900) if n % 4
    ]


def test_scores_edge_case_rows_without_truncation(spark, model):
    mostly_low_quality = f"{generate_text(0, 2000)} {' '.join(map(LOW_QUALITY_GENERATORS[0], range(4000)))}"
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, mostly_low_quality),
        (4, generate_text(1, 80)),
        (4, generate_text(1, 80)),
    ]
    scores = [
        row.score
        for row in score_quality(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), model
        ).collect()
    ]
    assert scores[:2] == pytest.approx(scores[1:3]) and 0 <= scores[0] <= 1
    assert scores[3] < 0.3 < scores[4] == pytest.approx(scores[5])


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we run fast",
        None,
    ]
    vectors = WordVectors.learn(documents(spark, texts), 64)
    cat, dog, run = vectors.pool(pa.array(["cat", "dog", "run"]))[:, :64]
    assert cat @ dog > 0.99 and cat @ run < 0.7
    assert np.array_equal(
        vectors.vectors, WordVectors.learn(documents(spark, texts, 1), 64).vectors
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_training_sample_is_bounded_and_deterministic(docs, labels):
    first, second = (
        sorted(training_sample(df, labels, 50).collect())
        for df in (docs, docs.union(docs))
    )
    assert len(first) == 50 and first == second


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_quality(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert [
        row.score
        for row in score_quality(documents(spark, ["text", None]), model).collect()
    ] == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).count() == 0
