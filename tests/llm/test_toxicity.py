"""The abusive sentences in these tests are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from nearwise.llm import (
    ToxicityModel,
    abuse_grammar,
    insult_lexicon,
    score_toxicity,
    train_toxicity,
)
from nearwise.llm.abuse_grammar import (
    INSULTING,
    NEGATED,
    REPORTED,
    TARGETED,
    THREATENING,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def untrained():
    return ToxicityModel()


@pytest.mark.parametrize(
    ("text", "patterns", "is_toxic"),
    [
        ("You are an IDIOT!", [INSULTING | TARGETED], True),
        ("An idiot wind blows, you know.", [INSULTING], False),
        ("You aren’t an idiot.", [INSULTING | TARGETED | NEGATED], False),
        ("It is not late but you are a moron", [INSULTING | TARGETED], True),
        ("The witness said, “you idiot”.", [INSULTING | TARGETED | REPORTED], False),
        ("They said hello. You idiot.", [INSULTING | TARGETED], True),
        ("I'll kill you.", [THREATENING | TARGETED], True),
        ("I will never hurt you.", [THREATENING | TARGETED | NEGATED], False),
        ("Kill the process if you can.", [], False),
    ],
)
def test_classifies_clauses_by_pattern(untrained, text, patterns, is_toxic):
    assert (
        np.flatnonzero(untrained.features(pa.array([text]))[0, :-1]).tolist()
        == patterns
    )
    assert (untrained.probabilities(pa.array([text]))[0] >= 0.5) == is_toxic


def test_sentence_end_resets_state_machine(untrained):
    assert {
        transitions[abuse_grammar.STOP] for transitions in untrained.machine.targets
    } == {0}


def test_training_learns_new_insults_and_downweights_harmless_terms(spark):
    def make_text(n):
        phrase = (
            f"zorblat{n % 13} {generate_text(-n, 9)} Grümp" if n % 7 == 0 else "jerk"
        )
        return f"{generate_text(n, 40)} {phrase} {generate_text(n + 999, 20)}."

    docs = documents(spark, map(make_text, range(600)))
    model = train_toxicity(
        docs,
        spark.createDataFrame([(n, int(n % 7 == 0)) for n in range(400)], LABEL_SCHEMA),
    )
    held_out = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 7 == 0) for row in held_out)


def long_toxic_documents(spark):
    insults = [f"{n:03d}zorblat" for n in range(12)]
    rows = [
        (n, int(n < 20), " ".join(insults) if n < 20 else generate_text(n, 30))
        for n in range(40)
    ]
    return insults, spark.createDataFrame(
        rows, "draw long, label int, text string"
    ).coalesce(2)


def test_insults_in_long_document_get_equal_positive_weights(spark):
    insults, sample_df = long_toxic_documents(spark)
    weights = insult_lexicon.learn_lexicon(sample_df, 1000)[
        insult_lexicon.Vocabulary.of(pa.array(insults)).terms
    ]
    assert weights.min() == pytest.approx(weights.max()) and weights.min() > 0


def test_distributed_lexicon_training_matches_driver_training(
    spark, request, monkeypatch
):
    monkeypatch.setattr(insult_lexicon, "_STEPS", 3)
    _, sample_df = long_toxic_documents(spark)
    driver_lexicon = insult_lexicon.learn_lexicon(sample_df, 1000)
    request.getfixturevalue("no_broadcasts")
    distributed_lexicon = insult_lexicon.learn_lexicon(sample_df, 1000)
    assert np.array_equal(
        distributed_lexicon.terms, driver_lexicon.terms
    ) and distributed_lexicon.values == pytest.approx(driver_lexicon.values)


def test_scores_edge_case_rows_independently_without_truncation(spark):
    long_text = f"{generate_text(0, 300_000)}. I will kill you, you idiot"
    rows = [
        (1, None),
        (2, ""),
        (3, 'not "'),
        (None, "you idiot"),
        (4, long_text),
        (5, "calm"),
        (5, "calm"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).coalesce(1)
    model = train_toxicity(
        docs,
        spark.createDataFrame(
            [(1, 0), (2, None), (None, 1), (5, 0), (5, 0), (9, 1)], LABEL_SCHEMA
        ),
    )
    assert [row.score >= 0.5 for row in score_toxicity(docs, model).collect()] == [
        False
    ] * 3 + [True] * 2 + [False] * 2


def test_empty_input_returns_untrained_model_and_no_scores(spark, untrained):
    model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    insult = pa.array(["you idiot"])
    assert model.probabilities(insult) == pytest.approx(untrained.probabilities(insult))
    assert score_toxicity(documents(spark, []), model).count() == 0
