import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nearwise.llm import (
    LshForest,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from nearwise.llm.shingles import ShingleSets
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(texts):
    shingle_sets, groups = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and groups[a] != groups[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def found(docs):
    return sorted(map(tuple, find_near_duplicates(docs).drop("n_rows").collect()))


def test_groups_match_brute_force_on_edge_case_texts(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 8)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a  b\n",
        "b a",
        "a b",
        "ha " * 50,
        "ha " * 5,
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 500),
        long_text[:100_000],
        short_text,
        short_text.rsplit(" ", 1)[0],
        short_text.rsplit(" ", 2)[0],
    ]
    for seed in range(3, 60):
        texts += [
            base := generate_text(seed, 150),
            replace_random_words(base, seed, seed % 8),
            replace_random_words(base, -seed, 4),
        ]
    assert found(with_conflicting_columns(documents(spark, texts))) == brute_force(
        texts
    )


def test_groups_match_brute_force_on_borderline_and_chained_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_SMALLEST_BLOCK", 1 << 14)
    base = generate_text(0, 150)
    texts = [replace_random_words(base, seed, 1 + seed % 9) for seed in range(400)] + [
        generate_text(1, 200)
    ]
    for seed in range(60):
        texts.append(replace_random_words(texts[-1], seed, 4))
    texts += [
        f"{generate_text(2, 80)} {generate_text(seed, seed % 40)}"
        for seed in range(100, 250)
    ]
    assert found(documents(spark, texts)) == brute_force(texts)


def test_finds_near_duplicate_pair_among_many_longer_documents_sharing_a_passage(spark):
    passage = generate_text(0, 200)
    longer_texts = [
        f"{passage} {generate_text(seed, 70 + seed % 10)}" for seed in range(1, 5001)
    ]
    texts = [
        replace_random_words(passage, 1, 2),
        *longer_texts,
        replace_random_words(passage, 2, 3),
    ]
    docs = documents(spark, texts)
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    intersections = shingle_sets.intersections()
    assert np.argwhere(
        100 * intersections
        >= 75 * (shingle_sets.sizes[:, None] + shingle_sets.sizes - intersections)
    ).tolist() == [[0, 5001]]
    assert [
        (doc_id, group)
        for doc_id, _, group, is_retained in found(docs)
        if not is_retained
    ] == [(5001, 0)]


def test_leaves_at_range_boundaries_fall_back_to_exact_search():
    forest, base = LshForest(), generate_text(0, 100)
    (signatures,) = forest._sign(
        [
            pa.record_batch(
                {"doc_id": [0, 1], "text": [base, replace_random_words(base, 0, 1)]}
            )
        ]
    )
    leaves = signatures.append_column(
        "path", pa.array([paths[:22] for paths in signatures["paths"].to_pylist()])
    )
    for index in range(2):
        assert {"a": index, "b": index} in pa.Table.from_batches(
            forest._walk([leaves.slice(index, 1)])
        ).to_pylist()


def test_candidate_count_scales_linearly_with_cluster_size(spark):
    base, forest = generate_text(0, 300), LshForest()
    signatures = forest.sign(
        documents(spark, [replace_random_words(base, seed, 1) for seed in range(1000)])
    )
    assert 999 <= forest.candidates(signatures).count() < 1000 * forest.trees


def test_intersections_match_python_sets():
    texts = [
        f"{generate_text(seed % 3, 20)} {generate_text(seed % 70, 15)} {generate_text(seed, 5)}"
        for seed in range(260)
    ] + [None, "x"]
    shingle_sets = [shingles(text) for text in texts]
    expected = np.triu([[len(a & b) for b in shingle_sets] for a in shingle_sets], 1)
    assert np.array_equal(ShingleSets.of(pa.array(texts), 5).intersections(), expected)


def test_deduplication_keeps_one_row_per_group_and_null_ids(spark):
    text = generate_text(0, 100)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 1, 3, 4]


def test_empty_input_returns_no_groups(spark):
    assert found(documents(spark, [])) == []


def test_lsh_forest_rejects_invalid_settings():
    with pytest.raises(ValueError):
        LshForest(trees=100)
