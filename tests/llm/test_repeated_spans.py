from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearwise.llm import remove_repeats, reports
from nearwise.llm.parsing import Parser
from nearwise.llm.text import flatten_bytes
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts, min_bytes):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[start : start + min_bytes])
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[start : start + min_bytes])] > 1:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def run_span_removal(docs, **options):
    rows = remove_repeats(docs, **options).orderBy("doc_id", "n_bytes").collect()
    return [
        (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    ]


TEXTS = st.lists(st.text("ab\0", min_size=12, max_size=90), min_size=1, max_size=5)


@given(TEXTS, st.integers(1, 12), st.integers(2, 9))
@settings(deadline=None, max_examples=200)
def test_suffix_order_matches_sorted_substrings(texts, length, spacing):
    data, offsets = flatten_bytes(pa.array(texts + texts[:1]))
    order = Parser(length, 3, spacing).suffix_order(data, offsets)
    expected = [
        text[start : start + length].encode()
        for text in texts + texts[:1]
        for start in range(len(text) - length + 1)
    ]
    assert [data[start : start + length].tobytes() for start in order] == sorted(
        expected
    )


def test_span_removal_matches_brute_force_on_edge_case_texts(spark):
    at_threshold = generate_text(1, 200).replace("é", "e")[:400]
    below_threshold = generate_text(2, 200).replace("é", "e")[:399]
    long_text = generate_text(3, 50_000)
    texts = [
        None,
        "",
        "short",
        "short",
        at_threshold,
        f"é{at_threshold}é",
        f"ĩ{at_threshold}è",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "ha " * 9000,
        at_threshold[:200],
        at_threshold[200:],
        long_text,
        replace_random_words(long_text, 0, 3),
        generate_text(4, 150) * 2,
    ]
    texts += [
        replace_random_words(generate_text(5, 400), seed, 4) for seed in range(20)
    ] + [generate_text(seed, 300) for seed in range(6, 30)]
    assert run_span_removal(with_conflicting_columns(documents(spark, texts))) == list(
        brute_force(texts, 400)
    )


def test_removes_passage_shared_by_all_documents_across_shards(spark):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, 40)} {generate_text(-seed - 999, 30)}"
        for seed in range(1, 300)
    ]
    assert run_span_removal(
        documents(spark, texts), min_bytes=200, shard_bytes=2000
    ) == list(brute_force(texts, 200))


@pytest.mark.parametrize(("before", "after"), [("", ">"), ("<", ""), ("", "")])
def test_removes_shared_passage_at_boundary_and_interior_positions(
    spark, before, after
):
    # Generate enough synthetic passages of exactly the minimum length that some start or end with a trigger.
    passages = [generate_text(seed, 200).replace("é", "e")[:400] for seed in range(300)]
    texts = [
        text
        for passage in passages
        for text in (f"{before}{passage}{after}", f"[{passage}]")
    ]
    retained_bytes = (before + after).encode()
    expected_pair = [
        (400 + len(retained_bytes), [(len(before), len(before) + 400)], retained_bytes),
        (402, [(1, 401)], b"[]"),
    ]
    assert run_span_removal(documents(spark, texts)) == expected_pair * len(passages)


def test_duplicate_rows_count_as_repeats_and_null_ids_are_allowed(spark):
    rows = [
        (None, generate_text(1, 100)),
        (None, generate_text(2, 200)),
        (1, generate_text(3, 100)),
        (1, generate_text(3, 100)),
        (2, generate_text(2, 150)),
    ]
    assert run_span_removal(spark.createDataFrame(rows, DOCUMENT_SCHEMA)) == list(
        brute_force([text for _, text in rows], 400)
    )


def test_report_measures_passage_length_in_bytes_not_words(spark, tmp_path):
    short_passage, long_passage = (
        " ".join(f"{stem}{i:02}" for i in range(60)) for stem in ("abc", "wxyz")
    )
    assert len(short_passage) < 400 < len(long_passage)
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"[{long_passage}]",
        generate_text(1, 300),
    ]
    retained_texts = [*texts[:2], "<>", "[]", texts[4]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(
        map(tuple, reports.repeat_removal(spark, str(tmp_path)).collect())
    ) == [
        (
            doc_id,
            len(text.encode()),
            len(text) - len(retained),
            int(text != retained),
            sha256(retained.encode()).hexdigest(),
        )
        for doc_id, (text, retained) in enumerate(zip(texts, retained_texts))
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(documents(spark, [])) == []


def test_rejects_min_bytes_below_one(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), min_bytes=0)
