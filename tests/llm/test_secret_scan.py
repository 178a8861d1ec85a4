"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

from nearwise.llm import redact_secrets, reports, scan_secrets
from nearwise.llm.randomness import (
    ENCODINGS,
    compute_randomness_statistics,
    detect_encoding,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
NON_SECRETS = """internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    /usr/local/share/applications MAXIMUM_NUMBER_OF_RETRIES abcdefghijklmnopqrstuvwxyz 01234567890123456789
    zzzzzzzzzzzzzzzzzzzzzzzzzzzz state-of-the-art-performance test_that_nothing_is_lost_on_restart""".split()


def base_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(docs):
    return [
        [tuple(span) for span in row.spans]
        for row in scan_secrets(docs).orderBy("doc_id").collect()
    ]


def random_key(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def test_pattern_spans_match_python_regex_search(spark):
    parts = [
        "token",
        "API_KEY",
        "Secret'",
        " = ",
        ":",
        '"',
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "é😀",
        " ",
        "\n",
        "x",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(300)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        "ſecret=abcdefg",
        "😀 passwd: hunter22 " * 3000 + generate_text(0, 100_000),
    ]
    actual = spans(with_conflicting_columns(documents(spark, texts)))
    assert [[span for span in row if span[0] != "random"] for row in actual] == list(
        map(base_spans, texts)
    )


def test_reported_assignment_span_starts_at_the_key_name(spark, tmp_path):
    texts = [f"😀 Token = '{'ab' * 12}' password=short", "secret:12345", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        reports.secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )
    expected = [(1, "assign:2:35,hex:11:35"), (0, ""), (0, "")]
    assert actual == [
        (n, 0, n, hashlib.sha256(findings.encode()).hexdigest(), findings)
        for n, findings in expected
    ]


def test_randomness_checks_detect_random_keys_and_ignore_non_secrets(spark):
    encodings = ("upper_hex", "base32", "base36", "base62", "base64", "base64url")
    keys = [
        random_key(seed, encodings[seed % 6], 40 + seed % 25) for seed in range(300)
    ]
    actual = spans(documents(spark, [f"é {token} end" for token in keys + NON_SECRETS]))
    detected = [row == [("random", 2, 2 + len(key))] for row, key in zip(actual, keys)]
    assert sum(detected) >= 0.95 * len(keys)
    assert actual[len(keys) :] == [[]] * len(NON_SECRETS)


def test_non_secrets_tighten_threshold_only_for_their_length_bucket(spark):
    keys = [
        random_key(seed, "base36", length) for length in (21, 64) for seed in range(100)
    ]
    baseline_spans = spans(documents(spark, keys))
    spans_with_noise = spans(
        documents(spark, [*keys, "internationalizations " * 20_000])
    )
    assert sum(map(len, spans_with_noise[:100])) < sum(map(len, baseline_spans[:100]))
    assert spans_with_noise[100:] == [*baseline_spans[100:], []]


def test_each_randomness_check_detects_its_target_pattern(spark):
    non_random_tokens = {"symbols": "07f" * 16, "cells": "abcdef" * 8}
    non_random_tokens |= {
        "runs": "0f1e2d3c4b5a6978" * 3,
        "serial": "0123456789abcdef" * 3,
    }
    df = spark.createDataFrame(
        list(non_random_tokens.items()), "test string, token string"
    )
    rows = df.select(
        "test",
        compute_randomness_statistics(df.token, detect_encoding(df.token)).alias(
            "tests"
        ),
    ).collect()
    assert all(row.tests[row.test] > 15 for row in rows)


def test_redaction_replaces_each_secret_once_and_preserves_other_content(spark):
    key = random_key(1, "base62", 48)
    digest = random_key(2, "hex", 40)
    rows = [
        (1, None),
        (2, ""),
        (3, f'😀 token = "{digest}" and {key}'),
        (None, f"{digest} é " * 600),
    ]
    rows += [(4, "clean")] * 2
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    redacted_df = redact_secrets(docs, placeholder="*")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        '😀 token = "*" and *',
        "* é " * 600,
        "clean",
        "clean",
    ]


def test_empty_input_returns_no_rows(spark):
    assert spans(documents(spark, [])) == []
