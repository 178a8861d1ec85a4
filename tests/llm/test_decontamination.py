import re

import pytest

from nearwise.llm import decontaminate, find_contamination
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(texts, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    for doc_id, text in enumerate(texts):
        doc_shingles = {
            width: get_shingles(tokenize(text), width) for width in range(1, 6)
        }
        for item_id, item in enumerate(items):
            if width := min(5, len(tokenize(item))):
                item_shingles = get_shingles(tokenize(item), width)
                if 100 * len(item_shingles & doc_shingles[width]) >= 75 * len(
                    item_shingles
                ):
                    yield doc_id, item_id, len(item_shingles), len(
                        item_shingles & doc_shingles[width]
                    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_find_contamination_matches_brute_force(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    items = [generate_text(seed, 5 + 2 * seed) for seed in range(40)] + [
        None,
        "",
        "?!",
        "Three short words",
        generate_text(0, 5),
    ]
    texts = [
        None,
        "",
        "three short",
        f"{generate_text(99, 40_000)} THREE, short... words! {items[7].upper()}",
    ]
    for seed, item in enumerate(items[:40]):
        words = item.split()
        for variant in (
            item,
            replace_random_words(item, seed, 2),
            " ".join(words[: 4 + round(0.75 * (len(words) - 4))]),
        ):
            texts.append(
                f"{generate_text(100 + seed, 200)}\n{variant}.\n{generate_text(200 + seed, 50)}"
            )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(2 * list(enumerate(items)), BENCHMARK_SCHEMA)
    )
    matches_df = find_contamination(
        with_conflicting_columns(documents(spark, texts)), benchmark_df
    ).drop("containment")
    assert sorted(map(tuple, matches_df.collect())) == list(brute_force(texts, items))


def test_decontaminate_preserves_clean_rows_and_all_columns(spark):
    item = generate_text(0, 20)
    rows = [
        (1, item),
        (1, item),
        (None, f"{item} more"),
        (None, "clean"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    clean_df = decontaminate(
        docs_df, spark.createDataFrame([(None, item)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in clean_df.collect()) == [0, 2, 2, 3]


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a b")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, ["a b"]), spark.createDataFrame([], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
