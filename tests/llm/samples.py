"""Synthetic text data for the corpus operator tests."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba ke di lo mu na pe ri so tu ver wé".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, texts, num_partitions: int = 3):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = "key owner start end spans score kept size unit row origin label draw host wrapper id vector block item"
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names.split())
    )
