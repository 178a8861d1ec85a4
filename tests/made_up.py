"""Small test datasets. All data is synthetic, including the deliberately corrupted values."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nearwise.columns import (
    BIT,
    BIT_METRICS,
    DENSE,
    HALF,
    NUMERIC_METRICS,
    SPARSE,
    VectorColumn,
    declare,
)
from nearwise.sources.catalog import (
    ARTICLE_VECTORS,
    EMBEDDING,
    FINGERPRINT,
    KEYWORDS,
    MANUAL_EMBEDDING,
    SCHEMAS,
)

DENSE_COLUMN = VectorColumn("v", DENSE, 8)
SPARSE_COLUMN = VectorColumn("v", SPARSE, 60)
BIT_COLUMN = VectorColumn("v", BIT, 70)

_FLOATS = pa.list_(pa.float32())
_SPARSE = pa.struct(
    {"dimensions": pa.int32(), "indices": pa.list_(pa.int32()), "weights": _FLOATS}
)
ARROW_TYPES = {DENSE: _FLOATS, HALF: _FLOATS, SPARSE: _SPARSE, BIT: pa.string()}


class Vectors:
    """Generate vectors for a column, clustered by topic, with near duplicates, exact duplicates and edge cases."""

    def __init__(self, column: VectorColumn, seed: int = 0, topics: int = 6):
        self.column = column
        self.random = random.Random(seed)
        self.size = (
            min(column.dimensions, 60) if column.kind == SPARSE else column.dimensions
        )
        self.topics = np.random.default_rng(0).normal(size=(topics, self.size))
        self.noise = np.random.default_rng(seed + 1)
        self.drawn = [self.topics[0]]

    def draw(self, *, odd: float = 0.1, copies: float = 0.1, near: float = 0.2):
        """Return a random vector.

        ``odd`` is the probability of an edge case, ``copies`` of an exact duplicate of one fixed vector,
        and ``near`` of a near duplicate of an earlier vector.
        """
        random_value = self.random.random()
        if random_value < odd:
            return self.random.choice(self.odd_values())
        if random_value < odd + copies:
            return self._encode(self.drawn[0])
        is_near_duplicate = random_value < odd + copies + near
        base_vector = self.random.choice(
            self.drawn if is_near_duplicate else self.topics
        )
        self.drawn.append(
            base_vector
            + (0.1 if is_near_duplicate else 0.6) * self.noise.normal(size=self.size)
        )
        return self._encode(self.drawn[-1])

    def rows(self, count: int, **probabilities: float) -> list[tuple]:
        """Return ``(key, vector)`` rows with unique keys in random order."""
        return [
            (key, self.draw(**probabilities))
            for key in self.random.sample(range(-count, 2 * count), count)
        ]

    def odd_values(self) -> list:
        """Return edge cases: null, zero vectors and every kind of malformed vector."""
        size = self.column.dimensions
        if self.column.kind == BIT:
            suffixes = ("", "2", "\n", "é", "１", "1\n", "11")
            return [
                None,
                "0" * size,
                "",
                "1" * (size - 2) + "é",
                *("1" * (size - 1) + suffix for suffix in suffixes),
            ]
        if self.column.kind == SPARSE:
            entries = [
                ([], []),
                ([3], [0.0]),
                (None, []),
                ([], None),
                ([1], []),
                ([0], [1.0]),
                ([size + 1], [1.0]),
            ]
            entries += [
                ([2, 2], [1.0, 2.0]),
                ([1, None], [1.0, 2.0]),
                ([size, 1], [-1.0, 0.0]),
            ]
            entries += [([1, 2], [1.0, value]) for value in (None, math.nan, -math.inf)]
            return [
                None,
                (None, [1], [1.0]),
                (size - 1, [1], [1.0]),
                *((size, *entry) for entry in entries),
            ]
        malformed = [
            [1.0] * (size - 1) + suffix
            for suffix in ([], [1.0, 1.0], [None], [math.nan], [math.inf], [-math.inf])
        ]
        return [
            None,
            [0.0] * size,
            [-0.0] * size,
            [0.0] * (size - 1) + [1.0],
            [],
            *malformed,
        ]

    def _encode(self, values: np.ndarray):
        if self.column.kind == BIT:
            return "".join(np.where(values > 0, "1", "0"))
        if self.column.kind == SPARSE:
            indices = np.flatnonzero(np.abs(values) > 1.2)[::-1]
            weights = (values[indices] + 1.5).astype(np.float32)
            return self.column.dimensions, (indices + 1).tolist(), weights.tolist()
        dtype = np.float16 if self.column.kind == HALF else np.float32
        return (values / math.sqrt(self.size)).astype(dtype).tolist()


def make_arrow_table(
    rows: list[tuple], column: VectorColumn, key: str = "id", **extra_columns: list
) -> pa.Table:
    keys = pa.array([row[0] for row in rows], pa.int64())
    return pa.table(
        {
            key: keys,
            column.name: pa.array([row[1] for row in rows], ARROW_TYPES[column.kind]),
            **extra_columns,
        }
    )


def frame(
    spark: SparkSession,
    rows: list[tuple],
    column: VectorColumn,
    key: str = "id",
    **extra_columns: list,
) -> DataFrame:
    return declare(
        spark.createDataFrame(make_arrow_table(rows, column, key, **extra_columns)),
        column,
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


_EDGE_CASE_DENSE_TEXTS = [
    *("[]", " [ ] ", "[1,2", "[1,,2]", "[1,2,]", "[.5]", "[1.]", "[1 2]"),
    *("[1]\n", "[\t1]", "[１]", "[nan]", "[+Infinity]"),
    *(
        f" [ {first} , {', '.join(['+01.50e-1'] * (size - 1))}] "
        for size in (32, 64)
        for first in (
            "NaN",
            "-Infinity",
            "1e39",
            "1e-60",
            "65519.9",
            "65520",
            "-0",
            "2.98e-8",
            "1.00048828125",
        )
    ),
]

_EDGE_CASE_SPARSE_TEXTS = [
    *(
        "{}/30000",
        " { } / 30000 ",
        "{ 9 : 2 , 4:-1.5e0,7:0 }/030000",
        "{1:1e-60}/30000",
        "{30000:1}/30000",
    ),
    *(
        "{1:1}/29999",
        "{1:NaN}/-30000",
        "{1:1}/99999999999999999999",
        "{0:1e39}/30000",
        "{1:Infinity}/30000",
    ),
    *(
        "{0:1}/30000",
        "{-1:1}/30000",
        "{30001:1}/30000",
        "{4294967297:1}/30000",
        "{1:0,01:1}/30000",
    ),
    *(
        "{1:1}",
        "{1:1,}/30000",
        "{+1:1}/30000",
        "{1.0:1}/30000",
        "{1:1}/30000\n",
        "{١:1}/30000",
        "{1}/30000",
    ),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all of the service's tables, with edge cases in every column that allows them.

    The data is skewed: one tenant owns a third of the articles, and a fifth of the stored vectors are identical.
    """
    rng = random.Random(7)
    generators = {
        column.name: Vectors(column, seed)
        for seed, column in enumerate(ARTICLE_VECTORS)
    }
    manual_generator = Vectors(MANUAL_EMBEDDING)

    def pick(*values):
        return rng.choice(values)

    def pick_tenant_id() -> int:
        return pick(1, rng.randrange(2, 6), rng.randrange(6, 40))

    def pick_article_id() -> int:
        return pick(7, rng.randrange(260), rng.randrange(260))

    def pick_category() -> str | None:
        return pick(None, "law", "Law", "art", "", "ｚ", "𝔞")

    def pick_title() -> str:
        return pick(
            "Untitled",
            "Draft one",
            "draft",
            "",
            " a\nCAFÉ ",
            "café",
            "100%_",
            f"t{rng.random()}",
        )

    def pick_timestamp() -> datetime:
        return datetime(2025, pick(1, 3, 9, 10, 12), 1, tzinfo=UTC) + timedelta(
            hours=pick(-1, 0, 0, 13)
        )

    def pick_flag() -> bool | None:
        return pick(True, True, False, None)

    def make_query_options() -> dict:
        limit = pick(None, None, None, 3, 25, 0, -1, 2**31 - 1)
        offset = pick(None, None, None, 0, 2, 60, -2)
        return {
            "row_limit": limit,
            "row_offset": offset,
            "published_only": pick_flag(),
            "tenant_id": pick_tenant_id(),
        }

    def make_stored_vectors() -> dict:
        return {
            name: generator.draw(copies=0.2) for name, generator in generators.items()
        }

    def make_search_request() -> dict:
        column = pick(*ARTICLE_VECTORS)
        vector_field = {SPARSE: "sparse_vector", BIT: "bit_vector"}.get(
            column.kind, "dense_vector"
        )
        return make_query_options() | {
            "profile_id": pick(None, 1, 2, 3, 99),
            "requested_at": pick_timestamp(),
            "call_name": pick("nearest", "nearest", "withinDistance"),
            "by_column": pick(None, "title", *[column.name] * 20),
            "metric": pick(
                None, "Cosine", *NUMERIC_METRICS, *BIT_METRICS, *column.metrics * 8
            ),
            vector_field: generators[column.name].draw(odd=0.2),
            "max_distance": pick(
                None, None, None, -0.5, 0.0, 0.4, 1.0, 8.0, 40.0, math.inf
            ),
            "min_similarity": pick(0.8, 1.0, -1.0, *[None] * 12),
        }

    def make_vector_change() -> dict:
        vectors = {
            column.name: generators[column.name].draw(odd=0.2)
            for column in (EMBEDDING, FINGERPRINT)
        }
        op = pick(None, "UPSERT", "delete ", *["delete"] * 4, *["upsert"] * 14)
        return vectors | {
            "article_id": pick_article_id(),
            "tenant_id": pick(pick_tenant_id(), 77),
            "op": op,
            "changed_at": pick_timestamp(),
        }

    def make_related_request() -> dict:
        lookup_fields = {
            "record_id": pick_article_id(),
            "record_title": pick_title(),
            "record_category": pick_category(),
        }
        lookup_fields = {
            name: pick(None, value) for name, value in lookup_fields.items()
        }
        return (
            make_query_options()
            | lookup_fields
            | {"metric": pick(None, "dot", *NUMERIC_METRICS)}
        )

    def make_reaction() -> dict:
        reader_fields = {
            "tenant_id": pick_tenant_id(),
            "reader_id": pick(None, 1, 1, rng.randrange(5)),
        }
        return reader_fields | {
            "article_id": pick_article_id(),
            "liked": pick_flag(),
            "reacted_at": pick_timestamp(),
        }

    def make_article() -> dict:
        word_count = pick(None, 100, 101, 299, 300, 1999, 2000, 5000, 5001)
        text_fields = {
            "title": pick_title(),
            "lang": pick(None, "en", "EN", "de", "ja", ""),
            "word_count": word_count,
        }
        status_fields = {"published": pick_flag(), "updated_at": pick_timestamp()}
        return (
            make_stored_vectors()
            | text_fields
            | status_fields
            | {"tenant_id": pick_tenant_id(), "category": pick_category()}
        )

    def make_manual() -> dict:
        return {
            "tenant_id": pick_tenant_id(),
            "category": pick_category(),
            "embedding": manual_generator.draw(odd=0.3) or [],
        }

    def make_passage() -> dict:
        return {
            "article_id": pick_article_id(),
            "embedding": generators[EMBEDDING.name].draw(odd=0.2),
        }

    def make_link() -> dict:
        return {
            "source_id": pick_article_id(),
            "target_id": pick(None, pick_article_id(), pick_article_id()),
        }

    def make_labeled_embedding(vec_id: int) -> dict:
        embedding = generators[EMBEDDING.name].draw(odd=0.6 if vec_id else 0)
        return {"vec_id": vec_id, "embedding": embedding, "label": pick(None, vec_id)}

    def make_rows(key: str, count: int, make_row) -> list[dict]:
        return [
            {key: row_id} | make_row() for row_id in rng.sample(range(count), count)
        ]

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::6], len(rows + rows[::6]))

    vector_texts = [
        (name, text)
        for name in ("embedding", "image_embedding")
        for text in (None, *_EDGE_CASE_DENSE_TEXTS)
    ]
    vector_texts += [
        (KEYWORDS.name, text) for text in (None, *_EDGE_CASE_SPARSE_TEXTS)
    ] + [(None, "[1]"), ("Embedding", "[1]")]
    vector_texts += [
        (FINGERPRINT.name, generators[FINGERPRINT.name].draw(odd=0.4))
        for _ in range(60)
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "article_id": pick(None, pick_article_id(), pick_article_id()),
            "by_column": name,
            "vector_text": text,
        }
        for upload_id, (name, text) in enumerate(vector_texts)
    ]
    null_embedding_article = make_article() | {"article_id": 300, "embedding": None}
    null_embedding_request = {"request_id": 200, "tenant_id": 1, "record_id": 300}
    return {
        "articles": [
            *make_rows("article_id", 240, make_article),
            null_embedding_article,
        ],
        "saved_searches": [
            *make_rows(
                "search_id",
                24,
                lambda: make_stored_vectors()
                | {"manual_embedding": manual_generator.draw(odd=0.2)},
            ),
            {"search_id": -2, "embedding": [0.0] * EMBEDDING.dimensions},
            {"search_id": -1, "embedding": Vectors(EMBEDDING).draw(odd=0, copies=1)},
        ],
        "manuals": make_rows("manual_id", 40, make_manual),
        "passages": shuffle_with_duplicates(make_rows("passage_id", 200, make_passage)),
        "article_links": shuffle_with_duplicates([make_link() for _ in range(200)]),
        "vector_changes": shuffle_with_duplicates(
            make_rows("change_id", 200, make_vector_change)
        ),
        "vector_uploads": shuffle_with_duplicates(uploads),
        "search_requests": shuffle_with_duplicates(
            make_rows("request_id", 600, make_search_request)
        ),
        "related_requests": [
            *shuffle_with_duplicates(
                make_rows("request_id", 200, make_related_request)
            ),
            null_embedding_request,
        ],
        "reactions": shuffle_with_duplicates(
            make_rows("reaction_id", 400, make_reaction)
        ),
        "search_profiles": [
            {"profile_id": 1},
            {
                "profile_id": 2,
                "default_metric": "l1",
                "default_limit": 4,
                "check_finite": False,
            },
            {"profile_id": 3, "default_metric": "hamming", "check_dimensions": False},
        ],
        "embeddings": [make_labeled_embedding(vec_id) for vec_id in range(13)],
    }
