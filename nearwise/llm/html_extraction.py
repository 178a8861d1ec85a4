"""Extract the main text of web pages using wrapper induction.

The first pass reduces each page to its shape: the page tree with texts replaced by hashes. Each host's
shapes are aligned and merged into a layout (see ``wrappers``). Each task pre-aggregates its input, and the
partial layouts are merged in two stages, so no single task collects all pages of a large host. Adding
per-node text counts (see ``recurrence``) turns the layout into a wrapper. The second pass aligns each page
with its host's wrapper and extracts the slots whose text varies between pages (see ``main_text``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearwise.llm.frames import join_skewed
from nearwise.llm.main_text import (
    align,
    get_article_text_hashes,
    extract_article_text,
    iter_content_nodes,
)
from nearwise.llm.page_tree import parse_page
from nearwise.llm.recurrence import count_recurrence
from nearwise.llm.wrappers import Node, digest
from nearwise.plans.sizing import deal_out
from nearwise.plans.workspace import materialize, materialize_result

# Each task flushes its partial wrappers after this many pages to bound memory usage.
_PAGES_PER_PARTIAL = 4096
_MERGE_GROUPS = 256
_WRAPPER_CACHE_SIZE = 256
_PAGES_PER_PART = _ROWS_PER_BATCH = 256


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a wrapper for each host from all its ``pages(url, html)``.

    Returns ``host, wrapper``, with wrappers serialized as JSON. Articles are deduplicated before
    counting, so text on duplicate pages is not mistaken for template text.
    """
    valid_pages = pages.select(
        _extract_host().alias("host"), _normalize_html().alias("html")
    ).filter("host != '' AND html != ''")
    return materialize_result(_induce_wrappers, valid_pages)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages(page_id, url, html)``, inducing wrappers if none are given.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and reader comments. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined with newlines; ``<br>`` ends a block. Pages are never truncated.

    Null or empty HTML, or a page without an article, yields an empty string. A page with an unknown host
    is processed without a wrapper. Duplicate rows are preserved, and the article is still extracted when
    all of a host's pages are identical. IDs may be null, other columns are ignored, and empty input
    produces an empty result.
    """
    wrappers = (
        induce_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    pages = pages.select(
        "page_id", "url", _extract_host().alias("host"), _normalize_html().alias("html")
    )
    joined = join_skewed(pages, wrappers, "host", "left")
    return joined.select(
        "page_id",
        "url",
        arrow_udf(_extract_articles, "string")("html", "wrapper").alias("text"),
    )


def _extract_host() -> Column:
    return lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _normalize_html() -> Column:
    return make_valid_utf8(coalesce("html", lit("")))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _map_rows(df: DataFrame, row_fn: Callable[..., tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched((row_fn(*row) for row in _rows(batches)), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _induce_wrappers(pages: DataFrame) -> DataFrame:
    shapes = _map_rows(
        pages,
        _extract_page_shape,
        "host string, page long, labels array<string>, shape string",
    )
    shapes = materialize(_deduplicate_by_key(shapes, "host", "page"))
    layouts = materialize_result(_build_host_layouts, shapes)
    # Duplicate pages may differ in ads that the markup does not identify. Separating those from the
    # article requires an initial wrapper.
    initial_wrappers = materialize_result(
        lambda: _add_text_counts(layouts, _align_pages(shapes, layouts))
    )
    return _add_text_counts(
        layouts,
        _deduplicate_by_key(
            _align_pages(shapes, initial_wrappers, find_articles=True),
            "host",
            "article",
        ),
    )


def _deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate deterministically by keeping the minimum row for each key."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min(value_struct).alias("least"))
        .select(*keys, "least.*")
    )


def _extract_page_shape(host: str, html: str) -> tuple:
    """Return ``(host, key, labels, shape)`` for a page. The key hashes the host and the non-boilerplate texts."""
    page = Node.of([parse_page(html)])
    key = digest(
        f"{host} {[text for node in iter_content_nodes(page) for text in node.texts]}"
    )
    return (
        host,
        key,
        sorted({node.label for node in page.walk()}),
        page.to_json(all_texts=True),
    )


def _build_host_layouts(shapes: DataFrame) -> DataFrame:
    """Merge each host's page trees into one layout. Labels unique to one page cannot be aligned and are dropped."""
    labels = shapes.selectExpr("host", "page", "explode(labels) AS label").groupBy(
        "host", "label"
    )
    singleton_labels = labels.agg(
        F.min("page").alias("page"), F.max("page").alias("last")
    ).filter("page = last")
    singleton_labels = materialize(
        singleton_labels.groupBy("page").agg(collect_list("label").alias("lone"))
    )
    shapes = join_skewed(shapes, singleton_labels, "page", "left").select(
        "host", "shape", "lone"
    )
    partials = shapes.mapInArrow(_build_partial_wrappers, "host string, wrapper string")
    groups = _merge_partial_wrappers(
        partials.withColumn("part", spark_partition_id() % _MERGE_GROUPS),
        "host",
        "part",
    )
    return _merge_partial_wrappers(groups, "host")


def _align_pages(
    shapes: DataFrame, wrappers: DataFrame, find_articles: bool = False
) -> DataFrame:
    """Map each page's texts to node IDs in its host's wrapper, and hash its article if ``find_articles`` is set."""
    slot_fields = "node int, is_title boolean, is_open boolean, texts array<long>"
    schema = f"host string, article long, slots array<struct<{slot_fields}>>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for host, _, is_page, tree_json in _rows(batches):
            if not is_page:
                wrapper = Node.from_json(tree_json)
                node_ids = {
                    node: node_id for node_id, node in enumerate(wrapper.walk())
                }
                continue
            page = Node.from_json(tree_json)
            align(page, wrapper)
            content_nodes = set(iter_content_nodes(page))
            matched_nodes = (
                node for node in page.walk() if node.texts and node.learned in node_ids
            )
            slots = [
                (
                    node_ids[node.learned],
                    node.tag == "h1",
                    node in content_nodes,
                    list(node.texts),
                )
                for node in matched_nodes
            ]
            yield {
                "host": host,
                "article": (
                    digest(str(get_article_text_hashes(page)))
                    if find_articles
                    else None
                ),
                "slots": slots,
            }

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(align_rows(batches), _ROWS_PER_BATCH)
        )

    # Salt each host into buckets of bounded size. The wrapper sorts before each bucket's pages, so it is
    # shuffled once per bucket instead of once per page.
    bucket_counts = materialize(
        shapes.groupBy("host").agg(ceil(F.count("*") / _PAGES_PER_PART).alias("parts"))
    )
    wrapper_rows = wrappers.join(bucket_counts, "host").selectExpr(
        "host", "explode(sequence(0L, parts - 1))", "false", "wrapper"
    )
    pages = join_skewed(shapes, bucket_counts, "host").selectExpr(
        "host", "pmod(page, parts)", "true", "shape"
    )
    rows = deal_out(
        wrapper_rows.union(pages).toDF("host", "part", "is_page", "stored"),
        "host",
        "part",
    )
    return rows.sortWithinPartitions("host", "part", "is_page").mapInArrow(
        align_partition, schema
    )


def _add_text_counts(layouts: DataFrame, aligned_pages: DataFrame) -> DataFrame:
    """Annotate the layouts with exact text counts from the aligned pages."""

    def build_wrapper(
        host: str, layout: str, counts: list[dict] | None
    ) -> tuple[str, str]:
        nodes = list(Node.from_json(layout).walk())
        for count in counts or ():
            node = nodes[count["node"]]
            node.distinct_texts, node.recurring = count["texts"], count["recurring"]
            node.is_template, node.template_texts = count["is_template"], frozenset(
                count["template_texts"]
            )
        return host, nodes[0].to_json()

    return _map_rows(
        layouts.join(count_recurrence(aligned_pages), "host", "left"),
        build_wrapper,
        "host string, wrapper string",
    )


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, chunk in groupby(
        enumerate(_rows(batches)), lambda row: row[0] // _PAGES_PER_PARTIAL
    ):
        wrappers: dict[str, Node] = {}
        for _, (host, shape, singleton_labels) in chunk:
            page, singleton_labels = Node.from_json(shape), set(singleton_labels or ())
            for node in page.walk() if singleton_labels else ():
                node.children = [
                    child
                    for child in node.children
                    if child.label not in singleton_labels
                ]
            if wrappers.setdefault(host, page) is not page:
                wrappers[host].absorb(page)
        yield pa.record_batch(
            {
                "host": list(wrappers),
                "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
            }
        )


def _merge_partial_wrappers(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partial wrappers into one per key, streaming them in sorted order so task retries are deterministic."""

    def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, rows in groupby(_rows(batches), itemgetter(slice(-1))):
            wrapper = Node.from_json(next(rows)[-1])
            for row in rows:
                wrapper.absorb(Node.from_json(row[-1]))
            yield dict(zip(keys, key), wrapper=wrapper.to_json())

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows)
            for rows in batched(merge_groups(batches), _WRAPPER_CACHE_SIZE)
        )

    partials = partials.select(*(col(key).cast("string") for key in keys), "wrapper")
    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys, "wrapper")
        .mapInArrow(merge_partition, partials.schema)
    )


def _extract_articles(markup: pa.Array, wrappers: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(Node.from_json)

    def extract_article(html: str, wrapper: str | None) -> str:
        return extract_article_text(
            Node.of([parse_page(html)]), load_wrapper(wrapper) if wrapper else None
        )

    return pa.array(
        (
            extract_article(html.as_py(), wrapper.as_py())
            for html, wrapper in zip(markup, wrappers)
        ),
        pa.string(),
    )
