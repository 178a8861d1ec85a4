"""Detect template content from exact page counts per host, node and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from nearwise.plans.workspace import materialize

# Template thresholds: the fraction of a node's texts that recur, and the fraction of its pages containing a text.
_TEMPLATE_NODE, _TEMPLATE_TEXT = 0.8, 0.8
_MIN_TEMPLATE_PAGES = 4


def count_recurrence(aligned: DataFrame) -> DataFrame:
    """Aggregate text recurrence statistics per host, returning ``host, nodes``.

    ``aligned(host, slots)`` has one row per page, with its ``texts`` grouped by ``node``.

    Each entry in ``nodes`` has the node id, the total ``texts`` and ``recurring`` counts, an ``is_template``
    flag and ``template_texts``. That list holds the near-constant texts and, for a template node, all recurring
    texts unless the slot ``is_title``. Boilerplate texts, whose slot is not ``is_open``, need not be listed.
    """
    slots = aligned.selectExpr("host", "inline(slots)")
    occurrences = slots.selectExpr(
        "host", "node", "is_title", "is_open", "posexplode(texts) AS (place, text)"
    )
    # Each page has one first text per node, so summing ``firsts`` gives the node's page count.
    occurrences = occurrences.selectExpr(
        "*", "1 AS holders", "int(place = 0) AS firsts"
    )
    aggs = [
        expr("sum(holders) AS holders"),
        expr("sum(firsts) AS firsts"),
        expr("max(is_open) AS is_open"),
    ]
    group_keys = ("host", "node", "is_title")
    counts = occurrences.groupBy(*group_keys, "text").agg(*aggs)
    counts = materialize(
        counts.groupBy(*group_keys, expr("IF(holders > 1, text, NULL) AS text")).agg(
            *aggs
        )
    )

    totals = counts.groupBy("host", "node").agg(
        expr("sum(firsts) AS pages"),
        expr("sum(holders) AS texts"),
        expr("sum(IF(text IS NULL, 0, holders)) AS recurring"),
    )
    # A template node must appear on at least _MIN_TEMPLATE_PAGES pages, or on all pages if the host has fewer.
    has_min_pages = (
        f"pages >= least({_MIN_TEMPLATE_PAGES}, max(pages) OVER (PARTITION BY host))"
    )
    totals = totals.withColumn(
        "is_template",
        expr(f"{has_min_pages} AND recurring >= {_TEMPLATE_NODE} * texts"),
    )
    is_constant = (
        f"holders >= greatest({_MIN_TEMPLATE_PAGES}, {_TEMPLATE_TEXT} * pages)"
    )
    template_texts = expr(
        f"sort_array(collect_list(IF(is_open AND (is_template AND NOT is_title OR {is_constant}), text, NULL)))"
    )
    fields = ("node", "texts", "recurring", "is_template")
    nodes = (
        counts.join(totals, ["host", "node"])
        .groupBy("host", *fields)
        .agg(template_texts.alias("template_texts"))
    )
    return nodes.groupBy("host").agg(
        collect_list(struct(*fields, "template_texts")).alias("nodes")
    )
