"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target fixes how often each of its documents is taken on average, say 1.4 times. The whole
part is certain. The fractions are settled in duels: two documents pool their undecided words, and
chance moves them to one side until one document is fully in or out. A duel changes neither the pooled
words nor anyone's expectation, so a source lands on its target where independent draws would scatter.
The survivors of small groups of duels meet in the next level of a tree. The last survivor tends to be a
long document, so those that are a large part of their source are settled first, and the others make up
the difference. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from nearwise.llm.frames import WORD, broadcast_if_small, document_key, join_skewed
from nearwise.plans.workspace import materialize, materialize_result

# A document is heavy if this many of its size would exceed its source, which therefore has fewer than that.
_MAX_HEAVY_UNITS = 32


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    The sources share ``total_share`` times all words by ``weights(source, weight)``. A target stops at
    ``max_copies`` times its source's words, and the excess is shared among the others. A source's taken
    words miss its target by at most half of one document. The same rows and seed give the same result,
    however they are partitioned; a group of duels holds about ``fan_in`` documents.

    Returns one row per input row: ``doc_id, source, size, source_size, target, copies, taken``. Null is a
    source like any other, and a source without a positive weight gets nothing. Null and empty texts have
    size 0 and get the whole part of their source's rate. Repeated rows all count and share one decision.
    Other columns are ignored, and an empty table gives an empty result.
    """
    units = _assign_copy_counts(docs, weights, total_share, max_copies, seed, fan_in)
    rows = units.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    return rows.selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan_mix`` takes it.

    ``copy_no`` counts a row's copies from 1 and replaces any column of that name.
    """

    def decisions() -> DataFrame:
        units = _assign_copy_counts(
            docs, weights, total_share, max_copies, seed, fan_in
        )
        return units.filter("copies > 0").select("unit", "copies")

    taken = broadcast_if_small(materialize_result(decisions))
    joined = docs.select(
        struct("*").alias("row"), _sampling_unit_key().alias("unit")
    ).join(taken, "unit")
    copies = joined.select("row", explode(sequence(lit(1), "copies")).alias("copy_no"))
    return copies.select(
        col("row").withField("copy_no", col("copy_no")).alias("row")
    ).select("row.*")


def _sampling_unit_key() -> Column:
    """What a row and its repeats have in common."""
    return struct(
        document_key().alias("key"), xxhash64("source", "text").alias("content")
    )


def _source_join_key() -> Column:
    """The source inside a struct, which joins even where the source is null."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _assign_copy_counts(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if total_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "total_share must be 0 or more, max_copies 1 or more and fan_in 2 or more."
        )
    if isinstance(weights, Mapping):
        listed = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            listed, "source string, weight double"
        )
    size = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    units = docs.groupBy(
        _sampling_unit_key().alias("unit"),
        "doc_id",
        _source_join_key(),
        size.alias("size"),
    )
    units = materialize(units.agg(count("*").alias("n_rows")))
    sources = materialize_result(
        _compute_source_targets, units, weights, total_share, max_copies
    )
    most_units = sources.agg(F.max("n_units")).first()[0] or 0
    units = join_skewed(units, sources, "origin", counted=sources, weight="n_units")

    undecided = units.filter("size > 0 AND rate > floor(rate)")
    undecided = undecided.withColumns(
        {"words": expr("size * n_rows"), "chance": expr("rate % 1")}
    )
    winners = materialize_result(
        _sample_extra_copies, undecided, most_units, seed, fan_in
    ).withColumn("extra", lit(1))
    decided = units.join(broadcast_if_small(winners), "unit", "left")
    return decided.withColumn("copies", expr("int(floor(rate)) + zeroifnull(extra)"))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """One row per source with its target and ``rate``, the mean number of copies."""
    sizes = units.groupBy("origin").agg(
        expr("sum(size * n_rows) AS source_size"), expr("count(*) AS n_units")
    )
    positive = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(expr("double(max(weight)) AS weight"))
    )
    sources = sizes.join(positive, "origin", "left").fillna(0.0, "weight")
    sources = materialize(sources.withColumn("room", col("source_size") * max_copies))
    sources = sources.withColumn(
        "target",
        F.least("room", col("weight") * _solve_words_per_weight(sources, total_share)),
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    return sources.select(
        "origin", "source_size", "n_units", "target", rate.alias("rate")
    )


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """The level to which sources fill. Each pass reshares what the full ones cannot take, until no other fills up."""
    level, known_full = 0.0, None
    while True:
        is_full = col("weight") * level >= col("room")
        words_left = F.sum("source_size") * float(total_share) - F.sum(
            when(is_full, col("room")).otherwise(0)
        )
        weight_left = F.sum(when(~is_full, col("weight")))
        n_full, raised = sources.agg(
            count_if(is_full), try_divide(words_left, weight_left)
        ).first()
        if n_full == known_full or raised is None:
            return level
        level, known_full = max(level, raised), n_full


def _sample_extra_copies(
    undecided: DataFrame, most_units: int, seed: int, fan_in: int
) -> DataFrame:
    """The units that get one more copy. Heavy ones duel first, and the light ones make up for their rounding."""
    is_heavy = col("words") * _MAX_HEAVY_UNITS > col("source_size")
    heavy = undecided.filter(is_heavy).withColumn("n_units", lit(_MAX_HEAVY_UNITS))
    light = undecided.filter(~is_heavy)
    heavy_winners, owed = _round_up_tree(heavy, _MAX_HEAVY_UNITS, seed, fan_in)
    shifts = (
        light.groupBy("origin").agg(F.sum("words").alias("words")).join(owed, "origin")
    )
    shifts = materialize(shifts.selectExpr("origin", "owed / words AS shift"))
    shifted = expr("greatest(0D, least(1D, chance + zeroifnull(shift)))")
    light = join_skewed(light, shifts, "origin", "left").withColumn("chance", shifted)
    return heavy_winners.union(_round_up_tree(light, most_units, seed, fan_in)[0])


def _round_up_tree(
    units: DataFrame, most_units: int, seed: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """The units that win their ``chance``, and the words that each source is then still ``owed``.

    Each level leaves one survivor per node, and a source's last is rounded.
    """
    undecided = units.select(
        "origin",
        pmod(xxhash64("unit", lit(seed)), ceil(col("n_units") / fan_in)).alias("node"),
        struct("unit", "words", expr("words * chance AS mass")).alias("survivor"),
    )
    winners, level, nodes = [], 0, most_units
    while nodes > 1:
        unit = col("survivor.unit")
        order, luck = (
            xxhash64(unit, lit(seed), lit(level), lit(use)) for use in ("order", "luck")
        )
        entrant = struct(
            order.alias("order"), (luck / 2.0**64 + 0.5).alias("draw"), "survivor"
        )
        groups = undecided.groupBy("origin", "node").agg(
            sort_array(collect_list(entrant)).alias("entrants")
        )
        settled = materialize(
            groups.select(
                "origin",
                "node",
                _run_pivotal_sampling(col("entrants")).alias("outcome"),
            )
        )
        winners.append(settled.select(explode("outcome.winners").alias("unit")))
        undecided = settled.selectExpr(
            "origin", f"node DIV {fan_in} AS node", "outcome.survivor"
        )
        level, nodes = level + 1, -(-nodes // fan_in)
    last = undecided.select("origin", "survivor.*").withColumn(
        "wins", expr("2 * mass >= words")
    )
    winners.append(last.filter("wins").select("unit"))
    return reduce(DataFrame.union, winners), last.selectExpr(
        "origin", "mass - IF(wins, words, 0) AS owed"
    )


def _run_pivotal_sampling(entrants: Column) -> Column:
    """Let each entrant in turn meet the survivor so far."""
    first = entrants[0]["survivor"]
    start = struct(
        first.alias("survivor"), F.slice(array(first["unit"]), 1, 0).alias("winners")
    )
    return aggregate(F.slice(entrants, 2, F.size(entrants)), start, _pivotal_step)


def _pivotal_step(state: Column, entrant: Column) -> Column:
    holder = state["survivor"]
    challenger = entrant["survivor"]
    pooled = holder["mass"] + challenger["mass"]

    def favor(lucky: Column, other: Column) -> Column:
        filled = struct(
            other.withField("mass", pooled - lucky["words"]).alias("survivor"),
            concat(state["winners"], array(lucky["unit"])).alias("winners"),
        )
        took_all = struct(
            lucky.withField("mass", pooled).alias("survivor"),
            state["winners"].alias("winners"),
        )
        return when(pooled >= lucky["words"], filled).otherwise(took_all)

    # The holder ends with the most or the least that it can hold, at the odds that keep its expectation.
    most = F.least(holder["words"], pooled)
    least = greatest(lit(0.0), pooled - challenger["words"])
    holder_is_lucky = entrant["draw"] * (most - least) < holder["mass"] - least
    return when(holder_is_lucky, favor(holder, challenger)).otherwise(
        favor(challenger, holder)
    )
