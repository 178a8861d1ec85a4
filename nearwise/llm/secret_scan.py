"""Finding and redacting credentials: known forms by pattern, unknown ones by tests of randomness.

Every long token gets a p-value from ``randomness``. The Benjamini-Hochberg procedure then runs over
the whole corpus, apart for each encoding and band of lengths: a band full of ordinary words gets a
strict cut-off and a band of real keys a lenient one. That takes one pass for a histogram of fixed size;
the scan itself works row by row and shuffles nothing. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from nearwise.llm.frames import bind, indices
from nearwise.llm.randomness import detect_encoding, ordinary_p_value

# Kinds of span, in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# A value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_MIN_ASSIGNED_VALUE_LENGTH = 6

# P-values are graded in quarter powers of two, down to 2 ** -64.
_GRADES_PER_HALVING, _BEST_GRADE = 4, 256
# Arrays of spans are worked in chunks, so that a text with very many does not take quadratic time.
_CHUNK_SIZE = 256


def scan_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.01, min_length: int = 20
) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id`` and ``spans``, an array of ``(kind, start, end)``.

    Positions count code points from 0, and ends are exclusive. Spans are ordered by start, then by
    ``KINDS``. They may overlap across kinds, and that of an assignment runs from its name to the end of
    its value. ``random`` spans are tokens of ``min_length`` characters or more that pass the test battery
    at the given false discovery rate and are not themselves an access key or hex span.

    Null and empty texts have no spans, and texts of any length are scanned whole. Ids are only passed
    on, so they may be null or repeated. Other columns are ignored; an empty table gives an empty result.
    """
    return docs.select(
        "doc_id",
        _find_secret_spans(docs, false_discovery_rate, min_length).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    *,
    placeholder: str = "[REDACTED]",
    false_discovery_rate: float = 0.01,
    min_length: int = 20,
) -> DataFrame:
    """``docs`` with ``placeholder`` for each run of secret text that ``scan_secrets`` finds.

    An assignment keeps its name and loses its value. All else stays, nulls too.
    """
    text = col("text")

    def redacted(spans: Column) -> Column:
        parts = bind(
            _uncovered_ranges(spans, F.length(text)),
            lambda gaps: _substrings(text, gaps),
        )
        return when(size(spans) > 0, array_join(parts, placeholder)).otherwise(text)

    return docs.withColumn(
        "text",
        bind(
            _find_secret_spans(
                docs, false_discovery_rate, min_length, values_only=True
            ),
            redacted,
        ),
    )


def _find_secret_spans(
    docs: DataFrame,
    false_discovery_rate: float,
    min_length: int,
    *,
    values_only: bool = False,
) -> Column:
    if not 0 < false_discovery_rate < 1 or min_length < 2:
        raise ValueError(
            "false_discovery_rate must lie between 0 and 1, and min_length be 2 or more."
        )
    token_pattern = f"[A-Za-z0-9+/_-]{{{min_length},}}"
    cutoffs = _compute_fdr_cutoffs(docs, token_pattern, false_discovery_rate)
    least_grade = create_map(
        *(lit(part) for pair in cutoffs.items() for part in pair)
    ).cast("map<string,int>")

    def is_random(token: Column) -> Column:
        discovered = bind(
            _grade_token(token),
            lambda graded: graded["grade"] >= least_grade[graded["stratum"]],
        )
        return ~token.rlike(f"^(?:{_HEX}|{_ACCESS})$") & discovered

    def assignment(match: Column) -> Column:
        value_length = F.length(regexp_extract(match["value"], _ASSIGN, 2))
        start = match["end"] - value_length if values_only else match["start"]
        return struct(
            start.alias("start"),
            match["end"].alias("end"),
            value_length.alias("value_length"),
        )

    # A plain search for what a match must contain spares most texts the slower patterns.
    text = col("text")
    assignments = transform(
        _matches(text, _ASSIGN, text.contains("=") | text.contains(":")), assignment
    )
    found = (
        F.filter(
            assignments,
            lambda match: match["value_length"] >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        _matches(text, _ACCESS, text.contains("AKIA")),
        _matches(text, _HEX, lit(True)),
        F.filter(
            _matches(text, token_pattern, lit(bool(cutoffs))),
            lambda match: is_random(match["value"]),
        ),
    )

    def numbered(kind_no: int, matches: Column) -> Column:
        number = lit(kind_no).alias("kind_no")
        return transform(
            matches,
            lambda m: struct(m["start"].alias("start"), number, m["end"].alias("end")),
        )

    def named(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind_no"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        sort_array(concat(*(numbered(*pair) for pair in enumerate(found)))), named
    )


def _grade_token(token: Column) -> Column:
    """The token's ``stratum`` of encoding and length band, and its ``grade``: the higher, the smaller its p-value."""

    def graded(encoding: Column) -> Column:
        band = floor(2 * log2(F.length(token)))
        p_value = greatest(
            ordinary_p_value(token, encoding),
            lit(0.5 ** (_BEST_GRADE / _GRADES_PER_HALVING)),
        )
        grade = floor(-_GRADES_PER_HALVING * log2(p_value)).cast("int")
        return struct(
            concat_ws(":", encoding, band).alias("stratum"), grade.alias("grade")
        )

    return bind(detect_encoding(token), graded)


def _compute_fdr_cutoffs(
    docs: DataFrame, token_pattern: str, false_discovery_rate: float
) -> dict[str, int]:
    """The lowest grade that is a discovery, for each stratum with any: at most 62 bands for each encoding."""
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(token_pattern), 0)).alias("token")
    )
    histogram = (
        tokens.select(inline(array(_grade_token(col("token")))))
        .groupBy("stratum", "grade")
        .count()
    )
    stratum = Window.partitionBy("stratum")
    share_as_good = F.sum("count").over(stratum.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(stratum)
    passes = (
        F.pow(lit(0.5), col("grade") / _GRADES_PER_HALVING)
        <= false_discovery_rate * share_as_good
    )
    return dict(
        histogram.withColumn("passes", passes)
        .filter("passes")
        .groupBy("stratum")
        .min("grade")
        .collect()
    )


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """The leftmost non-overlapping matches as ``(value, start, end)``, placed by the lengths of what lies between."""

    def placed(values: Column) -> Column:
        before = F.slice(split(text, pattern), 1, size(values))
        ends = bind(
            zip_with(
                before, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _running_totals,
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(values) > 0, spans)

    matches = when(possible, bind(regexp_extract_all(text, lit(pattern), 0), placed))
    return coalesce(matches, array())


def _chunks(values: Column) -> Column:
    return transform(
        indices(size(values), _CHUNK_SIZE),
        lambda start: F.slice(values, start + 1, _CHUNK_SIZE),
    )


def _running_totals(values: Column) -> Column:
    def totals_from(start: Column, chunk: Column) -> Column:
        totals = aggregate(
            chunk,
            array(start),
            lambda sums, n: concat(sums, array(element_at(sums, -1) + n)),
        )
        return F.slice(totals, 2, _CHUNK_SIZE)

    def extend(done: Column, chunk: Column) -> Column:
        return concat(
            done, array(totals_from(element_at(element_at(done, -1), -1), chunk))
        )

    return F.slice(
        flatten(aggregate(_chunks(values), array(array(lit(0))), extend)),
        2,
        size(values),
    )


def _uncovered_ranges(spans: Column, length: Column) -> Column:
    """The ranges before, between and after spans that may overlap.

    With starts and ends sorted apart, text is uncovered exactly where the n-th end precedes start n + 1.
    """
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(spans["start"], array(length))
    gaps = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(
        gaps,
        lambda gap, place: (gap["start"] < gap["end"])
        | (place == 0)
        | (place == size(spans)),
    )


def _substrings(text: Column, ranges: Column) -> Column:
    def of_chunk(chunk: Column) -> Column:
        offset = chunk[0]["start"]
        return bind(
            substr(text, offset + 1, element_at(chunk, -1)["end"] - offset),
            lambda part: transform(
                chunk,
                lambda r: substr(part, r["start"] - offset + 1, r["end"] - r["start"]),
            ),
        )

    return flatten(transform(_chunks(ranges), of_chunk))
