"""Remove long duplicate substrings from a corpus using suffix arrays built by prefix-free parsing.

1. Parse all texts into phrases (see ``parsing``) and count each phrase across the corpus. A substring
   containing a unique phrase cannot repeat, so only the segments between unique phrases are candidates.
2. Partition the suffixes of these segments into shards by anchor (minimizer): the minimum hash over the
   substrings of their first ``min_bytes`` bytes. Equal strings share an anchor, and adjacent suffixes
   usually do, so they are shuffled as one piece of text. Identical pieces are counted and deduplicated.
3. Sort the suffixes of each shard, whose text is highly repetitive, using the suffix arrays of its
   dictionary and its parse. Compare adjacent suffixes in that order byte by byte.
4. Recursively split anchors with too much text for one shard using longer anchors, up to ``min_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    least,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from nearwise.llm.frames import broadcast_if_small, document_key, join_skewed
from nearwise.llm.parsing import Parser
from nearwise.llm.text import (
    slice_byte_ranges,
    expand_counts,
    flatten_bytes,
    hash_ranges,
    mix64,
    rolling_hashes,
    iter_text_chunks,
)
from nearwise.plans.sizing import deal_out
from nearwise.plans.workspace import materialize

_SEGMENT_BYTES = 1 << 18
_SUFFIXES_PER_PIECE = 1 << 12


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` every byte covered by a repeated substring of ``min_bytes`` bytes.

    Texts are processed as UTF-8 and never truncated. A match never crosses document boundaries, but may
    occur in the same document and overlap itself. Matches are found on the original input, and all
    occurrences are removed. Each task sorts about ``shard_bytes`` of text at a time; this setting does
    not affect the result.

    Returns one row per input row: ``doc_id, n_bytes, spans, kept``. ``spans`` lists the maximal removed
    byte ranges as ``(start, end)``, and ``kept`` is binary because a span boundary may split a character.
    Null texts are treated as empty. Duplicate rows match each other, so long ones lose all their text.
    Different texts must not share an id, but ids may be null. Other columns are ignored, and empty
    input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be 1 or more.")
    parser = Parser.for_repeats_of(min_bytes)
    text = coalesce(col("text").cast("binary"), lit(b""))
    docs = docs.select(document_key().alias("owner"), "doc_id", text.alias("text"))
    segments = _find_candidate_segments(
        docs.select("owner", "text").filter(F.length("text") >= min_bytes), parser
    )
    longer_anchors = (min_bytes - min_bytes // divisor for divisor in (12, 100))
    anchor_bytes = sorted({min(32, -(-min_bytes // 4)), *longer_anchors, min_bytes})
    ranges_by_doc = _find_repeated_ranges(
        segments, parser, anchor_bytes, shard_bytes
    ).groupBy("owner")
    spans = materialize(
        ranges_by_doc.agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
    )

    docs_with_spans = docs.join(broadcast_if_small(spans), "owner", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    cleaned_text = arrow_udf(_remove_spans, "binary")(
        "text", "spans.start", "spans.end"
    )
    return docs_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        cleaned_text.alias("kept"),
    )


def _find_candidate_segments(docs: DataFrame, parser: Parser) -> DataFrame:
    """Return ``owner, offset, text`` for the maximal segments that contain no complete unique phrase."""
    phrases = docs.mapInArrow(
        partial(_extract_complete_phrases, parser),
        "phrase long, owner long, start int, end int",
    )
    phrase_counts = phrases.groupBy("phrase").agg(
        count("*").alias("seen"),
        *(F.min(name).alias(name) for name in ("owner", "start", "end")),
    )
    text_ends = docs.selectExpr(
        "owner", "length(text) AS start", "length(text) + 1 AS end"
    )
    boundaries = (
        phrase_counts.filter("seen = 1")
        .select("owner", "start", "end")
        .union(text_ends)
    )
    previous_start = lag("start", 1, -1).over(
        Window.partitionBy("owner").orderBy("start")
    )
    # A substring is assigned to the first boundary starting at or after it, and must end before that boundary does.
    end = least(col("end") - 1, col("start") + parser.length)
    segment_bounds = boundaries.select(
        "owner", (previous_start + 1).alias("start"), end.alias("end")
    )
    ranges = segment_bounds.filter(col("end") - col("start") >= parser.length).groupBy(
        "owner"
    )
    ranges = materialize(
        ranges.agg(collect_list(array("start", "end")).alias("ranges"))
    )

    candidates = docs.join(broadcast_if_small(ranges), "owner")
    return materialize(
        candidates.mapInArrow(
            partial(_extract_segments, parser.length),
            "owner long, offset long, text binary",
        )
    )


def _extract_complete_phrases(
    parser: Parser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases with a trigger at both ends. Hash collisions only produce extra candidates."""
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        phrases = parser.phrases(data, offsets)
        is_complete = phrases.is_whole
        text_idx = phrases.texts[is_complete]
        starts = phrases.starts[is_complete]
        ends = phrases.ends[is_complete]
        yield pa.record_batch(
            {
                "phrase": hash_ranges(data, starts, ends).view(np.int64),
                "owner": chunk["owner"].take(text_idx),
                "start": (starts - offsets[text_idx]).astype(np.int32),
                "end": (ends - offsets[text_idx]).astype(np.int32),
            }
        )


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each text's ranges, splitting long ones so each ``length``-byte substring is in exactly one segment."""
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        starts, ends = (
            chunk["ranges"]
            .flatten()
            .flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(-1, 2)
            .T
        )
        text_idx, _ = expand_counts(chunk["ranges"].value_lengths().to_numpy())
        ends = np.minimum(ends, np.diff(offsets)[text_idx])
        range_idx, segment_idx = expand_counts(
            np.maximum((ends - starts - length) // _SEGMENT_BYTES + 1, 0)
        )
        text_idx = text_idx[range_idx]
        starts = starts[range_idx] + segment_idx * _SEGMENT_BYTES
        ends = np.minimum(ends[range_idx], starts + _SEGMENT_BYTES + length - 1)
        segments = slice_byte_ranges(
            data, offsets[text_idx] + starts, offsets[text_idx] + ends
        )
        yield pa.record_batch(
            {"owner": chunk["owner"].take(text_idx), "offset": starts, "text": segments}
        )


def _find_repeated_ranges(
    segments: DataFrame, parser: Parser, anchor_bytes: list[int], shard_bytes: int
) -> DataFrame:
    """Return ``owner, start, end`` for the maximal ranges covered by repeated substrings in the segments."""
    schema = f"owner {segments.schema['owner'].dataType.simpleString()}, offset long, anchor long, text binary"
    pieces = segments.mapInArrow(
        partial(_split_by_anchor, parser.length, anchor_bytes[0]), schema
    )
    pieces = pieces.withColumn("piece", _digest("text"))
    piece_counts = materialize(
        pieces.groupBy("piece", "anchor", "text").agg(count("*").alias("copies"))
    )
    span_dfs = [
        piece_counts.filter("copies > 1").selectExpr(
            "piece", "0L AS start", "bigint(length(text)) AS end"
        )
    ]

    # A duplicate piece is repeated in full, so anchors with only duplicate pieces need no sorting.
    anchor_stats = piece_counts.groupBy("anchor").agg(
        expr("sum(length(text)) AS load"), expr("min(copies) AS fewest")
    )
    is_skewed = lit(len(anchor_bytes) > 1) & (col("load") > 2 * shard_bytes)
    anchor_stats = materialize(
        anchor_stats.filter("fewest = 1").select(
            "anchor", "load", is_skewed.alias("crowded")
        )
    )
    bytes_by_skew = dict(anchor_stats.groupBy("crowded").sum("load").collect())
    candidates = join_skewed(piece_counts, anchor_stats, "anchor")

    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(parser, shard)

    if False in bytes_by_skew:
        shard_id = pmod(
            xxhash64("anchor"), lit(bytes_by_skew[False] // shard_bytes + 1)
        ).alias("shard")
        shards = deal_out(
            candidates.filter("NOT crowded").select(shard_id, "piece", "text"), "shard"
        ).groupBy("shard")
        span_dfs.append(
            shards.applyInArrow(process_shard, "piece binary, start long, end long")
        )
    if True in bytes_by_skew:
        skewed_pieces = deal_out(
            candidates.filter("crowded").selectExpr(
                "piece AS owner", "0L AS offset", "text"
            ),
            "owner",
        )
        span_dfs.append(
            _find_repeated_ranges(
                materialize(skewed_pieces), parser, anchor_bytes[1:], shard_bytes
            )
        )

    spans = materialize(reduce(DataFrame.union, span_dfs))
    occurrences = join_skewed(
        pieces.select("owner", "offset", "piece"),
        spans,
        "piece",
        counted=piece_counts,
        weight="copies",
    )
    return _merge_overlapping_ranges(
        occurrences.selectExpr(
            "owner", "offset + start AS start", "offset + end AS end"
        )
    )


def _digest(column: str) -> Column:
    return substring(unhex(sha2(column, 256)), 1, 16)


def _split_by_anchor(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one piece per run of suffixes sharing an anchor, including ``length`` bytes of the last suffix."""
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        hashes = mix64(rolling_hashes(data.astype(np.uint64) + 1, anchor_bytes))
        text_idx, positions = expand_counts(np.diff(offsets) - length + 1)
        anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)[
            offsets[text_idx] + positions
        ]
        run_starts = np.flatnonzero(
            (positions % _SUFFIXES_PER_PIECE == 0) | (anchors != np.roll(anchors, 1))
        )
        sizes = np.diff(run_starts, append=len(anchors)) + length - 1
        for batch_start in range(0, len(run_starts), _SUFFIXES_PER_PIECE):
            batch_slice = slice(batch_start, batch_start + _SUFFIXES_PER_PIECE)
            row_idx = text_idx[run_starts[batch_slice]]
            starts = positions[run_starts[batch_slice]]
            yield pa.record_batch(
                {
                    "owner": chunk["owner"].take(row_idx),
                    "offset": chunk["offset"].to_numpy()[row_idx] + starts,
                    "anchor": anchors[run_starts[batch_slice]].view(np.int64),
                    "text": slice_byte_ranges(
                        data,
                        offsets[row_idx] + starts,
                        offsets[row_idx] + starts + sizes[batch_slice],
                    ),
                }
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_shard_repeats(parser: Parser, shard: pa.Table) -> pa.Table:
    """Return the range covered by each run of repeated substrings, relative to its piece."""
    data, offsets = flatten_bytes(shard["text"])
    starts = parser.repeated_starts(data, offsets)
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = (np.diff(piece_idx, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > parser.length
    )
    local_starts = starts - offsets[piece_idx]
    ends = local_starts[np.roll(is_run_start, -1)] + parser.length
    return pa.table(
        {
            "piece": shard["piece"].take(piece_idx[is_run_start]),
            "start": local_starts[is_run_start],
            "end": ends,
        }
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges for each ``owner``."""
    window = Window.partitionBy("owner").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = ranges.withColumn("opens", col("start") > previous_max_end).withColumn(
        "run", count_if("opens").over(window)
    )
    return (
        ranges.groupBy("owner", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def clean_text(text: bytes, span_starts: list[int], span_ends: list[int]) -> bytes:
        return b"".join(
            text[start:end]
            for start, end in zip([0, *span_ends], [*span_starts, len(text)])
        )

    return pa.array(
        map(
            clean_text,
            (text.as_py() for text in texts),
            starts.to_pylist(),
            ends.to_pylist(),
        ),
        pa.binary(),
    )
