"""Nearest-neighbor search within a single tile.

The search has three steps: screen all pairs using cheap estimates, compute exact distances for
the few remaining candidates, and rank those that meet the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.columns import COSINE, L1
from nearwise.kernels.arrays import (
    coalesce_batches,
    indices_sorted_by_group,
    is_not_null,
    iter_matching_slices,
    position_in_run,
    run_starts,
    iter_chunks,
)
from nearwise.kernels.exclusions import Exclusion
from nearwise.kernels.spaces import DenseSpace, DistanceMeasure, rounded
from nearwise.kernels.tile import Tile
from nearwise.kernels.vectors import DenseRows, SparseRows

_PAIRS_PER_BATCH = 1 << 16
_PAIRS_PER_MERGE = _SCORES_PER_CELL_SLAB = 1 << 19
_LEAST_LANES = 32
_LANES_PER_PLACE = 4
_NARROWEST_LANE = 12
# Minimum rows per lane (chunk of rows) and queries that justify a separate matrix multiplication per lane.
_LEAST_LANE_ROWS, _LEAST_LANE_QUERIES = 128, 1024
_SCORES_PER_SLAB = 1 << 22
_SCORES_PER_LANE = 1 << 19
_SCORES_PER_RESCAN = 1 << 21
# Exceeds any distance between single-precision vectors, but can be squared without overflow.
_MAX_BOUND = 1e150


@dataclass(frozen=True)
class RankingSpec:
    """Specifies the results a vector join returns for each query.

    Attributes:
        measures: Available distance measures, by name. If there are several, the query column
            ``measure_by`` selects one per query.
        query_key: The columns that identify a query.
        key: The column that identifies a table row. Ties are broken by ascending key.
        query_outputs, table_outputs: The columns from each side to include in the result.
        limit, offset, max_distance, min_similarity: Each is a constant or a query column name.
            Without a limit, the result has no ``rank``.
        exclude: Rules that exclude rows from a query's results.
        one_per: A table column to deduplicate on. Only the nearest row per value is ranked.
        keep_undefined: Also rank rows with an undefined distance: NaN (cosine with a zero vector)
            after all numbers, then null (no usable stored vector). Thresholds still drop them.
        keep_unmatched: Emit one null-padded row for each query with no results.
        also: Additional distances to report for the returned pairs, by output column name.
        visits: The query column listing cells to probe, and the table column with each row's cell.
            A query searches only those cells. Requires dense vectors, a limit and no ``one_per``.
    """

    measures: Mapping[str, DistanceMeasure]
    query_key: tuple[str, ...]
    key: str
    query_outputs: tuple[str, ...]
    table_outputs: tuple[str, ...]
    measure_by: str | None = None
    limit: int | str | None = None
    offset: int | str = 0
    max_distance: float | str | None = None
    min_similarity: float | str | None = None
    exclude: tuple[Exclusion, ...] = ()
    one_per: str | None = None
    keep_undefined: bool = False
    keep_unmatched: bool = False
    also: Mapping[str, DistanceMeasure] = field(default_factory=dict)
    visits: tuple[str, str] | None = None

    @property
    def tie_break(self) -> tuple[str, ...]:
        return (
            (self.key,)
            if self.one_per in (None, self.key)
            else (self.one_per, self.key)
        )


def rank_tile(ranking: RankingSpec, tile: Tile) -> Iterator[pa.Table]:
    """Yield each query's results among the tile's rows, without applying the offset."""
    unmatched = np.ones(len(tile.queries), bool)
    for name, measure in ranking.measures.items():
        query_mask = np.ones(len(tile.queries), bool)
        if ranking.measure_by:
            query_mask = (
                pc.equal(tile.queries[ranking.measure_by], name)
                .fill_null(False)
                .to_numpy()
            )
        if not query_mask.any() or not len(tile.rows):
            continue
        for hits in (_CellSearch if ranking.visits else _TileSearch)(
            ranking, measure, tile, query_mask
        ).hits():
            unmatched[hits["query"].to_numpy()] = False
            for start in range(0, len(hits), _PAIRS_PER_BATCH):
                yield _with_output_columns(
                    hits.slice(start, _PAIRS_PER_BATCH), ranking, tile
                )
    if ranking.keep_unmatched and unmatched.any():
        yield tile.queries.select(ranking.query_outputs).filter(unmatched)


def _with_output_columns(hits: pa.Table, ranking: RankingSpec, tile: Tile) -> pa.Table:
    columns = {
        name: tile.queries[name].take(hits["query"]) for name in ranking.query_outputs
    }
    columns |= {
        name: tile.rows[name].take(hits["row"]) for name in ranking.table_outputs
    }
    for name, measure in ranking.also.items():
        (unique_queries, query), (unique_rows, row) = (
            np.unique(hits[side], return_inverse=True) for side in ("query", "row")
        )
        left, right = tile.vectors(measure)
        columns[name] = rounded(
            measure.space(left.take(unique_queries), right.take(unique_rows)).distance(
                query, row
            )
        )
    return pa.table(columns | {"distance": hits["distance"], "rank": hits["rank"]})


def _lane_width(num_rows: int, top_k: np.ndarray) -> int:
    return max(
        1, num_rows // (_LEAST_LANES + _LANES_PER_PLACE * int(top_k.max(initial=0)))
    )


class _Queries:
    """The active queries, sorted by group. Unset options are represented as NaN."""

    def __init__(self, ranking: RankingSpec, tile: Tile, query_mask: np.ndarray):
        self.positions = indices_sorted_by_group(query_mask, tile.groups[0])
        self.groups = tile.groups[0][self.positions]
        self.places = self._option(tile, ranking.limit) + self._option(
            tile, ranking.offset
        )
        self.max_distance = self._option(tile, ranking.max_distance)
        self.min_similarity = self._option(tile, ranking.min_similarity)

    def radius(self) -> np.ndarray:
        """Return the search radius implied by each query's thresholds."""
        radius = np.fmin(self.max_distance, 1 - self.min_similarity)
        return np.nan_to_num(
            radius.clip(-_MAX_BOUND, _MAX_BOUND), nan=np.inf, posinf=np.inf
        )

    def accept(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        max_distance = self.max_distance[query]
        min_similarity = self.min_similarity[query]
        return (np.isnan(max_distance) | (distances < max_distance)) & (
            np.isnan(min_similarity) | (rounded(1 - distances) >= min_similarity)
        )

    def _option(self, tile: Tile, option: float | str | None) -> np.ndarray:
        if isinstance(option, str):
            values = tile.queries[option].take(self.positions).cast(pa.float64())
        else:
            values = pa.chunked_array(
                [pa.repeat(pa.scalar(option, pa.float64()), len(self.positions))]
            )
        # As in SQL, an explicit NaN value compares greater than any number.
        return np.where(is_not_null(values), np.fmin(values.to_numpy(), np.inf), np.nan)


class _Rows:
    """The searchable rows, sorted by group with duplicate vectors adjacent.

    Attributes:
        contenders: Deduplication group ID for each row; None unless ``one_per`` is set.
        copies: Run ID shared by adjacent rows that are guaranteed to tie.
        precedence: Tie-break order, with lower values ranked first.
    """

    def __init__(
        self, ranking: RankingSpec, tile: Tile, vectors: DenseRows | SparseRows
    ):
        key_order = pc.sort_indices(
            tile.rows, [(name, "ascending") for name in ranking.tie_break]
        )
        precedence = np.argsort(key_order.to_numpy())
        dedup_ids = np.zeros(len(tile.rows), np.int64)
        if ranking.one_per:
            dedup_ids = (
                pc.rank(tile.rows[ranking.one_per], tiebreaker="dense")
                .to_numpy()
                .astype(np.int64)
            )
        cells = [tile.rows[ranking.visits[1]].to_numpy()] if ranking.visits else []
        run_keys = (
            np.where(vectors.usable, vectors.copy_codes, -1),
            dedup_ids,
            *cells,
            tile.groups[1],
        )
        order = np.lexsort((precedence, *run_keys))

        self.positions = order[vectors.usable[order] | ranking.keep_undefined]
        self.groups = tile.groups[1][self.positions]
        self.contenders = dedup_ids[self.positions] if ranking.one_per else None
        self.copies = np.cumsum(run_starts(*(key[self.positions] for key in run_keys)))
        self.precedence = precedence[self.positions]
        self.lack_vector = ~vectors.usable[self.positions]


class _Pairs(NamedTuple):
    """Pairs of indices into ``_Queries`` and ``_Rows``, each with its estimated score or exact distance."""

    query: np.ndarray
    row: np.ndarray
    value: np.ndarray

    def take(self, selection: np.ndarray) -> _Pairs:
        return _Pairs(self.query[selection], self.row[selection], self.value[selection])


class _TileSearch:
    """Searches one tile using a single distance measure."""

    def __init__(
        self,
        ranking: RankingSpec,
        measure: DistanceMeasure,
        tile: Tile,
        query_mask: np.ndarray,
    ):
        left, right = tile.vectors(measure)
        self.queries = _Queries(ranking, tile, query_mask & left.usable)
        self.rows = _Rows(ranking, tile, right)
        self.space = measure.space(
            left.take(self.queries.positions), right.take(self.rows.positions)
        )
        self.ceilings = self.space.score(self.queries.radius())
        self.limited = ranking.limit is not None

        # A score of inf passes screening only if the query has too few other candidates; NaN never passes.
        self.undefined_score = np.inf if ranking.keep_undefined else np.nan
        self.undefined_queries = (self.space.left_lengths == 0) & (
            measure.metric == COSINE
        )
        self.undefined_rows = (self.space.right_lengths == 0) & (
            measure.metric == COSINE
        ) | self.rows.lack_vector

        # When a rule excludes few rows, it is cheaper to over-fetch and apply it after screening.
        self.spares = sum(rule.at_most or 0 for rule in ranking.exclude)
        self.early_tests, self.late_tests = [], []
        for rule in ranking.exclude:
            predicates = (
                self.early_tests
                if self.limited and rule.at_most is None
                else self.late_tests
            )
            predicates.append(rule.bind(tile.queries, tile.rows))

    def hits(self) -> Iterator[pa.Table]:
        """Yield tables of ``query`` and ``row`` indices into the tile, with ``distance`` and ``rank``."""
        for pairs in self._results():
            yield pa.table(
                {
                    "query": self.queries.positions[pairs.query],
                    "row": self.rows.positions[pairs.row],
                    "distance": pa.array(
                        pairs.value, mask=self.rows.lack_vector[pairs.row]
                    ),
                    "rank": position_in_run(pairs.query) + 1,
                }
            )

    def _results(self) -> Iterator[_Pairs]:
        for columns in coalesce_batches(self._screen_groups(), _PAIRS_PER_BATCH):
            pairs = self._measure(_Pairs(*columns))
            yield self._rank(pairs) if self.limited else pairs

    def _screen_groups(self) -> Iterator[_Pairs]:
        """Yield candidate pairs ordered by query and row. A query is never split across batches."""
        uses_matmul = isinstance(self.space, DenseSpace) and self.space.metric != L1
        supports_lanes = (
            self.limited
            and uses_matmul
            and self.rows.contenders is None
            and not self.early_tests
        )
        total_pairs = len(self.queries.groups) * len(self.rows.groups)
        for group, rows in iter_matching_slices(
            self.queries.groups, self.rows.groups, total_pairs
        ):
            num_rows = rows.stop - rows.start
            lane_eligible = (
                supports_lanes and group.stop - group.start >= _LEAST_LANE_QUERIES
            )
            if (
                lane_eligible
                and (
                    width := _lane_width(
                        num_rows, self.queries.places[group] + self.spares
                    )
                )
                >= _LEAST_LANE_ROWS
            ):
                for queries in iter_chunks(group, _SCORES_PER_LANE // width):
                    yield from self._screen_by_lane(queries, rows, width)
            else:
                yield from (
                    self._screen(queries, rows)
                    for queries in iter_chunks(group, _SCORES_PER_SLAB // num_rows)
                )

    def _scores(self, queries: slice | np.ndarray, rows: slice) -> np.ndarray:
        scores = self.space.estimate(queries, rows)
        scores[:, self.undefined_rows[rows]] = self.undefined_score
        scores[self.undefined_queries[queries]] = self.undefined_score
        for is_excluded in self.early_tests:
            np.putmask(
                scores,
                is_excluded(
                    self.queries.positions[queries, None],
                    self.rows.positions[None, rows],
                ),
                np.nan,
            )
        return scores

    def _screen(self, queries: slice, rows: slice) -> _Pairs:
        """Return the candidate pairs for one chunk of queries."""
        scores = self._scores(queries, rows)
        bounds = self.ceilings[queries]
        if self.limited:
            bounds = np.fmin(
                bounds,
                self._last_place(
                    scores, self.queries.places[queries] + self.spares, rows
                ),
            )
        query, row = self.space.within(queries, scores, bounds)
        return _Pairs(query + queries.start, row + rows.start, scores[query, row])

    def _screen_by_lane(
        self, queries: slice, rows: slice, width: int
    ) -> Iterator[_Pairs]:
        """Like ``_screen``, but process one lane of rows at a time to keep the scores in the CPU cache.

        Only each lane's minimum is kept. The few lanes within a query's bound are rescored to recover their pairs.
        """
        lanes = list(iter_chunks(rows, width))
        lane_minima = np.column_stack(
            [np.fmin.reduce(self._scores(queries, lane), axis=1) for lane in lanes]
        )
        top_k_bounds = self._last_place(
            lane_minima, self.queries.places[queries] + self.spares, rows
        )
        bounds = np.fmin(self.ceilings[queries], top_k_bounds)
        needs_rescan = np.zeros(lane_minima.shape, bool)
        needs_rescan[self.space.within(queries, lane_minima, bounds)] = True

        def rescan(local_indices: np.ndarray, lane: slice) -> _Pairs:
            query_indices = local_indices + queries.start
            scores = self._scores(query_indices, lane)
            query, row = self.space.within(query_indices, scores, bounds[local_indices])
            return _Pairs(query_indices[query], row + lane.start, scores[query, row])

        # Batch the rescans, since ties can put every lane within a query's bound.
        batch_ids = np.cumsum(needs_rescan.sum(axis=1)) * width // _SCORES_PER_RESCAN
        for batch in np.split(
            np.arange(len(lane_minima)), np.flatnonzero(run_starts(batch_ids))[1:]
        ):
            lane_pairs = (
                rescan(batch[needs_rescan[batch, lane_index]], lane)
                for lane_index, lane in enumerate(lanes)
            )
            pairs = _Pairs(*map(np.concatenate, zip(*lane_pairs)))
            yield pairs.take(np.argsort(pairs.query, kind="stable"))

    def _last_place(
        self, scores: np.ndarray, top_k: np.ndarray, rows: slice
    ) -> np.ndarray:
        """Return an upper bound on each query's k-th best score, counting each ``one_per`` group once.

        The rows are split into lanes, and only the lane minima are sorted. With several lanes per
        requested result, the bound is nearly as tight as a full sort would give, and far cheaper.
        """
        if self.rows.contenders is None:
            starts = np.arange(scores.shape[1])
        else:
            starts = np.flatnonzero(run_starts(self.rows.contenders[rows]))
        lane_starts = starts[:: _lane_width(len(starts), top_k)]
        if self.rows.contenders is not None or scores.shape[1] >= _NARROWEST_LANE * len(
            lane_starts
        ):
            scores = np.fmin.reduceat(scores, lane_starts, axis=1)
        sorted_scores = np.sort(scores, axis=1)
        count = scores.shape[1]
        return np.where(
            top_k > count,
            np.inf,
            sorted_scores[
                np.arange(len(sorted_scores)), top_k.clip(1, count).astype(np.intp) - 1
            ],
        )

    def _measure(self, pairs: _Pairs) -> _Pairs:
        """Return the candidate pairs that pass the exclusion rules and thresholds, with exact distances."""
        for is_excluded in self.late_tests:
            pairs = pairs.take(
                ~is_excluded(
                    self.queries.positions[pairs.query], self.rows.positions[pairs.row]
                )
            )
        if self.limited:
            # Duplicate vectors tie, so only the first k of them can be in the top k.
            duplicate_rank = position_in_run(pairs.query, self.rows.copies[pairs.row])
            pairs = pairs.take(duplicate_rank < self.queries.places[pairs.query])
        query, row, estimates = pairs
        distances = rounded(
            estimates
            if self.space.estimates_are_exact
            else self.space.distance(query, row)
        )
        distances[self.undefined_queries[query] | self.undefined_rows[row]] = np.nan
        return _Pairs(query, row, distances).take(self.queries.accept(query, distances))

    def _rank(self, pairs: _Pairs) -> _Pairs:
        """Return each query's top-k pairs, ordered by distance, then NaN, then rows without a vector."""
        rows = self.rows
        sort_keys = (
            rows.precedence[pairs.row],
            pairs.value,
            rows.lack_vector[pairs.row],
            pairs.query,
        )
        pairs = pairs.take(np.lexsort(sort_keys))
        if rows.contenders is not None:
            dedup_keys = (
                pairs.query * (rows.contenders.max() + 1) + rows.contenders[pairs.row]
            )
            pairs = pairs.take(np.sort(np.unique(dedup_keys, return_index=True)[1]))
        return pairs.take(
            position_in_run(pairs.query) < self.queries.places[pairs.query]
        )


class _CellSearch(_TileSearch):
    """Searches one cell at a time, using each query's best scores so far to prune later candidates."""

    def __init__(
        self,
        ranking: RankingSpec,
        measure: DistanceMeasure,
        tile: Tile,
        query_mask: np.ndarray,
    ):
        super().__init__(ranking, measure, tile, query_mask)
        self.visited = (
            tile.queries[ranking.visits[0]]
            .take(self.queries.positions)
            .combine_chunks()
        )
        self.cells = tile.rows[ranking.visits[1]].to_numpy()[self.rows.positions]
        self.bounds = self.ceilings.copy()
        self.depth = max(1, int(self.queries.places.max(initial=0)) + self.spares)

    def _results(self) -> Iterator[_Pairs]:
        total_pairs = len(self.queries.groups) * len(self.rows.groups)
        for group, rows in iter_matching_slices(
            self.queries.groups, self.rows.groups, total_pairs
        ):
            for queries in iter_chunks(group, 2 * _PAIRS_PER_BATCH // self.depth):
                top_pairs = []
                for columns in coalesce_batches(
                    self._screen_cells(queries, rows), _PAIRS_PER_MERGE
                ):
                    pairs = _Pairs(*columns)
                    within_bounds, _ = self.space.within(
                        pairs.query, pairs.value[:, None], self.bounds[pairs.query]
                    )
                    exact_pairs = self._measure(pairs.take(within_bounds))
                    top_pairs = [
                        self._rank(
                            _Pairs(*map(np.concatenate, zip(*top_pairs, exact_pairs)))
                        )
                    ]
                yield from top_pairs

    def _screen_cells(self, queries: slice, rows: slice) -> Iterator[_Pairs]:
        """Yield each cell's candidate pairs, using the bounds known when that cell is scanned."""
        probe_lists = self.visited[queries]
        cells = probe_lists.flatten().to_numpy()
        order = np.argsort(cells, kind="stable")
        probe_queries = np.repeat(
            np.arange(len(probe_lists)), probe_lists.value_lengths().to_numpy()
        )[order]
        top_scores = np.full(
            (len(probe_lists), min(self.depth, rows.stop - rows.start + 1)), np.inf
        )
        for chunk, cell in iter_matching_slices(
            cells[order], self.cells[rows], _SCORES_PER_CELL_SLAB
        ):
            local_indices = probe_queries[chunk]
            cell = slice(rows.start + cell.start, rows.start + cell.stop)
            query_indices = local_indices + queries.start
            scores = lane_minima = self._scores(query_indices, cell)
            num_lanes = _LANES_PER_PLACE * self.depth
            if width := scores.shape[1] // num_lanes:
                lane_minima = np.fmin.reduce(
                    scores[:, : width * num_lanes].reshape(
                        len(local_indices), width, num_lanes
                    ),
                    axis=1,
                )
            top_scores[local_indices] = np.sort(
                np.hstack([top_scores[local_indices], lane_minima]), axis=1
            )[:, : top_scores.shape[1]]
            self.bounds[query_indices] = np.fmin(
                self.bounds[query_indices], top_scores[local_indices, -1]
            )
            query, row = self.space.within(
                query_indices, scores, self.bounds[query_indices]
            )
            yield _Pairs(query_indices[query], row + cell.start, scores[query, row])
