"""Rules that exclude table rows from a query's results.

``bind`` returns a predicate on query and row indices, which NumPy broadcasts over pairs.
``at_most`` is the maximum number of rows the rule can exclude per query, or None if unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.kernels.arrays import is_not_null, factorize_columns

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ExcludeSelf:
    """Excludes the table row whose unique ``key`` equals the query's ``query_column``."""

    query_column: str
    key: str
    at_most = 1

    def bind(self, queries: pa.Table, rows: pa.Table) -> PairPredicate:
        query_codes, row_codes = factorize_columns(
            queries[self.query_column], rows[self.key]
        )
        return lambda query, row: query_codes[query] == row_codes[row]


@dataclass(frozen=True)
class ExcludeKeysUpTo:
    """Excludes rows whose ``key`` is at most the query's ``query_column``, unless that value is null."""

    query_column: str
    key: str
    at_most = None

    def bind(self, queries: pa.Table, rows: pa.Table) -> PairPredicate:
        query_keys = queries[self.query_column]
        combined = pa.chunked_array(
            query_keys.chunks + rows[self.key].chunks, query_keys.type
        )
        ranks = pc.rank(combined, tiebreaker="dense").to_numpy()
        lower_bounds = ranks[: len(query_keys)] * is_not_null(query_keys)
        row_ranks = ranks[len(query_keys) :]
        return lambda query, row: row_ranks[row] <= lower_bounds[query]


@dataclass(frozen=True)
class ExcludeUnflagged:
    """Excludes rows whose ``flag`` is false or null when the query's ``demand`` is true."""

    demand: str
    flag: str
    at_most = None

    def bind(self, queries: pa.Table, rows: pa.Table) -> PairPredicate:
        requires_flag = queries[self.demand].fill_null(False).to_numpy()
        unflagged = ~rows[self.flag].fill_null(False).to_numpy()
        return lambda query, row: requires_flag[query] & unflagged[row]


@dataclass(frozen=True)
class ExcludeMatchingRecord:
    """Excludes rows unless they differ from the query's record in at least one field.

    ``fields`` maps query columns to table columns. As in SQL, a null never counts as a difference.
    """

    fields: Mapping[str, str]
    at_most = None

    def bind(self, queries: pa.Table, rows: pa.Table) -> PairPredicate:
        codes = [
            factorize_columns(queries[query_col], rows[table_col])
            for query_col, table_col in self.fields.items()
        ]

        def matches(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            differs = np.False_
            for query_codes, row_codes in codes:
                query_codes = query_codes[query]
                row_codes = row_codes[row]
                differs = differs | (
                    (query_codes != row_codes) & (query_codes >= 0) & (row_codes >= 0)
                )
            return ~differs

        return matches


@dataclass(frozen=True)
class ExcludeListedKeys:
    """Excludes rows whose unique ``key`` is in the query's ``query_column`` array."""

    query_column: str
    key: str
    at_most = None

    def bind(self, queries: pa.Table, rows: pa.Table) -> PairPredicate:
        key_lists = queries[self.query_column].combine_chunks()
        keys = rows[self.key].combine_chunks()

        def is_listed(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            (unique_queries, query), (unique_rows, row) = (
                np.unique(side, return_inverse=True) for side in (query, row)
            )
            query_lists = key_lists.take(unique_queries)
            positions = (
                pc.index_in(query_lists.flatten(), keys.take(unique_rows))
                .fill_null(-1)
                .to_numpy()
            )
            # Keys missing from the candidate rows get index -1, which maps to an extra sentinel column.
            excluded = np.zeros((len(unique_queries), len(unique_rows) + 1), bool)
            excluded[query_lists.value_parent_indices().to_numpy(), positions] = True
            return excluded[query, row]

        return is_listed


@dataclass(frozen=True)
class ExcludeOutsidePeriod:
    """Excludes rows whose ``[begin, end)`` does not contain the query's ``instant``. Null bounds are unbounded."""

    instant: str
    begin: str
    end: str
    at_most = None

    def bind(self, queries: pa.Table, rows: pa.Table) -> PairPredicate:
        limits = np.iinfo(np.int64)
        query_times, start_times, end_times = (
            times.cast(pa.int64()).fill_null(default).to_numpy()
            for times, default in (
                (queries[self.instant], 0),
                (rows[self.begin], limits.min),
                (rows[self.end], limits.max),
            )
        )
        return lambda query, row: (start_times[row] > query_times[query]) | (
            end_times[row] <= query_times[query]
        )


Exclusion = (
    ExcludeSelf
    | ExcludeKeysUpTo
    | ExcludeUnflagged
    | ExcludeMatchingRecord
    | ExcludeListedKeys
    | ExcludeOutsidePeriod
)
