"""The unit of work of every vector join."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import factorize_columns
from nearwise.kernels.spaces import DistanceMeasure
from nearwise.kernels.vectors import DenseRows, SparseRows, decode


@dataclass(frozen=True)
class Tile:
    """A bounded block of queries and a bounded block of table rows, matched on the join keys in ``on``."""

    queries: pa.Table
    rows: pa.Table
    on: tuple[str, ...] = ()
    _decoded: dict = field(default_factory=dict, init=False)

    def vectors(
        self, measure: DistanceMeasure
    ) -> tuple[DenseRows, DenseRows] | tuple[SparseRows, SparseRows]:
        """Return the decoded query and row vectors, cached across measures that use the same columns."""
        query_column, row_column = cache_key = (
            measure.query_column,
            measure.column.name,
        )
        if cache_key not in self._decoded:
            sides = (self.queries[query_column], self.rows[row_column])
            self._decoded[cache_key] = tuple(
                decode(values, measure.column) for values in sides
            )
        return self._decoded[cache_key]

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Group ids for the queries and rows, equal where their join keys match. As in SQL, nulls never match."""
        group_ids = np.zeros(len(self.queries) + len(self.rows), np.int64)
        for join_key in self.on:
            query_codes, row_codes = factorize_columns(
                self.queries[join_key], self.rows[join_key]
            )
            codes = np.r_[query_codes, np.where(row_codes < 0, -2, row_codes)]
            group_ids = np.unique(
                group_ids * (len(group_ids) + 2) + codes, return_inverse=True
            )[1]
        return group_ids[: len(self.queries)], group_ids[len(self.queries) :]
