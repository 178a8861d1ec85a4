"""Sample-based estimates for deciding whether to use cell pruning and for sizing passes. They do not affect results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from nearwise.plans.cells import DETOUR, CellTree, Reach
from nearwise.plans.sizing import collect_or_materialize

_TRIAL_ROWS = 256
_ROUTED_ROWS = 4096


def sample_trial_rows(table: DataFrame, row_bytes: int) -> DataFrame:
    fraction = min(1.0, _TRIAL_ROWS / max(1, table.count()))
    return collect_or_materialize(table.sample(fraction=fraction, seed=0), row_bytes)


def estimate_visited_fraction(
    tree: CellTree, sample: DataFrame, radius_col: str
) -> float:
    """Estimate the fraction of cells in a sampled row's group that lie within the distance in ``radius_col``."""
    all_routes = tree.route(sample, Reach(math.inf, math.inf, radius_col))
    return all_routes.selectExpr(f"coalesce(avg(int({DETOUR} <= 1)), 1)").first()[0]


def estimate_packs_per_row(
    tree: CellTree, table: DataFrame, num_rows: int, reach: Reach
) -> float:
    """Estimate the average number of cell packs visited per row in a table of ``num_rows`` rows."""
    fraction = min(1.0, _ROUTED_ROWS / max(1, num_rows))
    return tree.route(
        table.sample(fraction=fraction, seed=0), reach, by_pack=True
    ).count() / max(1, fraction * num_rows)
