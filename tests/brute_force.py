"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from nearwise.columns import BIT, SPARSE, VectorColumn


def positions(vector, column: VectorColumn) -> dict[int, float] | None:
    """Return a vector's values keyed by index, or None if it is null or malformed."""
    if vector is None:
        return None
    if column.kind == BIT:
        is_valid = len(vector) == column.dimensions and set(vector) <= {"0", "1"}
        return dict(enumerate(map(int, vector))) if is_valid else None
    size, indices, weights = (
        vector
        if column.kind == SPARSE
        else (len(vector), range(1, len(vector) + 1), vector)
    )
    if size != column.dimensions or indices is None or weights is None:
        return None
    valid_indices = {
        index for index in indices if index is not None and 1 <= index <= size
    }
    finite_weights = [
        weight for weight in weights if weight is not None and math.isfinite(weight)
    ]
    return (
        dict(zip(indices, weights))
        if len(valid_indices) == len(indices) == len(weights) == len(finite_weights)
        else None
    )


def distance(metric: str, left, right, column: VectorColumn) -> float | None:
    a = positions(left, column)
    b = positions(right, column)
    return None if a is None or b is None else _rounded_distance(metric, a, b)


def nearest(
    query,
    rows: Iterable[tuple],
    column: VectorColumn,
    metric: str,
    *,
    undefined: bool = False,
) -> list[tuple]:
    """Rank ``(key, vector)`` rows as ``(key, rank, distance)``; ``undefined`` appends NaN, then null distances."""
    if positions(query, column) is None:
        return []
    distances = [(distance(metric, query, vector, column), key) for key, vector in rows]
    ranked = sorted(
        pair for pair in distances if pair[0] is not None and not math.isnan(pair[0])
    )
    if undefined:
        undefined_distances = [
            pair for pair in distances if pair[0] is None or math.isnan(pair[0])
        ]
        ranked += sorted(
            undefined_distances, key=lambda pair: (pair[0] is None, pair[1])
        )
    return [(key, rank, dist) for rank, (dist, key) in enumerate(ranked, 1)]


def find_close_pairs(
    rows: Iterable[tuple], column: VectorColumn, metric: str, threshold: float
) -> list[tuple]:
    valid_rows = sorted(
        (key, values)
        for key, vector in rows
        if (values := positions(vector, column)) is not None
    )
    distances = (
        (a, b, _rounded_distance(metric, left, right))
        for (a, left), (b, right) in combinations(valid_rows, 2)
    )
    return [pair for pair in distances if pair[2] < threshold]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return ``(node, smallest node in its component, component size)`` for each node."""
    neighbors = defaultdict(set)
    for a, b, *_ in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    components = {}
    for start in sorted(nodes):
        visited, frontier = set(), {start} - components.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        components |= {node: (node, start, len(visited)) for node in visited}
    return list(components.values())


def _rounded_distance(metric: str, a: dict, b: dict) -> float:
    pairs = [(a.get(index, 0), b.get(index, 0)) for index in a.keys() | b.keys()]
    if metric in ("l1", "hamming"):
        dist = math.fsum(abs(x - y) for x, y in pairs)
    elif metric == "l2":
        dist = math.hypot(*(x - y for x, y in pairs))
    else:
        dot = math.fsum(x * y for x, y in pairs)
        if metric == "innerProduct":
            dist = -dot
        elif metric == "jaccard":
            dist = 1 - dot / sum(x or y for x, y in pairs) if dot else 1.0
        elif norm_product := math.hypot(*a.values()) * math.hypot(*b.values()):
            dist = 1 - dot / norm_product
        else:
            return math.nan
    return math.copysign(math.floor(abs(dist) * 1e9 + 0.5), dist) / 1e9
