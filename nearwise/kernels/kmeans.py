"""K-means kernels for one block of weighted points."""

from __future__ import annotations

import numpy as np

from nearwise.kernels.arrays import row_dot_products, iter_chunks, normalize_rows

# Fitting stops when an iteration reduces inertia (total squared distance) by less than this fraction.
_TOLERANCE = 1e-3
_SEED_TRIALS = 3
_DISTANCES_PER_CHUNK = 1 << 19


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_distances = points @ (-2 * centroids.T)
    sq_distances += row_dot_products(centroids, centroids)
    sq_distances += row_dot_products(points, points)[:, None]
    return sq_distances


def build_coreset(
    points: np.ndarray, weights: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize the points as at most ``max_size`` weighted means, independent of input order."""
    points, weights = _deduplicate_points(points, weights)
    if len(points) <= max_size:
        return points, weights
    means = points[
        np.random.default_rng(0).choice(len(points), max_size, replace=False)
    ]
    for _ in range(2):
        sums = compute_cluster_sums(
            points, _find_nearest_centroids(points, means)[0], max_size, weights
        )
        means = update_centroids(means, sums, spherical=False)
    return means[sums[:, -1] > 0], sums[sums[:, -1] > 0, -1]


def fit_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, *, spherical: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centroids and their weights.

    Returns fewer than ``num_clusters`` centroids only if there are too few distinct points.
    With ``spherical``, points and centroids are normalized to unit length. The result does not
    depend on input order, so a retried task learns the same centroids.
    """
    if spherical:
        points, weights = (
            normalize_rows(points[points.any(axis=1)]),
            weights[points.any(axis=1)],
        )
    points, weights = _deduplicate_points(points, weights)
    if not len(points):
        return points, weights
    centroids = points[_kmeans_plus_plus(points, weights, num_clusters)]
    previous_inertia = np.inf
    while True:
        labels, sq_distances = _find_nearest_centroids(points, centroids)
        sums = compute_cluster_sums(points, labels, len(centroids), weights)
        inertia = weights @ sq_distances.clip(0)
        centroids = update_centroids(centroids, sums, spherical=spherical)
        if not inertia < (1 - _TOLERANCE) * previous_inertia:
            return centroids, sums[:, -1]
        previous_inertia = inertia


def compute_cluster_sums(
    points: np.ndarray,
    labels: np.ndarray,
    num_clusters: int,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return one row per cluster: the weighted sum of its points, followed by their total weight."""
    terms = np.vstack([points.T, np.ones(len(points))]) * weights
    return np.column_stack(
        [np.bincount(labels, values, num_clusters) for values in terms]
    ).astype(np.float64)


def update_centroids(
    centroids: np.ndarray, sums: np.ndarray, *, spherical: bool
) -> np.ndarray:
    """Recompute centroids from ``compute_cluster_sums`` output. Those with no mean or direction are unchanged."""
    point_sums = sums[:, :-1]
    cluster_weights = sums[:, -1:]
    if spherical:
        return np.where(
            point_sums.any(axis=1, keepdims=True), normalize_rows(point_sums), centroids
        )
    return np.where(
        cluster_weights > 0, point_sums / np.maximum(cluster_weights, 1), centroids
    )


def _deduplicate_points(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = np.ascontiguousarray(points, np.float64)
    _, first_indices, codes = np.unique(
        points.view(f"V{8 * points.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    return points[first_indices], np.bincount(codes, weights, len(first_indices))


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.empty(len(points), np.intp)
    min_sq_distances = np.empty(len(points))
    for chunk in iter_chunks(
        slice(0, len(points)), _DISTANCES_PER_CHUNK // len(centroids)
    ):
        sq_distances = squared_distances(points[chunk], centroids)
        labels[chunk] = sq_distances.argmin(axis=1)
        min_sq_distances[chunk] = sq_distances[
            np.arange(len(sq_distances)), labels[chunk]
        ]
    return labels, min_sq_distances


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[int]:
    """Select seeds with greedy k-means++: sample candidates by weighted squared distance and keep the best."""
    rng = np.random.default_rng(0)
    sq_norms = row_dot_products(points, points)

    def compute_costs(indices: np.ndarray) -> np.ndarray:
        sq_distances = (
            sq_norms + sq_norms[indices, None] - 2 * points[indices] @ points.T
        )
        return np.where(sq_distances > 1e-12 * sq_norms, sq_distances * weights, 0)

    seeds = [0]
    costs = compute_costs(np.array([0]))[0]
    while len(seeds) < num_clusters and costs.any():
        candidates = rng.choice(len(points), _SEED_TRIALS, p=costs / costs.sum())
        candidate_costs = np.minimum(costs, compute_costs(candidates))
        best = candidate_costs.sum(axis=1).argmin()
        seeds.append(candidates[best])
        costs = candidate_costs[best]
    return seeds
