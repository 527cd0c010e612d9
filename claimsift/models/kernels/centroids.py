"""Distances to centroids, per-cluster totals, and k-means on a small weighted set of points."""

import numpy as np

# Column indices in the output of ``cluster_totals``.
SIZE = 0
SQUARED_DISTANCES = 1
DISTANCES = 2
FEATURE_SUMS = slice(3, None)


def squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each centroid (one per row) to each point (one per column)."""
    distances = (-2 * centroids) @ points
    distances += np.einsum("ij,ij->i", centroids, centroids)[:, np.newaxis]
    distances += np.einsum("ij,ij->j", points, points)
    return np.maximum(distances, 0, out=distances)


def assign_to_centroids(
    centroids: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-hot mask of each point's nearest centroid (the first on ties) and the squared distance to it."""
    sq_distances = squared_distances(centroids, points)
    min_sq_distances = sq_distances.min(axis=0)
    is_member = sq_distances == min_sq_distances
    if np.count_nonzero(is_member) > points.shape[1]:
        is_member &= is_member.cumsum(axis=0) == 1
    return is_member, min_sq_distances


def cluster_totals(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return one row of partial aggregates per centroid, which can be summed across batches."""
    is_member, sq_distances = assign_to_centroids(centroids, points)
    membership = is_member.astype(np.float64)
    # Recompute distances that are tiny relative to the centroid's norm, where the matrix product loses precision.
    imprecise_indices = np.flatnonzero(
        sq_distances < 1e-6 * ((centroids**2).sum(axis=1) @ membership)
    )
    sq_distances[imprecise_indices] = (
        (points[:, imprecise_indices] - centroids.T @ membership[:, imprecise_indices])
        ** 2
    ).sum(axis=0)
    return np.column_stack(
        [
            membership.sum(axis=1),
            membership @ sq_distances,
            membership @ np.sqrt(sq_distances),
            membership @ points.T,
        ]
    )


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit ``k`` centroids from one random initialization; fewer only if there are fewer distinct points."""
    centroids = _kmeans_plus_plus(points, weights, k, rng)
    inertia = np.inf
    while True:
        is_member, sq_distances = assign_to_centroids(centroids, points)
        inertia, previous_inertia = sq_distances @ weights, inertia
        if not inertia < previous_inertia * (1 - 1e-5):
            return centroids
        member_weights = is_member * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        farthest_point = points[:, sq_distances.argmax()]
        centroids = np.where(
            sizes > 0,
            member_weights @ points.T / np.where(sizes > 0, sizes, 1),
            farthest_point,
        )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and keeps the one that minimizes inertia.
    """
    centroid_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_sq_distances = np.full(len(weights), np.inf)
    while len(centroid_indices) < k:
        min_sq_distances = np.minimum(
            min_sq_distances,
            ((points - points[:, centroid_indices[-1:]]) ** 2).sum(axis=0),
        )
        costs = min_sq_distances * weights
        if not costs.any():
            break
        candidates = rng.choice(len(weights), 2 + int(np.log(k)), p=costs / costs.sum())
        centroid_indices.append(
            candidates[
                (
                    np.minimum(
                        min_sq_distances,
                        squared_distances(points.T[candidates], points),
                    )
                    @ weights
                ).argmin()
            ]
        )
    return points.T[centroid_indices]
