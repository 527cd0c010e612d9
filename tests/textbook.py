"""Naive reference implementations of isolation forest, k-means and silhouette scores, independent of the library."""

import math

import numpy as np

from claimsift.operators.features import FEATURES


def collect_matrix(df, columns=FEATURES) -> np.ndarray:
    """Collect the given columns into a matrix with one row per record, sorted by record_id."""
    table = df.toArrow().sort_by("record_id")
    return np.column_stack([table[column].to_numpy() for column in columns]).astype(
        float
    )


def average_path_length(n: int) -> float:
    return (
        2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
        if n > 2
        else float(n == 2)
    )


def isolation_forest_scores(points: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            split_node(
                sample[op(sample[:, feature], threshold)],
                indices[op(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(100):
        split_node(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / 100 / average_path_length(sample_size))


def rank_correlation(x: np.ndarray, y: np.ndarray) -> float:
    return np.corrcoef(x.argsort().argsort(), y.argsort().argsort())[0, 1]


def find_nearest_centroids(
    points: np.ndarray, centroids
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def update_centroids(points: np.ndarray, centroids) -> np.ndarray:
    labels = find_nearest_centroids(points, centroids)[0]
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            sq_distances = find_nearest_centroids(points, centroids)[1]
            centroids.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        while not np.allclose(
            new_centroids := update_centroids(points, centroids), centroids
        ):
            centroids = new_centroids
        inertias.append(find_nearest_centroids(points, centroids)[1].sum())
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    sq_norms = (points**2).sum(axis=1)
    distance_sums = np.vstack(
        [
            np.sqrt(
                np.abs(sq_norms[batch, None] + sq_norms - 2 * points[batch] @ points.T)
            )
            @ membership.astype(float)
            for batch in np.array_split(np.arange(len(points)), len(points) // 200 + 1)
        ]
    )
    own_cluster_size = membership @ membership.sum(axis=0)
    intra_dist = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter_dist = np.where(
        membership, np.inf, distance_sums / membership.sum(axis=0)
    ).min(axis=1)
    return np.where(
        own_cluster_size > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )
