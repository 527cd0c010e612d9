"""Approximate silhouette scores using small panels of representative points instead of all rows in each cluster."""

import numpy as np

from claimsift.models.kernels.centroids import assign_to_centroids

# Rows are distributed across this many panels, so that the panels' sampling errors average out.
N_PANELS = 16


class ClusterRepresentatives:
    """Panels of representative points for one cluster, sampled systematically along its highest-variance feature.

    A distant outlier contributes almost equally to the mean distance from any row and to the mean distance from
    the centroid, which is known exactly. Adding the difference between that exact mean and a panel's estimate of it
    corrects for outliers that the panel misses or overweights.
    """

    def __init__(
        self,
        centroid: np.ndarray,
        size: int,
        mean_distance: float,
        sample: np.ndarray,
        panel_size: int,
    ):
        self.centroid, self.size = centroid, size
        sorted_sample = sample.T[
            np.argsort(sample[sample.var(axis=1).argmax()], kind="stable")
        ]
        panel_size = min(panel_size, len(sorted_sample))
        positions = (
            np.arange(panel_size)
            + (np.arange(N_PANELS)[:, np.newaxis] + 0.5) / N_PANELS
        )
        centered = (
            sorted_sample[(positions * len(sorted_sample) / panel_size).astype(int)]
            - centroid
        )
        sq_norms = (centered**2).sum(axis=2, keepdims=True)
        self._panels = np.concatenate(
            [-2 * centered, np.ones_like(sq_norms), sq_norms], axis=2, dtype=np.float32
        )
        self._corrections = mean_distance - np.sqrt(sq_norms).mean(axis=(1, 2))

    def mean_distances(
        self, points: np.ndarray, panel_starts: np.ndarray
    ) -> np.ndarray:
        """Estimate each point's mean distance to the cluster's rows. Centering makes float32 precision sufficient."""
        centered = points - self.centroid[:, np.newaxis]
        sq_norms = np.einsum("ij,ij->j", centered, centered)
        terms = np.vstack(
            [centered, sq_norms, np.ones_like(sq_norms)], dtype=np.float32
        )
        means = []
        for panel, correction, panel_terms in zip(
            self._panels, self._corrections, np.split(terms, panel_starts, axis=1)
        ):
            sq_distances = panel @ panel_terms
            means.append(
                np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances).sum(
                    axis=0
                )
                / len(panel)
                + correction
            )
        return np.maximum(np.concatenate(means), 0)


def partition_by_panel(
    sample_keys: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign points to panels by the low-order bits of their sample keys.

    Return the points sorted by panel, and the start index of each panel after the first.
    """
    panel_ids = (sample_keys * 2**53).astype(np.int64) % N_PANELS
    order = np.argsort(panel_ids)
    return points.take(order, axis=1), np.searchsorted(
        panel_ids[order], np.arange(1, N_PANELS)
    )


def silhouette_sums(
    clusters: list[ClusterRepresentatives], points: np.ndarray, panel_starts: np.ndarray
) -> np.ndarray:
    """Sum the silhouette scores of the points in each cluster. A point in a singleton cluster scores 0."""
    mean_distances = np.array(
        [cluster.mean_distances(points, panel_starts) for cluster in clusters]
    )
    is_member = assign_to_centroids(
        np.array([cluster.centroid for cluster in clusters]), points
    )[0]
    cluster_size = np.array([float(cluster.size) for cluster in clusters]) @ is_member
    intra_distance = (
        (mean_distances * is_member).sum(axis=0)
        * cluster_size
        / np.maximum(cluster_size - 1, 1)
    )
    inter_distance = np.where(is_member, np.inf, mean_distances).min(axis=0)
    max_distance = np.maximum(intra_distance, inter_distance)
    is_defined = (cluster_size > 1) & (max_distance > 0)
    return is_member @ np.divide(
        inter_distance - intra_distance,
        max_distance,
        out=np.zeros_like(max_distance),
        where=is_defined,
    )
