"""Approximate Euclidean silhouette scores for measuring cluster separation.

The exact score needs all pairwise distances, and MLlib's optimization applies only to squared distances. Here every
row still gets its own silhouette score, but its mean distance to a cluster is estimated from that cluster's
representatives. The cost is linear in the row count, and clusters no larger than a panel are measured exactly.
"""

from collections.abc import Sequence

import numpy as np

from claimsift.models.blocks import PointBlocks
from claimsift.models.clustering import Clustering
from claimsift.models.kernels.centroids import assign_to_centroids
from claimsift.models.kernels.panels import (
    ClusterRepresentatives,
    partition_by_panel,
    silhouette_sums,
)
from claimsift.models.settings import DEFAULT_SETTINGS

# Small panels suffice when averaging over many rows; the mean for a cluster of two or three rows needs a panel this large.
LARGE_PANEL_SIZE = 256


def cluster_silhouettes(
    blocks: PointBlocks,
    clusterings: Sequence[Clustering],
    panel_size: int,
    sample_size: int = DEFAULT_SETTINGS.silhouette_sample,
) -> list:
    """Return the mean silhouette score per cluster for each clustering, or None for one with a single cluster.

    The clusterings must have no empty clusters. All of them are evaluated in the same two passes over the data.
    """
    eligible = [clustering for clustering in clusterings if len(clustering.sizes) > 1]
    if not eligible:
        return [None] * len(clusterings)
    representatives = [
        [
            ClusterRepresentatives(*cluster, panel_size)
            for cluster in zip(fit.centroids, fit.sizes, fit.mean_distances, samples)
        ]
        for fit, samples in zip(
            eligible, _sample_clusters(blocks, eligible, sample_size)
        )
    ]

    def compute_block_sums(random_keys: np.ndarray, points: np.ndarray) -> np.ndarray:
        points, panel_offsets = partition_by_panel(random_keys, points)
        return np.concatenate(
            [
                silhouette_sums(clusters, points, panel_offsets)
                for clusters in representatives
            ]
        )

    end_offsets = np.cumsum([len(clusters) for clusters in representatives])
    sums = iter(
        np.split(blocks.total(compute_block_sums, end_offsets[-1]), end_offsets[:-1])
    )
    return [
        next(sums) / clustering.sizes if len(clustering.sizes) > 1 else None
        for clustering in clusterings
    ]


def overall_silhouette(
    clustering: Clustering, cluster_scores: np.ndarray | None
) -> float:
    """Return the mean silhouette score over all rows, rounded so that tied clusterings rank deterministically."""
    return (
        0.0
        if cluster_scores is None
        else round(float(np.average(cluster_scores, weights=clustering.sizes)), 6)
    )


def _sample_clusters(
    blocks: PointBlocks, clusterings: Sequence[Clustering], sample_size: int
) -> list[list[np.ndarray]]:
    """Uniformly sample about ``sample_size`` points per cluster of each clustering, or all points if there are fewer."""
    sampling_plans = [
        (clustering.centroids, sample_size / clustering.sizes)
        for clustering in clusterings
    ]

    def build_sample_masks(
        random_keys: np.ndarray, points: np.ndarray
    ) -> list[np.ndarray]:
        return [
            assign_to_centroids(centroids, points)[0]
            & (random_keys < rates[:, np.newaxis])
            for centroids, rates in sampling_plans
        ]

    random_keys, points = blocks.draw(
        lambda *block: np.concatenate(build_sample_masks(*block)).any(axis=0)
    )
    return [
        [points[:, mask] for mask in cluster_masks]
        for cluster_masks in build_sample_masks(random_keys, points)
    ]
