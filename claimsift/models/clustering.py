"""Peer clustering with k-means.

Choosing k requires ten initializations for each of nine values. Sequential MLlib fits would scan the data about
two thousand times. Instead, all runs share a single pass over the full dataset per Lloyd iteration.
A small weighted sample (a coreset) is used only to choose the initial centroids.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import (
    aliased_columns,
    with_columns,
    fill_missing_groups,
)
from claimsift.functions.sql import map_lookup, comma_separated, literal
from claimsift.models.blocks import PointBlocks
from claimsift.models.kernels.centroids import (
    DISTANCES,
    FEATURE_SUMS,
    SIZE,
    SQUARED_DISTANCES,
    cluster_totals,
    fit_weighted_kmeans,
)
from claimsift.models.settings import TrainingSettings
from claimsift.schema import CHARGE

log = logging.getLogger(__name__)

CORESET_SIZE = 8192

# Floating-point sums vary slightly with task completion order; rounding keeps results reproducible.
CENTROID_DECIMALS = 8

Centroids = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class Clustering:
    """Centroids, one per row, and the ``cluster_totals`` of the points assigned to them."""

    centroids: np.ndarray
    totals: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.totals[:, SIZE].astype(np.int64)

    @property
    def inertias(self) -> np.ndarray:
        return self.totals[:, SQUARED_DISTANCES]

    @property
    def mean_distances(self) -> np.ndarray:
        return self.totals[:, DISTANCES] / np.maximum(self.sizes, 1)

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster's rows. An empty cluster keeps its current centroid."""
        sizes = self.sizes[:, np.newaxis]
        return np.where(
            sizes > 0,
            self.totals[:, FEATURE_SUMS] / np.maximum(sizes, 1),
            self.centroids,
        )

    def without_empty_clusters(self) -> "Clustering":
        return Clustering(self.centroids[self.sizes > 0], self.totals[self.sizes > 0])


def with_nearest_cluster(
    df: DataFrame, centroids: Centroids, features: Sequence[str]
) -> DataFrame:
    """Add the cluster_id of the nearest centroid, breaking ties by smallest id.

    The distance expression is repeated on purpose. Spark's subexpression elimination evaluates it once, in a
    separate method. Inlined, ten centroids make the stage's generated method too large for the JIT compiler, and
    six times slower.
    """
    distances_expr = _squared_distances(centroids, features)
    nearest_position_expr = (
        f"int(array_position({distances_expr}, array_min({distances_expr})))"
    )
    return with_columns(
        df,
        cluster_id=f"bigint(element_at({literal(sorted(centroids))}, {nearest_position_expr}))",
    )


def with_distance(
    df: DataFrame, centroids: Centroids, features: Sequence[str]
) -> DataFrame:
    """Add the Euclidean distance to the nearest centroid."""
    return with_columns(
        df, distance=f"sqrt(array_min({_squared_distances(centroids, features)}))"
    )


def compare_cluster_sizes(
    assignments: DataFrame, training_sizes: Mapping[int, int], min_size: int
) -> DataFrame:
    """Return each cluster's training size and its current size, share and mean distance, including empty clusters."""
    cluster_stats = assignments.groupBy("cluster_id").agg(
        *aliased_columns(n_rows="count(*)", mean_distance="avg(distance)")
    )
    clusters = with_columns(
        fill_missing_groups(cluster_stats, "cluster_id", list(training_sizes)),
        training_rows=f"bigint({map_lookup('cluster_id', training_sizes)})",
    )
    return clusters.select(
        "cluster_id",
        "training_rows",
        *aliased_columns(
            was_fallback=f"training_rows < {min_size}",
            n_rows="n_rows",
            share="n_rows / greatest(all_rows, 1)",
            mean_distance="mean_distance",
            too_small_now=f"n_rows < {min_size}",
        ),
    )


def fit_clusterings(
    blocks: PointBlocks, k_values: Sequence[int], settings: TrainingSettings
) -> dict[int, Clustering]:
    """Fit k-means for each k and return the run with the lowest inertia, with clusters sorted by ascending charge.

    Every run updates its centroids at least once, so the returned centroids are always means over the full dataset.
    """
    charge_idx = blocks.features.index(CHARGE)
    active_runs = _initialize_centroids(blocks, k_values, settings)
    best_by_k: dict[int, Clustering] = {}
    for iteration in range(settings.max_kmeans_steps + 1):
        canonical_runs = [
            (k, _sort_centroids(centroids, charge_idx)) for k, centroids in active_runs
        ]
        distinct_runs = {
            (k, centroids.tobytes()): centroids for k, centroids in canonical_runs
        }
        active_runs = []
        for (k, _), clustering in zip(
            distinct_runs, evaluate_centroids(blocks, list(distinct_runs.values()))
        ):
            means = clustering.means.round(CENTROID_DECIMALS)
            inertia = clustering.inertias.sum()
            inertia_reduction = clustering.sizes @ (
                (means - clustering.centroids) ** 2
            ).sum(axis=1)
            if not iteration or inertia_reduction > settings.kmeans_tolerance * inertia:
                if iteration < settings.max_kmeans_steps:
                    active_runs.append((k, means))
                    continue
                log.warning(
                    "A start with k = %d has not converged after %d steps", k, iteration
                )
            if k not in best_by_k or inertia < best_by_k[k].inertias.sum():
                best_by_k[k] = clustering.without_empty_clusters()
        if not active_runs:
            break
    return dict(sorted(best_by_k.items()))


def refine(
    blocks: PointBlocks, centroids: np.ndarray, max_iterations: int
) -> Clustering:
    """Run up to ``max_iterations`` Lloyd iterations, stopping early once the centroids no longer change."""
    (clustering,) = evaluate_centroids(blocks, [centroids])
    for _ in range(max_iterations):
        if np.array_equal(clustering.means, clustering.centroids):
            break
        (clustering,) = evaluate_centroids(blocks, [clustering.means])
    return clustering


def evaluate_centroids(
    blocks: PointBlocks, candidates: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute the cluster totals for every candidate set of centroids in a single pass over the data."""

    def compute_block_totals(
        _sample_keys: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            [cluster_totals(centroids, points) for centroids in candidates]
        )

    end_offsets = np.cumsum([len(centroids) for centroids in candidates])
    totals = blocks.total(
        compute_block_totals,
        (end_offsets[-1], FEATURE_SUMS.start + len(blocks.features)),
    )
    return [
        Clustering(*pair)
        for pair in zip(candidates, np.split(totals, end_offsets[:-1]))
    ]


def _squared_distances(centroids: Centroids, features: Sequence[str]) -> str:
    """Build a SQL array expression of a row's squared distances to all centroids, ordered by cluster_id."""
    distance_exprs = (
        " + ".join(
            f"pow(coalesce({name}, 0) - {value}D, 2)"
            for name, value in zip(features, centroid)
        )
        for _, centroid in sorted(centroids.items())
    )
    return f"array({comma_separated(distance_exprs)})"


def _sort_centroids(centroids: np.ndarray, feature_idx: int) -> np.ndarray:
    centroids = centroids.round(CENTROID_DECIMALS)
    return centroids[np.lexsort([*centroids.T, centroids[:, feature_idx]])]


def _initialize_centroids(
    blocks: PointBlocks, k_values: Sequence[int], settings: TrainingSettings
) -> list:
    """Return (k, initial centroids) for every run, fitted to the coreset in parallel tasks."""
    points, weights = _sample_coreset(blocks)
    runs = [
        (k, [settings.seed, k, init_idx])
        for init_idx in range(settings.n_starts)
        for k in k_values
    ]

    def fit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id in (
            run_id for batch in batches for run_id in batch["id"].to_pylist()
        ):
            k, seed = runs[run_id]
            centroids = fit_weighted_kmeans(
                points, weights, k, np.random.default_rng(seed)
            )
            yield pa.record_batch({"id": [run_id], "centroids": [centroids.tolist()]})

    n_tasks = min(len(runs), blocks.spark.sparkContext.defaultParallelism)
    run_ids = blocks.spark.range(len(runs), numPartitions=n_tasks)
    fitted_runs = run_ids.mapInArrow(
        fit_runs, "id bigint, centroids array<array<double>>"
    ).collect()
    return [
        (runs[run_id][0], np.array(centroids))
        for run_id, centroids in sorted(fitted_runs)
    ]


def _sample_coreset(blocks: PointBlocks) -> tuple[np.ndarray, np.ndarray]:
    """Sample a lightweight coreset of about CORESET_SIZE weighted points (Bachem et al., 2018).

    The coreset approximates the data's inertia for any centroids. Rows far from the mean are sampled with higher
    probability, because a uniform sample would miss the few very large charges that determine centroid placement.
    """
    (origin_stats,) = evaluate_centroids(blocks, [np.zeros((1, len(blocks.features)))])
    (n_rows,), (sum_squared_norms,), mean = (
        origin_stats.sizes,
        origin_stats.inertias,
        origin_stats.means.T,
    )
    if not n_rows:
        raise InvalidInputError("There are no rows to train on")
    # The margin keeps rounding error from underestimating the inertia, which would make the sample size unbounded.
    total_inertia = sum_squared_norms * (1 + 1e-9) - n_rows * (mean**2).sum() or 1.0

    def inclusion_probabilities(points: np.ndarray) -> np.ndarray:
        return np.minimum(
            CORESET_SIZE
            / 2
            * (1 / n_rows + ((points - mean) ** 2).sum(axis=0) / total_inertia),
            1,
        )

    _, coreset = blocks.draw(
        lambda sample_keys, points: sample_keys < inclusion_probabilities(points)
    )
    return coreset, (1 / inclusion_probabilities(coreset)).round(6)
