"""The settings of a training run."""

from dataclasses import dataclass

from claimsift.errors import InvalidInputError
from claimsift.operators.features import CORE_FEATURES, FEATURES
from claimsift.operators.tiers import DEFAULT_PERCENTILE


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``contamination`` is the fraction of its training rows that each forest scores above 0.

    A k-means run has converged once another iteration over all rows would reduce its inertia by less than the relative
    tolerance ``kmeans_tolerance``. A warning is issued if it does not converge within ``max_kmeans_steps``.

    Silhouette scores, used to select k, compare every row with panels of ``silhouette_panel`` representatives per cluster,
    drawn from ``silhouette_sample`` of its rows. The defaults keep the error under 0.01; increasing either reduces it.
    """

    n_trees: int = 100
    contamination: float = 0.01
    seed: int = 42
    min_cluster_size: int = 100
    min_k: int = 2
    max_k: int = 10
    n_starts: int = 10
    kmeans_tolerance: float = 1e-4
    max_kmeans_steps: int = 300
    silhouette_panel: int = 32
    silhouette_sample: int = 4096
    percentile: float = DEFAULT_PERCENTILE
    optional_features: bool = True

    def __post_init__(self):
        if min(self.n_trees, self.n_starts, self.min_cluster_size) < 1 or self.seed < 0:
            raise InvalidInputError(
                "n_trees, n_starts and min_cluster_size must be positive, and seed not negative"
            )
        if not 0 < self.contamination <= 0.5:
            raise InvalidInputError("contamination must be above 0 and at most 0.5")
        if (
            self.kmeans_tolerance < 0
            or min(self.max_kmeans_steps, self.silhouette_panel, self.silhouette_sample)
            < 1
        ):
            raise InvalidInputError(
                "The k-means and silhouette settings must be positive"
            )
        if not 2 <= self.min_k <= self.max_k:
            raise InvalidInputError("min_k must be at least 2 and at most max_k")

    @property
    def features(self) -> tuple[str, ...]:
        return FEATURES if self.optional_features else CORE_FEATURES


DEFAULT_SETTINGS = TrainingSettings()
