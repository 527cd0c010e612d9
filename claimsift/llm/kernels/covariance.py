"""Minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999) with a variance floor.

A set of points is summarized by its *moment matrix*: the sum of z zᵀ, where z is a point with 1 appended.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

N_STARTS = 8


class CovarianceEstimate(NamedTuple):
    """Location and scatter. ``whitening`` is lower triangular and gives centered points identity covariance."""

    center: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.center) @ self.whitening.T).sum(axis=1)


class MinCovDetEstimator:
    """Searches for the ``support`` fraction of points whose covariance has the smallest determinant.

    The squares of ``floors`` are added to the variances. This keeps the covariance nonsingular even if a feature is
    constant across most points, or if there are fewer points than features.
    """

    def __init__(self, floors: np.ndarray, support: float):
        self._floor = np.diag(np.square(floors))
        self._support = support
        # Consistency correction: truncating a normal distribution underestimates its covariance by this factor.
        self._consistency = support / chi_square_cdf(
            chi_square_quantile(support, len(floors)), len(floors) + 2
        )

    def best_start(self, points: np.ndarray) -> CovarianceEstimate:
        """Run concentration steps to convergence from the medians and random subsets, and return the best estimate."""
        rng = np.random.default_rng(0)
        subsets = (
            rng.integers(len(points), size=points.shape[1] + 1)
            for _ in range(N_STARTS - 1)
        )
        starts = [
            np.median(points, axis=0, keepdims=True),
            *(points[subset] for subset in subsets),
        ]
        return min(
            (self._concentrate(points, start) for start in starts),
            key=lambda fit: fit.log_determinant,
        )

    def from_shells(self, shell_moments: np.ndarray) -> CovarianceEstimate:
        """Run one concentration step on thin shells sorted by distance, giving the cutoff shell fractional weight."""
        sizes = shell_moments[:, -1, -1]
        remaining_support = math.ceil(self._support * sizes.sum()) - (
            np.cumsum(sizes) - sizes
        )
        return self._from_moments(
            np.tensordot(
                np.clip(remaining_support / sizes, 0, 1), shell_moments, axes=1
            )
        )

    def _concentrate(
        self, points: np.ndarray, initial_points: np.ndarray
    ) -> CovarianceEstimate:
        support_size = math.ceil(self._support * len(points))
        estimate = self._from_points(initial_points)._replace(log_determinant=math.inf)
        while True:
            next_estimate = self._from_points(
                points[np.argsort(estimate.squared_distances(points))[:support_size]]
            )
            if next_estimate.log_determinant >= estimate.log_determinant - 1e-9:
                return next_estimate
            estimate = next_estimate

    def _from_points(self, points: np.ndarray) -> CovarianceEstimate:
        augmented = np.column_stack([points, np.ones(len(points))])
        return self._from_moments(augmented.T @ augmented)

    def _from_moments(self, moments: np.ndarray) -> CovarianceEstimate:
        means = moments / moments[-1, -1]
        center = means[-1, :-1]
        factor = np.linalg.cholesky(
            self._consistency * (means[:-1, :-1] - np.outer(center, center))
            + self._floor
        )
        return CovarianceEstimate(
            center, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value, total = dof / 2, value / 2, 0.0
    for exponent in count(shape):
        total += (
            term := math.exp(
                exponent * math.log(half_value) - half_value - math.lgamma(exponent + 1)
            )
        )
        if exponent > half_value and term < 1e-17:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
