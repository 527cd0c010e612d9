"""Per-group minimum covariance determinant (MCD) estimation using all rows of each group.

A concentration step (C-step) refits the estimate on the points closest to the current one. Here each step is a single
aggregation: points are bucketed by distance into thin shells and summed map-side, and each group's next estimate is
computed from its few hundred shells. This distributes a group of any size across all tasks.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, floor, lit, log, xxhash64

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.llm.kernels.covariance import CovarianceEstimate, MinCovDetEstimator
from claimsift.llm.rows import broadcast_if_small
from claimsift.operators.ordering import top_n_per_group
from claimsift.scratch import materialize

logger = logging.getLogger(__name__)

# The squared distances within a shell differ by at most 3%.
_SHELLS_PER_LOG_UNIT = 32


def fit_robust_covariances(
    points: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.75,
    start_rows: int = 1000,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Return one MCD estimate per ``group`` of ``points``. The ``point`` column must be an array of finite numbers.

    ``floors`` is the minimum standard deviation of each dimension, and ``support`` is the fraction of a group used
    for its estimate. A sample of up to ``start_rows`` points per group is used only for initialization. C-steps then
    run on all points until the log-determinant decreases by less than ``tolerance``. Logs a warning if a group has
    not converged after ``max_steps``, and raises ``RuntimeError`` if a group has no estimate.
    """
    estimator = MinCovDetEstimator(np.array(floors), support)
    dimensions = len(floors)
    rows, columns = np.tril_indices(dimensions + 1)

    def initialize_estimate(sample: pa.Table) -> CovarianceEstimate:
        sorted_points = sample.sort_by("place")["point"].combine_chunks()
        return estimator.best_start(
            sorted_points.flatten().to_numpy().reshape(-1, dimensions)
        )

    def update_estimate(shells: pa.Table) -> CovarianceEstimate:
        sums = (
            shells.sort_by("shell")["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shells), -1)
        )
        moments = np.empty((len(shells), dimensions + 1, dimensions + 1))
        moments[:, rows, columns] = moments[:, columns, rows] = sums
        return estimator.from_shells(moments)

    factors = [*(f"point[{dim}]" for dim in range(dimensions)), "1D"]
    sums = array(
        *(
            expr(f"sum({factors[row]} * {factors[column]})")
            for row, column in zip(rows, columns)
        )
    )
    shell = floor(
        log(squared_distance(dimensions) + 1e-3) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    sample = _sample_of_each_group(points.select("group", "point"), start_rows)
    # The sample's determinant isn't comparable to the full group's, so the first step must never count as converged.
    initial_log_det = {"log_determinant": lit(np.inf)}
    active = _estimate_groups(
        sample.withColumns(initial_log_det), initialize_estimate
    ).withColumns(initial_log_det)
    converged = []
    for _ in range(max_steps):
        shells = points.join(broadcast_if_small(active), "group").groupBy(
            "group", "log_determinant", shell
        )
        estimates = materialize(
            _estimate_groups(shells.agg(sums.alias("sums")), update_estimate)
        )
        active = estimates.filter(col("gain") >= tolerance)
        converged.append(estimates.filter(col("gain") < tolerance))
        if active.isEmpty():
            break
    else:
        logger.warning(
            "%d robust estimates were still moving after %d steps",
            active.count(),
            max_steps,
        )
    fitted = reduce(DataFrame.union, converged, active).drop("gain")
    n_groups = points.select("group").distinct().count()
    if n_missing := n_groups - fitted.count():
        raise RuntimeError(f"{n_missing} of {n_groups} groups got no robust estimate")
    return fitted


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the joined ``center`` and ``whitening`` columns."""
    whitened_components = (
        " + ".join(
            f"whitening[{row * dimensions + dim}] * (point[{dim}] - center[{dim}])"
            for dim in range(row + 1)
        )
        for row in range(dimensions)
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in whitened_components))


def _sample_of_each_group(points: DataFrame, size: int) -> DataFrame:
    """Sample 1 to ``size`` points per group, numbered by ``place``. Large groups are downsampled before ranking.

    Duplicate points are sampled in proportion to their count; their shared hash only determines the rounding.
    The point with the minimum hash in each group is always included.
    """
    point_counts = materialize(
        points.groupBy("group", "point").agg(*aliased_columns(copies="count(*)"))
    )
    totals = point_counts.groupBy("group").agg(
        *aliased_columns(n_rows="sum(copies)", least_hash="min(xxhash64(point))")
    )
    quota_sql = f"least(copies, ceil((copies * {size} - pmod(xxhash64(point), n_rows)) / n_rows))"
    n_draws_sql = f"greatest(int({quota_sql}), int(xxhash64(point) = least_hash))"
    sampled = with_columns(
        point_counts.join(broadcast_if_small(totals), "group"),
        draw=f"explode(array_repeat(0, {n_draws_sql}))",
    )
    return top_n_per_group(
        sampled.select("group", "point"), ["group"], [xxhash64("point")], size
    )


def _estimate_groups(
    rows: DataFrame, estimate_fn: Callable[[pa.Table], CovarianceEstimate]
) -> DataFrame:
    """Apply ``estimate_fn`` to each bounded-size group. ``gain`` is the decrease from the input log_determinant."""

    def fit_group(group: pa.Table) -> pa.Table:
        center, whitening, log_determinant = estimate_fn(group)
        return pa.table(
            {
                "group": group["group"][:1],
                "center": [center],
                "whitening": [whitening.ravel()],
                "log_determinant": [log_determinant],
                "gain": [group["log_determinant"][0].as_py() - log_determinant],
            }
        )

    schema = "group long, center array<double>, whitening array<double>, log_determinant double, gain double"
    return rows.groupBy("group").applyInArrow(fit_group, schema)
