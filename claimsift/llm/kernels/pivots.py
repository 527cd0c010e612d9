"""Pivot selection, distance keys, and top-k search of one index ring for one block of queries.

An inner product is q·x = (|q|² + |x|² - d(q, x)²) / 2, and by the triangle inequality d(q, x) is at least the
difference of the two distances to any pivot. This gives an upper bound on the scores in an annulus around the pivot.
"""

import io

import numpy as np
import pyarrow as pa

from claimsift.llm.kernels.arrays import list_lengths

NO_LOWER_BOUND = np.iinfo(np.int64).min
ANNULUS_SIZE = 256

_LLOYD_STEPS = 8

# Bounds are widened by this relative tolerance so that floating-point rounding never prunes a tie.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert integer vectors of at most ``dimensions`` components to zero-padded matrix rows."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def deserialize_arrays(serialized: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(serialized.as_py())))


def downcast_integers(matrix: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer type that holds all values."""
    return matrix.astype(np.min_scalar_type(-1 - int(np.abs(matrix).max(initial=0))))


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return k-means centroids, initialized from the first points of an already shuffled sample."""
    pivots = (
        sample[:n_pivots].astype(np.float64)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_LLOYD_STEPS):
        nearest = distance_keys(sample, pivots)[0]
        sums = np.zeros_like(pivots)
        sizes = np.bincount(nearest, minlength=len(pivots))
        np.add.at(sums, nearest, sample)
        pivots[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def distance_keys(
    matrix: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest pivot and the distance to it."""
    nearest = (
        _squared_norms(pivots) - 2 * (matrix.astype(np.float64) @ pivots.T)
    ).argmin(axis=1)
    return nearest, np.sqrt(_squared_norms(matrix - pivots[nearest]))


def own_distances(
    queries: dict, pivots: np.ndarray, extents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group queries by nearest pivot and return each group's min and max distance, clipped to the pivot's extent."""
    nearest, distances = distance_keys(queries["vectors"], pivots)
    distances = np.clip(distances, extents[nearest, 0], extents[nearest, 1])[:, None]
    return _enclosing_intervals(
        distances, distances, nearest[:, None] == np.arange(len(pivots))
    )


def promising_distances(
    queries: dict, pivots: np.ndarray, extents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per pivot, the distance range in which a vector could meet some query's score threshold.

    ``extents`` has one row per pivot: the min distance, max distance and max norm of its vectors.
    """
    vectors = queries["vectors"].astype(np.float64)
    sq_norms = _squared_norms(vectors)[:, None]
    distances = np.sqrt(
        np.maximum(sq_norms + _squared_norms(pivots) - 2 * vectors @ pivots.T, 0)
    )
    radii = np.sqrt(
        np.maximum(sq_norms + extents[:, 2] ** 2 - 2.0 * queries["floors"][:, None], 0)
    )
    radii += _TOLERANCE * (np.sqrt(sq_norms) + extents[:, 2].max())
    low, high = distances - radii, distances + radii
    # Hyperplane pruning: a vector is closer to its own pivot than to the query's, so it lies beyond their bisector.
    crosses_boundary = distances - distances.min(axis=1, keepdims=True) <= 2 * radii
    return _enclosing_intervals(
        low, high, crosses_boundary & (low <= extents[:, 1]) & (high >= extents[:, 0])
    )


def scan_ring(
    queries: dict, ring: dict, pivot: np.ndarray, k: int, exclude_self: bool
) -> dict[str, np.ndarray]:
    """Return each query's top ``k`` vectors in the ring among those that meet its score threshold.

    Annuli are scanned in order of mean distance from the queries, raising the thresholds as matches are found.
    A query skips any annulus whose upper bound is below its threshold.
    """
    vectors = queries["vectors"]
    thresholds = queries["floors"].copy()
    sq_norms = _squared_norms(vectors)
    ring_sq_norms = _squared_norms(ring["vectors"])
    exact_dtype = (
        np.float64 if sq_norms.max() * ring_sq_norms.max() < 2.0**104 else np.int64
    )
    starts = np.arange(0, len(ring_sq_norms), ANNULUS_SIZE)
    inner_radii = ring["distances"][starts]
    outer_radii = np.maximum.reduceat(ring["distances"], starts)
    pivot_distances = np.sqrt(_squared_norms(vectors - pivot))[:, None]
    gaps = np.maximum(
        np.maximum(inner_radii - pivot_distances, pivot_distances - outer_radii), 0
    )
    upper_bounds = (
        (sq_norms[:, None] + np.maximum.reduceat(ring_sq_norms, starts))
        * (1 + _TOLERANCE)
        - gaps**2
    ) / 2

    top_scores = np.full((len(vectors), k), NO_LOWER_BOUND)
    hit_batches = [np.empty((3, 0), np.int64)]
    for annulus in np.argsort(gaps.mean(axis=0)):
        if len(active := np.flatnonzero(upper_bounds[:, annulus] >= thresholds)):
            span = slice(starts[annulus], starts[annulus] + ANNULUS_SIZE)
            query_ids = queries["ids"][active]
            ids = ring["ids"][span]
            scores = np.matmul(
                vectors[active], ring["vectors"][span].T, dtype=exact_dtype
            ).astype(np.int64)
            if exclude_self:
                scores[query_ids[:, None] == ids] = NO_LOWER_BOUND
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k, axis=1
            )[:, -k:]
            thresholds = np.maximum(thresholds, top_scores.min(axis=1))
            rows, columns = np.nonzero(
                scores >= np.maximum(thresholds[active, None], NO_LOWER_BOUND + 1)
            )
            hit_batches.append(
                np.array([query_ids[rows], ids[columns], scores[rows, columns]])
            )
    hits = np.hstack(hit_batches)
    query_ids, ids, scores = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(len(ids)) - np.searchsorted(query_ids, query_ids) + 1
    columns = {"query_id": query_ids, "vec_id": ids, "score": scores, "place": ranks}
    return {name: values[ranks <= k] for name, values in columns.items()}


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def _enclosing_intervals(
    low: np.ndarray, high: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.where(mask, low, np.inf).min(axis=0), np.where(mask, high, -np.inf).max(
        axis=0
    )
