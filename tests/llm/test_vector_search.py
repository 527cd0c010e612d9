import math

import numpy as np
import pytest

from claimsift.llm.kernels.pivots import promising_distances
from claimsift.llm.vector_search import PivotIndex, quantize_embedding
from tests.llm.corpus import table


def make_vectors_df(spark, embeddings: list[tuple]):
    rows = [
        {"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in embeddings
    ]
    return table(spark, rows, "vec_id long, embedding array<double>").withColumn(
        "vector", quantize_embedding("embedding", 256)
    )


def brute_force_knn(embeddings: list[tuple], k: int) -> list[tuple]:
    valid_vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
        if None not in (vec_id, embedding)
        and all(x is not None and abs(x) < 1e20 for x in embedding)
    ]
    hits = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_vectors if vec_id % 10 == 0
    }.items():
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


def search(spark, embeddings: list[tuple], k: int, **options) -> list[tuple]:
    vectors_df = make_vectors_df(spark, embeddings)
    hits_df = PivotIndex.build(vectors_df, **options).search(
        vectors_df.filter("vec_id % 10 = 0"), k
    )
    return sorted(map(tuple, hits_df.collect()))


def test_search_matches_brute_force_on_clusters_with_ties_and_edge_cases(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 4))[rng.integers(8, size=2000)] + rng.normal(
        0, 0.2, (2000, 4)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True) * rng.uniform(
        1, 1.02, (2000, 1)
    )
    points[::3] = points[0]
    edge_cases = [
        None,
        [],
        [0.5],
        [0.0] * 4,
        [1, None, 0, 0],
        [math.nan] * 4,
        [-math.inf, 0, 0, 0],
        [1e30] * 4,
    ]
    embeddings = [
        *enumerate(points.tolist()),
        *zip(range(3000, 4000, 10), edge_cases),
        (None, [1.0] * 4),
    ]
    embeddings += embeddings[10:12]
    assert search(spark, embeddings, 5, ring_size=40) == brute_force_knn(embeddings, 5)


def test_scores_are_exact_across_vector_magnitudes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 3)) * 10.0 ** rng.integers(-2, 7, (900, 1))
    embeddings = list(enumerate(points.tolist()))
    assert search(spark, embeddings, 3, max_pivots=1) == brute_force_knn(embeddings, 3)


@pytest.mark.parametrize(
    "embeddings", [[], [(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (10, [0.25, 0.25])]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, embeddings):
    assert search(spark, embeddings, 5) == brute_force_knn(embeddings, 5)


def test_tight_score_lower_bound_prunes_distant_pivots_and_rings():
    pivots = np.array([[100.0, 0], [-100, 0]])
    extents = np.array([[0, 60, 100.0], [0, 60, 100]])
    low, high = promising_distances(
        {"vectors": np.array([[100, 0]]), "floors": np.array([9950])}, pivots, extents
    )
    assert high[0] == pytest.approx(10, abs=0.01) and low[1] > high[1]
