import numpy as np
import pytest

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import create_small_dataframe
from claimsift.models import clustering, silhouette
from claimsift.models.blocks import PointBlocks
from claimsift.models.model import AnomalyModel
from claimsift.models.settings import DEFAULT_SETTINGS, TrainingSettings
from claimsift.plans import encoding, scoring, training
from claimsift.schema import CHARGE, PAYMENT
from tests import textbook
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_extract_row,
    collect_rows,
    write_tables,
)

AMOUNT_COLUMNS = (PAYMENT, CHARGE)


@pytest.fixture(scope="module")
def training_points(spark, data) -> np.ndarray:
    return textbook.collect_matrix(encoding.prepare_training_features(spark, data))


@pytest.fixture(scope="module")
def daily_points(spark, data) -> np.ndarray:
    return textbook.collect_matrix(encoding.encode_batch_features(spark, data))


def make_point_blocks(spark, points: np.ndarray, n_partitions: int = 8) -> PointBlocks:
    df = create_small_dataframe(
        spark,
        zip(range(len(points)), *points.T),
        f"record_id long, {PAYMENT} double, {CHARGE} double",
    )
    return PointBlocks(df.repartition(n_partitions), AMOUNT_COLUMNS, 42)


def assert_good_clustering(points: np.ndarray, centroids, inertia: float) -> None:
    assert inertia == pytest.approx(
        textbook.find_nearest_centroids(points, centroids)[1].sum(), rel=1e-9
    )
    assert (
        textbook.find_nearest_centroids(
            points, textbook.update_centroids(points, centroids)
        )[1].sum()
        > 0.99 * inertia
    )
    assert inertia <= 1.05 * textbook.best_inertia(points, len(centroids))


def test_kmeans_fits_five_clusters_to_training_data(spark, data, training_points):
    clusters = [
        row
        for _, row in sorted(
            collect_by_key(
                training.fit_kmeans_clusters(spark, data), "cluster_id"
            ).items()
        )
    ]
    centroids = [row["centroid"] for row in clusters]
    assert [row["cluster_id"] for row in clusters] == [0, 1, 2, 3, 4]
    assert centroids == sorted(centroids, key=lambda centroid: centroid[2])
    assert [row["n_rows"] for row in clusters] == np.bincount(
        textbook.find_nearest_centroids(training_points, centroids)[0]
    ).tolist()
    assert_good_clustering(
        training_points, centroids, sum(row["inertia"] for row in clusters)
    )


def test_selects_cluster_count_with_highest_silhouette(spark, data, training_points):
    candidates = collect_by_key(training.choose_cluster_count(spark, data), "k")
    assert sorted(candidates) == list(range(2, 11))
    best_k = max(sorted(candidates), key=lambda k: candidates[k]["silhouette"])
    assert [k for k in candidates if candidates[k]["chosen"]] == [best_k]
    for row in candidates.values():
        labels = textbook.find_nearest_centroids(training_points, row["centroids"])[0]
        assert row["silhouette"] == pytest.approx(
            textbook.silhouette_scores(training_points, labels).mean(), abs=0.01
        )
        assert_good_clustering(training_points, row["centroids"], row["inertia"])


def test_rare_outliers_form_separate_clusters_regardless_of_partitioning(spark):
    points = np.random.default_rng(1).lognormal(6, 1, (40_000, 2))
    points[:3] = [[0, 5e6], [1e6, 1e6], [1e6, 1.1e6]]
    results = []
    for n_partitions in (8, 13):
        with make_point_blocks(spark, points, n_partitions) as blocks:
            results.append(clustering.fit_clusterings(blocks, [4], DEFAULT_SETTINGS)[4])
    assert results[0].sizes[2:].tolist() == [2, 1]
    assert results[0].centroids == pytest.approx(results[1].centroids, rel=1e-9)
    assert_good_clustering(points, results[0].centroids, results[0].inertias.sum())


def test_centroids_are_computed_from_full_dataset(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60_000, 2)) + 50 * rng.integers(3, size=(60_000, 1))
    with make_point_blocks(spark, points) as blocks:
        centroids = clustering.fit_clusterings(blocks, [3], DEFAULT_SETTINGS)[
            3
        ].centroids
    assert centroids == pytest.approx(
        textbook.update_centroids(points, centroids), abs=1e-7
    )


def test_logs_non_convergence_at_max_iterations(spark, caplog):
    single_step_settings = TrainingSettings(
        n_starts=1, kmeans_tolerance=0, max_kmeans_steps=1
    )
    with make_point_blocks(
        spark, np.random.default_rng(5).random((30_000, 2))
    ) as blocks:
        assert (
            clustering.fit_clusterings(blocks, [5], single_step_settings)[5].sizes.sum()
            == 30_000
        )
    assert "k = 5 has not converged after 1 steps" in caplog.text


def test_cluster_count_is_capped_at_distinct_point_count(spark, tmp_path):
    rows = [
        make_extract_row(record_id, age=str(record_id % 2)) for record_id in range(9)
    ]
    clusters = collect_rows(
        training.fit_kmeans_clusters(
            spark, write_tables(tmp_path, billing_extract=rows)
        )
    )
    assert sorted((row["n_rows"], row["inertia"]) for row in clusters) == [
        (4, 0),
        (5, 0),
    ]


def test_clustering_raises_without_valid_rows(spark, tmp_path):
    with pytest.raises(InvalidInputError):
        training.fit_kmeans_clusters(
            spark,
            write_tables(tmp_path, billing_extract=[make_extract_row(1, age="old")]),
        )


def test_refinement_runs_ten_iterations_from_deployed_centroids(
    spark, data, daily_points
):
    deployed_centroids = AnomalyModel.open(spark, data).centroids
    centroids = np.array(list(deployed_centroids.values()))
    for _ in range(10):
        centroids = textbook.update_centroids(daily_points, centroids)
    sizes = np.bincount(
        textbook.find_nearest_centroids(daily_points, centroids)[0],
        minlength=len(centroids),
    ).tolist()
    expected = [
        {
            "cluster_id": cluster_id,
            "centroid": centroid.tolist(),
            "n_rows": size,
            "moved": np.linalg.norm(centroid - initial),
        }
        for (cluster_id, initial), centroid, size in zip(
            deployed_centroids.items(), centroids, sizes
        )
    ]
    refined = collect_by_key(training.refine_centroids(spark, data), "cluster_id")
    for row in expected:
        assert_same_rows([refined[row["cluster_id"]]], [row])


def test_ties_resolve_to_first_centroid_and_empty_cluster_is_unchanged(spark):
    with make_point_blocks(spark, np.array([[0.0, 1.0], [0.0, 1.0]])) as blocks:
        refined = clustering.refine(blocks, np.array([[0.0, 2.0], [0.0, 0.0]]), 10)
    assert refined.centroids.tolist() == [[0, 1], [0, 0]]
    assert refined.sizes.tolist() == [2, 0]


def test_blocks_are_recomputed_after_cache_is_cleared(spark):
    points = np.arange(2000.0).reshape(-1, 2)
    centroids = [np.array([[0.0, 0.0], [900.0, 900.0]])]
    with make_point_blocks(spark, points) as blocks:
        (before,) = clustering.evaluate_centroids(blocks, centroids)
        spark.catalog.clearCache()
        (after,) = clustering.evaluate_centroids(blocks, centroids)
    assert after.totals == pytest.approx(before.totals)


def test_deployed_cluster_silhouettes_approximate_exact_scores(
    spark, data, daily_points
):
    deployed_centroids = AnomalyModel.open(spark, data).centroids
    labels = np.array(list(deployed_centroids))[
        textbook.find_nearest_centroids(daily_points, deployed_centroids.values())[0]
    ]
    exact_scores = textbook.silhouette_scores(daily_points, labels)
    actual = collect_by_key(
        scoring.approx_cluster_silhouette(spark, data), "cluster_id"
    )
    assert sorted(actual) == np.unique(labels).tolist()
    for cluster_id, row in actual.items():
        assert row["n_rows"] == (labels == cluster_id).sum()
        assert row["silhouette"] == pytest.approx(
            exact_scores[labels == cluster_id].mean(), abs=0.01
        )


def test_silhouettes_are_accurate_for_tiny_clusters_and_heavy_tails(spark):
    points = np.random.default_rng(2).lognormal(6, 1.2, (15_000, 2))
    points[:4] = [[-900, -900], [-2500, -700], [-9e5, 0], [3e7, 3e7]]
    centroids = np.array(
        [[-1700, -800], [-9e5, 0], [500, 500], [3000, 3000]], dtype=float
    )
    with make_point_blocks(spark, points) as blocks:
        clusterings = clustering.evaluate_centroids(blocks, [centroids, centroids[:1]])
        scores, single_cluster_scores = silhouette.cluster_silhouettes(
            blocks, clusterings, silhouette.LARGE_PANEL_SIZE
        )
    labels = textbook.find_nearest_centroids(points, centroids)[0]
    assert clusterings[0].sizes[:2].tolist() == [2, 1]
    exact_scores = (
        np.bincount(labels, textbook.silhouette_scores(points, labels))
        / clusterings[0].sizes
    )
    assert scores == pytest.approx(exact_scores, abs=0.015)
    assert single_cluster_scores is None
