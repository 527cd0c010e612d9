"""Model training: select the clustering, fit and calibrate the forests, and save the result as a new version."""

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import aliased_columns, create_small_dataframe
from claimsift.functions.sql import comma_separated
from claimsift.models.blocks import PointBlocks
from claimsift.models.clustering import (
    CENTROID_DECIMALS,
    Centroids,
    Clustering,
    fit_clusterings,
)
from claimsift.models.forests import GLOBAL_FOREST_ID, Forests, fit_forests
from claimsift.models.kernels.trees import MAX_SAMPLE_SIZE
from claimsift.models.model import (
    BASELINE_TABLE,
    CLUSTER_SCHEMA,
    CLUSTERS_TABLE,
    FREQUENCIES_TABLE,
    NODES_TABLE,
    AnomalyModel,
    Cluster,
)
from claimsift.models.settings import TrainingSettings
from claimsift.models.silhouette import cluster_silhouettes, overall_silhouette
from claimsift.operators.drift_baseline import Baseline
from claimsift.operators.tiers import Thresholds
from claimsift.parallel import run_concurrently, repartition_small_scan
from claimsift.scratch import materialize
from claimsift.sources.outputs import VersionedFolder


class ClusterChoice(NamedTuple):
    """The best clustering found for one k."""

    k: int
    clustering: Clustering
    silhouette: float


@dataclass(frozen=True)
class Training:
    """The result of a training run: the saved model, its thresholds and the scored training rows."""

    model: AnomalyModel
    thresholds: Thresholds
    scores: DataFrame


def rank_cluster_counts(
    features_df: DataFrame, settings: TrainingSettings
) -> list[ClusterChoice]:
    """Fit a clustering for each configured k and rank by descending silhouette score, breaking ties by smaller k."""
    with PointBlocks(features_df, settings.features, settings.seed) as blocks:
        clusterings = fit_clusterings(
            blocks, range(settings.min_k, settings.max_k + 1), settings
        )
        silhouette_params = settings.silhouette_panel, settings.silhouette_sample
        silhouettes = cluster_silhouettes(
            blocks, list(clusterings.values()), *silhouette_params
        )
    choices = [
        ClusterChoice(k, clustering, overall_silhouette(clustering, cluster_scores))
        for (k, clustering), cluster_scores in zip(clusterings.items(), silhouettes)
    ]
    return sorted(choices, key=lambda choice: (-choice.silhouette, choice.k))


def train_forests(
    features_df: DataFrame,
    centroids: Centroids,
    frequencies: DataFrame,
    settings: TrainingSettings,
    store: VersionedFolder,
    baseline: Baseline | None = None,
) -> Training:
    """Fit the forests on materialized feature rows with a cluster_id, and save the complete model to ``store``.

    Clusters below the minimum size get no forest. The version is committed only once it is fully written, so an
    interrupted run leaves the previous model active. If ``baseline`` is given, the model is saved as a package.
    """
    spark = features_df.sparkSession
    cluster_sizes, n_rows, overall_mean = _compute_cluster_stats(
        features_df, centroids, settings
    )
    population_sizes = {
        cluster_id: size
        for cluster_id, size in cluster_sizes.items()
        if size >= settings.min_cluster_size
    }
    population_sizes[GLOBAL_FOREST_ID] = n_rows
    sample_sizes = {
        forest_id: min(size, MAX_SAMPLE_SIZE)
        for forest_id, size in population_sizes.items()
    }

    version = store.next_version()
    folder = store.folder(version)
    nodes_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            fit_forests(features_df, population_sizes, settings), folder / NODES_TABLE
        ),
        lambda: materialize(
            frequencies.select("column_name", "category", "freq"),
            folder / FREQUENCIES_TABLE,
        ),
    )
    forests = Forests.load(nodes_df, sample_sizes, settings.features)
    raw_scores_df = materialize(
        forests.with_raw_scores(repartition_small_scan(features_df))
    )
    forests = forests.calibrated(raw_scores_df, settings.contamination)
    scores_df = forests.less_offsets(raw_scores_df)
    thresholds = Thresholds.fit(scores_df, settings.percentile)

    def build_entry(cluster_id: int, centroid, size: int) -> Cluster:
        is_global = cluster_id == GLOBAL_FOREST_ID
        threshold = thresholds.threshold_b if is_global else thresholds.threshold_a
        offset = forests.offsets.get(cluster_id, 0.0)
        return Cluster(
            cluster_id,
            is_global,
            list(map(float, centroid)),
            size,
            sample_sizes.get(cluster_id, 0),
            offset,
            threshold,
        )

    entries = [build_entry(GLOBAL_FOREST_ID, overall_mean, n_rows)]
    entries += [
        build_entry(cluster_id, centroid, cluster_sizes[cluster_id])
        for cluster_id, centroid in centroids.items()
    ]
    materialize(
        create_small_dataframe(spark, entries, CLUSTER_SCHEMA), folder / CLUSTERS_TABLE
    )
    if baseline:
        materialize(baseline.to_table(), folder / BASELINE_TABLE)
    summary = {
        "k": len(centroids),
        "cluster_sizes": cluster_sizes,
        "fallback_clusters": [
            cluster_id
            for cluster_id in cluster_sizes
            if cluster_id not in population_sizes
        ],
        "thresholds": thresholds._asdict(),
        "settings": asdict(settings),
    }
    folder.write_note("summary.json", json.dumps(summary, indent=2))
    store.commit(version)
    return Training(AnomalyModel(folder), thresholds, scores_df)


def _compute_cluster_stats(
    features_df: DataFrame, centroids: Centroids, settings: TrainingSettings
) -> tuple[dict, int, np.ndarray]:
    """Return the size of each cluster, the total row count and the mean feature vector."""
    sums_expr = f"array({comma_separated(f'sum(double(coalesce({feature}, 0)))' for feature in settings.features)})"
    cluster_stats = (
        features_df.groupBy("cluster_id")
        .agg(*aliased_columns(n_rows="count(*)", sums=sums_expr))
        .collect()
    )
    if not cluster_stats:
        raise InvalidInputError("There are no rows to train on")
    sizes = {row.cluster_id: row.n_rows for row in cluster_stats}
    n_rows = sum(sizes.values())
    mean = np.sum([row.sums for row in cluster_stats], axis=0) / n_rows
    return (
        {cluster_id: sizes.get(cluster_id, 0) for cluster_id in centroids},
        n_rows,
        mean.round(CENTROID_DECIMALS),
    )
