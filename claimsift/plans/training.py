"""Jobs that train models on the training export, or retrain them on the daily batches after drift."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import create_small_dataframe
from claimsift.models import clustering, forests
from claimsift.models.blocks import PointBlocks
from claimsift.models.model import AnomalyModel, assign_batch_tiers, with_rule_inputs
from claimsift.models.settings import DEFAULT_SETTINGS, TrainingSettings
from claimsift.models.training import Training, rank_cluster_counts, train_forests
from claimsift.operators.drift_baseline import Baseline
from claimsift.operators.features import FEATURES
from claimsift.operators.rules import apply_rules
from claimsift.parallel import repartition_small_scan
from claimsift.plans.encoding import TrainingFeatures, build_features_from_extract
from claimsift.schema import RULES
from claimsift.scratch import materialize
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_batches


def train_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train all three tracks on the training export, and return their predictions for its rows.

    Saves the model as a new version under ``models``, and writes the rows with their features to predictions.
    """
    outputs = Outputs(spark, output_dir)
    features = build_features_from_extract(
        spark, data_dir, outputs, with_rule_inputs(settings.features)
    )
    predictions_df = train_model(features, settings, outputs)
    return predictions_df.select(
        "record_id",
        "cluster_id",
        "score_a",
        "score_b",
        "charge_z_score",
        *RULES,
        "flag_c",
    )


def fit_global_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train only the global forest, save it under ``global_forests``, and score and label the training rows."""
    outputs = Outputs(spark, output_dir)
    df, frequencies = build_features_from_extract(
        spark, data_dir, outputs, settings.features
    )
    store = outputs.versions("global_forests")
    return forests.global_labels(
        train_forests(
            forests.without_clusters(df), {}, frequencies, settings, store
        ).scores
    )


def fit_kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    k: int = 5,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Group the training rows into ``k`` peer clusters, numbered by ascending charge, and save the centroids."""
    outputs = Outputs(spark, output_dir)
    features_df = build_features_from_extract(
        spark, data_dir, outputs, settings.features
    ).rows
    with PointBlocks(features_df, settings.features, settings.seed) as blocks:
        best_fit = clustering.fit_clusterings(blocks, [k], settings)[k]
    clusters = zip(
        range(k), best_fit.centroids.tolist(), best_fit.sizes, best_fit.inertias
    )
    schema = "cluster_id bigint, centroid array<double>, n_rows bigint, inertia double"
    return outputs.table("centroids").overwrite(
        create_small_dataframe(spark, clusters, schema)
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the training rows for each k in the configured range, and mark the k with the best silhouette score."""
    features_df = build_features_from_extract(
        spark, data_dir, Outputs(spark, output_dir), settings.features
    ).rows
    ranked = rank_cluster_counts(features_df, settings)
    candidates = (
        (
            k,
            fitted.centroids.tolist(),
            fitted.inertias.sum(),
            silhouette,
            k == ranked[0].k,
        )
        for k, fitted, silhouette in ranked
    )
    schema = "k int, centroids array<array<double>>, inertia double, silhouette double, chosen boolean"
    return create_small_dataframe(spark, sorted(candidates), schema)


def refine_centroids(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start k-means from the deployed centroids on the daily batches, preserving the cluster ids."""
    model = AnomalyModel.open(spark, model_dir or data_dir)
    initial_centroids = np.array(list(model.centroids.values()))
    with PointBlocks(
        model.encode(read_batches(spark, data_dir)), model.features
    ) as blocks:
        refined = clustering.refine(blocks, initial_centroids, iterations)
    centroid_shifts = np.linalg.norm(refined.centroids - initial_centroids, axis=1)
    rows = zip(
        model.centroids, refined.centroids.tolist(), refined.sizes, centroid_shifts
    )
    return create_small_dataframe(
        spark,
        rows,
        "cluster_id bigint, centroid array<double>, n_rows bigint, moved double",
    )


def fit_cluster_forests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train new forests for the deployed clusters on the daily batches, and score those rows with them.

    The result is saved as a complete model under ``candidate_models``; the deployed model is unchanged.
    """
    model = AnomalyModel.open(spark, model_dir or data_dir)
    assigned_df = materialize(
        model.assign(repartition_small_scan(read_batches(spark, data_dir)))
    )
    scores_df = _train_candidate(
        assigned_df, model, settings, Outputs(spark, output_dir)
    ).scores
    return scores_df.select(
        "record_id", "cluster_id", "used_fallback", "score_a", "score_b"
    )


def retrain_and_compare_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain the forests on the daily batches, and return each row's tier under the deployed and candidate models.

    The candidate is saved with its thresholds under ``candidate_models``; the deployed model is unchanged.
    """
    model = AnomalyModel.open(spark, model_dir or data_dir)
    tiered_df = assign_batch_tiers(
        materialize(model.score(read_batches(spark, data_dir), ["batch_date"]))
    )
    training_df = tiered_df.selectExpr(
        "record_id", "tier AS old_tier", "flag_c", "cluster_id", *model.features
    )
    candidate = _train_candidate(
        training_df, model, settings, Outputs(spark, output_dir)
    )
    return candidate.thresholds.tier(candidate.scores).selectExpr(
        "record_id",
        "old_tier",
        "flag_c",
        "score_a",
        "score_b",
        "flag_a",
        "flag_b",
        "tier AS new_tier",
    )


def train_model(
    features: TrainingFeatures,
    settings: TrainingSettings,
    outputs: Outputs,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Select the best clustering, train the forests, save the model, and return the saved predictions."""
    best_fit = rank_cluster_counts(features.rows, settings)[0].clustering
    centroids = dict(enumerate(best_fit.centroids.tolist()))
    assigned_df = clustering.with_nearest_cluster(
        features.rows, centroids, settings.features
    )
    result = train_forests(
        assigned_df,
        centroids,
        features.frequencies,
        settings,
        outputs.versions("models"),
        baseline,
    )
    return outputs.table("predictions").overwrite(
        apply_rules(result.scores, ["cluster_id"])
    )


def _train_candidate(
    df: DataFrame, deployed: AnomalyModel, settings: TrainingSettings, outputs: Outputs
) -> Training:
    settings = replace(settings, optional_features=deployed.features == FEATURES)
    return train_forests(
        df,
        deployed.centroids,
        deployed.frequencies,
        settings,
        outputs.versions("candidate_models"),
    )
