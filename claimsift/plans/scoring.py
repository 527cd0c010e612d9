"""Jobs that apply the deployed model to the daily batches.

Model tables are read from the input directory, unless ``model_dir`` points to another model or to the output
directory of a training run.
"""

import logging
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import aliased_columns, create_small_dataframe
from claimsift.functions.sql import is_in
from claimsift.models import clustering, silhouette
from claimsift.models.blocks import PointBlocks
from claimsift.models.kernels.trees import ExplainableForest
from claimsift.models.model import (
    PEER_GROUP_KEYS,
    TIERING_COLUMNS,
    AnomalyModel,
    assign_batch_tiers,
)
from claimsift.models.settings import DEFAULT_SETTINGS
from claimsift.operators import explanations, rules
from claimsift.operators.drift_baseline import Baseline
from claimsift.operators.lookups import Lookup
from claimsift.operators.tiers import with_tier
from claimsift.parallel import run_concurrently
from claimsift.plans.drift import check_and_log_drift, ensure_baseline, load_baseline
from claimsift.plans.encoding import quarantine
from claimsift.schema import FLAGS, RULES
from claimsift.scratch import materialize
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_batches

log = logging.getLogger(__name__)


def score_daily_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    baseline_dir: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Run all three tracks on one or all daily batches, and assign each row a tier.

    Writes scored_rows by batch and quarantines the rest in unscorable_rows; a rerun overwrites only its own
    batches. The drift check runs concurrently and is recorded in drift_log. Drift logs a warning and flags the
    rows, but never blocks scoring.

    The baseline is loaded from ``baseline_dir``, falling back to the one packaged with or saved next to the model.
    If there is none, the first run in an output directory fits one from the training export.
    """
    records_df = read_batches(spark, data_dir, batch_date)
    model = AnomalyModel.open(spark, model_dir or data_dir)
    outputs = Outputs(spark, output_dir)

    def get_baseline() -> Baseline:
        if model.has_baseline and not baseline_dir:
            return model.baseline
        baseline_store = Outputs(spark, baseline_dir or model_dir or data_dir)
        use_saved_baseline = (
            baseline_dir or baseline_store.table("drift_baseline").exists()
        )
        return (
            load_baseline(baseline_store)
            if use_saved_baseline
            else ensure_baseline(data_dir, outputs)
        )

    return score_and_save(records_df, model, get_baseline, outputs)[0]


def explain_flagged_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Explain each flagged row with its feature contributions, rule hits and peer group charges.

    Writes the result to explanations by batch; a rerun overwrites only its own batches.
    """
    records_df = read_batches(spark, data_dir, batch_date)
    model = AnomalyModel.open(spark, model_dir or data_dir)
    scores_df, forests = run_concurrently(
        spark,
        lambda: materialize(model.score(records_df, ["batch_date"])),
        lambda: model.load_forests(ExplainableForest),
    )
    moments = Lookup.of(rules.compute_charge_moments(scores_df, PEER_GROUP_KEYS))
    tiered_df = with_tier(
        rules.apply_rules(
            scores_df,
            PEER_GROUP_KEYS,
            rules.charge_lookup_from_moments(moments, PEER_GROUP_KEYS),
        )
    )
    flagged_df = forests.with_shares(
        moments.attach(tiered_df.filter("tier > 0"), PEER_GROUP_KEYS)
    )
    explained_df = explanations.explain(flagged_df, model.features).hint(
        "rebalance", "batch_date"
    )
    return (
        Outputs(spark, output_dir)
        .table("explanations")
        .replace(explained_df, ["batch_date"], records_df)
    )


def score_global_forest(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every daily row with the global forest, and label it -1 (anomalous) or 1 (normal)."""
    model = AnomalyModel.open(spark, model_dir or data_dir)
    return model.score_globally(read_batches(spark, data_dir))


def score_cluster_forests(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every daily row with its cluster's forest, falling back to the global forest if there is none."""
    model = AnomalyModel.open(spark, model_dir or data_dir)
    scores_df = model.score(read_batches(spark, data_dir))
    return scores_df.select(
        "record_id", "cluster_id", "score_a", "score_b", "used_fallback"
    )


def assign_clusters(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Assign every daily row to its nearest peer cluster, with the distance to that cluster's centroid."""
    model = AnomalyModel.open(spark, model_dir or data_dir)
    return _with_distances(read_batches(spark, data_dir), model).select(
        "record_id", "cluster_id", "distance"
    )


def cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    min_cluster_size: int = DEFAULT_SETTINGS.min_cluster_size,
) -> DataFrame:
    """Compare training and current cluster sizes, and flag clusters too small for their own forest."""
    model = AnomalyModel.open(spark, model_dir or data_dir)
    training_sizes = {
        cluster.cluster_id: cluster.training_rows for cluster in model.clusters
    }
    assigned_df = _with_distances(read_batches(spark, data_dir), model)
    return clustering.compare_cluster_sizes(
        assigned_df, training_sizes, min_cluster_size
    )


def approx_cluster_silhouette(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    seed: int = DEFAULT_SETTINGS.seed,
) -> DataFrame:
    """Estimate the silhouette score (-1 to 1) of each deployed cluster on the daily batches."""
    model = AnomalyModel.open(spark, model_dir or data_dir)
    with PointBlocks(
        model.encode(read_batches(spark, data_dir)), model.features, seed
    ) as blocks:
        (evaluated,) = clustering.evaluate_centroids(
            blocks, [np.array(list(model.centroids.values()))]
        )
        non_empty = evaluated.without_empty_clusters()
        (mean_scores,) = silhouette.cluster_silhouettes(
            blocks, [non_empty], silhouette.LARGE_PANEL_SIZE
        )
    cluster_ids = [
        cluster_id for cluster_id, size in zip(model.centroids, evaluated.sizes) if size
    ]
    rows = zip(
        cluster_ids,
        non_empty.sizes,
        [None] if mean_scores is None else mean_scores.round(6),
    )
    return create_small_dataframe(
        spark, rows, "cluster_id bigint, n_rows bigint, silhouette double"
    )


def score_and_save(
    records_df: DataFrame,
    model: AnomalyModel,
    get_baseline: Callable[[], Baseline],
    outputs: Outputs,
) -> tuple[DataFrame, DataFrame]:
    """Score, check drift and quarantine concurrently. Return the saved scored rows and the drift scores."""

    def score_and_assign_tiers() -> DataFrame:
        scores_df = model.score(records_df, ["batch_date"])
        return assign_batch_tiers(materialize(scores_df.selectExpr(*TIERING_COLUMNS)))

    tiered_df, drift_df, _ = run_concurrently(
        outputs.spark,
        score_and_assign_tiers,
        lambda: check_and_log_drift(records_df, get_baseline(), outputs),
        lambda: quarantine(model.unscorable(records_df), records_df, outputs),
    )
    return save_scored_rows(tiered_df, drift_df, outputs), drift_df


def save_scored_rows(
    tiered_df: DataFrame, drift_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Add the batch drift flag to each row, save the rows by batch, and return them."""
    drift_flags = (
        drift_df.groupBy("batch_date")
        .agg(*aliased_columns(drifted="bool_or(drifted)"))
        .collect()
    )
    drifted_days = sorted(day for day, drifted in drift_flags if drifted)
    if drifted_days:
        log.warning(
            "%d batches have drifted from the baseline, the last on %s",
            len(drifted_days),
            drifted_days[-1],
        )
    columns = [
        "record_id",
        "batch_date",
        "cluster_id",
        "score_a",
        "score_b",
        "charge_z_score",
        *RULES,
        *FLAGS,
        "tier",
    ]
    scored_df = tiered_df.selectExpr(
        *columns, f"{is_in('batch_date', drifted_days)} AS batch_drifted"
    )
    # Rebalance so that tasks don't each write a small file per batch. This also splits skewed batches.
    output_df = (
        scored_df.hint("rebalance", "batch_date") if len(drift_flags) > 1 else scored_df
    )
    return outputs.table("scored_rows").replace(output_df, ["batch_date"], drift_df)


def _with_distances(records_df: DataFrame, model: AnomalyModel) -> DataFrame:
    return clustering.with_distance(
        model.assign(records_df), model.centroids, model.features
    )
