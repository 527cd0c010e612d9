"""Jobs that evaluate saved predictions and maintain the model registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import create_small_dataframe
from claimsift.operators import evaluation, registry, tiers
from claimsift.operators.rules import apply_rules
from claimsift.operators.tiers import DEFAULT_PERCENTILE, Thresholds
from claimsift.parallel import run_concurrently
from claimsift.schema import FLAGS, RULES
from claimsift.scratch import materialize
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_table

CONTAMINATION_PERMILLES = (1, 5, 10, 20, 50, 100)


def apply_billing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four billing rules to saved predictions, computing charge z-scores per run and cluster."""
    rule_results = apply_rules(
        read_table(spark, data_dir, "past_predictions"), tiers.RUN_PEERS
    )
    return rule_results.select("record_id", "charge_z_score", *RULES, "flag_c")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clusters, score ranges and rule hit counts of the saved predictions."""
    return evaluation.summarize_predictions(
        apply_rules(read_table(spark, data_dir, "past_predictions"), tiers.RUN_PEERS)
    )


def score_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    percentile: float = DEFAULT_PERCENTILE,
) -> DataFrame:
    """Fit and save a percentile threshold for each track's scores, and count the rows at or above it."""
    predictions = read_table(spark, data_dir, "past_predictions")
    thresholds = Thresholds.fit(predictions, percentile)
    _save_thresholds(thresholds, Outputs(spark, output_dir))
    return tiers.build_threshold_report(predictions, thresholds)


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each saved prediction its three flags and a tier from 0 (normal) to 3 (investigate)."""
    return load_tiered_predictions(spark, data_dir).select(
        "record_id", "run_date", *FLAGS, "tier"
    )


def tier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and column means per tier to compare flagged rows with normal ones."""
    return evaluation.compute_tier_profiles(
        evaluation.compute_tier_aggregates(load_tiered_predictions(spark, data_dir))
    )


def cluster_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier counts and the share of high-priority rows for each peer cluster."""
    return evaluation.cluster_breakdown(
        evaluation.compute_tier_aggregates(load_tiered_predictions(spark, data_dir))
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each track's scores by tier and report whether they separate anomalies from normal rows."""
    return evaluation.summarize_scores_by_tier(load_tiered_predictions(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the highest-confidence anomalies: the tier 3 rows with the highest cluster score."""
    return evaluation.get_top_anomalies(load_tiered_predictions(spark, data_dir), limit)


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thresholds and review workload at each contamination rate (assumed share of anomalies)."""
    return tiers.compute_workload_by_contamination(
        read_table(spark, data_dir, "past_predictions"), CONTAMINATION_PERMILLES
    )


def approx_running_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    percentile: float = DEFAULT_PERCENTILE,
) -> DataFrame:
    """Estimate cumulative thresholds for each run, over that run and all earlier runs.

    Per-run sketches are saved to score_sketches. Later calls read scores only for new runs or runs with new rows.
    """
    predictions = read_table(spark, data_dir, "past_predictions")
    sketch_table = Outputs(spark, output_dir).table("score_sketches")
    updated_sketches = tiers.update_sketches(
        predictions, sketch_table.read() if sketch_table.exists() else None
    )
    return tiers.estimate_running_thresholds(
        sketch_table.overwrite(updated_sketches), percentile
    )


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    percentile: float = DEFAULT_PERCENTILE,
) -> DataFrame:
    """Evaluate saved predictions and return the overall metrics.

    Saves the thresholds, every row's tier as tier_labels, and the nested JSON evaluation_report.
    """
    tiered_df, thresholds = tiers.tier_predictions(
        read_table(spark, data_dir, "past_predictions"), percentile
    )
    return evaluation.compute_overall_metrics(
        save_evaluation(tiered_df, thresholds, Outputs(spark, output_dir)), thresholds
    )


def register_model_version(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_at: datetime,
    output_dir: str | None = None,
    notes: str = "scheduled run",
    artifact_dir: str | None = None,
) -> DataFrame:
    """Register the model that produced the saved predictions, with its metrics, and return the full registry.

    The entry is appended to a saved copy of model_registry. Entries are keyed by ``trained_at`` and ``notes``, so
    registration is idempotent.
    """
    outputs = Outputs(spark, output_dir)

    def build_report() -> str:
        tiered_df, thresholds = tiers.tier_predictions(
            read_table(spark, data_dir, "past_predictions")
        )
        return evaluation.evaluation_report(
            materialize(evaluation.compute_tier_aggregates(tiered_df)), thresholds
        )

    report, _ = run_concurrently(
        spark, build_report, lambda: ensure_registry(data_dir, outputs)
    )
    entry_id = register(
        outputs, trained_at, report, notes, artifact_dir or str(data_dir)
    )
    entries = registry.with_metrics(outputs.table("model_registry").read())
    columns = [
        "entry_id",
        "model_version",
        "trained_at",
        "notes",
        "total_records",
        "tier_3",
    ]
    return entries.selectExpr(*columns, f"entry_id = {entry_id} AS is_new")


def registry_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    latest: bool = False,
    version: str | None = None,
) -> DataFrame:
    """List registered models with their key metrics, optionally filtered to the ``latest`` or a given ``version``."""
    entries = read_table(spark, data_dir, "model_registry")
    versions = registry.list_versions(entries)
    if latest:
        versions = versions.join(
            registry.get_latest_entry(entries), "entry_id", "left_semi"
        )
    if version is not None:
        versions = versions.join(
            registry.get_entry_by_version(entries, version), "entry_id", "left_semi"
        )
    return versions


def load_tiered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved predictions and add their rule results, flags and tiers."""
    return tiers.tier_predictions(read_table(spark, data_dir, "past_predictions"))[0]


def save_evaluation(
    tiered_df: DataFrame, thresholds: Thresholds, outputs: Outputs
) -> DataFrame:
    """Save the labels, thresholds and report, and return the tier aggregates. Tiers are computed only once."""
    labels, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("tier_labels").overwrite(tiered_df),
        lambda: _save_thresholds(thresholds, outputs),
    )
    # One partition is enough: there are at most eight aggregate rows per cluster.
    tier_aggregates = materialize(evaluation.compute_tier_aggregates(labels)).coalesce(
        1
    )
    report = evaluation.evaluation_report(tier_aggregates, thresholds)
    outputs.table("evaluation_report").overwrite(
        create_small_dataframe(outputs.spark, [[report]], "report_json string")
    )
    return tier_aggregates


def ensure_registry(data_dir: str, outputs: Outputs) -> None:
    """Create the output registry if it doesn't exist, seeding it from the input registry when available."""
    table = outputs.table("model_registry")
    if not table.exists():
        table.overwrite(
            read_table(outputs.spark, data_dir, "model_registry", optional=True)
        )


def register(
    outputs: Outputs, trained_at: datetime, metrics: str, notes: str, artifact_dir: str
) -> int:
    """Append an entry to the saved registry unless it already exists, and return its entry_id."""
    table = outputs.table("model_registry")
    entry_id, is_registered = registry.find_entry_id(table.read(), trained_at, notes)
    if not is_registered:
        table.append(
            registry.create_entry(
                outputs.spark, entry_id, trained_at, metrics, notes, artifact_dir
            )
        )
    return entry_id


def _save_thresholds(thresholds: Thresholds, outputs: Outputs) -> None:
    df = create_small_dataframe(
        outputs.spark,
        [thresholds],
        "threshold_a double, threshold_b double, percentile double",
    )
    outputs.table("thresholds").overwrite(df)
