"""Jobs that build audit worklists from saved predictions and their archived identity fields."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import with_columns
from claimsift.operators import run_summaries, triage
from claimsift.parallel import run_concurrently
from claimsift.plans.evaluation import load_tiered_predictions
from claimsift.schema import CHARGE, IDENTITY_COLUMNS, PAYMENT
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_table


def attach_identities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join the raw identity fields to the predictions, and write them to rows_by_tier, partitioned by tier."""
    scored_columns = [
        "record_id",
        "run_date",
        "tier",
        "cluster_id",
        "score_a",
        "score_b",
        CHARGE,
        PAYMENT,
    ]
    joined_df = triage.with_identities(*_inputs(spark, data_dir))
    output_df = joined_df.selectExpr(*scored_columns, "has_identity", *IDENTITY_COLUMNS)
    return Outputs(spark, output_dir).table("rows_by_tier").overwrite(output_df)


def critical_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full case record of every tier 3 row, for immediate investigation."""
    return triage.build_case_records(*_inputs(spark, data_dir))


def rule_hits_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the billing rules by hit count within each run and tier."""
    return triage.rank_rules(load_tiered_predictions(spark, data_dir))


def run_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report summary metrics for each archived run: tier sizes, rates, track and rule hits."""
    return run_summaries.select_summary_metrics(
        _build_run_summaries(spark, data_dir)
    ).drop("unscored_rows")


def tier_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's flagged tiers: averages, top departments and rules, and cluster distribution."""
    return run_summaries.explode_flagged_tiers(_build_run_summaries(spark, data_dir))


def report_context_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plain-text digest of each run as LLM context: tier sizes, signals, rules, departments, averages."""
    run_metadata = {
        "run_id": run_summaries.run_id_expr("run_date"),
        "source_name": "'past_predictions'",
    }
    runs_df = with_columns(_build_run_summaries(spark, data_dir), **run_metadata)
    return run_summaries.with_digest(runs_df).selectExpr(
        "run_date", "run_id", "total_records", "digest AS context_text"
    )


def top_flagged_physicians(
    spark: SparkSession, data_dir: str, *, per_department: int = 10
) -> DataFrame:
    """List the physicians with the most high-priority rows in each department, as audit candidates."""
    return triage.get_top_physicians(
        triage.with_identities(*_inputs(spark, data_dir)), per_department
    )


def payer_anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per payer how often payments contradict the claim status, and the payment shortfall."""
    return triage.summarize_payers(triage.with_identities(*_inputs(spark, data_dir)))


def repeat_flagged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patient accounts that were flagged in more than one run."""
    return triage.build_watch_list(triage.with_identities(*_inputs(spark, data_dir)))


def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: load_tiered_predictions(spark, data_dir),
        lambda: read_table(spark, data_dir, "past_identities"),
    )


def _build_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_summaries.summarize_runs(
        triage.with_identities_if_flagged(*_inputs(spark, data_dir))
    )
