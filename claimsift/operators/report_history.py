"""Tables derived from the saved reports directory: run history, cases and decision status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from claimsift.functions.frames import aliased_columns
from claimsift.operators.ordering import with_row_number
from claimsift.scratch import materialize
from claimsift.sources.reports import (
    TIER_KEYS,
    SavedReports,
    read_reports,
    prune_report_schema,
)

_SUMMARY_SCHEMA = prune_report_schema("run_date", "batch_info", "anomaly_summary")

# Maps each run history column to its field path in the report.
_RUN_COLUMNS = {
    "run_id": "run_id",
    "run_date": "run_date",
    "source_name": "batch_info.source",
    "total_records": "batch_info.total_records",
    **{f"tier_{tier}": f"anomaly_summary.{key}" for tier, key in TIER_KEYS.items()},
    "anomaly_rate_pct": "anomaly_summary.overall_anomaly_rate_pct",
}

# Maps each case table column to its field name in the report.
_CASE_COLUMNS = {
    "record_index": "record_index",
    "patient_id": "patient_id",
    "physician_id": "physician_id",
    "cluster_id": "cluster",
    "department": "department",
    "diagnosis": "diagnosis",
    "claim_status": "claim_status",
    "payer_name": "payer_name",
    "score_a": "score_A",
    "score_b": "score_B",
    "charge_z_score": "charge_z_score",
    "charge_amount_usd": "charge_amount_USD",
    "payment_amount_usd": "payment_amount_USD",
    "rules_triggered": "rules_triggered",
}


def list_past_runs(files_df: DataFrame) -> DataFrame:
    """Return reports with complete summary metrics, numbered by descending file name (newest first)."""
    metrics_df = read_reports(files_df, _SUMMARY_SCHEMA).select(
        "file_name", *aliased_columns(**_RUN_COLUMNS)
    )
    numbered_df = with_row_number(
        materialize(metrics_df).dropna(), [], [desc("file_name")], "list_no"
    )
    return numbered_df.select("file_name", "list_no", *_RUN_COLUMNS)


def get_latest_report(files_df: DataFrame) -> DataFrame:
    """Return the most recently modified readable report, if any, excluding summary files."""
    reports_df = read_reports(
        files_df.filter("NOT contains(file_name, '_summary')"), _SUMMARY_SCHEMA
    )
    columns = {
        name: _RUN_COLUMNS[name]
        for name in ("run_id", "source_name", "total_records", "tier_3")
    }
    newest_first = [desc("modified_at"), desc("file_name")]
    return (
        reports_df.select("file_name", "modified_at", *aliased_columns(**columns))
        .orderBy(*newest_first)
        .limit(1)
    )


def get_decision_status(files_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return the decision status of each reported run. A run is decided once any reply is logged for it."""
    reports_df = read_reports(files_df, prune_report_schema())
    runs_df = reports_df.groupBy("run_id").agg(
        *aliased_columns(n_reports="count(*)", reported_at="min(modified_at)")
    )
    reply_stats_df = replies_df.groupBy("run_id").agg(
        *aliased_columns(
            n="count(DISTINCT reply_id)", last_replied_at="max(replied_at)"
        )
    )
    status_columns = aliased_columns(
        n_replies="coalesce(n, 0)", decided="n IS NOT NULL"
    )
    return runs_df.join(reply_stats_df, "run_id", "left").select(
        *runs_df.columns, *status_columns, "last_replied_at"
    )


def flatten_cases(reports: SavedReports) -> DataFrame:
    """Flatten the critical cases from all runs into one row per case."""
    columns = {column: f"entry.{field}" for column, field in _CASE_COLUMNS.items()}
    return reports.cases(_CASE_COLUMNS.values()).select(
        "run_id", "case_no", *aliased_columns(**columns)
    )
