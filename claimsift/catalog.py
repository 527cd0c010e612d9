"""Registry of all runnable jobs, grouped by category."""

from claimsift.plans import (
    claims,
    decisions,
    drift,
    encoding,
    end_to_end,
    evaluation,
    housekeeping,
    ingestion,
    packages,
    quality,
    reports,
    scoring,
    training,
    triage,
)
from claimsift.streaming import jobs as streams

JOB_GROUPS = {
    "Ingestion": (
        ingestion.read_billing_files,
        ingestion.check_file_structure,
        ingestion.ingest_billing_files,
        ingestion.ingest_billing_extract,
    ),
    "Data quality": (
        quality.validate_rows,
        quality.validation_report,
        quality.validate_daily_batches,
        quality.unexpected_categories,
        quality.profile_columns,
        quality.category_counts,
        quality.numeric_summary,
        quality.date_sanity,
        quality.impute_batch_modes,
    ),
    "Feature encoding": (
        encoding.prepare_training_features,
        encoding.fit_frequency_maps,
        encoding.encode_batch_features,
        encoding.unknown_binary_values,
        encoding.unseen_categories,
    ),
    "Claim audits": (
        claims.charge_outliers,
        claims.physician_billing_profile,
        claims.diagnosis_mismatches,
        claims.duplicate_claims,
        claims.upsert_current_claims,
    ),
    "Drift": (
        drift.fit_drift_baseline,
        drift.monitor_batch_drift,
        drift.append_drift_history,
        drift.drift_verdicts,
        drift.drift_notices,
        drift.drift_bin_counts,
        drift.drift_holdout_check,
        drift.drift_by_department,
        drift.drift_of_text_columns,
        drift.drift_history_trend,
        drift.drift_episodes,
        drift.approx_drift_edges,
        drift.sample_drift_baseline,
    ),
    "Training": (
        training.train_anomaly_model,
        training.fit_global_forest,
        training.fit_kmeans_clusters,
        training.choose_cluster_count,
        training.refine_centroids,
        training.fit_cluster_forests,
        training.retrain_and_compare_tiers,
    ),
    "Scoring": (
        scoring.score_daily_batches,
        packages.save_model_package,
        packages.score_from_model_package,
        scoring.explain_flagged_records,
        scoring.score_global_forest,
        scoring.score_cluster_forests,
        scoring.assign_clusters,
        scoring.cluster_sizes,
        scoring.approx_cluster_silhouette,
    ),
    "Evaluation and registry": (
        evaluation.apply_billing_rules,
        evaluation.prediction_summary,
        evaluation.score_thresholds,
        evaluation.assign_tiers,
        evaluation.tier_profiles,
        evaluation.cluster_tier_breakdown,
        evaluation.score_distribution,
        evaluation.top_anomalies,
        evaluation.contamination_sweep,
        evaluation.approx_running_thresholds,
        evaluation.evaluate_model,
        evaluation.register_model_version,
        evaluation.registry_versions,
    ),
    "Triage": (
        triage.attach_identities,
        triage.critical_cases,
        triage.rule_hits_by_tier,
        triage.run_anomaly_summary,
        triage.tier_summaries,
        triage.report_context_text,
        triage.top_flagged_physicians,
        triage.payer_anomaly_patterns,
        triage.repeat_flagged_patients,
    ),
    "Reports": (
        reports.build_daily_reports,
        reports.report_uploaded_files,
        reports.run_history,
        reports.latest_report,
        reports.saved_report_cases,
        reports.report_decision_status,
        reports.report_model_health,
    ),
    "Decisions": (
        decisions.case_briefs,
        decisions.situation_briefs,
        decisions.request_model_decisions,
        decisions.extract_reply_json,
        decisions.normalize_decisions,
        decisions.decision_actions,
        decisions.decision_directives,
        decisions.decision_feedback_notes,
        decisions.critical_case_coverage,
        decisions.build_decision_reports,
        decisions.look_up_runs,
    ),
    "End to end": (end_to_end.train_score_decide,),
    "Streaming": (
        streams.stream_ingest_files,
        streams.stream_score_batches,
        streams.stream_drift_monitor,
        streams.stream_rule_alerts,
        streams.stream_duplicate_claims,
    ),
    "Housekeeping": (
        housekeeping.export_documents,
        housekeeping.compact_output,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
