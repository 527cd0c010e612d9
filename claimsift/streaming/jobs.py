"""Structured Streaming jobs.

Billing rows can arrive days late and must not be dropped, so no watermarks are used. Spark's streaming state is
limited to hourly or daily counts; state that grows with the row count is stored in output tables instead.
Each job processes all available data and returns its current result, or runs continuously if ``every`` sets a
trigger interval such as "5 minutes". The result is empty if no data has arrived yet.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import (
    collect_distinct_dates,
    aliased_columns,
    with_columns,
)
from claimsift.functions.sql import is_in
from claimsift.models.model import TIERING_COLUMNS, AnomalyModel
from claimsift.operators.divergence import compute_drift_scores
from claimsift.operators.drift_baseline import count_bins
from claimsift.operators.file_intake import ingest_files
from claimsift.operators.rules import count_hourly_rule_hits
from claimsift.parallel import run_concurrently, repartition_small_scan
from claimsift.plans.drift import SCORE_COLUMNS, ensure_baseline
from claimsift.sources.billing_csv import parse_file_lines
from claimsift.sources.folders import stream_folder
from claimsift.sources.outputs import MAX_LIVE_VERSIONS, Outputs
from claimsift.sources.tables import stream_table
from claimsift.streaming.micro_batches import get_micro_batch_files, run_stream
from claimsift.streaming.updates import update_flagged_rows, update_resubmissions

WINDOW_DAYS = 7

# Counts are partially aggregated before the shuffle, so the two aggregating streams hold little state unless there
# are many departments. The partition count is fixed when a stream first starts.
DEFAULT_STATE_PARTITIONS = 8

_LEDGER_SCHEMA = "file_name string, outcome string, rows_loaded long, invalid_rows long, failed_checks array<string>"
_FLAGGED_ROWS_SCHEMA = """
    record_id long, batch_date date, cluster_id long, score_a double, score_b double,
    flag_a int, flag_b int, flag_c int, tier int
"""
_WINDOW_DRIFT_SCHEMA = """
    window_start date, column_name string, window_rows long,
    jsd_score double, psi_score double, drifted boolean, severity string
"""
_RULE_ALERTS_SCHEMA = """
    hour_start timestamp_ntz, department string, n_rows long,
    rule_2_hits long, rule_3_hits long, rule_4_hits long, flagged_rows long, flagged_charge double
"""
_RESUBMITTED_CLAIMS_SCHEMA = """
    record_id long, patient_id long, appointment_id string, first_record_id long, seconds_after long, identical boolean
"""


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each new file in the landing folder exactly once and return the ledger of per-file outcomes.

    Appends to the same tables as ``ingest_billing_files``. Invalid files are recorded in the ledger and do not
    fail the stream.
    """
    outputs = Outputs(spark, output_dir)

    def write_batch(files_df: DataFrame, batch_label: str) -> None:
        ingest_result = ingest_files(parse_file_lines(repartition_small_scan(files_df)))
        ledger_df = (
            ingest_result.ledger_of(get_micro_batch_files(outputs, batch_label))
            if folder
            else ingest_result.ledger
        )
        run_concurrently(
            files_df.sparkSession,
            lambda: _append(
                ingest_result.clean_rows(), batch_label, outputs, "ingested_rows"
            ),
            lambda: _append(
                ingest_result.failing_rows(), batch_label, outputs, "failing_file_rows"
            ),
            lambda: _append(ledger_df, batch_label, outputs, "file_ledger"),
        )

    if folder:
        stream_df = stream_folder(spark, folder, files_per_batch)
    else:
        stream_df = stream_table(spark, data_dir, "billing_files", files_per_batch)
    run_stream(stream_df, write_batch, outputs, "ingest_files", every)
    return outputs.table("file_ledger").read(_LEDGER_SCHEMA).drop("missing_columns")


def stream_score_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming billing rows and incrementally update flagged_rows (tiers 1 to 3).

    The forests score each row once, and the scores are stored in streamed_scores. New charges shift the mean used
    by rule 1, so stored rows with charges between the old and new thresholds are re-evaluated.
    """
    outputs = Outputs(spark, output_dir)
    model = AnomalyModel.open(spark, model_dir or data_dir)
    # Load the model up front so its lookup table persists across micro-batches.
    model.load()

    def write_batch(records_df: DataFrame, batch_label: str) -> None:
        scores_df = model.score(records_df, ["batch_date"]).select(*TIERING_COLUMNS)
        run_concurrently(
            records_df.sparkSession,
            lambda: update_flagged_rows(scores_df, batch_label, outputs),
            lambda: _append(
                model.unscorable(records_df),
                batch_label,
                outputs,
                "streamed_unscorable_rows",
            ),
        )

    run_stream(
        stream_table(spark, data_dir, "billing_records", files_per_batch),
        write_batch,
        outputs,
        "score_batches",
        every,
    )
    return outputs.table("flagged_rows").read(_FLAGGED_ROWS_SCHEMA)


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Incrementally update window_drift with drift scores over seven-day sliding windows.

    The stream counts each row once, by arrival date. Window counts are summed from the daily counts, and only
    windows that contain an updated day are rescored.
    """
    outputs = Outputs(spark, output_dir)
    baseline = ensure_baseline(data_dir, outputs)
    daily_counts_table = outputs.table("daily_bin_counts")
    drift_table = outputs.table("window_drift")

    def explode_windows(counts_df: DataFrame) -> DataFrame:
        exploded_df = with_columns(
            counts_df, days_back=f"explode(sequence(0, {WINDOW_DAYS - 1}))"
        )
        return with_columns(exploded_df, window_start="date_sub(day, days_back)")

    def write_batch(updated_counts_df: DataFrame, _batch_label: str) -> None:
        upserted_df = daily_counts_table.replace(
            updated_counts_df, ["day", "column_name", "bin"]
        )
        window_starts = collect_distinct_dates(
            explode_windows(upserted_df), "window_start"
        )
        affected_df = explode_windows(daily_counts_table.read()).filter(
            is_in("window_start", window_starts)
        )
        counts_df = affected_df.groupBy("window_start", "column_name", "bin").agg(
            *aliased_columns(n_rows="sum(n_rows)")
        )
        scores_df = compute_drift_scores(counts_df, baseline.counts, ["window_start"])
        drift_df = scores_df.selectExpr(
            "window_start", "column_name", "batch_rows AS window_rows", *SCORE_COLUMNS
        )
        drift_table.replace(drift_df, ["window_start"])
        for table in (daily_counts_table, drift_table):
            table.compact(MAX_LIVE_VERSIONS)

    records_df = with_columns(
        stream_table(spark, data_dir, "billing_records", files_per_batch),
        day="date(received_at)",
    )
    daily_counts_df = count_bins(baseline.binned(records_df), ["day"])
    run_stream(
        daily_counts_df, write_batch, outputs, "drift_monitor", every, state_partitions
    )
    return drift_table.read(_WINDOW_DRIFT_SCHEMA)


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Update rule_alerts with counts of payments inconsistent with their claim status, by hour and department."""
    outputs = Outputs(spark, output_dir)
    alerts_table = outputs.table("rule_alerts")

    def write_batch(updated_counts_df: DataFrame, _batch_label: str) -> None:
        alerts_table.replace(
            updated_counts_df.filter("flagged_rows > 0"), ["hour_start", "department"]
        )
        alerts_table.compact(MAX_LIVE_VERSIONS)

    hourly_counts_df = count_hourly_rule_hits(
        stream_table(spark, data_dir, "billing_records", files_per_batch)
    )
    run_stream(
        hourly_counts_df, write_batch, outputs, "rule_alerts", every, state_partitions
    )
    return alerts_table.read(_RULE_ALERTS_SCHEMA)


def stream_duplicate_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update resubmitted_claims, linking each resubmission to the claim's first submission.

    The first submission can arrive late, in which case all other submissions must be relinked to it. History is
    therefore stored in the claim_submissions table rather than in keyed state, so even a very large claim is
    distributed across the cluster. Unless relinking is needed, a micro-batch reads only claim_firsts, which holds
    the first submission of each claim.
    """
    outputs = Outputs(spark, output_dir)
    records_df = stream_table(spark, data_dir, "billing_records", files_per_batch)
    run_stream(
        records_df,
        partial(update_resubmissions, outputs=outputs),
        outputs,
        "duplicate_claims",
        every,
    )
    return outputs.table("resubmitted_claims").read(_RESUBMITTED_CLAIMS_SCHEMA)


def _append(df: DataFrame, batch_label: str, outputs: Outputs, table_name: str) -> None:
    table = outputs.table(table_name)
    table.append(df, batch_label)
    table.compact(MAX_LIVE_VERSIONS)
