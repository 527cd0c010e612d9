"""Jobs that audit the daily batches without a model and maintain the current claims table."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import collect_distinct_dates
from claimsift.functions.sql import is_in
from claimsift.operators import audits, claims
from claimsift.parallel import run_concurrently
from claimsift.sources.outputs import MAX_LIVE_VERSIONS, Outputs
from claimsift.sources.tables import read_batches


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag charges outside their department's IQR fences or more than three standard deviations from the mean."""
    return audits.find_charge_outliers(read_batches(spark, data_dir))


def physician_billing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each physician's charges with their department's and flag abnormally high billing."""
    return audits.profile_physicians(read_batches(spark, data_dir))


def diagnosis_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses that were billed for a gender and age group in which they are unusually rare."""
    return audits.compute_diagnosis_lift(read_batches(spark, data_dir))


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments that were billed more than once, and show whether they were paid more than once."""
    return claims.find_duplicate_claims(read_batches(spark, data_dir))


def upsert_current_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_date: date | None = None,
    batches_per_merge: int = 31,
) -> DataFrame:
    """Upsert one or all daily batches into claim_states and return each claim's current status.

    A backlog is merged in chunks of ``batches_per_merge``, so an interruption loses at most one chunk of work.
    The upsert is idempotent and independent of batch order. Rows missing a patient or appointment ID are
    quarantined in rows_without_claim.

    The table is merge-on-read: each merge appends the states of its own claims without reading the stored ones.
    A claim's states are combined at read time, and permanently during compaction.
    """
    records_df = read_batches(spark, data_dir, batch_date)
    outputs = Outputs(spark, output_dir)
    states_table = outputs.table("claim_states")

    def merge_backlog() -> None:
        # Run at least once so that the table is created even when there are no batches.
        for batch_dates in list(
            batched(collect_distinct_dates(records_df, "batch_date"), batches_per_merge)
        ) or [()]:
            states_table.append(
                claims.claim_states(records_df.filter(is_in("batch_date", batch_dates)))
            )
            states_table.compact(MAX_LIVE_VERSIONS)

    def quarantine_null_key_rows() -> None:
        null_key_df = records_df.filter(f"NOT ({claims.CLAIM_KEY_NOT_NULL})")
        outputs.table("rows_without_claim").replace(
            null_key_df, ["batch_date"], records_df
        )

    run_concurrently(spark, merge_backlog, quarantine_null_key_rows)
    return claims.flatten_claim_states(states_table.read())
