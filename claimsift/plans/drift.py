"""Jobs that monitor the daily batches for drift from the training data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import NotFoundError
from claimsift.operators import drift, drift_history
from claimsift.operators.drift_baseline import Baseline, sample_baseline, estimate_edges
from claimsift.parallel import run_concurrently
from claimsift.schema import FREE_TEXT_COLUMNS
from claimsift.scratch import materialize
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_batches, read_table

SCORE_COLUMNS = ("jsd_score", "psi_score", "drifted", "severity")


def fit_drift_baseline(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the training extract's distributions to drift_baseline so drift checks don't need the training rows."""
    return save_baseline(
        read_table(spark, data_dir, "billing_extract"), Outputs(spark, output_dir)
    ).describe()


def monitor_batch_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    baseline_dir: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Compute drift scores per monitored column for one or all daily batches, and append them to drift_log.

    Uses the baseline in ``baseline_dir`` if given. Otherwise the first run fits and saves one.
    """
    outputs = Outputs(spark, output_dir)
    baseline = (
        load_baseline(Outputs(spark, baseline_dir))
        if baseline_dir
        else ensure_baseline(data_dir, outputs)
    )
    scores = check_and_log_drift(
        read_batches(spark, data_dir, batch_date), baseline, outputs
    )
    return scores.select(
        "batch_date", "column_name", "col_type", *SCORE_COLUMNS, "psi_severity"
    )


def append_drift_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the existing drift history and the daily batch scores to the CSV table drift_log, and return the table.

    Idempotent: reruns and interrupted runs do not create duplicates.
    """
    outputs = Outputs(spark, output_dir)
    baseline, _ = run_concurrently(
        spark,
        lambda: ensure_baseline(data_dir, outputs),
        lambda: append_history(
            read_table(spark, data_dir, "drift_log", optional=True).distinct(), outputs
        ),
    )
    scores = baseline.check(read_batches(spark, data_dir), ["batch_date"])
    append_history(drift_history.to_history_rows(scores), outputs)
    return read_history(outputs)


def drift_verdicts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the overall drift status and the drifted columns for each daily batch."""
    baseline = ensure_baseline(data_dir, Outputs(spark, output_dir))
    return drift.summarize_batch_drift(
        baseline.check(read_batches(spark, data_dir), ["batch_date"])
    )


def drift_notices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Format each daily batch's drift results as a short notice for the on-call operator."""
    baseline = ensure_baseline(data_dir, Outputs(spark, output_dir))
    return drift.build_drift_notices(
        baseline.check(read_batches(spark, data_dir), ["batch_date"])
    )


def drift_bin_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare baseline and batch counts in the baseline's decile bins for each numeric column."""
    return drift.compare_bins(
        read_batches(spark, data_dir),
        ensure_baseline(data_dir, Outputs(spark, output_dir)),
    )


def drift_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for drift within the training extract by comparing its last 20% with the rest."""
    scores = drift.compute_holdout_drift(read_table(spark, data_dir, "billing_extract"))
    return scores.select(
        "column_name", "col_type", "reference_rows", "batch_rows", *SCORE_COLUMNS
    )


def drift_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift per department by comparing its daily rows with its training rows."""
    extract = read_table(spark, data_dir, "billing_extract")
    scores = drift.compute_stratified_drift(
        extract, read_batches(spark, data_dir), "department"
    )
    return scores.select(
        "department", "column_name", "reference_rows", "batch_rows", *SCORE_COLUMNS
    )


def drift_of_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift scores and unseen category counts per batch for diagnosis, visit reason and payer name."""
    extract = read_table(spark, data_dir, "billing_extract")
    scores = drift.compute_text_drift(
        extract, read_batches(spark, data_dir), FREE_TEXT_COLUMNS, ["batch_date"]
    )
    return scores.select(
        "batch_date",
        "column_name",
        "n_categories",
        "new_categories",
        "jsd_score",
        "psi_score",
    )


def drift_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the drift history by month and column."""
    return drift_history.compute_monthly_trend(read_table(spark, data_dir, "drift_log"))


def drift_episodes(
    spark: SparkSession, data_dir: str, *, min_points: int = 3
) -> DataFrame:
    """Find consecutive drifted runs per column, which indicate sustained drift that warrants retraining."""
    return drift_history.find_drift_episodes(
        read_table(spark, data_dir, "drift_log"), min_points
    )


def approx_drift_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decile edges for a new baseline in a single pass over all daily batches."""
    return estimate_edges(read_batches(spark, data_dir))


def sample_drift_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible sample of each numeric training column and save it to drift_baseline_sample."""
    sample = sample_baseline(read_table(spark, data_dir, "billing_extract"), size, seed)
    return Outputs(spark, output_dir).table("drift_baseline_sample").overwrite(sample)


def save_baseline(training_df: DataFrame, outputs: Outputs) -> Baseline:
    """Fit a baseline, save it, and return it backed by the saved counts."""
    baseline = Baseline.fit(training_df)
    return Baseline(
        outputs.table("drift_baseline")
        .overwrite(baseline.to_table())
        .drop("bin_edges"),
        baseline.edges,
    )


def load_baseline(outputs: Outputs) -> Baseline:
    table = outputs.table("drift_baseline")
    if not table.exists():
        raise NotFoundError(
            f"No drift baseline was saved in {outputs.location}; run fit_drift_baseline first"
        )
    return Baseline.from_table(table.read())


def ensure_baseline(data_dir: str, outputs: Outputs) -> Baseline:
    """Load the saved baseline, or fit and save one from the training extract if none exists."""
    if outputs.table("drift_baseline").exists():
        return load_baseline(outputs)
    return save_baseline(
        read_table(outputs.spark, data_dir, "billing_extract"), outputs
    )


def check_and_log_drift(
    records: DataFrame, baseline: Baseline, outputs: Outputs
) -> DataFrame:
    """Compute drift scores for each batch, append them to the history, and return them."""
    scores = materialize(baseline.check(records, ["batch_date"]))
    append_history(drift_history.to_history_rows(scores), outputs)
    return scores


def append_history(df: DataFrame, outputs: Outputs) -> None:
    """Append the rows of ``df`` that are not already in the drift history."""
    table = outputs.table("drift_log")
    table.append(
        drift_history.filter_new_rows(read_history(outputs), df)
        if table.exists()
        else df
    )


def read_history(outputs: Outputs) -> DataFrame:
    """Read the drift history, restoring empty strings that CSV reads as null. Its string columns are never null."""
    return outputs.table("drift_log").read().fillna("")
