"""Jobs that write daily reports and query the report history.

History jobs read the report_files table, or the directory or single file given by ``folder``.
"""

from collections.abc import Callable
from datetime import date
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from claimsift.functions.frames import with_columns
from claimsift.models.model import SCORED_COLUMNS, AnomalyModel, assign_batch_tiers
from claimsift.operators import daily_reports, registry, report_history, run_summaries
from claimsift.operators.cleaning import fill_with_group_modes
from claimsift.operators.lookups import Lookup
from claimsift.operators.tiers import IS_CRITICAL
from claimsift.operators.uploads import REQUIRED_COLUMNS, Uploads
from claimsift.parallel import run_concurrently
from claimsift.plans.encoding import quarantine
from claimsift.schema import IDENTITY_COLUMNS
from claimsift.scratch import materialize
from claimsift.sources.billing_csv import read_large_file_lines, read_batch_csv
from claimsift.sources.filesystem import Location
from claimsift.sources.folders import read_folder
from claimsift.sources.outputs import Outputs
from claimsift.sources.reports import (
    SavedReports,
    deduplicate_reports,
    read_reports,
    prune_report_schema,
)
from claimsift.sources.tables import (
    DAILY_TABLE,
    read_batches,
    read_documents,
    read_table,
    read_saved_chunks,
)

INLINE_SOURCE = "inline_dataframe"


def build_daily_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    batch_date: date | None = None,
    csv_file: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Impute, score and report on each daily batch, and return the summary metrics of each report.

    Batches are read from billing_records, or from ``csv_file`` as the batch for ``batch_date`` (default: today).
    Each gets a JSON report and a human-readable summary in report_files, overwritten on rerun. Sources other than
    billing_records get their own run ids, so reports from two sources on the same day don't collide. Rows that
    can't be scored are quarantined in unscorable_rows.
    """
    if csv_file:
        records_df = read_batch_csv(spark, csv_file, batch_date or date.today())
    else:
        records_df = read_batches(spark, data_dir, batch_date)
    source_name = source_name or (PurePath(csv_file).name if csv_file else DAILY_TABLE)
    outputs = Outputs(spark, output_dir)
    model = AnomalyModel.open(spark, model_dir or data_dir)
    tiered_df, unscorable_df = run_concurrently(
        spark,
        lambda: score_for_reports(records_df, model),
        lambda: quarantine(
            model.unscorable(records_df), records_df, outputs, source_name
        ),
    )
    return write_daily_reports(tiered_df, unscorable_df, source_name, outputs)


def report_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame | None = None,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    folder: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Create a run and an anomaly report per uploaded file, and return each file's status and summary metrics.

    Uploads come from the billing_files table, a directory or single file (``folder``), or a DataFrame (``rows``).
    Only the feature input columns are required. Reports are written to report_files without overwriting those of
    other uploads. Rejected files are listed in refused_uploads, and unscorable rows in unscorable_upload_rows.
    """
    outputs = Outputs(spark, output_dir)
    model = AnomalyModel.open(spark, model_dir or data_dir)
    uploads, _ = run_concurrently(
        spark,
        lambda: _read_uploads(spark, data_dir, rows, folder, source_name),
        model.load,
    )
    rejected_df = uploads.files.filter("status != 'ok'").select(
        "file_name", "status", "missing_columns"
    )
    quarantined_df = model.unscorable(uploads.rows).withColumnRenamed(
        "record_id", "row_no"
    )
    quarantined_df = quarantined_df.join(
        uploads.files.select("file_name", "run_id"), "file_name"
    )
    tiered_df, unscorable_df, _ = run_concurrently(
        spark,
        lambda: score_for_reports(uploads.rows, model, "file_name"),
        lambda: outputs.table("unscorable_upload_rows").replace(
            quarantined_df, ["run_id"], uploads.files
        ),
        lambda: outputs.table("refused_uploads").replace(
            rejected_df, ["file_name"], uploads.files
        ),
    )
    runs_df = uploads.files.withColumn(
        "source_name", coalesce(lit(source_name), "file_name")
    )
    metrics_df = _write_reports(
        tiered_df,
        unscorable_df,
        "file_name",
        lambda df: df.join(runs_df, "file_name"),
        outputs,
    )
    return uploads.files.drop("missing_columns").join(metrics_df, "file_name", "left")


def run_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List past runs with their summary metrics, newest first, skipping unreadable files."""
    return report_history.list_past_runs(
        load_saved_reports(spark, data_dir, folder).files
    )


def latest_report(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the most recently saved readable report."""
    return report_history.get_latest_report(
        load_saved_reports(spark, data_dir, folder).files
    )


def saved_report_cases(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Flatten the critical cases of all saved reports into one searchable table."""
    return report_history.flatten_cases(load_saved_reports(spark, data_dir, folder))


def report_decision_status(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Show which reported runs have been submitted for a decision and which are still pending."""
    replies_df = read_table(spark, data_dir, "decision_replies", optional=True)
    return report_history.get_decision_status(
        load_saved_reports(spark, data_dir, folder).files, replies_df
    )


def report_model_health(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compare each run's anomaly rate with the training rate of the model version active at the time."""
    files_df = load_saved_reports(spark, data_dir, folder).files
    reports_df = deduplicate_reports(
        read_reports(files_df, prune_report_schema("anomaly_summary"))
    )
    return registry.compare_rates_to_training(
        reports_df, read_table(spark, data_dir, "model_registry")
    )


def load_saved_reports(
    spark: SparkSession, data_dir: str, folder: str | None
) -> SavedReports:
    if folder:
        return SavedReports(read_folder(spark, folder))
    chunks = read_saved_chunks(spark, data_dir, "report_files")
    return (
        SavedReports.in_pieces(chunks)
        if chunks
        else SavedReports(read_documents(spark, data_dir, "report_files"))
    )


def score_for_reports(
    records_df: DataFrame, model: AnomalyModel, batch_col: str = "batch_date"
) -> DataFrame:
    """Impute missing values, then score and tier the rows of complete batches.

    Raw identity columns are passed through to avoid joining them back. Except for department, they are stored
    only for the few rows that can still reach tier 3.
    """
    raw_columns = {
        f"raw_{column}": column for column in IDENTITY_COLUMNS if column != "department"
    }
    input_df = with_columns(records_df, **raw_columns)
    imputed_df, _ = run_concurrently(
        model.spark, lambda: fill_with_group_modes(input_df, [batch_col]), model.load
    )
    scores_df = model.score(imputed_df, [batch_col, "department", *raw_columns])
    identity_exprs = [
        f"IF(flag_a + flag_b = 2, {alias}, NULL) AS {column}"
        for alias, column in raw_columns.items()
    ]
    return assign_batch_tiers(
        materialize(
            scores_df.selectExpr(
                batch_col, *SCORED_COLUMNS, "age", "department", *identity_exprs
            )
        ),
        batch_col,
    )


def write_daily_reports(
    tiered_df: DataFrame, unscorable_df: DataFrame, source_name: str, outputs: Outputs
) -> DataFrame:
    """Write one report per batch_date from the output of ``score_for_reports``, and return the summary metrics."""
    run_id = run_summaries.run_id_expr("batch_date")
    if source_name != DAILY_TABLE:
        run_id = f"concat_ws('_', {run_id}, {run_summaries.short_hash('source_name')})"

    def add_run_metadata(df: DataFrame) -> DataFrame:
        return with_columns(
            df.withColumn("source_name", lit(source_name)),
            run_id=run_id,
            run_date="batch_date",
        )

    return _write_reports(
        tiered_df, unscorable_df, "batch_date", add_run_metadata, outputs
    )


def _write_reports(
    tiered_df: DataFrame,
    unscorable_df: DataFrame,
    batch_col: str,
    add_run_metadata: Callable,
    outputs: Outputs,
):
    """Write one report per batch and return the summary metrics.

    ``add_run_metadata`` adds run_id, run_date and source_name to a DataFrame with one row per batch.
    """
    all_rows_df = tiered_df.unionByName(
        unscorable_df.select(batch_col), allowMissingColumns=True
    )
    runs, cases = run_concurrently(
        outputs.spark,
        lambda: Lookup.of(
            add_run_metadata(run_summaries.summarize_runs(all_rows_df, batch_col))
        ),
        lambda: daily_reports.number_cases(tiered_df.filter(IS_CRITICAL), batch_col),
    )
    outputs.table("report_files").replace(
        daily_reports.build_report_documents(runs, cases, batch_col),
        ["run_id"],
        runs.entries,
    )
    return run_summaries.select_summary_metrics(runs.entries, batch_col)


def _read_uploads(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame | None,
    path: str | None,
    name: str | None,
):
    if rows is not None:
        return Uploads.of_table(rows, name or INLINE_SOURCE)
    if not path:
        return Uploads.of_files(read_documents(spark, data_dir, "billing_files"))
    files_df = read_folder(spark, path)
    location = Location(spark, path)
    if location.is_folder() or not location.size():
        return Uploads.of_files(files_df)
    return Uploads.of_lines(
        files_df, read_large_file_lines(spark, path, REQUIRED_COLUMNS)
    )
