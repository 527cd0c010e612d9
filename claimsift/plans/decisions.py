"""Jobs that turn saved reports into briefs, LLM prompts, parsed decisions and action items."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.functions.frames import aliased_columns
from claimsift.operators import briefs, chat, decision_reports, decisions
from claimsift.parallel import run_concurrently
from claimsift.plans.reports import load_saved_reports
from claimsift.scratch import materialize
from claimsift.sources.folders import assemble_files
from claimsift.sources.outputs import Outputs
from claimsift.sources.reports import (
    SavedReports,
    deduplicate_reports,
    parse_report_files,
    read_reports,
    prune_report_schema,
)
from claimsift.sources.tables import read_documents, read_table

CHAT_URL_SETTING = "spark.claimsift.chat.url"
DEFAULT_CHAT_MODEL = "llama3.2"


def case_briefs(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Format each critical case in the saved reports as a human-readable text block."""
    return briefs.build_case_blocks(
        load_saved_reports(spark, data_dir, folder).cases(briefs.CASE_FIELDS)
    )


def situation_briefs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build each run's brief for the LLM and save the rendered prompts."""
    prompts = _build_briefs(spark, data_dir, folder).prompts()
    return briefs.extract_briefs_with_lengths(
        Outputs(spark, output_dir).table("prompts").replace(prompts, ["run_id"])
    )


def request_model_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folder: str | None = None,
    chat_url: str | None = None,
    model_name: str = DEFAULT_CHAT_MODEL,
    settings: chat.ChatSettings = chat.DEFAULT_SETTINGS,
) -> DataFrame:
    """Send each run's brief to an LLM, with up to three attempts, and log the replies.

    The endpoint is ``chat_url``, falling back to the session's ``spark.claimsift.chat.url``. If neither is set, no
    requests are sent. A run with no response is logged in decision_replies with an empty reply and the error,
    and is retried on the next call. A run that already has a reply is resubmitted only if its report has changed.

    Briefs are never truncated. A brief that exceeds the context window, or has more cases than one reply can cover,
    is split across several requests whose decisions are merged. A truncated reply counts as a failed attempt.
    """
    url = chat_url or spark.conf.get(CHAT_URL_SETTING, None)
    model = (
        chat.HttpChatModel(
            url, model_name, settings.context_tokens, settings.reply_tokens
        )
        if url
        else None
    )
    return request_and_log(
        _build_briefs(spark, data_dir, folder),
        model,
        Outputs(spark, output_dir),
        settings,
    )


def extract_reply_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON object from each free-text reply and record the extraction method."""
    return decisions.reply_objects(read_documents(spark, data_dir, "decision_replies"))


def normalize_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each reply into a decision, with defaults for missing fields and a fallback for unusable replies."""
    return decisions.summarize_decisions(_read_decisions(spark, data_dir))


def decision_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the decisions into one row per immediate action, ordered by priority."""
    return decisions.explode_actions(_read_decisions(spark, data_dir))


def decision_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the department and payer directives of all decisions into one table."""
    return decisions.explode_directives(_read_decisions(spark, data_dir))


def decision_feedback_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decisions' feedback on model health, thresholds and data quality for the model owners."""
    return decisions.explode_feedback(_read_decisions(spark, data_dir))


def critical_case_coverage(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Check that every critical case has a dedicated action in its run's decision."""
    cases = load_saved_reports(spark, data_dir, folder).cases(["patient_id"])
    replies = read_documents(spark, data_dir, "decision_replies", optional=True)
    return decisions.compute_case_coverage(
        cases.select("run_id", "case_no", "entry.patient_id"), replies
    )


def build_decision_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build a validated decision from each saved report and its run's latest reply, and return the summaries.

    Writes the decisions table, plus a nested JSON report, a text memo and the brief for each run to decision_files.
    Reprocessing a run replaces its output. Files that can't be parsed as reports are listed in unreadable_reports.
    """
    reports, replies, tier_sizes = run_concurrently(
        spark,
        lambda: load_saved_reports(spark, data_dir, folder),
        lambda: read_table(spark, data_dir, "decision_replies", optional=True),
        lambda: _read_training_tier_sizes(spark, data_dir),
    )
    return decide_reports(reports, replies, tier_sizes, Outputs(spark, output_dir))


def look_up_runs(
    spark: SparkSession,
    data_dir: str,
    run_ids: DataFrame | None = None,
    *,
    run_id: str | None = None,
    folder: str | None = None,
    decisions_dir: str | None = None,
) -> DataFrame:
    """Fetch the report and decision for one ``run_id``, a DataFrame of ``run_ids``, or all known runs.

    The status is not_found if the report is missing and undecided if the reply is missing. A decision saved in
    ``decisions_dir`` or ``data_dir`` takes precedence over any reply. Read-only, with no scoring or LLM requests.
    """
    reports = load_saved_reports(spark, data_dir, folder)
    replies = read_documents(spark, data_dir, "decision_replies", optional=True)
    if run_id is not None:
        run_ids = spark.sql("SELECT :run_id AS run_id", {"run_id": run_id})

    def filter_runs(df: DataFrame) -> DataFrame:
        if run_id is not None:
            return df.filter(col("run_id") == run_id)
        return df if run_ids is None else df.join(run_ids, "run_id", "left_semi")

    if reports.pieces is None:
        report_texts = deduplicate_reports(
            filter_runs(read_reports(reports.files, prune_report_schema()))
        )
    else:
        report_texts = assemble_files(filter_runs(reports.pieces), "run_id")
    report_texts = materialize(report_texts.select("run_id", "file_name", "file_text"))
    columns = ["run_id", "reply_id", "model_name", *decisions.DECISION_COLUMNS]
    run_decisions = decisions.with_decisions(
        decisions.get_latest_replies(filter_runs(replies))
    ).select(*columns)
    if (table := Outputs(spark, decisions_dir or data_dir).table("decisions")).exists():
        saved_decisions = filter_runs(table.read()).select(*columns)
        run_decisions = saved_decisions.union(
            run_decisions.join(saved_decisions, "run_id", "left_anti")
        )
    known_run_ids = report_texts.select("run_id").union(
        replies.select("run_id").dropna()
    )
    return decisions.run_lookups(
        (run_ids or known_run_ids).select("run_id").distinct(),
        report_texts,
        run_decisions,
    )


def request_and_log(
    run_briefs: briefs.Briefs,
    model: chat.ChatModel | None,
    outputs: Outputs,
    settings: chat.ChatSettings,
) -> DataFrame:
    """Request decisions for runs with no reply since their report was saved, and return the appended log rows."""
    reply_log = outputs.table("decision_replies")
    if reply_log.exists():
        replies_by_run = reply_log.read().filter("reply_text != ''").groupBy("run_id")
        runs = run_briefs.runs.join(
            replies_by_run.agg(*aliased_columns(answered_at="max(replied_at)")),
            "run_id",
            "left",
        )
        run_briefs = run_briefs._replace(
            runs=runs.filter("answered_at IS NULL OR answered_at < modified_at")
        )
    return reply_log.append(chat.request_replies(run_briefs, model, settings))


def decide_reports(
    reports: SavedReports, replies: DataFrame, tier_sizes: Mapping, outputs: Outputs
) -> DataFrame:
    """Save the decision for each report and return the summaries. Each file is parsed once."""
    outlines = _build_outlines(reports, tier_sizes)

    def save_decisions() -> DataFrame:
        run_briefs = briefs.Briefs.of(outlines, reports)
        run_decisions = outputs.table("decisions").replace(
            decision_reports.build_run_decisions(run_briefs, replies), ["run_id"]
        )
        outputs.table("decision_files").replace(
            decision_reports.build_decision_documents(run_decisions, run_briefs),
            ["run_id"],
        )
        return run_decisions.selectExpr(*decision_reports.SUMMARY_COLUMNS)

    def save_unreadable_reports() -> None:
        unreadable_files = outlines.filter("run_id IS NULL").select(
            "file_name", "modified_at"
        )
        outputs.table("unreadable_reports").replace(
            unreadable_files, ["file_name"], outlines
        )

    return run_concurrently(outputs.spark, save_decisions, save_unreadable_reports)[0]


def _read_training_tier_sizes(spark: SparkSession, data_dir: str) -> Mapping:
    return briefs.training_tier_sizes(
        read_table(spark, data_dir, "model_registry", optional=True)
    )


def _build_outlines(reports: SavedReports, tier_sizes: Mapping) -> DataFrame:
    return materialize(
        briefs.build_brief_sections(
            parse_report_files(reports.files, briefs.BRIEF_REPORT_PARTS), tier_sizes
        )
    )


def _build_briefs(
    spark: SparkSession, data_dir: str, folder: str | None
) -> briefs.Briefs:
    reports = load_saved_reports(spark, data_dir, folder)
    return briefs.Briefs.of(
        _build_outlines(reports, _read_training_tier_sizes(spark, data_dir)), reports
    )


def _read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.parse_distinct_decisions(
        read_documents(spark, data_dir, "decision_replies")
    )
