"""Build each run's decision report as nested JSON and a Markdown memo, along with its source brief."""

from pyspark.sql import DataFrame

from claimsift.functions import text
from claimsift.functions.frames import with_columns
from claimsift.functions.sql import literal, named_struct
from claimsift.operators.briefs import Briefs
from claimsift.operators.decisions import (
    DECISION_COLUMNS,
    FEEDBACK_KINDS,
    LIST_SIZES,
    get_latest_replies,
    with_decisions,
)
from claimsift.sources.folders import to_chunks

SUMMARY_COLUMNS = (
    "run_id",
    "source_report",
    "run_date",
    "tier3_count",
    "tier2_count",
    "reply_id",
    "model_name",
    "is_fallback",
    "risk_level",
    *LIST_SIZES,
)

_BRIEF_FILE_NAME = "concat(run_id, '_brief.txt')"


def build_run_decisions(briefs: Briefs, replies_df: DataFrame) -> DataFrame:
    """Return SUMMARY_COLUMNS and the full decision for each run with a brief. Runs without a reply get the fallback."""
    runs_df = briefs.runs.selectExpr(
        "run_id", "file_name AS source_report", "run_date", "tier3_count", "tier2_count"
    )
    decisions_df = with_columns(
        with_decisions(runs_df.join(get_latest_replies(replies_df), "run_id", "left")),
        **LIST_SIZES,
    )
    return decisions_df.select(*dict.fromkeys([*SUMMARY_COLUMNS, *DECISION_COLUMNS]))


def build_decision_documents(decisions_df: DataFrame, briefs: Briefs) -> DataFrame:
    """Build each run's ``<run_id>_decisions.json``, ``<run_id>_decisions.md`` and ``<run_id>_brief.txt`` as chunks."""
    decision_chunks = [
        ("concat(run_id, '_decisions.json')", 0, f"to_json({_report_expr()})"),
        ("concat(run_id, '_decisions.md')", 0, _memo_expr()),
    ]
    brief_chunks_df = to_chunks(
        briefs.pieces(), ["run_id"], [(_BRIEF_FILE_NAME, "piece_no", "piece")]
    )
    return to_chunks(decisions_df, ["run_id"], decision_chunks).union(brief_chunks_df)


def _report_expr() -> str:
    return named_struct(
        run_id="run_id",
        run_date="run_date",
        model="model_name",
        source_report="source_report",
        is_fallback="is_fallback",
        decision_summary=named_struct(
            tier3_count="tier3_count",
            tier2_count="tier2_count",
            risk_level="risk_level",
            immediate_action_count="n_actions",
            department_directive_count="n_department_directives",
            payer_directive_count="n_payer_directives",
        ),
        decision_brief=named_struct(
            situation_assessment="situation_assessment",
            risk_level="risk_level",
            immediate_actions="immediate_actions",
            department_directives="array_compact(department_directives)",
            payer_directives="array_compact(payer_directives)",
            pipeline_feedback=named_struct(
                model_health="model_health",
                **{kind: f"array_compact({kind})" for kind in FEEDBACK_KINDS},
            ),
            executive_summary="executive_summary",
        ),
        situation_brief_file=_BRIEF_FILE_NAME,
    )


def _memo_expr() -> str:
    return text.join_paragraphs(
        text.render_template(
            "# Decision on {run_id}: risk {risk_level}\n\n"
            "Run of {run_date}, from {source_report}, with {tier3_count} tier 3 cases and {tier2_count} tier 2 rows. "
            "Decided by {decider}.\n\n{situation_assessment}",
            decider="IF(is_fallback, 'the fallback, for want of a usable reply', model_name)",
        ),
        _bullet_section_expr(
            "To do today",
            "immediate_actions",
            "Priority {item.priority}, case {item.case_ref}, for {item.owner}: {item.action} {item.reason}",
        ),
        _bullet_section_expr(
            "For departments",
            "department_directives",
            "{item.department} (due: {item.timeline}): {item.directive} Finding: {item.finding}",
        ),
        _bullet_section_expr(
            "For payers",
            "payer_directives",
            "{item.payer}: {item.directive} Finding: {item.finding}",
        ),
        text.render_template("## Model health\n\n{model_health}"),
        *(
            _bullet_section_expr(kind.replace("_", " ").capitalize(), kind, "{item}")
            for kind in FEEDBACK_KINDS
        ),
        text.render_template("## For management\n\n{executive_summary}"),
    )


def _bullet_section_expr(title: str, items: str, template: str) -> str:
    bullets = text.lines(
        f"transform(array_compact({items}), item -> {text.render_template('- ' + template)})"
    )
    return text.only_if(
        f"exists({items}, item -> item IS NOT NULL)",
        text.join_paragraphs(literal(f"## {title}"), bullets),
    )
