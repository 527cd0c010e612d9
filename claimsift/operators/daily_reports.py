"""Build each run's daily anomaly report as nested JSON and a Markdown summary."""

from pyspark.sql import DataFrame

from claimsift.functions import text
from claimsift.functions.frames import with_columns
from claimsift.functions.sql import literal, named_struct
from claimsift.operators.briefs import case_text
from claimsift.operators.lookups import Lookup
from claimsift.operators.ordering import with_running_total
from claimsift.operators.run_summaries import with_digest
from claimsift.operators.triage import CASE_PRIORITY, RULES_TRIGGERED
from claimsift.schema import CHARGE, IDENTITY_COLUMNS, PAYMENT, RULE_LABELS
from claimsift.sources.folders import LAST_CHUNK_NO, to_chunks
from claimsift.sources.reports import TIER_KEYS

_REPORT_FILE_NAME_EXPR = "concat(run_id, '.json')"
_SUMMARY_FILE_NAME_EXPR = "concat(run_id, '_summary.md')"


def number_cases(cases_df: DataFrame, run_key: str) -> DataFrame:
    """Add case_no and is_last to tier 3 rows, partitioned by ``run_key`` and ordered by record_id."""
    numbered_df = with_running_total(cases_df, [run_key], ["record_id"], "1")
    return with_columns(
        numbered_df, case_no="running_total", is_last="running_total = group_total"
    )


def build_report_documents(
    runs: Lookup, cases_df: DataFrame, run_key: str
) -> DataFrame:
    """Build each run's ``<run_id>.json`` and ``<run_id>_summary.md`` as chunks: a header, one per case, and a footer.

    ``runs`` holds ``summarize_runs`` output with run_id, run_date and source_name. ``cases_df`` holds the
    ``number_cases`` output for those runs, with raw identity fields.
    """
    header, footer = (
        f"to_json({fields}, map('pretty', 'true'))"
        for fields in (_report_header_expr(), _report_footer_expr())
    )
    keys = ["run_id", "run_date"]
    run_chunks = [
        (
            _REPORT_FILE_NAME_EXPR,
            0,
            rf"""regexp_replace({header}, r'\s*}}\z', ',\n  "tier_3_cases" : [')""",
        ),
        (
            _REPORT_FILE_NAME_EXPR,
            LAST_CHUNK_NO,
            f"concat('  ],', substring({footer}, 2))",
        ),
        (_SUMMARY_FILE_NAME_EXPR, 0, _markdown_summary_expr()),
        (_SUMMARY_FILE_NAME_EXPR, LAST_CHUNK_NO, text.only_if("tier_3 > 0", "'```'")),
    ]
    case_chunks = [
        (
            _REPORT_FILE_NAME_EXPR,
            "case_no",
            "concat('    ', to_json(entry), IF(is_last, '', ','))",
        ),
        (_SUMMARY_FILE_NAME_EXPR, "case_no", case_text("entry", "case_no")),
    ]
    run_id_lookup = runs.part(lambda summaries_df: summaries_df.select(run_key, *keys))
    entries_df = with_columns(
        run_id_lookup.attach(cases_df, [run_key]), entry=_case_entry_expr()
    )
    return to_chunks(with_digest(runs.entries), keys, run_chunks).union(
        to_chunks(entries_df, keys, case_chunks)
    )


def _case_entry_expr() -> str:
    return named_struct(
        record_index="record_id",
        priority=literal(CASE_PRIORITY),
        score_A="round(score_a, 4)",
        score_B="round(score_b, 4)",
        charge_z_score="round(charge_z_score, 4)",
        cluster="cluster_id",
        charge_amount_USD=f"round({CHARGE}, 2)",
        payment_amount_USD=f"round({PAYMENT}, 2)",
        age="try_cast(age AS BIGINT)",
        flags=named_struct(track_A="flag_a", track_B="flag_b", track_C="flag_c"),
        rules_triggered=RULES_TRIGGERED,
        **{column: column for column in IDENTITY_COLUMNS},
    )


def _report_header_expr() -> str:
    return named_struct(
        run_id="run_id",
        run_date="string(run_date)",
        batch_info=named_struct(
            total_records="total_records",
            source="source_name",
            unscored_records="unscored_rows",
        ),
        anomaly_summary=named_struct(
            **{key: f"tier_{tier}" for tier, key in TIER_KEYS.items()},
            overall_anomaly_rate_pct="round(anomaly_rate_pct, 2)",
            high_priority_rate_pct="round(high_priority_pct, 2)",
        ),
        track_breakdown=named_struct(
            track_A_fired="track_a_fired",
            track_B_fired="track_b_fired",
            track_C_fired="track_c_fired",
            all_three_fired="tier_3",
            two_tracks_fired="tier_2",
            one_track_fired="tier_1",
        ),
        rule_breakdown=named_struct(
            **{label: f"{rule}_hits" for rule, label in RULE_LABELS.items()}
        ),
    )


def _report_footer_expr() -> str:
    """Build the footer struct. Null fields are omitted from the JSON, so an empty tier contains only its count."""
    return named_struct(
        tier_2_summary=named_struct(
            **_tier_metric_exprs(2),
            avg_charge_USD="round(tiers[2].mean_charge, 2)",
            avg_payment_USD="round(tiers[2].mean_payment, 2)",
            cluster_distribution="map_from_entries(tiers[2].clusters)",
            top_rules="tiers[2].rules.rule_label",
        ),
        tier_1_summary=named_struct(**_tier_metric_exprs(1)),
        llm_context="digest",
    )


def _tier_metric_exprs(tier: int) -> dict[str, str]:
    return {
        "count": f"tier_{tier}",
        "avg_score_A": f"round(tiers[{tier}].mean_score_a, 4)",
        "avg_score_B": f"round(tiers[{tier}].mean_score_b, 4)",
        "top_departments": f"tiers[{tier}].departments.department",
    }


def _markdown_summary_expr() -> str:
    metrics_section = text.render_template(
        "| Tier 3 | Tier 2 | Tier 1 | Tier 0 | Unscored | Flagged | High priority |\n"
        "|---:|---:|---:|---:|---:|---:|---:|\n"
        "| {tier_3} | {tier_2} | {tier_1} | {tier_0} | {unscored_rows} | {flagged} | {high_priority} |\n\n"
        "## What fired\n\n"
        "- Track A, cluster forests: {track_a_fired}\n"
        "- Track B, global forest: {track_b_fired}\n"
        "- Track C, billing rules: {track_c_fired}\n"
        "{rule_hits}\n\n"
        "## Tiers\n\n```\n{digest}\n```",
        flagged=text.format_percent("anomaly_rate_pct"),
        high_priority=text.format_percent("high_priority_pct"),
        rule_hits=text.lines(
            *(
                f"concat('  - {label}: ', {rule}_hits)"
                for rule, label in RULE_LABELS.items()
            )
        ),
    )
    return text.join_paragraphs(
        text.render_template(
            "# Anomalies of {run_date}\n\nReport {run_id} on {total_records} rows from {source_name}."
        ),
        metrics_section,
        text.only_if("tier_3 > 0", literal("## Critical cases\n\n```")),
    )
