"""Build the decision model's inputs: a text block per critical case, a situation brief per run, and the prompt."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from claimsift.functions import text
from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import literal, matching_condition_names
from claimsift.operators.registry import get_latest_entry, with_metrics
from claimsift.sources.folders import LAST_CHUNK_NO, concat_chunks_expr
from claimsift.sources.reports import (
    CASE_SCHEMA,
    OVERVIEW_SCHEMA,
    TIER_2_SCHEMA,
    TRACKS_SCHEMA,
    SavedReports,
    deduplicate_reports,
    explode_cases,
    prune_report_schema,
)

SYSTEM_PROMPT = """\
You decide, for a clinic's billing compliance team, what to do about one day's flagged billing rows.

Three independent tracks can flag a row: A compares it with similar visits, B with all visits, and C applies \
fixed billing rules. A row's tier is the number of tracks that flagged it. Tier 3 is investigated at once, \
tier 2 is scheduled for review and tier 1 is only watched.

Answer with one JSON object and no other text. Its keys:
- situation_assessment: two or three sentences on the day's risk.
- risk_level: CRITICAL, HIGH, MEDIUM or LOW.
- immediate_actions: a list of objects with priority (an integer, 1 comes first), case_ref (the patient id, \
or "batch"), action, owner and reason. Give each tier 3 case an action of its own. The owner is one of \
Fraud Investigation Unit, Billing Dept, Department Head, Payer Relations and Compliance Manager.
- department_directives: a list of objects with department, finding, directive and timeline (today, this week \
or this month). Leave it empty unless a department stands out.
- payer_directives: a list of objects with payer, finding and directive. Leave it empty unless a payer stands out.
- pipeline_feedback: an object with model_health (HEALTHY, NEEDS_REVIEW or RETRAIN_RECOMMENDED) and the lists \
of texts observations, threshold_recommendations and data_quality_flags.
- executive_summary: one paragraph for management, with the volume, the critical cases and the main step taken.

Use no facts other than those in the brief."""

DECISION_REQUEST = (
    "Decide on the situation above, and answer with the JSON object only."
)

_EXCLUDED_CASE_FIELDS = (
    "priority",
    "flags",
    "appointment_id",
    "visit_reason",
    "visit_date",
    "physician_id",
)
CASE_FIELDS = tuple(
    field for field in CASE_SCHEMA if field not in _EXCLUDED_CASE_FIELDS
)

_INCLUDED_REPORT_KEYS = (
    "run_date",
    "batch_info",
    "anomaly_summary",
    "track_breakdown",
    "rule_breakdown",
    "tier_2_summary",
)
BRIEF_REPORT_PARTS = prune_report_schema(
    *_INCLUDED_REPORT_KEYS, case_fields=CASE_FIELDS
)


def format_case_fields(case: str) -> dict[str, str]:
    """Return SQL expressions that format a case struct's amounts, payment ratio and rules. Null amounts default to 0."""
    charge, payment = (
        f"coalesce({case}.{amount}_amount_USD, 0)" for amount in ("charge", "payment")
    )
    return {
        "charge_text": text.format_currency(charge),
        "payment_text": text.format_currency(payment),
        "ratio_text": text.format_percent(payment, charge),
        "rules_text": text.format_list(f"{case}.rules_triggered"),
    }


def case_text(case: str, case_no: str) -> str:
    """Return a SQL expression that renders a case struct as a readable text block."""
    score_fields = ("score_A", "score_B", "charge_z_score")
    values = {
        **{field: f"{case}.{field}" for field in CASE_FIELDS},
        **{
            field: text.format_value(text.format_decimal(f"{case}.{field}"), "?")
            for field in score_fields
        },
        **format_case_fields(case),
        "record_index": text.format_value(f"{case}.record_index", "?"),
    }
    return text.render_template(
        "CASE {case_no} | record #{record_index}\n"
        "  patient: {patient_id}; age: {age}; department: {department}\n"
        "  diagnosis: {diagnosis}; visit type: {visit_type}; emergency: {is_emergency}\n"
        "  claim status: {claim_status}; payer: {payer_name}; payer type: {payer_type}\n"
        "  charge: {charge_text}; payment: {payment_text}; payment ratio: {ratio_text}\n"
        "  score A: {score_A}; score B: {score_B}; charge z-score: {charge_z_score}\n"
        "  rules: {rules_text}; cluster: {cluster}",
        case_no=case_no,
        **values,
    )


def build_case_blocks(cases: DataFrame) -> DataFrame:
    """Return the formatted fields and text block for each row of ``SavedReports.cases``."""
    return cases.select(
        "run_id",
        "case_no",
        *aliased_columns(
            **format_case_fields("entry"), case_text=case_text("entry", "case_no")
        ),
    )


def training_tier_sizes(registry: DataFrame) -> dict[str, int | None]:
    """Return the training row count per tier for the latest registered model, or an empty dict if unknown."""
    latest_entry = with_metrics(get_latest_entry(registry)).select("tier_sizes").first()
    return (latest_entry and latest_entry.tier_sizes) or {}


def build_brief_sections(
    reports: DataFrame, tier_sizes: Mapping[str, int | None]
) -> DataFrame:
    """Render parsed reports as text: the ``opening``, each item of tier_3_cases, and the ``closing``.

    Sections with no data are omitted; ``sections`` lists those that are included.
    """
    health_lines = [
        "MODEL HEALTH",
        *(
            f"Training rows in {tier}: {size or 0}"
            for tier, size in sorted(tier_sizes.items())
        ),
    ]
    sections = {
        "header": _header_section(),
        "overview": text.only_if("anomaly_summary IS NOT NULL", _overview_section()),
        "evidence": text.only_if(
            "track_breakdown IS NOT NULL OR rule_breakdown IS NOT NULL",
            _evidence_section(),
        ),
        "tier3_cases": literal("TIER 3 CASES"),
        "tier2_patterns": text.only_if(
            "tier_2_summary.count > 0", _tier_2_patterns_section()
        ),
    }
    rendered_df = with_columns(reports, **sections).withColumn(
        "model_health",
        lit("\n".join(health_lines) if tier_sizes else None).cast("string"),
    )
    section_names = [*sections, "model_health"]
    case_block = text.only_if("entry IS NOT NULL", case_text("entry", "position + 1"))
    return rendered_df.select(
        "run_id",
        "file_name",
        "modified_at",
        "run_date",
        *aliased_columns(
            tier2_count="coalesce(tier_2_summary.count, 0)",
            sections=matching_condition_names(
                {name: f"{name} IS NOT NULL" for name in section_names}
            ),
            opening=text.join_paragraphs(*section_names[:4]),
            tier_3_cases=f"transform(tier_3_cases, (entry, position) -> {case_block})",
            closing=rf"concat('\n', nullif({text.join_paragraphs(*section_names[4:])}, ''))",
        ),
    )


class Briefs(NamedTuple):
    """Per-run briefs, each made up of an opening, cases and an optional closing, separated by newlines.

    ``runs`` has the rows of ``build_brief_sections`` with tier3_count and n_cases; ``cases`` has run_id, case_no and
    case_text. Only ``prompts`` aggregates all cases of a run into a single value.
    """

    runs: DataFrame
    cases: DataFrame

    @classmethod
    def of(cls, sections_df: DataFrame, reports: SavedReports) -> "Briefs":
        runs = deduplicate_reports(sections_df.filter("run_id IS NOT NULL"))
        if reports.pieces is None:
            cases = explode_cases(runs).withColumnRenamed("entry", "case_text")
            runs = with_columns(
                runs,
                tier3_count="size(tier_3_cases)",
                n_cases="size(array_compact(tier_3_cases))",
            )
        else:
            cases = build_case_blocks(reports.cases(CASE_FIELDS)).select(
                "run_id", "case_no", "case_text"
            )
            case_counts = reports.pieces.groupBy("run_id").agg(
                *aliased_columns(tier3_count="count(*) - 2")
            )
            runs = with_columns(
                runs.join(case_counts, "run_id"), n_cases="int(tier3_count)"
            )
        opening = text.lines(
            "opening",
            text.only_if("n_cases = 0", literal("There are none in this run.")),
        )
        return cls(
            with_columns(runs, opening=opening, tier3_count="bigint(tier3_count)").drop(
                "tier_3_cases"
            ),
            cases,
        )

    def pieces(self) -> DataFrame:
        """Return one row per text chunk, with columns run_id, piece_no and ``piece``."""
        outer_chunks_df = self.runs.selectExpr(
            "run_id",
            f"stack(2, 0L, opening, {LAST_CHUNK_NO}, closing) AS (piece_no, piece)",
        )
        return outer_chunks_df.filter("piece IS NOT NULL").union(self.cases)

    def prompts(self) -> DataFrame:
        """Return one row per run with its system and user prompts, section names and case count."""
        briefs_df = (
            self.pieces()
            .groupBy("run_id")
            .agg(*aliased_columns(brief=concat_chunks_expr("piece")))
        )
        return self.runs.join(briefs_df, "run_id").select(
            "run_id",
            "sections",
            "n_cases",
            lit(SYSTEM_PROMPT).alias("system_prompt"),
            concat("brief", lit(f"\n\n{DECISION_REQUEST}")).alias("user_prompt"),
        )


def extract_briefs_with_lengths(prompts_df: DataFrame) -> DataFrame:
    """Extract the brief from each row of ``Briefs.prompts`` and add its character and word counts."""
    briefs_df = with_columns(
        prompts_df,
        brief=f"left(user_prompt, length(user_prompt) - {len(DECISION_REQUEST) + 2})",
    )
    length_columns = aliased_columns(
        n_chars="bigint(length(brief))",
        n_words=r"bigint(regexp_count(brief, r'(?U)\S++'))",
    )
    return briefs_df.select("run_id", "sections", "n_cases", "brief", *length_columns)


def _section_field_paths(section: str, schema: Mapping) -> dict[str, str]:
    return {field: f"{section}.{field}" for field in schema}


def _header_section() -> str:
    return text.render_template(
        "SITUATION BRIEF\n"
        "Date: {run_date}\n"
        "Run: {run_id}\n"
        "Source: {batch_info.source}\n"
        "Rows: {batch_info.total_records}"
    )


def _overview_section() -> str:
    return text.render_template(
        "OVERVIEW\n"
        "Tier 3, to investigate immediately: {tier_3_investigate_immediately}\n"
        "Tier 2, to review: {tier_2_scheduled_review}\n"
        "Tier 1, to monitor: {tier_1_monitor}\n"
        "Tier 0, normal: {tier_0_normal}\n"
        "Percent flagged: {overall_anomaly_rate_pct}\n"
        "Percent in tiers 2 and 3: {high_priority_rate_pct}",
        **_section_field_paths("anomaly_summary", OVERVIEW_SCHEMA),
    )


def _evidence_section() -> str:
    track_lines = text.render_template(
        "Flagged by track A, the cluster forests: {track_A_fired}\n"
        "Flagged by track B, the global forest: {track_B_fired}\n"
        "Flagged by track C, the billing rules: {track_C_fired}\n"
        "Flagged by three tracks: {all_three_fired}; by two: {two_tracks_fired}; by one: {one_track_fired}",
        **_section_field_paths("track_breakdown", TRACKS_SCHEMA),
    )
    rule_lines = f"transform(map_entries(rule_breakdown), rule -> {text.render_template('Hits of {rule.key}: {rule.value}')})"
    return text.lines(
        literal("EVIDENCE"),
        text.only_if("track_breakdown IS NOT NULL", track_lines),
        rule_lines,
    )


def _tier_2_patterns_section() -> str:
    fields = _section_field_paths("tier_2_summary", TIER_2_SCHEMA)
    cluster_entry = text.render_template("{cluster.value} in cluster {cluster.key}")
    clusters = f"transform(map_entries({fields['cluster_distribution']}), cluster -> {cluster_entry})"
    return text.render_template(
        "TIER 2 PATTERNS\n"
        "Rows: {rows}\n"
        "Average charge: {charge}; average payment: {payment}; payment ratio: {ratio}\n"
        "Average score A: {score_a}; average score B: {score_b}\n"
        "Leading departments: {departments}\n"
        "Leading rules: {rules}\n"
        "Clusters: {clusters}",
        rows=fields["count"],
        charge=text.format_currency(fields["avg_charge_USD"]),
        payment=text.format_currency(fields["avg_payment_USD"]),
        ratio=text.format_percent(fields["avg_payment_USD"], fields["avg_charge_USD"]),
        score_a=text.format_decimal(fields["avg_score_A"]),
        score_b=text.format_decimal(fields["avg_score_B"]),
        departments=text.format_list(fields["top_departments"]),
        rules=text.format_list(fields["top_rules"]),
        clusters=text.format_list(clusters),
    )
