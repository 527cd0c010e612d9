"""Parse free-text LLM replies into validated decisions, with defaults for missing or invalid fields."""

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import (
    map_lookup,
    is_in,
    comma_separated,
    literal,
    named_struct,
)
from claimsift.operators.lookups import Lookup
from claimsift.operators.ordering import latest_per_group
from claimsift.sources.strict_json import (
    ANY_VALUE,
    STRING,
    STRING_OR_DIGITS,
    with_json_fields,
)

RISK_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
FEEDBACK_KINDS = ("observations", "threshold_recommendations", "data_quality_flags")
DIRECTIVE_FIELDS = {
    "department": ("department", "finding", "directive", "timeline"),
    "payer": ("payer", "finding", "directive"),
}

# Defaults for fields missing from the reply.
DEFAULT_RISK_LEVEL = "HIGH"
DEFAULT_MODEL_HEALTH = "HEALTHY"
DEFAULT_TEXTS = {
    "situation_assessment": "Situation assessment unavailable — manual review required.",
    "executive_summary": "Executive summary unavailable — manual review required.",
}
DEFAULT_ACTION = {
    "case_ref": "N/A",
    "action": "Review this record manually.",
    "owner": "Compliance Manager",
    "reason": "",
}
DEFAULT_PRIORITY = 99

# Overrides of those defaults for the fallback decision, used when a reply contains no JSON object.
FALLBACK_MODEL_HEALTH = "NEEDS_REVIEW"
FALLBACK_ACTION = {
    **DEFAULT_ACTION,
    "case_ref": "all_tier3",
    "action": "Manually review all Tier 3 cases — LLM engine offline.",
}

# Columns added by ``with_decisions``.
DECISION_COLUMNS = (
    "is_fallback",
    "risk_level",
    "model_health",
    *DEFAULT_TEXTS,
    "immediate_actions",
    *(f"{kind}_directives" for kind in DIRECTIVE_FIELDS),
    *FEEDBACK_KINDS,
)

LIST_SIZES = {
    "n_actions": "size(immediate_actions)",
    "n_department_directives": "size(department_directives)",
    "n_payer_directives": "size(payer_directives)",
}

# Expressions that extract the JSON object from a reply, in order of precedence.
_JSON_CANDIDATES = {
    "direct": "reply_text",
    "fenced": "regexp_extract(reply_text, r'(?is)```(?:json)?(.*?)```', 1)",
    "braces": r"regexp_extract(reply_text, r'(?s)\A[^{]*+(\{.*\})', 1)",
}

_REPLY_SCHEMA = {
    "risk_level": STRING,
    **dict.fromkeys(DEFAULT_TEXTS, STRING),
    "immediate_actions": [dict.fromkeys(["priority", *DEFAULT_ACTION], ANY_VALUE)],
    **{
        f"{kind}_directives": [dict.fromkeys(fields, STRING_OR_DIGITS)]
        for kind, fields in DIRECTIVE_FIELDS.items()
    },
    "pipeline_feedback": {
        "model_health": STRING,
        **dict.fromkeys(FEEDBACK_KINDS, [STRING]),
    },
}


def reply_objects(replies_df: DataFrame) -> DataFrame:
    """Return the text of the first strictly valid JSON object and its extraction method for each distinct reply."""
    parsed_df = _with_reply_fields(replies_df, {})
    extraction_columns = aliased_columns(
        method=map_lookup("candidate_no", dict(enumerate(_JSON_CANDIDATES)), "none"),
        json_text=f"get(array({comma_separated(_JSON_CANDIDATES)}), candidate_no)",
    )
    return parsed_df.select("reply_id", "run_id", *extraction_columns).dropDuplicates(
        ["reply_id"]
    )


def with_decisions(replies_df: DataFrame) -> DataFrame:
    """Parse the nullable reply_text column, adding is_fallback and one column per decision field.

    Actions get defaults for missing fields and are sorted by priority. Directives and feedback notes keep their
    positions; items of the wrong type become null.
    """
    parsed_df = with_columns(
        _with_reply_fields(replies_df, _REPLY_SCHEMA),
        is_fallback="candidate_no IS NULL",
    )
    fallback = named_struct(
        priority="1",
        item_no="1",
        **{name: literal(text) for name, text in FALLBACK_ACTION.items()},
    )
    default_health = (
        f"IF(is_fallback, '{FALLBACK_MODEL_HEALTH}', '{DEFAULT_MODEL_HEALTH}')"
    )
    return with_columns(
        parsed_df,
        risk_level=f"IF({is_in('upper(risk_level)', RISK_LEVELS)}, upper(risk_level), '{DEFAULT_RISK_LEVEL}')",
        **{
            name: f"IF({name} != '', {name}, {literal(text)})"
            for name, text in DEFAULT_TEXTS.items()
        },
        immediate_actions=f"IF(is_fallback, array({fallback}), {_sorted_actions()})",
        model_health=f"coalesce(pipeline_feedback.model_health, {default_health})",
        **{
            kind: f"coalesce(pipeline_feedback.{kind}, array())"
            for kind in FEEDBACK_KINDS
        },
    ).drop(*_JSON_CANDIDATES, "candidate_no", "pipeline_feedback")


def parse_distinct_decisions(replies_df: DataFrame) -> DataFrame:
    """Return one decision per reply_id. Deduplication runs after parsing, when rows are smallest."""
    return with_decisions(replies_df).dropDuplicates(["reply_id"])


def get_latest_replies(replies_df: DataFrame) -> DataFrame:
    """Return the latest reply for each run, even if an earlier one was more usable."""
    return latest_per_group(replies_df, ["run_id"], ["replied_at", "reply_id"])


def summarize_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return one flat row per decision, with a needs_manual_review flag."""
    return decisions_df.select(
        "reply_id",
        "run_id",
        "is_fallback",
        "risk_level",
        *aliased_columns(**LIST_SIZES),
        "model_health",
        *DEFAULT_TEXTS,
        *aliased_columns(
            needs_manual_review="situation_assessment RLIKE '(?i)unavailable|manual review'"
        ),
    )


def explode_actions(decisions_df: DataFrame) -> DataFrame:
    """Return one row per immediate action, ranked by priority within its reply."""
    return decisions_df.selectExpr(
        "reply_id", "run_id", "posexplode(immediate_actions) AS (position, item)"
    ).selectExpr(
        "reply_id",
        "item.item_no",
        "run_id",
        "position + 1 AS place",
        "item.priority",
        "item.case_ref",
        "item.action AS action_text",
        "item.owner",
        "item.reason",
    )


def explode_directives(decisions_df: DataFrame) -> DataFrame:
    """Return one row per department or payer directive."""
    directives_df = _explode_lists(
        decisions_df,
        {kind: _normalize_directives_expr(kind) for kind in DIRECTIVE_FIELDS},
    )
    return directives_df.select("reply_id", "kind", "item_no", "run_id", "item.*")


def explode_feedback(decisions_df: DataFrame) -> DataFrame:
    """Return one row per model observation, threshold recommendation or data quality flag."""
    notes_df = _explode_lists(decisions_df, {kind: kind for kind in FEEDBACK_KINDS})
    return notes_df.selectExpr(
        "reply_id", "kind", "item_no", "run_id", "model_health", "item AS note"
    )


def compute_case_coverage(cases_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """For each case (run_id, case_no, patient_id), count the actions in its run's decision that reference its patient."""
    decision_lookup = Lookup.of(
        with_decisions(get_latest_replies(replies_df)).select(
            "run_id", "reply_id", "immediate_actions"
        )
    )
    actions_df = decision_lookup.entries.selectExpr(
        "run_id", "inline(immediate_actions)"
    )
    per_patient_df = actions_df.groupBy("run_id", "case_ref").agg(
        *aliased_columns(
            n="count(*)", owner="min(struct(priority, item_no, owner)).owner"
        )
    )
    reply_id_lookup = decision_lookup.part(lambda df: df.drop("immediate_actions"))
    joined_df = reply_id_lookup.attach(
        with_columns(cases_df, case_ref="string(patient_id)"),
        ["run_id"],
        salt_by="case_no",
    )
    coverage = aliased_columns(
        n_actions="int(coalesce(n, 0))", covered="n IS NOT NULL", owner="owner"
    )
    return joined_df.join(per_patient_df, ["run_id", "case_ref"], "left").select(
        *cases_df.columns, "reply_id", *coverage
    )


def run_lookups(
    run_ids_df: DataFrame, reports_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Look up each run_id's report name, report text and full decision, with a status showing which exist."""
    action_expr = named_struct(
        priority="a.priority",
        case_ref="a.case_ref",
        action_text="a.action",
        owner="a.owner",
        reason="a.reason",
    )
    fields = {
        name: f"d.{name}" for name in ("addressee", "finding", "directive", "timeline")
    }
    directive_arrays = comma_separated(
        f"transform(array_compact({_normalize_directives_expr(kind)}), d -> {named_struct(kind=literal(kind), **fields)})"
        for kind in DIRECTIVE_FIELDS
    )
    status_expr = "CASE WHEN file_name IS NULL THEN 'not_found' WHEN is_fallback IS NULL THEN 'undecided' ELSE 'decided' END"
    return run_ids_df.join(
        reports_df.join(decisions_df, "run_id", "left"), "run_id", "left"
    ).select(
        "run_id",
        *aliased_columns(
            status=status_expr, source_report="file_name", report_text="file_text"
        ),
        *(
            "reply_id",
            "model_name",
            "is_fallback",
            "risk_level",
            "model_health",
            *DEFAULT_TEXTS,
        ),
        *aliased_columns(
            actions=f"transform(immediate_actions, a -> {action_expr})",
            directives=f"concat({directive_arrays})",
        ),
    )


def _normalize_directives_expr(kind: str) -> str:
    timeline = "d.timeline" if "timeline" in DIRECTIVE_FIELDS[kind] else "string(NULL)"
    fields = named_struct(
        addressee=f"d.{kind}",
        finding="d.finding",
        directive="d.directive",
        timeline=timeline,
    )
    return f"transform({kind}_directives, d -> IF(d IS NULL, NULL, {fields}))"


def _with_reply_fields(replies_df: DataFrame, schema: dict) -> DataFrame:
    trimmed_df = with_columns(
        replies_df,
        **{
            method: rf"btrim({expr}, ' \t\r\n')"
            for method, expr in _JSON_CANDIDATES.items()
        },
    )
    # Parse a candidate only if it is enclosed in braces and differs from the earlier candidates.
    distinct_exprs = ("direct", "fenced", "nullif(nullif(braces, direct), fenced)")
    candidate_exprs = [
        f"IF({method} LIKE '{{%}}', {expr}, NULL)"
        for method, expr in zip(_JSON_CANDIDATES, distinct_exprs)
    ]
    return with_json_fields(trimmed_df, candidate_exprs, schema)


def _sorted_actions() -> str:
    """Build SQL that sorts actions by priority. Each struct starts with priority and position, so the sort is stable."""
    text_priority = (
        r"try_cast(regexp_extract(item.priority.text, r'\A\d++\z', 0) AS INT)"
    )
    parsed_priority = f"coalesce(try_cast(item.priority.number AS INT), {text_priority}, {DEFAULT_PRIORITY})"
    fields = {
        key: f"IF(item.{key} IS NULL, {literal(default)}, item.{key}.text)"
        for key, default in DEFAULT_ACTION.items()
    }
    action_expr = named_struct(
        priority=f"IF(item.priority IS NULL, at + 1, {parsed_priority})",
        item_no="at + 1",
        **fields,
    )
    return f"sort_array(array_compact(transform(immediate_actions, (item, at) -> IF(item IS NULL, NULL, {action_expr}))))"


def _explode_lists(decisions_df: DataFrame, arrays: dict[str, str]) -> DataFrame:
    """Explode the named arrays into one row per non-null element, adding kind, item_no and item."""
    stack_expr = f"stack({len(arrays)}, {comma_separated(f'{literal(kind)}, {items}' for kind, items in arrays.items())})"
    stacked_df = decisions_df.selectExpr("*", f"{stack_expr} AS (kind, items)")
    exploded_df = stacked_df.selectExpr(
        "*", "posexplode(items) AS (position, item)"
    ).filter("item IS NOT NULL")
    return with_columns(exploded_df, item_no="position + 1")
