"""Enrich tiered rows with identity fields to build investigation cases and physician, payer and patient summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from claimsift.functions.frames import aliased_columns
from claimsift.functions.sql import comma_separated, literal, matching_condition_names
from claimsift.operators.ordering import with_row_number, top_n_per_group
from claimsift.operators.rules import PAYMENT_RULES
from claimsift.operators.tiers import IS_CRITICAL
from claimsift.schema import CHARGE, IDENTITY_COLUMNS, PAYMENT, RULE_LABELS, RULES
from claimsift.scratch import materialize

CASE_PRIORITY = "INVESTIGATE_IMMEDIATELY"
RULES_TRIGGERED = matching_condition_names(
    {label: f"{rule} = 1" for rule, label in RULE_LABELS.items()}
)
IS_HIGH_PRIORITY = "tier >= 2"


def with_identities(scored_df: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Add has_identity and the raw identity fields, replacing encoded columns of the same name.

    Identities are deduplicated first to remove archived copies. The join reuses the resulting partitioning
    by record_id, which avoids an extra shuffle.
    """
    deduped_df = identities_df.dropDuplicates(["record_id"]).selectExpr(
        "record_id", "true AS has_identity", *IDENTITY_COLUMNS
    )
    return (
        scored_df.drop(*IDENTITY_COLUMNS)
        .join(deduped_df, "record_id", "left")
        .fillna({"has_identity": False})
    )


def with_identities_if_flagged(
    tiered_df: DataFrame, identities_df: DataFrame
) -> DataFrame:
    """Like ``with_identities``, but skip the join for tier 0 rows, which are the majority and never listed in reports."""
    normal_df = tiered_df.filter("tier = 0").drop(*IDENTITY_COLUMNS)
    return with_identities(tiered_df.filter("tier > 0"), identities_df).unionByName(
        normal_df, allowMissingColumns=True
    )


def build_case_records(tiered_df: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Build a full case record for each tier 3 row, numbered within its run."""
    critical_df = materialize(tiered_df.filter(IS_CRITICAL))
    # If the cases are small enough to broadcast, Spark applies this semi join before shuffling the identities.
    case_identities_df = identities_df.dropDuplicates(["record_id"]).join(
        critical_df, "record_id", "left_semi"
    )
    cases_df = with_identities(
        with_row_number(critical_df, ["run_date"], ["record_id"], "case_no"),
        case_identities_df,
    )
    return cases_df.select(
        "record_id",
        "run_date",
        "case_no",
        *aliased_columns(priority=literal(CASE_PRIORITY)),
        "cluster_id",
        "age",
        "score_a",
        "score_b",
        "charge_z_score",
        CHARGE,
        PAYMENT,
        *aliased_columns(rules_triggered=RULES_TRIGGERED),
        *IDENTITY_COLUMNS,
    )


def ranked_rule_hits(hit_columns: list[str]) -> str:
    """Build a SQL array of (rule_label, n_hits) for triggered rules, sorted by descending hits, then rule number."""
    rule_structs = comma_separated(
        f"struct(-{n_hits} AS rank, {rule_no} AS rule_no, '{label}' AS rule_label)"
        for rule_no, (n_hits, label) in enumerate(
            zip(hit_columns, RULE_LABELS.values())
        )
    )
    ranked_expr = f"filter(sort_array(array({rule_structs})), entry -> entry.rank < 0)"
    return f"transform({ranked_expr}, entry -> struct(entry.rule_label AS rule_label, -entry.rank AS n_hits))"


def rank_rules(tiered_df: DataFrame) -> DataFrame:
    """Rank triggered rules by hit count within each run and tier."""
    hits_df = tiered_df.groupBy("run_date", "tier").agg(
        *aliased_columns(**{rule: f"sum({rule})" for rule in RULES})
    )
    ranked_df = hits_df.selectExpr(
        "run_date",
        "tier",
        f"posexplode({ranked_rule_hits(list(RULES))}) AS (position, rule)",
    )
    return ranked_df.selectExpr("run_date", "tier", "rule.*", "position + 1 AS place")


def get_top_physicians(enriched_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` physicians per department by number of rows in tiers 2 and 3."""
    agg_exprs = {
        "n_rows": "count(*)",
        "high_priority_rows": f"count_if({IS_HIGH_PRIORITY})",
        "high_priority_charge": f"sum({CHARGE}) FILTER (WHERE {IS_HIGH_PRIORITY})",
    }
    non_null_df = enriched_df.filter(
        "department IS NOT NULL AND physician_id IS NOT NULL"
    )
    flagged_df = (
        non_null_df.groupBy("department", "physician_id")
        .agg(*aliased_columns(**agg_exprs))
        .filter("high_priority_rows > 0")
    )
    top_physicians_df = top_n_per_group(
        flagged_df, ["department"], [desc("high_priority_rows"), "physician_id"], top_n
    )
    return top_physicians_df.select("department", "place", "physician_id", *agg_exprs)


def summarize_payers(enriched_df: DataFrame) -> DataFrame:
    """Summarize payment rule hits, total underpayment and payment ratio per payer."""
    paid_payments = f"sum({PAYMENT}) FILTER (WHERE claim_status_paid = 1)"
    paid_charges = f"sum({CHARGE}) FILTER (WHERE claim_status_paid = 1)"
    return enriched_df.groupBy("payer_name").agg(
        *aliased_columns(
            n_rows="count(*)",
            high_priority_rows=f"count_if({IS_HIGH_PRIORITY})",
            **{f"{rule}_hits": f"sum({rule})" for rule in PAYMENT_RULES},
            shortfall=f"sum(IF(rule_3 = 1, {CHARGE} - {PAYMENT}, 0))",
            payment_ratio=f"IF({paid_charges} > 0, {paid_payments} / {paid_charges}, NULL)",
        )
    )


def build_watch_list(enriched_df: DataFrame) -> DataFrame:
    """Return patients with flagged rows in more than one run."""
    patients_df = (
        enriched_df.filter("tier > 0 AND patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            *aliased_columns(
                n_runs="count(DISTINCT run_date)",
                first_run="min(run_date)",
                last_run="max(run_date)",
                n_rows="count(*)",
                max_tier="max(tier)",
                flagged_charge=f"sum({CHARGE})",
            )
        )
    )
    return patients_df.filter("n_runs > 1")
