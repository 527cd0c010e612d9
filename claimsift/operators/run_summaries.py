"""Summary metrics for run reports, aggregated in a single pass over the tiered rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, desc

from claimsift.functions import text
from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import named_struct
from claimsift.operators.lookups import join_null_safe
from claimsift.operators.ordering import top_n_per_group
from claimsift.operators.triage import ranked_rule_hits
from claimsift.schema import CHARGE, FLAGS, PAYMENT, RULES, TIERS
from claimsift.scratch import materialize

TOP_DEPARTMENTS = 3

_MEANS = {
    "mean_charge": CHARGE,
    "mean_payment": PAYMENT,
    "mean_score_a": "score_a",
    "mean_score_b": "score_b",
}
_TOTALS = {
    **{f"track_{flag[-1]}_fired": flag for flag in FLAGS},
    **{f"{rule}_hits": rule for rule in RULES},
}


def summarize_runs(df: DataFrame, run_key: str = "run_date") -> DataFrame:
    """Return one row per ``run_key`` with counts, rates and a ``tiers`` map profiling each non-empty tier.

    ``df`` must have a department column. Rows with a null tier could not be scored and count only toward unscored_rows.
    """
    profile_expr = named_struct(
        n_rows="n_rows",
        **{name: f"{column} / n_rows" for name, column in _MEANS.items()},
        **{flag: flag for flag in FLAGS},
        departments="departments",
        rules=ranked_rule_hits(list(RULES)),
        clusters="clusters",
    )
    runs_df = (
        with_columns(_aggregate_by_tier(df, run_key), profile=profile_expr)
        .groupBy(run_key)
        .agg(
            *aliased_columns(
                total_records="sum(IF(tier IS NULL, 0, n_rows))",
                unscored_rows="sum(IF(tier IS NULL, n_rows, 0))",
                **{
                    f"tier_{tier}": f"sum(IF(tier = {tier}, n_rows, 0))"
                    for tier in TIERS
                },
                **{
                    name: f"coalesce(sum({column}), 0)"
                    for name, column in _TOTALS.items()
                },
                tiers="map_from_entries(collect_list(struct(tier, profile)) FILTER (WHERE tier IS NOT NULL))",
            )
        )
    )
    return with_columns(
        runs_df,
        anomaly_rate_pct="100 * (tier_1 + tier_2 + tier_3) / greatest(total_records, 1)",
        high_priority_pct="100 * (tier_2 + tier_3) / greatest(total_records, 1)",
    )


def select_summary_metrics(runs_df: DataFrame, run_key: str = "run_date") -> DataFrame:
    """Select the metrics of each run summary as top-level columns."""
    return runs_df.select(
        run_key,
        "total_records",
        "unscored_rows",
        *(f"tier_{tier}" for tier in TIERS),
        "anomaly_rate_pct",
        "high_priority_pct",
        *_TOTALS,
        *aliased_columns(
            tier2_top_departments="coalesce(tiers[2].departments.department, array())"
        ),
    )


def explode_flagged_tiers(runs_df: DataFrame) -> DataFrame:
    """Explode each run summary into one row for each of tiers 1 to 3, including empty tiers."""
    return with_columns(runs_df, tier="explode(array(1, 2, 3))").select(
        "run_date",
        "tier",
        *aliased_columns(
            n_rows="coalesce(tiers[tier].n_rows, 0)",
            **{name: f"tiers[tier].{name}" for name in _MEANS},
            top_departments="coalesce(tiers[tier].departments.department, array())",
            top_rules="coalesce(tiers[tier].rules.rule_label, array())",
            cluster_distribution="coalesce(tiers[tier].clusters, array())",
        ),
    )


def with_digest(runs_df: DataFrame) -> DataFrame:
    """Add ``digest``, a plain-text run summary for an LLM. Requires run_id, run_date and source_name columns."""
    tier_section = text.lines(
        text.render_template(
            "Tier {tier}, {meaning}: {rows} rows ({share})",
            meaning="element_at(array('monitor', 'scheduled review', 'investigate immediately'), tier)",
            rows="tiers[tier].n_rows",
            share=text.format_percent("tiers[tier].n_rows", "total_records"),
        ),
        text.render_template(
            "  Track signals: A {a}, B {b}, C {c}",
            **{flag[-1]: f"tiers[tier].{flag}" for flag in FLAGS},
        ),
        text.render_template(
            "  Dominant rules: {rules}",
            rules=_format_counts("tiers[tier].rules", "rule_label", "n_hits"),
        ),
        text.render_template(
            "  Leading departments: {names}",
            names=_format_counts("tiers[tier].departments", "department", "n_rows"),
        ),
        text.render_template(
            "  Average charge {charge}, average payment {payment}",
            charge=text.format_currency("tiers[tier].mean_charge"),
            payment=text.format_currency("tiers[tier].mean_payment"),
        ),
    )
    digest = text.join_paragraphs(
        text.render_template(
            "Anomaly digest of {run_date} ({run_id}, source {source_name})\n"
            "{total_records} rows were scored and {unscored_rows} could not be."
        ),
        f"transform(filter(array(3, 2, 1), tier -> tiers[tier] IS NOT NULL), tier -> {tier_section})",
        text.render_template(
            "Tier 0, normal: {tier_0} rows ({share})",
            share=text.format_percent("tier_0", "total_records"),
        ),
    )
    return with_columns(runs_df, digest=digest)


def run_id_expr(date_expr: str) -> str:
    """Build a SQL expression for run_YYYYMMDD_HHMMSS, fixed at midnight so reruns of a batch get the same ID."""
    return f"concat('run_', replace(string({date_expr}), '-', ''), '_000000')"


def short_hash(expr: str) -> str:
    """Build a SQL expression for a truncated SHA-256 hash, used as a suffix to disambiguate run IDs."""
    return f"left(sha2({expr}, 256), 16)"


def _aggregate_by_tier(df: DataFrame, run_key: str) -> DataFrame:
    """Compute metric totals, cluster counts and top departments per run and tier."""
    sum_columns = [*_MEANS.values(), *_TOTALS.values()]
    keys = [run_key, "tier"]
    subtotals_df = df.groupingSets(
        [[*keys, "cluster_id"], [*keys, "department"]],
        *keys,
        "cluster_id",
        "department",
    ).agg(
        *aliased_columns(
            is_cluster="grouping(cluster_id) = 0",
            n_rows="count(*)",
            **{name: f"sum({name})" for name in sum_columns},
        )
    )
    subtotals_df = materialize(subtotals_df)
    sum_aggs = aliased_columns(
        **{name: f"sum({name})" for name in ("n_rows", *sum_columns)}
    )
    cluster_aggs = aliased_columns(
        clusters="sort_array(collect_list(struct(cluster_id, n_rows)))"
    )
    totals_df = (
        subtotals_df.filter("is_cluster").groupBy(*keys).agg(*sum_aggs, *cluster_aggs)
    )
    top_departments_df = top_n_per_group(
        subtotals_df.filter("department IS NOT NULL"),
        keys,
        [desc("n_rows"), "department"],
        TOP_DEPARTMENTS,
    )
    department_aggs = aliased_columns(
        departments="sort_array(collect_list(struct(place, department, n_rows)))"
    )
    return join_null_safe(
        totals_df, top_departments_df.groupBy(*keys).agg(*department_aggs), keys, "left"
    ).withColumn("departments", coalesce("departments", array()))


def _format_counts(array_expr: str, name_field: str, count_field: str) -> str:
    return text.format_list(
        f"transform({array_expr}, entry -> concat(entry.{name_field}, ' (', entry.{count_field}, ')'))"
    )
