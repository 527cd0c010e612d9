"""Unsupervised model evaluation: tier distribution, agreement between tracks, and profiles of flagged rows."""

import json
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from claimsift.functions.frames import (
    aliased_columns,
    with_columns,
    fill_missing_groups,
)
from claimsift.operators.tiers import (
    IS_CRITICAL,
    Thresholds,
    unpivot_scores,
    tier_count_exprs,
)
from claimsift.parallel import run_concurrently
from claimsift.schema import CHARGE, FLAGS, PAYMENT, RULES, TIERS, TRACK_SCORES

# A track separates well if its mean score in tier 3 exceeds that in tier 0 by more than this.
GOOD_SCORE_GAP = 0.05

# Maps each tier profile metric to the column it averages and its key in the evaluation report.
PROFILE_METRICS = {
    "mean_charge": (CHARGE, "charge_amount_USD"),
    "mean_payment": (PAYMENT, "payment_amount_USD"),
    "mean_age": ("age", "age"),
    "emergency_share": ("is_emergency", "is_emergency"),
    "mean_score_a": ("score_a", "score_A"),
    "mean_score_b": ("score_b", "score_B"),
}

# Keys used for tiers and rules in the evaluation report.
REPORT_TIER_KEYS = {
    3: "tier_3_investigate",
    2: "tier_2_review",
    1: "tier_1_monitor",
    0: "tier_0_normal",
}
REPORT_RULE_KEYS = {
    "rule_1": "rule_1_charge_zscore",
    "rule_2": "rule_2_paid_zero",
    "rule_3": "rule_3_paid_low",
    "rule_4": "rule_4_denied_paid",
}

_TRACK_PAIRS = list(combinations("abc", 2))


def summarize_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return a one-row summary before thresholding: row and cluster counts, score ranges, and hits per rule."""
    score_ranges = {
        f"{agg}_{score}": f"{agg}({score})"
        for score in TRACK_SCORES.values()
        for agg in ("min", "max")
    }
    rule_hits = {f"{rule}_hits": f"count_if({rule} = 1)" for rule in RULES}
    counts = {"n_rows": "count(*)", "n_clusters": "count(DISTINCT cluster_id)"}
    return predictions_df.agg(
        *aliased_columns(
            **counts, **score_ranges, **rule_hits, flag_c_rows="count_if(flag_c = 1)"
        )
    )


def compute_tier_aggregates(tiered_df: DataFrame) -> DataFrame:
    """Pre-aggregate the counts and sums behind all evaluation metrics, per cluster, tier and flag combination."""
    sum_exprs = {rule: f"sum({rule})" for rule in RULES}
    for column, _ in PROFILE_METRICS.values():
        sum_exprs |= {
            f"sum_{column}": f"sum({column})",
            f"count_{column}": f"count({column})",
        }
    return tiered_df.groupBy("cluster_id", "tier", *FLAGS).agg(
        *aliased_columns(n_rows="count(*)", **sum_exprs)
    )


def compute_overall_metrics(
    aggregates_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return one row with tier counts, pairwise track agreement, and rule hit counts within tier 3."""
    threshold_a, threshold_b = thresholds.as_sql()
    agreement_exprs = {
        f"agree_{left}{right}_pct": f"try_divide(100 * {_sum_if(f'flag_{left} = flag_{right}')}, sum(n_rows))"
        for left, right in _TRACK_PAIRS
    }
    return aggregates_df.agg(
        *aliased_columns(
            total_records=_sum_if("true"),
            n_clusters="count(DISTINCT cluster_id)",
            threshold_a=threshold_a,
            threshold_b=threshold_b,
            **_tier_size_exprs(),
            flag_c_rows=_sum_if("flag_c = 1"),
            **agreement_exprs,
            **{f"tier3_{rule}": _sum_if("tier = 3", rule) for rule in RULES},
        )
    )


def compute_tier_profiles(aggregates_df: DataFrame) -> DataFrame:
    """Return the row count, percentage of rows and profile means for each tier, including empty tiers."""
    mean_exprs = {
        name: f"try_divide(sum(sum_{column}), sum(count_{column}))"
        for name, (column, _) in PROFILE_METRICS.items()
    }
    profiles_df = aggregates_df.groupBy("tier").agg(
        *aliased_columns(n_rows="sum(n_rows)", **mean_exprs)
    )
    all_tiers_df = fill_missing_groups(profiles_df, "tier", sorted(TIERS))
    return all_tiers_df.selectExpr(
        "tier", "n_rows", "try_divide(100 * n_rows, all_rows) AS pct", *PROFILE_METRICS
    )


def cluster_breakdown(aggregates_df: DataFrame) -> DataFrame:
    """Return each cluster's tier counts and anomaly rate (the percentage of rows in tiers 2 and 3)."""
    return aggregates_df.groupBy("cluster_id").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            **_tier_size_exprs(),
            anomaly_rate_pct=f"100 * {_sum_if('tier >= 2')} / sum(n_rows)",
        )
    )


def summarize_scores_by_tier(tiered_df: DataFrame) -> DataFrame:
    """Return score statistics per track and tier, with each track's mean score gap between tiers 3 and 0."""
    stats_df = (
        unpivot_scores(tiered_df, ["tier", "flag_a", "flag_b"])
        .groupBy("track", "tier")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                min_score="min(value)",
                mean_score="avg(value)",
                max_score="max(value)",
                n_above="sum(IF(track = 'A', flag_a, flag_b))",
            )
        )
    )

    def tier_mean_expr(tier: int) -> str:
        return f"max(IF(tier = {tier}, mean_score, NULL)) OVER (PARTITION BY track)"

    with_gap_df = with_columns(
        stats_df, score_gap=f"{tier_mean_expr(3)} - {tier_mean_expr(0)}"
    )
    return with_columns(
        with_gap_df, separation=f"IF(score_gap > {GOOD_SCORE_GAP}, 'GOOD', 'LOW')"
    )


def get_top_anomalies(tiered_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the tier 3 rows scored highest by their own cluster's isolation forest, with the rank in ``place``."""
    top_df = (
        tiered_df.filter(IS_CRITICAL).orderBy(desc("score_a"), "record_id").limit(limit)
    )
    rank_expr = "row_number() OVER (PARTITION BY tier ORDER BY score_a DESC, record_id)"
    return top_df.select(
        *aliased_columns(place=rank_expr),
        "record_id",
        "cluster_id",
        CHARGE,
        PAYMENT,
        "charge_z_score",
        "score_a",
        "score_b",
    )


def evaluation_report(aggregates_df: DataFrame, thresholds: Thresholds) -> str:
    """Build the nested JSON report, one entry per tier and cluster, from materialized ``compute_tier_aggregates`` output."""
    overall, tier_profiles, clusters = run_concurrently(
        aggregates_df.sparkSession,
        compute_overall_metrics(aggregates_df, thresholds).first,
        lambda: {
            row.tier: row for row in compute_tier_profiles(aggregates_df).collect()
        },
        lambda: sorted(cluster_breakdown(aggregates_df).collect()),
    )
    rule_hits = {
        key: overall[f"tier3_{rule}"] for rule, key in REPORT_RULE_KEYS.items()
    }
    report = {
        "total_records": overall.total_records,
        "thresholds": dict(
            zip(("threshold_A", "threshold_B", "percentile"), thresholds)
        ),
        "tier_distribution": {
            key: {
                "count": tier_profiles[tier].n_rows,
                "pct": _round_percentage(tier_profiles[tier].pct),
            }
            for tier, key in REPORT_TIER_KEYS.items()
        },
        "track_agreement": {
            f"{left.upper()}_vs_{right.upper()}_pct": _round_percentage(
                overall[f"agree_{left}{right}_pct"]
            )
            for left, right in _TRACK_PAIRS
        },
        "rule_contribution_in_tier3": rule_hits if overall.tier_3 else {},
        "anomaly_profile": {
            f"tier_{tier}_avg": _profile_entry(tier_profiles[tier]) for tier in (3, 0)
        },
        "cluster_breakdown": {
            str(cluster.cluster_id): _cluster_entry(cluster) for cluster in clusters
        },
    }
    return json.dumps(report)


def _sum_if(condition: str, column: str = "n_rows") -> str:
    return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"


def _tier_size_exprs() -> dict[str, str]:
    return {f"tier_{tier}": _sum_if(f"tier = {tier}") for tier in TIERS}


def _round_percentage(value: float | None) -> float:
    return round(value or 0.0, 2)


def _profile_entry(profile: Row) -> dict:
    return {
        key: round(profile[name], 4)
        for name, (_, key) in PROFILE_METRICS.items()
        if profile.n_rows
    }


def _cluster_entry(cluster: Row) -> dict:
    tier_counts = {name: cluster[name] for name in tier_count_exprs()}
    return {
        "total": cluster.n_rows,
        **tier_counts,
        "anomaly_rate_pct": _round_percentage(cluster.anomaly_rate_pct),
    }
