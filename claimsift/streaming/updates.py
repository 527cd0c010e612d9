"""Incremental updates to output tables, designed so that write volume scales with the micro-batch size.

Updates are idempotent: each one commits its state last, under the micro-batch label. A retry before that commit
reads the same state and computes the same changes; a retry after it is a no-op.
"""

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns
from claimsift.functions.sql import is_in, literal
from claimsift.models.model import PEER_GROUP_KEYS
from claimsift.operators import claims, rules
from claimsift.operators.lookups import Lookup
from claimsift.operators.tiers import with_tier
from claimsift.schema import CHARGE, CLAIM_KEY, FLAGS
from claimsift.scratch import materialize
from claimsift.sources.outputs import MAX_LIVE_VERSIONS, Outputs

# Relative margin that widens the threshold range, because rule 1 compares z-scores, which round differently.
_THRESHOLD_MARGIN = 1e-9


def update_flagged_rows(new_scores_df: DataFrame, label: str, outputs: Outputs) -> None:
    """Add the micro-batch's flagged rows to flagged_rows and update stored rows whose rule 1 result changed."""
    scores_table, flagged_table, moments_table = map(
        outputs.table, ("streamed_scores", "flagged_rows", "streamed_charge_moments")
    )
    if moments_table.has_label(label):
        return
    # This sort order lets range scans for charges near a threshold skip most of each file.
    new_df = scores_table.append(
        new_scores_df.sortWithinPartitions(*PEER_GROUP_KEYS, CHARGE), label
    )
    batch_moments_df = rules.compute_charge_moments(new_df, PEER_GROUP_KEYS)
    stored_moments_df = (
        moments_table.read() if moments_table.exists() else batch_moments_df.limit(0)
    )
    merged_moments = Lookup.of(
        rules.merge_moments(stored_moments_df, batch_moments_df, PEER_GROUP_KEYS)
    )

    def evaluate_rules(df: DataFrame, moments_col: str) -> DataFrame:
        return with_tier(
            rules.apply_rules(
                df,
                PEER_GROUP_KEYS,
                rules.charge_lookup_from_moments(
                    merged_moments, PEER_GROUP_KEYS, moments_col
                ),
            )
        )

    updates_df = evaluate_rules(new_df, "moments")
    flag_changes_df = updates_df.limit(0)
    if threshold_filter := _build_threshold_change_filter(merged_moments.entries):
        candidates_df = evaluate_rules(
            scores_table.read().filter(threshold_filter), "before"
        ).selectExpr(*new_df.columns, "flag_c AS old_flag")
        flag_changes_df = materialize(
            evaluate_rules(candidates_df, "moments")
            .filter("flag_c != old_flag")
            .drop("old_flag")
        )
        updates_df = updates_df.join(
            flag_changes_df, "record_id", "left_anti"
        ).unionByName(flag_changes_df)
    columns = ["record_id", *PEER_GROUP_KEYS, "score_a", "score_b", *FLAGS, "tier"]
    flagged_table.replace(
        updates_df.filter("tier > 0").select(*columns),
        ["record_id"],
        flag_changes_df,
        label,
    )
    moments_table.overwrite(merged_moments.entries.drop("before"), label)
    for table in (scores_table, flagged_table):
        table.compact(MAX_LIVE_VERSIONS)


def update_resubmissions(records: DataFrame, label: str, outputs: Outputs) -> None:
    """Add new records to resubmitted_claims, excluding the first submission of each claim.

    The submission history is read only when a new record predates its claim's stored first submission.
    """
    submissions_table, resubmissions_table, firsts_table = map(
        outputs.table, ("claim_submissions", "resubmitted_claims", "claim_firsts")
    )
    if firsts_table.has_label(label):
        return
    submissions_df = claims.fingerprint_submissions(records).select(
        "record_id", *CLAIM_KEY, "received_at", *claims.FINGERPRINT_COLUMNS
    )
    new_df = submissions_table.append(submissions_df, label)
    batch_firsts_df = claims.get_first_submissions(new_df)
    has_history = firsts_table.exists()
    stored_firsts_df = batch_firsts_df.limit(0)
    if has_history:
        batch_lookup = Lookup.of(batch_firsts_df)
        claim_keys = batch_lookup.part(lambda df: df.select(*CLAIM_KEY))
        batch_firsts_df = batch_lookup.entries
        stored_firsts_df = claim_keys.matching(firsts_table.read(), CLAIM_KEY)
    merged_firsts_df = materialize(
        claims.merge_first_submissions(batch_firsts_df, stored_firsts_df)
    )
    # Most claims are submitted only once, so filter to resubmitted claims before the lookups and joins.
    resubmitted_claims = Lookup.of(
        merged_firsts_df.filter("n_rows > 1 OR known_first IS NOT NULL")
    )

    def filter_claims(condition: str) -> Lookup:
        return resubmitted_claims.part(
            lambda df: df.filter(condition).select(*CLAIM_KEY, "first")
        )

    inserts_df = claims.resubmissions(
        new_df,
        filter_claims("known_first IS NULL OR first = known_first"),
        sizes=resubmitted_claims.entries,
    )
    relinked_df = inserts_df.limit(0)
    if (
        has_history
        and not (
            claims_to_relink := filter_claims("first < known_first")
        ).entries.isEmpty()
    ):
        relinked_df = materialize(
            claims.resubmissions(submissions_table.read(), claims_to_relink)
        )
    resubmissions_table.replace(
        inserts_df.union(relinked_df), ["record_id"], relinked_df, label
    )
    firsts_table.append(
        merged_firsts_df.filter("NOT first <=> known_first").select(
            *CLAIM_KEY, "first"
        ),
        label,
    )
    for table in (submissions_table, resubmissions_table, firsts_table):
        table.compact(MAX_LIVE_VERSIONS)


def _build_threshold_change_filter(merged_moments_df: DataFrame) -> str:
    """Build a pushdown predicate with one charge range per cluster, or an empty string if no existing group grew."""
    threshold_exprs = f"{rules.charge_threshold_expr('before')}, {rules.charge_threshold_expr('moments')}"
    range_aggs = aliased_columns(
        days="collect_set(batch_date)",
        low=f"min(least({threshold_exprs}))",
        high=f"max(greatest({threshold_exprs}))",
    )
    ranges_df = (
        merged_moments_df.filter("moments.n > before.n")
        .groupBy("cluster_id")
        .agg(*range_aggs)
    )
    return " OR ".join(
        f"cluster_id = {cluster_id} AND {is_in('batch_date', batch_dates)} AND {CHARGE} BETWEEN "
        f"{literal(low - abs(low) * _THRESHOLD_MARGIN)} AND {literal(high + abs(high) * _THRESHOLD_MARGIN)}"
        for cluster_id, batch_dates, low, high in ranges_df.filter(
            "low < double('inf')"
        ).collect()
    )
