"""Track C: rule-based anomaly detection using four billing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.parsing import finite_or_null
from claimsift.functions.sql import flag, named_struct
from claimsift.operators.features import STATUS_FLAGS
from claimsift.operators.lookups import Lookup
from claimsift.schema import CHARGE, PAYMENT, RULES

MAX_CHARGE_Z_SCORE = 3
MIN_PAID_RATIO = 0.5

# Row-level rules that detect payments inconsistent with the claim status.
PAYMENT_RULES = {
    "rule_2": f"claim_status_paid = 1 AND {PAYMENT} = 0",
    "rule_3": f"claim_status_paid = 1 AND try_divide({PAYMENT}, {CHARGE} + 1e-6) < {MIN_PAID_RATIO}",
    "rule_4": f"claim_status_denied = 1 AND {PAYMENT} > 0",
}

RULE_INPUTS = (CHARGE, PAYMENT, "claim_status_paid", "claim_status_denied")


def compute_charge_moments(df: DataFrame, peer_keys: Sequence[str]) -> DataFrame:
    """Compute charge ``moments`` per peer group, in a form that supports incremental merging."""
    moments_expr = named_struct(
        n=f"count({CHARGE})",
        mean=f"avg({CHARGE})",
        squares=f"var_pop({CHARGE}) * count({CHARGE})",
        low=f"min({CHARGE})",
        high=f"max({CHARGE})",
    )
    return df.groupBy(*peer_keys).agg(*aliased_columns(moments=moments_expr))


def merge_moments(
    stored_df: DataFrame, incoming_df: DataFrame, peer_keys: Sequence[str]
) -> DataFrame:
    """Merge stored and incoming ``moments`` (Chan, Golub and LeVeque, 1979), keeping the stored values as ``before``."""
    joined_df = stored_df.withColumnRenamed("moments", "before").join(
        incoming_df, list(peer_keys), "full"
    )
    n = "(before.n + moments.n)"
    delta = "(moments.mean - before.mean)"
    merged_expr = named_struct(
        n=n,
        mean=f"before.mean + {delta} * moments.n / {n}",
        squares=f"before.squares + moments.squares + pow({delta}, 2) * before.n * moments.n / {n}",
        low="least(before.low, moments.low)",
        high="greatest(before.high, moments.high)",
    )
    return with_columns(
        joined_df, moments=f"IF({n} IS NULL, coalesce(before, moments), {merged_expr})"
    )


def peer_stat_exprs(moments: str) -> dict[str, str]:
    """Build SQL expressions for peer_mean and peer_spread (sample standard deviation) from a moments column."""
    stddev = f"IF({moments}.low = {moments}.high, 0, sqrt({moments}.squares / ({moments}.n - 1)))"
    return {
        "peer_mean": f"{moments}.mean",
        "peer_spread": f"IF({moments}.n > 1, {stddev}, NULL)",
    }


def build_peer_charge_lookup(df: DataFrame, peer_keys: Sequence[str]) -> Lookup:
    """Build a lookup of the mean and standard deviation of charges per peer group."""
    return charge_lookup_from_moments(
        Lookup.of(compute_charge_moments(df, peer_keys)), peer_keys
    )


def charge_lookup_from_moments(
    moments_lookup: Lookup, peer_keys: Sequence[str], column: str = "moments"
) -> Lookup:
    return moments_lookup.part(
        lambda df: df.select(*peer_keys, *aliased_columns(**peer_stat_exprs(column)))
    )


def charge_threshold_expr(moments: str) -> str:
    """Build a SQL expression for the rule_1 charge threshold, which is infinite if peer variance is zero or null."""
    mean, stddev = peer_stat_exprs(moments).values()
    return f"IF({stddev} > 0, {mean} + {MAX_CHARGE_Z_SCORE} * {stddev}, double('inf'))"


def apply_rules(
    df: DataFrame, peer_keys: Sequence[str], charge_lookup: Lookup | None = None
) -> DataFrame:
    """Add charge_z_score, rule_1 to rule_4 and flag_c.

    rule_1 compares each charge with its peer group, defined by ``peer_keys``. Peer statistics come from ``df``
    unless a precomputed ``charge_lookup`` is given (see ``build_peer_charge_lookup``). The z-score is null for
    single-row groups and 0 for groups with zero variance. Peer groups are few and very large, so this uses an
    aggregation and a lookup instead of a window function.
    """
    enriched_df = (charge_lookup or build_peer_charge_lookup(df, peer_keys)).attach(
        df, peer_keys
    )
    z_score = f"IF(peer_spread = 0, 0, ({CHARGE} - peer_mean) / peer_spread)"
    scored_df = with_columns(enriched_df, charge_z_score=z_score).drop(
        "peer_mean", "peer_spread"
    )
    conditions = {
        "rule_1": f"charge_z_score > {MAX_CHARGE_Z_SCORE} AND NOT isnan(charge_z_score)",
        **PAYMENT_RULES,
    }
    flagged_df = with_columns(
        scored_df, **{rule: flag(condition) for rule, condition in conditions.items()}
    )
    return with_columns(flagged_df, flag_c=" | ".join(RULES))


def count_hourly_rule_hits(records_df: DataFrame) -> DataFrame:
    """Count payment rule hits per arrival hour and department. Supports batch and streaming DataFrames."""
    prepared_df = with_columns(
        records_df,
        **STATUS_FLAGS,
        **{column: finite_or_null(column) for column in (CHARGE, PAYMENT)},
    )
    any_rule_hit = " OR ".join(PAYMENT_RULES.values())
    # Avoid date_trunc: it converts through the session time zone, which may have DST gaps.
    hour_start = "CAST(date(received_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(received_at))"
    return prepared_df.groupBy(
        *aliased_columns(hour_start=hour_start), "department"
    ).agg(
        *aliased_columns(
            n_rows="count(*)",
            **{
                f"{rule}_hits": f"count_if({condition})"
                for rule, condition in PAYMENT_RULES.items()
            },
            flagged_rows=f"count_if({any_rule_hit})",
            flagged_charge=f"sum(IF({any_rule_hit}, coalesce({CHARGE}, 0), 0))",
        )
    )
