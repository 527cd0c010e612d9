"""Score thresholds, and the priority tier that the three tracks add up to."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import (
    collect_distinct_dates,
    aliased_columns,
    aggregate_to_rows,
    with_columns,
)
from claimsift.functions.sql import flag, is_in, literal, named_struct
from claimsift.operators import sketches
from claimsift.operators.lookups import Lookup
from claimsift.operators.quantiles import OrderStatistics, to_exact_fraction
from claimsift.operators.rules import apply_rules
from claimsift.parallel import run_concurrently
from claimsift.schema import CHARGE, FLAGS, TIERS, TRACK_SCORES
from claimsift.scratch import materialize

DEFAULT_PERCENTILE = 99
RUN_PEERS = ("run_date", "cluster_id")

# Tier 3, spelled so that the two score flags filter at the scan, before rows are joined to their peers' figures.
IS_CRITICAL = " AND ".join(f"{name} = 1" for name in FLAGS)


class Thresholds(NamedTuple):
    """The scores from which the two forest tracks flag a row. They are None if there were no rows."""

    threshold_a: float | None
    threshold_b: float | None
    percentile: float

    @classmethod
    def fit(
        cls, scored: DataFrame, percentile: float = DEFAULT_PERCENTILE
    ) -> Thresholds:
        return cls.fit_several(scored, [percentile])[0]

    @classmethod
    def fit_several(
        cls, scored: DataFrame, percentiles: Sequence[float]
    ) -> list[Thresholds]:
        """Thresholds at exact percentiles of the scores. All percentiles share the same passes."""
        if not all(0 <= percentile <= 100 for percentile in percentiles):
            raise InvalidInputError(
                f"Percentiles lie between 0 and 100, got {list(percentiles)}"
            )
        scores = OrderStatistics.of_columns(scored, TRACK_SCORES.values())
        found = scores.quantiles(
            [to_exact_fraction(percentile) / 100 for percentile in percentiles]
        )
        per_track = (
            found.get(score, [None] * len(percentiles))
            for score in TRACK_SCORES.values()
        )
        return [cls(*values) for values in zip(*per_track, percentiles)]

    def as_sql(self) -> tuple[str, str]:
        return (
            f"double({literal(self.threshold_a)})",
            f"double({literal(self.threshold_b)})",
        )

    def tier(self, ruled: DataFrame) -> DataFrame:
        """Add flag_a, flag_b and tier to rows with scores and flag_c."""
        return with_tier(with_score_flags(ruled, *self.as_sql()))


def with_score_flags(
    scored: DataFrame, threshold_a: str, threshold_b: str
) -> DataFrame:
    """Add flag_a and flag_b. The thresholds are SQL expressions, and a score equal to one is flagged."""
    return with_columns(
        scored,
        flag_a=f"int(score_a >= {threshold_a})",
        flag_b=f"int(score_b >= {threshold_b})",
    )


def with_tier(flagged: DataFrame) -> DataFrame:
    """Add the tier: how many of the three flags are raised."""
    return with_columns(flagged, tier=" + ".join(FLAGS))


def tier_predictions(
    predictions: DataFrame, percentile: float = DEFAULT_PERCENTILE
) -> tuple[DataFrame, Thresholds]:
    """Give saved predictions their rules and tiers, with thresholds taken from their own scores."""
    ruled, thresholds = run_concurrently(
        predictions.sparkSession,
        lambda: apply_rules(predictions, RUN_PEERS),
        lambda: Thresholds.fit(predictions, percentile),
    )
    return thresholds.tier(ruled), thresholds


def tier_count_exprs(tier: str = "tier") -> dict[str, str]:
    """The aggregates tier_3 to tier_0."""
    return {f"tier_{number}": f"count_if({tier} = {number})" for number in TIERS}


def build_threshold_report(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Per track: its threshold, the range and mean of its scores, and how many rows reach the threshold."""
    tracks = (
        named_struct(
            track=literal(track),
            threshold=threshold,
            min_score=f"min({score})",
            mean_score=f"avg({score})",
            max_score=f"max({score})",
            n_above=f"count_if({score} >= {threshold})",
            pct_above=f"try_divide(100 * count_if({score} >= {threshold}), count(*))",
        )
        for (track, score), threshold in zip(TRACK_SCORES.items(), thresholds.as_sql())
    )
    return aggregate_to_rows(scored, tracks)


def compute_workload_by_contamination(
    predictions: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """For each assumed share of anomalies: the thresholds, the tier sizes and the charges up for review."""
    ruled, settings = run_concurrently(
        predictions.sparkSession,
        lambda: apply_rules(predictions, RUN_PEERS),
        lambda: Thresholds.fit_several(
            predictions, [100 - Fraction(permille, 10) for permille in permilles]
        ),
    )
    tiers, workloads = {}, []
    for permille, thresholds in zip(permilles, settings):
        threshold_a, threshold_b = thresholds.as_sql()
        tier = f"tier_at_{permille}"
        tiers[tier] = (
            f"{flag(f'score_a >= {threshold_a}')} + {flag(f'score_b >= {threshold_b}')} + flag_c"
        )
        workloads.append(
            named_struct(
                contamination_permille=literal(permille),
                threshold_a=threshold_a,
                threshold_b=threshold_b,
                **tier_count_exprs(tier),
                high_priority_charge=f"coalesce(sum({CHARGE}) FILTER (WHERE {tier} >= 2), 0)",
            )
        )
    return aggregate_to_rows(with_columns(ruled, **tiers), workloads)


def unpivot_scores(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each row twice: with ``track`` A and B, and that track's score as ``value``."""
    tracks = ", ".join(f"'{track}', {score}" for track, score in TRACK_SCORES.items())
    return scored.selectExpr(
        *keep, f"stack({len(TRACK_SCORES)}, {tracks}) AS (track, value)"
    )


def update_sketches(predictions: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Small summaries of the scores per run_date and track, which stand in for the rows from then on.

    A sketch remembers a fingerprint of its record ids, and one of them as a witness. A run whose ids are unchanged
    isn't sketched again. If it has grown, its new sketch takes the place of the one whose witness it holds; if it
    shows only further rows, both stay.
    """
    ids = predictions.select("run_date", "record_id")
    marks = aliased_columns(
        fingerprint="bit_xor(xxhash64(record_id))", witness="min(record_id)"
    )
    runs = ids.groupBy("run_date").agg(*marks)
    if stored is not None:
        runs = materialize(runs.join(stored, ["run_date", "fingerprint"], "left_anti"))
        predictions = predictions.filter(
            is_in("run_date", collect_distinct_dates(runs, "run_date"))
        )
    sketched = sketches.sketch_values(
        unpivot_scores(predictions, ["run_date"]), ["run_date", "track"]
    )
    added = sketched.join(runs, "run_date")
    if stored is None:
        return added
    witnesses = Lookup.of(stored.selectExpr("run_date", "witness AS record_id"))
    seen_again = witnesses.matching(predictions, ids.columns).selectExpr(
        "run_date", "record_id AS witness"
    )
    return stored.join(seen_again, ["run_date", "witness"], "left_anti").unionByName(
        added
    )


def estimate_running_thresholds(
    run_sketches: DataFrame, percentile: float = DEFAULT_PERCENTILE
) -> DataFrame:
    """Per run_date and track, the estimated threshold over that run and all earlier ones."""
    whole_runs = run_sketches.groupBy("run_date", "track").agg(
        *aliased_columns(**sketches.merge_sketch_exprs())
    )
    merged = with_columns(
        whole_runs,
        **sketches.merge_sketch_exprs("OVER (PARTITION BY track ORDER BY run_date)"),
    )
    return merged.select(
        "run_date",
        "track",
        *aliased_columns(
            n_rows="n_values",
            max_score="max_value",
            threshold=sketches.approx_quantile_expr(percentile / 100),
        ),
    )
