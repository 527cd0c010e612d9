"""Jensen-Shannon distance (JSD) and population stability index (PSI) between two tables of bin counts.

Bin count tables have the columns column_name, bin and n_rows. Numeric values are binned by baseline decile, and
each categorical value is its own bin. Missing or invalid values are counted under a null bin, so each column's
counts sum to the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import is_in, named_struct
from claimsift.schema import MEASURE_COLUMNS

N_BINS = 10
DECIMALS = 6

# Smoothing term added to every count to avoid log(0) for empty bins.
EPSILON = 1e-10

# Inclusive score thresholds for (moderate, significant) drift.
JSD_LIMITS = (0.05, 0.10)
PSI_LIMITS = (0.10, 0.20)

IS_NUMERIC = is_in("column_name", MEASURE_COLUMNS)
COLUMN_TYPE = f"IF({IS_NUMERIC}, 'numeric', 'categorical')"

_BIN_LIST = "sort_array(collect_list(struct(in_baseline, in_batch, n_bins)) FILTER (WHERE has_value))"


def compute_drift_scores(
    batch_df: DataFrame, baseline_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute JSD, PSI, their severities, and row and bin counts, grouped by ``keys`` and column_name.

    ``baseline_df`` is read twice, so it should be materialized. If it contains any of the keys, each group is
    compared with its own baseline. Scores are null where either side has no values.

    A bin's contribution to a score depends only on its two counts, so bins with equal counts are aggregated.
    This reduces even free text to a short array per group, since n rows have fewer than sqrt(2n) distinct
    counts, and baseline values are never joined to groups that lack them.
    """
    join_keys = [*(key for key in keys if key in baseline_df.columns), "column_name"]
    baseline_df = baseline_df.withColumnRenamed("n_rows", "in_baseline")
    joined_df = batch_df.withColumnRenamed("n_rows", "in_batch").join(
        baseline_df, [*join_keys, "bin"], "left"
    )
    baseline_agg_df = _group_bins_by_counts(
        with_columns(baseline_df, in_batch="0L"), join_keys
    ).agg(
        *aliased_columns(
            reference_rows="sum(n_bins * in_baseline)",
            baseline_total="sum(n_bins * in_baseline) FILTER (WHERE has_value)",
            known_categories="sum(n_bins) FILTER (WHERE has_value)",
            baseline_bins=_BIN_LIST,
        )
    )
    batch_agg_df = _group_bins_by_counts(
        joined_df.fillna({"in_baseline": 0}), [*keys, "column_name"]
    ).agg(
        *aliased_columns(
            batch_rows="sum(n_bins * in_batch)",
            batch_total="sum(n_bins * in_batch) FILTER (WHERE has_value)",
            new_categories="sum(IF(has_value AND in_baseline = 0, n_bins, 0))",
            batch_bins=_BIN_LIST,
        )
    )
    n_categories = (
        f"IF({IS_NUMERIC}, {N_BINS}, coalesce(known_categories, 0) + new_categories)"
    )
    scores_df = _with_divergence_and_psi(
        with_columns(
            batch_agg_df.join(baseline_agg_df, join_keys, "left"),
            n_categories=n_categories,
        )
    )
    # Clamp to zero, as floating-point error can make a sum slightly negative.
    jsd = "sqrt(IF(divergence < 0, 0, divergence))"
    psi = "IF(psi < 0, 0, psi)"
    return scores_df.select(
        *keys,
        "column_name",
        *aliased_columns(
            col_type=COLUMN_TYPE,
            reference_rows="coalesce(reference_rows, 0)",
            batch_rows="batch_rows",
            n_categories="n_categories",
            new_categories="new_categories",
            jsd_score=f"round({jsd}, {DECIMALS})",
            psi_score=f"round({psi}, {DECIMALS})",
            drifted=f"({jsd} >= {JSD_LIMITS[0]}) IS TRUE",
            severity=_severity(jsd, JSD_LIMITS),
            psi_severity=_severity(psi, PSI_LIMITS),
        ),
    )


def _group_bins_by_counts(bins_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    grouped_bins = bins_df.groupBy(
        *keys, *aliased_columns(has_value="bin IS NOT NULL"), "in_baseline", "in_batch"
    )
    return grouped_bins.agg(*aliased_columns(n_bins="count(*)")).groupBy(*keys)


def _with_divergence_and_psi(df: DataFrame) -> DataFrame:
    """Add the Jensen-Shannon ``divergence`` and ``psi`` columns.

    All bins are first scored with a batch count of zero. For bins present in the batch, that term is then
    cancelled with a negative n_bins and replaced by one with the actual counts.
    """

    def proportion_expr(count: str, total: str) -> str:
        return f"({count} + {EPSILON}D) / ({total} + {EPSILON}D * n_categories)"

    unseen_bins = named_struct(
        in_baseline="0L", in_batch="0L", n_bins="n_categories - known_categories"
    )
    correction = named_struct(
        in_baseline="b.in_baseline", in_batch="0L", n_bins="-b.n_bins"
    )
    bins = f"concat(baseline_bins, array({unseen_bins}), transform(batch_bins, b -> {correction}), batch_bins)"
    q = proportion_expr("b.in_batch", "batch_total")
    # Categorical PSI smooths the batch proportions rather than the batch counts.
    psi_q = f"IF({IS_NUMERIC}, {q}, {proportion_expr('b.in_batch / batch_total', '1')})"
    proportions = named_struct(
        p=proportion_expr("b.in_baseline", "baseline_total"),
        q=q,
        psi_q=psi_q,
        n_bins="b.n_bins",
    )
    terms = {
        "divergence": "(b.p * log2(2 * b.p / (b.p + b.q)) + b.q * log2(2 * b.q / (b.p + b.q))) / 2",
        "psi": "(b.psi_q - b.p) * ln(b.psi_q / b.p)",
    }
    return with_columns(
        with_columns(df, shares=f"transform({bins}, b -> {proportions})"),
        **{
            name: f"aggregate(shares, 0D, (total, b) -> total + b.n_bins * {term})"
            for name, term in terms.items()
        },
    )


def _severity(score: str, thresholds: tuple[float, float]) -> str:
    moderate, significant = thresholds
    return f"IF({score} >= {significant}, 'significant', IF({score} >= {moderate}, 'moderate', 'none'))"
