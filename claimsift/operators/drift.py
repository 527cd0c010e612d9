"""Analyze drift per batch, per stratum, per bin, in free-text columns, and within the training data."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from claimsift.functions import text
from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import (
    map_lookup,
    comma_separated,
    literal,
    matching_condition_names,
)
from claimsift.operators.divergence import IS_NUMERIC, N_BINS, compute_drift_scores
from claimsift.operators.drift_baseline import (
    MONITORED_COLUMNS,
    Baseline,
    bin_index_expr,
    count_bins,
    compute_edges_by_stratum,
    with_bins,
    cast_numeric_columns,
)
from claimsift.operators.lookups import Lookup
from claimsift.operators.quantiles import OrderStatistics
from claimsift.parallel import run_concurrently
from claimsift.schema import MEASURE_COLUMNS
from claimsift.scratch import materialize


def summarize_batch_drift(scores_df: DataFrame) -> DataFrame:
    """Aggregate ``Baseline.check`` output to one row per batch_date, listing the drifted columns."""
    drift_conditions = {
        column: f"bool_or(drifted AND column_name = '{column}')"
        for column in MONITORED_COLUMNS
    }
    return scores_df.groupBy("batch_date").agg(
        *aliased_columns(
            reference_rows="max(reference_rows)",
            batch_rows="max(batch_rows)",
            columns_checked="int(count(jsd_score))",
            drifted_columns=matching_condition_names(drift_conditions),
            overall_drift="bool_or(drifted)",
            max_jsd="max(jsd_score)",
        )
    )


def build_drift_notices(scores_df: DataFrame) -> DataFrame:
    """Format ``Baseline.check`` output as one text notice per batch_date, listing columns by descending JSD."""
    line = text.render_template(
        "{column_name}: {verdict} (JSD {jsd}, PSI {psi})",
        verdict="CASE WHEN jsd_score IS NULL THEN 'no values' WHEN drifted THEN severity || ' drift' ELSE 'stable' END",
        jsd=text.format_decimal("jsd_score"),
        psi=text.format_decimal("psi_score"),
    )
    heading = text.render_template(
        "Batch of {batch_date}: {drifted} of {columns} columns drifted ({rows} rows against {baseline} in training)",
        drifted="count_if(drifted)",
        columns="count(*)",
        rows="max(batch_rows)",
        baseline="max(reference_rows)",
    )
    lines = f"sort_array(collect_list(struct(coalesce(-jsd_score, 1) AS rank, {line} AS line))).line"
    return scores_df.groupBy("batch_date").agg(
        *aliased_columns(
            overall_drift="bool_or(drifted)", notice=text.lines(heading, lines)
        )
    )


def compute_holdout_drift(
    df: DataFrame, baseline_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Compare the last rows by record_id with a baseline fitted on the first. Splitting at a cutoff id avoids a sort."""
    id_stats = OrderStatistics.of_columns(df, ["record_id"])
    cutoff_ids = id_stats.at(
        (series, int(size * baseline_fraction))
        for series, size in id_stats.sizes.items()
    )
    is_baseline = f"record_id < {literal(next(iter(cutoff_ids.values()), None))}"
    baseline = Baseline.fit(df.filter(is_baseline))
    return Baseline(materialize(baseline.counts), baseline.edges).check(
        df.filter(f"NOT {is_baseline}")
    )


def compute_stratified_drift(
    training_df: DataFrame, batch_df: DataFrame, stratum: str
) -> DataFrame:
    """Compute drift against a separate baseline for each value of the ``stratum`` column present in both inputs."""
    training_df, batch_df = (
        cast_numeric_columns(df.filter(f"{stratum} IS NOT NULL"))
        for df in (training_df, batch_df)
    )
    edge_columns = {column: f"{column}_edges" for column in MEASURE_COLUMNS}
    edge_lookup = Lookup.of(
        compute_edges_by_stratum(training_df, stratum, edge_columns)
    )
    other_columns = [column for column in MONITORED_COLUMNS if column != stratum]

    def compute_counts(df: DataFrame) -> DataFrame:
        return materialize(
            count_bins(
                with_bins(edge_lookup.attach(df, [stratum]), edge_columns),
                [stratum],
                other_columns,
            )
        )

    counts_df, baseline_df = run_concurrently(
        batch_df.sparkSession,
        lambda: compute_counts(batch_df),
        lambda: compute_counts(training_df),
    )
    return compute_drift_scores(counts_df, baseline_df, [stratum]).filter(
        "reference_rows > 0"
    )


def compute_text_drift(
    training_df: DataFrame,
    batch_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Compute text column drift for each group in ``batch_df``. Rare values are neither dropped nor pooled."""
    return compute_drift_scores(
        count_bins(batch_df, keys, columns),
        materialize(count_bins(training_df, (), columns)),
        keys,
    )


def compare_bins(df: DataFrame, baseline: Baseline) -> DataFrame:
    """Return the edges, baseline count and batch count for each batch_date, numeric column and decile bin.

    The outer bins are open-ended, so their edges are extended to cover the batch minimum and maximum.
    """
    values_df = cast_numeric_columns(df).unpivot(
        "batch_date", list(MEASURE_COLUMNS), "column_name", "value"
    )
    edges = f"CAST({map_lookup('column_name', baseline.edges)} AS ARRAY<DOUBLE>)"
    binned_df = with_columns(
        with_columns(values_df, edges=edges),
        bin=bin_index_expr("value", "edges"),
        n_rows="1",
    )
    counts = f"array({comma_separated(f'sum(IF(bin = {literal(str(bin_no))}, n_rows, 0))' for bin_no in range(N_BINS))})"
    batch_agg_df = binned_df.groupBy("batch_date", "column_name").agg(
        *aliased_columns(counts=counts, low="min(value)", high="max(value)")
    )
    grouped_baseline = baseline.counts.filter(
        f"{IS_NUMERIC} AND bin IS NOT NULL"
    ).groupBy("column_name")
    joined_df = batch_agg_df.join(
        grouped_baseline.agg(*aliased_columns(baseline_counts=counts, edges=edges)),
        "column_name",
    )
    return joined_df.selectExpr(
        "*", "posexplode(counts) AS (bin_no, batch_count)"
    ).select(
        "batch_date",
        "column_name",
        "bin_no",
        *aliased_columns(
            lower_edge="least(edges[bin_no], IF(bin_no = 0, low, NULL))",
            upper_edge=f"greatest(edges[bin_no + 1], IF(bin_no = {N_BINS - 1}, high, NULL))",
            reference_count="baseline_counts[bin_no]",
        ),
        "batch_count",
    )
