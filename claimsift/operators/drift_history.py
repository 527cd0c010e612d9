"""Build drift history rows (one per run and monitored column) and compute trends from them."""

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.operators.divergence import PSI_LIMITS
from claimsift.operators.lookups import join_null_safe
from claimsift.operators.ordering import with_running_total


def to_history_rows(scores_df: DataFrame) -> DataFrame:
    """Convert per-batch drift scores to the history schema, with run_timestamp set to midnight on batch_date."""
    return scores_df.select(
        *aliased_columns(run_timestamp="CAST(batch_date AS TIMESTAMP_NTZ)"),
        "reference_rows",
        "batch_rows",
        "column_name",
        "col_type",
        "jsd_score",
        "psi_score",
        "severity",
        "drifted",
        *aliased_columns(
            overall_drift="bool_or(drifted) OVER (PARTITION BY batch_date)"
        ),
    )


def filter_new_rows(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming rows not already in the history, using a null-safe anti join on all columns."""
    return join_null_safe(incoming_df, history_df, incoming_df.columns, "left_anti")


def compute_monthly_trend(history_df: DataFrame) -> DataFrame:
    """Deduplicate the history and aggregate drift check counts and results by month and column."""
    moderate, significant = PSI_LIMITS
    return (
        history_df.distinct()
        .groupBy(
            *aliased_columns(month_start="trunc(date(run_timestamp), 'month')"),
            "column_name",
        )
        .agg(
            *aliased_columns(
                n_checks="count(*)",
                drifted_checks="count_if(drifted)",
                psi_moderate=f"count_if(psi_score >= {moderate} AND psi_score < {significant})",
                psi_significant=f"count_if(psi_score >= {significant})",
                mean_jsd="avg(jsd_score)",
                max_jsd="max(jsd_score)",
                first_drift_at="min(run_timestamp) FILTER (WHERE drifted)",
            )
        )
    )


def find_drift_episodes(history_df: DataFrame, min_points: int = 3) -> DataFrame:
    """Find episodes of at least ``min_points`` consecutive drifted runs for each column.

    Uses gaps and islands: the running count of non-drifted runs identifies each episode.
    """
    points_df = history_df.groupBy("column_name", "run_timestamp").agg(
        *aliased_columns(drifted="bool_or(drifted)", jsd="max(jsd_score)")
    )
    cumulative_df = with_running_total(
        points_df, ["column_name"], ["run_timestamp"], "int(NOT drifted)"
    )
    drifted_df = with_columns(
        cumulative_df.filter("drifted"),
        series_no="running_total",
        is_last="running_total = group_total",
    )
    episodes_df = drifted_df.groupBy("column_name", "series_no").agg(
        *aliased_columns(
            started_at="min(run_timestamp)",
            ended_at="max(run_timestamp)",
            n_points="count(*)",
            max_jsd="max(jsd)",
            ongoing="bool_or(is_last)",
        )
    )
    return episodes_df.filter(f"n_points >= {min_points}").drop("series_no")
