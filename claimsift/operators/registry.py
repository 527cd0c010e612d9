"""The model registry: an append-only table with one entry per training run, regardless of data volume."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, when

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.sources.strict_json import INTEGER, NUMBER, map_of, with_json_fields

_METRICS_SCHEMA = {
    "total_records": INTEGER,
    "thresholds": {"threshold_A": NUMBER, "threshold_B": NUMBER},
    "tier_distribution": map_of({"count": INTEGER, "pct": NUMBER}),
}


def format_version_name(trained_at: datetime) -> str:
    return f"v{trained_at:%Y%m%d_%H%M%S}"


def find_entry_id(
    registry_df: DataFrame, trained_at: datetime, notes: str
) -> tuple[int, bool]:
    """Return the existing or next entry_id for this training time and notes, and whether it is already registered."""
    is_match = (col("trained_at") == _timestamp_literal(trained_at)) & (
        col("notes") == notes
    )
    existing_id, max_id = registry_df.agg(
        F.min(when(is_match, col("entry_id"))), F.max("entry_id")
    ).first()
    return ((max_id or 0) + 1, False) if existing_id is None else (existing_id, True)


def create_entry(
    spark,
    entry_id: int,
    trained_at: datetime,
    metrics: str,
    notes: str,
    artifact_dir: str,
) -> DataFrame:
    """Build a single-row DataFrame to append to the registry."""
    return spark.range(entry_id, entry_id + 1, numPartitions=1).select(
        col("id").alias("entry_id"),
        lit(format_version_name(trained_at)).alias("model_version"),
        _timestamp_literal(trained_at).alias("trained_at"),
        lit(metrics).alias("metrics"),
        lit(notes).alias("notes"),
        lit(artifact_dir).alias("artifact_dir"),
    )


def get_latest_entry(registry_df: DataFrame) -> DataFrame:
    """Return the most recently appended entry, if any. Orders by entry_id because trained_at is not monotonic."""
    return registry_df.orderBy(desc("entry_id")).limit(1)


def get_entry_by_version(registry_df: DataFrame, model_version: str) -> DataFrame:
    """Return the first entry with this version, if any. Models trained in the same second share a version."""
    return (
        registry_df.filter(col("model_version") == model_version)
        .orderBy("entry_id")
        .limit(1)
    )


def with_metrics(registry_df: DataFrame) -> DataFrame:
    """Extract the main fields of the metrics JSON into columns. Missing, mistyped or unparseable values become null."""
    return with_columns(
        with_json_fields(registry_df, ["metrics"], _METRICS_SCHEMA),
        threshold_a="thresholds.threshold_A",
        threshold_b="thresholds.threshold_B",
        tier_3="tier_distribution['tier_3_investigate'].count",
        training_rate_pct="100 - tier_distribution['tier_0_normal'].pct",
        tier_sizes="transform_values(tier_distribution, (name, tier) -> tier.count)",
    ).drop("candidate_no", "thresholds", "tier_distribution")


def list_versions(registry_df: DataFrame) -> DataFrame:
    """List all entries in order, flagging those that ``get_latest_entry`` and ``get_entry_by_version`` return."""
    return with_metrics(registry_df).select(
        "entry_id",
        *aliased_columns(list_no="bigint(row_number() OVER (ORDER BY entry_id))"),
        "model_version",
        "trained_at",
        *aliased_columns(
            is_latest="lead(entry_id) OVER (ORDER BY entry_id) IS NULL",
            found_by_version="entry_id = min(entry_id) OVER (PARTITION BY model_version)",
        ),
        "total_records",
        "threshold_a",
        "threshold_b",
        "tier_3",
    )


def join_entry_as_of(
    df: DataFrame, time_column: str, entries_df: DataFrame
) -> DataFrame:
    """Join each row to the latest entry trained at or before ``time_column``, breaking ties by highest entry_id.

    The as-of join is implemented as an equi-join on month: each entry is exploded over the months in which it
    was active, and rows later than all entries are clamped to the last month.
    """
    periods_df = with_columns(
        entries_df, replaced_at="lead(trained_at) OVER (ORDER BY trained_at, entry_id)"
    )
    active_months = f"sequence({_month_index_expr('trained_at')}, {_month_index_expr('coalesce(replaced_at, trained_at)')})"
    last_month = entries_df.agg(F.max(expr(_month_index_expr("trained_at")))).scalar()
    join_condition = f"row_month = entry_month AND trained_at <= {time_column} AND (replaced_at IS NULL OR {time_column} < replaced_at)"
    joined_df = df.withColumn(
        "row_month", least(expr(_month_index_expr(time_column)), last_month)
    ).join(
        with_columns(periods_df, entry_month=f"explode({active_months})"),
        expr(join_condition),
        "left",
    )
    return joined_df.drop("row_month", "entry_month", "replaced_at")


def compare_rates_to_training(
    reports_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Compare each report's anomaly rate with the training anomaly rate of the model active at the time."""
    runs_df = reports_df.selectExpr(
        "run_id",
        "modified_at",
        "anomaly_summary.overall_anomaly_rate_pct AS run_rate_pct",
    )
    return join_entry_as_of(runs_df, "modified_at", with_metrics(registry_df)).select(
        "run_id",
        "entry_id",
        "model_version",
        "run_rate_pct",
        "training_rate_pct",
        *aliased_columns(rate_ratio="try_divide(run_rate_pct, training_rate_pct)"),
    )


def _timestamp_literal(timestamp: datetime):
    """Build a timestamp_ntz literal from a string, since a Python datetime would be shifted by the local time zone."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def _month_index_expr(timestamp_expr: str) -> str:
    return f"(year({timestamp_expr}) * 12 + month({timestamp_expr}))"
