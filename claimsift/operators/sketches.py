"""Single-pass approximate quantiles using mergeable KLL sketches, which support incremental updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns

# At this size, a sketch takes about 200 kB and has a rank error below 0.04% at 99% confidence.
SKETCH_SIZE = 8192

# Merge sketches in two stages so that no task has to fetch one from every input partition.
_MERGE_FAN_OUT = 256


def sketch_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ``sketch`` of ``value`` per group, with exact n_values, min_value and max_value. Nulls are ignored."""
    sharded_df = df.filter("value IS NOT NULL").selectExpr(
        "*", f"spark_partition_id() % {_MERGE_FAN_OUT} AS shard"
    )
    partial_sketches_df = sharded_df.groupBy(*keys, "shard").agg(
        *aliased_columns(
            n_values="count(*)",
            min_value="min(value)",
            max_value="max(value)",
            sketch=f"kll_sketch_agg_double(value, {SKETCH_SIZE})",
        )
    )
    return partial_sketches_df.groupBy(*keys).agg(
        *aliased_columns(**merge_sketch_exprs())
    )


def merge_sketch_exprs(over_clause: str = "") -> dict[str, str]:
    """Build aggregate expressions that merge ``sketch_values`` rows, optionally over a window."""
    return {
        "n_values": f"sum(n_values) {over_clause}",
        "min_value": f"min(min_value) {over_clause}",
        "max_value": f"max(max_value) {over_clause}",
        "sketch": f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) {over_clause}",
    }


def approx_quantile_expr(probability: float) -> str:
    """Build a SQL expression that estimates a quantile from a sketch. Probabilities 0 and 1 give exact results."""
    exact_bounds = {0: "min_value", 1: "max_value"}
    return exact_bounds.get(
        probability, f"kll_sketch_get_quantile_double(sketch, double({probability}))"
    )
