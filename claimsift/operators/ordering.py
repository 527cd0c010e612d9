"""Ranking, row numbering and running totals within groups, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from claimsift.functions.frames import with_columns
from claimsift.operators.lookups import join_null_safe
from claimsift.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the rank in ``place``.

    For limits up to 1,000, Spark also applies the window group limit before the shuffle, so a skewed group
    shuffles at most ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values."""
    return top_n_per_group(df, keys, [desc(column) for column in order_by], 1).drop(
        "place"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amount_expr: str,
) -> DataFrame:
    """Add ``running_total`` (the inclusive cumulative sum of ``amount_expr`` per group) and ``group_total``.

    A plain window would sort each group in a single task. Instead, the rows are range partitioned, and each
    partition's cumulative sum is offset by the total of the preceding partitions. Sampling the range boundaries
    takes an extra scan of ``df``, so materialize it first if it is expensive to compute.
    """
    group_keys = ["whole_table", *keys]
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    materialized_df = materialize(
        with_columns(
            partitioned_df,
            whole_table="true",
            slice_no="spark_partition_id()",
            amount=amount_expr,
        )
    )
    group_window = Window.partitionBy(*group_keys)
    partition_totals_df = materialized_df.groupBy(*group_keys, "slice_no").agg(
        F.sum("amount").alias("slice_total")
    )
    offsets_df = partition_totals_df.select(
        *group_keys,
        "slice_no",
        (
            F.sum("slice_total").over(group_window.orderBy("slice_no"))
            - col("slice_total")
        ).alias("slice_start"),
        F.sum("slice_total").over(group_window).alias("group_total"),
    )
    cumulative_window = (
        Window.partitionBy(*group_keys, "slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = join_null_safe(
        materialized_df, offsets_df, [*group_keys, "slice_no"]
    ).withColumn(
        "running_total", col("slice_start") + F.sum("amount").over(cumulative_window)
    )
    return result_df.drop("whole_table", "slice_no", "slice_start", "amount")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return (
        with_running_total(df, keys, order_by, "1")
        .withColumnRenamed("running_total", output_column)
        .drop("group_total")
    )
