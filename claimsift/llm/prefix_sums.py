"""Distributed prefix sums built from per-partition totals, so that no task has to process an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from claimsift.operators.lookups import join_null_safe
from claimsift.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` for each integer column in ``value_cols``: its sum over earlier rows with the same ``keys``.

    ``order_cols`` must be unique within a group. Rows are range-partitioned and materialized to keep the partition
    boundaries stable. Each partition then computes its own running sums, offset by the totals of earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "slice_no", spark_partition_id()
        )
    )
    totals = partitioned.groupBy("slice_no", *keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*keys).orderBy("slice_no")
    offset_cols = {
        f"{name}_carried": _sum_before(name, group_window) for name in value_cols
    }
    offsets = totals.withColumns(offset_cols).drop(*value_cols)
    # Only a partition's first group can continue from an earlier partition, so at most one row each is broadcast.
    offsets = broadcast(
        offsets.filter(" OR ".join(f"{name} != 0" for name in offset_cols))
    )
    partition_window = Window.partitionBy("slice_no", *keys).orderBy(*order_cols)
    sums = {
        f"{name}_before": coalesce(f"{name}_carried", lit(0))
        + _sum_before(name, partition_window)
        for name in value_cols
    }
    return (
        join_null_safe(partitioned, offsets, ["slice_no", *keys], "left")
        .withColumns(sums)
        .drop("slice_no", *offset_cols)
    )


def _sum_before(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)
