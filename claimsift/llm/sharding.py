"""Split an ordered corpus into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit

from claimsift.errors import InvalidInputError
from claimsift.llm.prefix_sums import with_prefix_sums
from claimsift.llm.rows import pack_with_row_ids, unpack_rows
from claimsift.scratch import materialize


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based position within that shard.

    Rows are sorted by ``order``, and their cumulative size is split into ``n_shards`` equal byte ranges. Each row is
    assigned to the shard containing its midpoint, so a shard's size differs from the mean by at most the size of the
    largest row. Only sizes and sort keys are sorted.

    Null or negative sizes count as 0. Nulls sort first. Tied and duplicate rows get distinct, adjacent slots. A shard
    is empty if there are too few rows or an oversized row spans it, and empty input gives empty output. Other columns
    pass through, unless replaced by an output column of the same name.
    """
    if n_shards < 1:
        raise InvalidInputError("There must be at least one shard")
    sort_keys = {f"key_{i}": col(name) for i, name in enumerate(order)}
    packed = pack_with_row_ids(
        df, bytes=greatest(size.cast("long"), lit(0)), **sort_keys
    )
    total_bytes = packed.agg(F.sum("bytes")).first()[0] or 1
    sizes = packed.drop("row").withColumn("rows", lit(1))
    prefix_sums = with_prefix_sums(sizes, [], [*sort_keys, "row_no"], ["bytes", "rows"])
    midpoint_shard_sql = f"(CAST(2 * bytes_before + bytes AS DECIMAL(20)) * {n_shards}) DIV {2 * total_bytes}"
    assignments = materialize(
        prefix_sums.selectExpr(
            "row_no",
            "rows_before",
            f"int(least({midpoint_shard_sql}, {n_shards - 1})) AS shard",
        )
    )
    shard_offsets = broadcast(
        assignments.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    joined = packed.join(assignments.join(shard_offsets, "shard"), "row_no")
    return unpack_rows(joined, "shard", slot=col("rows_before") - col("first_row"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet dataset with one ``shard=N`` partition per shard.

    Large shards are written by multiple tasks. Reading a shard's files in name order yields its rows in slot order.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
