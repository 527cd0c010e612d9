"""Shared helpers for corpus operators: row packing, word counts, join hints and scratch cleanup."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
)

from claimsift.operators.lookups import Lookup
from claimsift.scratch import materialize, new_scratch_location, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_bytes(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so the added working ``columns`` can't collide with input column names."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add the given columns, replacing any input column of the same name."""
    added_cols = {**{name: col(name) for name in names}, **columns}
    input_cols = [
        (
            added_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in added_cols
            else col("row")[name].alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *input_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def pack_with_row_ids(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack and materialize rows with a ``row_no`` that is unique even for duplicates and stable across task retries."""
    return materialize(pack_rows(rows, row_no=monotonically_increasing_id(), **columns))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, check its size, and add a broadcast hint only if it is small.

    A large side is shuffled directly from storage, which lets adaptive query execution split skewed join keys.
    """
    lookup = Lookup.of(df)
    return broadcast(lookup.entries) if lookup.is_small else lookup.entries


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Request a shuffle hash join between the texts and a table with at most one narrow row per document.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def keeps_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and immediately delete its much larger intermediate tables.

    Everything the step computes is materialized, so shuffle files are also cleaned up as each query finishes.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        location = new_scratch_location(spark)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope(spark):
                return materialize(step(rows, *args, **kwargs), location)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)

    return wrapper
