"""Helpers for applying SQL expressions to DataFrames and moving small datasets to and from the driver."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.functions.sql import comma_separated, literal


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``aliased_columns(n_rows="count(*)")``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns and prevent downstream filters and lambdas from re-evaluating them.

    Catalyst inlines a projected expression into a filter once per reference, and into a lambda, where it runs
    once per element. It doesn't inline generator output, so the values are passed through a single-row generator.
    """
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in expressions]
    return with_columns(rows, **expressions).selectExpr(
        *passthrough_cols, f"inline(array(struct({comma_separated(expressions)})))"
    )


def aggregate_to_rows(rows: DataFrame, structs: Iterable[str]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even if ``rows`` is empty."""
    return rows.agg(
        *aliased_columns(records=f"array({comma_separated(structs)})")
    ).selectExpr("inline(records)")


def fill_missing_groups(agg_df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Return one row of aggregates per key in a small set of ``values``, adding all_rows, the sum of n_rows.

    Missing groups get n_rows 0 and null aggregates.
    """
    by_key = f"map_from_entries(collect_list(struct({key}, struct(*))))"
    lookup_df = agg_df.agg(
        *aliased_columns(all_rows="coalesce(sum(n_rows), 0)", by_key=by_key)
    )
    keys_df = lookup_df.selectExpr(
        "*",
        f"explode(CAST({literal(values)} AS ARRAY<{dict(agg_df.dtypes)[key]}>)) AS {key}",
    )
    aggregates = {
        name: f"by_key[{key}].{name}" for name in agg_df.columns if name != key
    }
    return keys_df.select(key, *aliased_columns(**aggregates), "all_rows").fillna(
        {"n_rows": 0}
    )


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. Unlike a join, a filter on them is pushed down to the scan."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)
