"""Cast validated billing rows to their target types and impute missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.parsing import parse_id
from claimsift.operators.lookups import Lookup
from claimsift.schema import (
    BILLING_COLUMNS,
    DATE_COLUMNS,
    FREE_TEXT_COLUMNS,
    ID_COLUMNS,
    MEASURE_COLUMNS,
)

MISSING_INSURANCE_ID = "missing"


def cast_billing_columns(
    validated_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and the billing columns from ``check_rows``, with typed ids, numbers and dates."""
    conversions = {
        **{column: column for column in BILLING_COLUMNS},
        **{column: parse_id(column) for column in ID_COLUMNS},
        **{column: f"parsed_{column}" for column in (*MEASURE_COLUMNS, *DATE_COLUMNS)},
        "insurance_id": f"coalesce(insurance_id, '{MISSING_INSURANCE_ID}')",
    }
    return validated_df.select(*passthrough_columns, *aliased_columns(**conversions))


def compute_modes(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``mode_<column>`` per group for each free-text column, breaking ties by the smallest value.

    Uses two aggregations because Spark's ``mode`` would collect all distinct values of a group in one task.
    """
    values_df = df.unpivot(
        list(keys), list(FREE_TEXT_COLUMNS), "column_name", "value"
    ).filter("value IS NOT NULL")
    counts_df = values_df.groupBy(*keys, "column_name", "value").agg(
        *aliased_columns(rarity="-count(*)")
    )
    mode_exprs = {
        f"mode_{column}": f"(min(struct(rarity, value)) FILTER (WHERE column_name = '{column}')).value"
        for column in FREE_TEXT_COLUMNS
    }
    return counts_df.groupBy(*keys).agg(*aliased_columns(**mode_exprs))


def fill_with_table_modes(df: DataFrame) -> DataFrame:
    """Fill nulls in each free-text column with its mode over all of ``df``."""
    modes = zip(FREE_TEXT_COLUMNS, compute_modes(df).first())
    return df.fillna({column: mode for column, mode in modes if mode is not None})


def fill_with_group_modes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill nulls in each free-text column with its mode within the row's group."""
    return fill_from_modes(Lookup.of(compute_modes(df, keys)).attach(df, keys))


def fill_from_modes(joined_df: DataFrame) -> DataFrame:
    """Fill nulls in rows already joined to ``compute_modes`` output. ``n_filled`` counts imputed fields per row."""
    filled_df = with_columns(
        joined_df,
        **{
            column: f"coalesce({column}, mode_{column})" for column in FREE_TEXT_COLUMNS
        },
        n_filled=" + ".join(
            f"int({column} IS NULL AND mode_{column} IS NOT NULL)"
            for column in FREE_TEXT_COLUMNS
        ),
    )
    return filled_df.drop(*(f"mode_{column}" for column in FREE_TEXT_COLUMNS))
