"""Profiling of billing data: missing values, value counts, summary statistics and date consistency."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimsift.functions.frames import aliased_columns, aggregate_to_rows, with_columns
from claimsift.functions.parsing import finite_or_null, parse_date, parse_number
from claimsift.functions.sql import literal, named_struct
from claimsift.operators.quantiles import OrderStatistics
from claimsift.schema import DATE_COLUMNS
from claimsift.scratch import materialize

QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, column_name and category, including null, for all ``columns`` in one pass."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "category")
    return unpivoted_df.groupBy(*keys, "column_name", "category").agg(
        *aliased_columns(n_rows="count(*)")
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and relative frequency per column_name and non-null category, plus the column's minimum frequency."""
    counts_df = materialize(value_counts(df, columns).filter("category IS NOT NULL"))
    column_stats_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(total="sum(n_rows)", rarest="min(n_rows)")
    )
    return counts_df.join(broadcast(column_stats_df), "column_name").select(
        "column_name",
        "category",
        "n_rows",
        *aliased_columns(share="n_rows / total", smallest_share="rarest / total"),
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, empty strings, distinct values, and values that parse as numbers or dates, per text column.

    Each distinct value is parsed only once, regardless of how often it occurs.
    """
    zero_counts_df = df.sparkSession.sql(
        f"SELECT explode({literal(list(columns))}), string(NULL), 0L"
    )

    def count_if_expr(condition: str) -> str:
        return f"sum(IF({condition}, n_rows, 0))"

    return (
        value_counts(df, columns)
        .union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                n_null=count_if_expr("category IS NULL"),
                n_empty=count_if_expr("category = ''"),
                n_distinct="count(category)",
                n_numbers=count_if_expr(f"{parse_number('category')} IS NOT NULL"),
                n_dates=count_if_expr(f"{parse_date('category')} IS NOT NULL"),
            )
        )
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of each column's finite values."""
    finite_df = df.select(
        *aliased_columns(**{column: finite_or_null(column) for column in columns})
    )
    quartiles = OrderStatistics.of_columns(finite_df, columns).quantiles(
        list(QUARTILES.values())
    )

    def column_stats_expr(column: str) -> str:
        column_quartiles = quartiles.get(column, [None] * len(QUARTILES))
        return named_struct(
            column_name=literal(column),
            n_values=f"count({column})",
            mean_value=f"avg({column})",
            std_value=f"stddev_samp({column})",
            min_value=f"min({column})",
            **{
                name: f"double({literal(value)})"
                for name, value in zip(QUARTILES, column_quartiles)
            },
            max_value=f"max({column})",
        )

    return aggregate_to_rows(finite_df, map(column_stats_expr, columns))


def check_date_consistency(df: DataFrame) -> DataFrame:
    """Count visits whose dates conflict with the visit type or each other, and unparseable dates, per batch_date."""
    parsed_df = with_columns(
        df, **{f"parsed_{column}": parse_date(column) for column in DATE_COLUMNS}
    )
    conflict_exprs = {
        "outpatient_with_admission": "count_if(visit_type = 'Outpatient' AND parsed_admission_date IS NOT NULL)",
        "inpatient_without_admission": "count_if(visit_type = 'Inpatient' AND parsed_admission_date IS NULL)",
        "discharge_before_admission": "count_if(parsed_discharge_date < parsed_admission_date)",
    }
    unparsed_expr = " + ".join(
        f"count({column}) - count(parsed_{column})" for column in DATE_COLUMNS
    )
    batch_stats_df = parsed_df.groupBy("batch_date").agg(
        *aliased_columns(
            n_rows="count(*)", **conflict_exprs, unparsed_dates=unparsed_expr
        )
    )
    return with_columns(batch_stats_df, passed=f"{' + '.join(conflict_exprs)} = 0")
