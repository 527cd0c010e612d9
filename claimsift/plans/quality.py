"""Data quality reports for the training export and the daily batches."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import profiling, validation
from claimsift.operators.cleaning import fill_with_group_modes
from claimsift.schema import (
    BILLING_COLUMNS,
    CATEGORY_COLUMNS,
    FREE_TEXT_COLUMNS,
    MEASURE_COLUMNS,
)
from claimsift.scratch import materialize
from claimsift.sources.tables import read_batches, read_table


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed schema and business checks for each row of the training export."""
    return validation.get_row_validation_results(
        read_table(spark, data_dir, "billing_extract")
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training export rows that fail each check, with the first ten as examples."""
    checked_df = validation.check_rows(read_table(spark, data_dir, "billing_extract"))
    return validation.build_violation_report(
        materialize(validation.invalid_rows(checked_df, ["record_id"]))
    )


def validate_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail status and the full list of issues for each daily batch."""
    return validation.summarize_batch_validation(read_batches(spark, data_dir))


def unexpected_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid categorical values in the daily batches so they can be fixed upstream."""
    return validation.find_unexpected_values(read_batches(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and the inferred type for each column of the raw training export."""
    return profiling.profile_text_columns(
        read_table(spark, data_dir, "billing_extract"), BILLING_COLUMNS
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value distribution of each categorical column in the daily batches."""
    return profiling.value_frequencies(
        read_batches(spark, data_dir), CATEGORY_COLUMNS
    ).drop("smallest_share")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for age, charge and payment in the daily batches."""
    return profiling.profile_numeric_columns(
        read_batches(spark, data_dir), MEASURE_COLUMNS
    )


def date_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per batch that admission and discharge dates are consistent with each other and the visit type."""
    return profiling.check_date_consistency(read_batches(spark, data_dir))


def impute_batch_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing diagnoses, visit reasons and payer names with the per-batch mode."""
    imputed_df = fill_with_group_modes(read_batches(spark, data_dir), ["batch_date"])
    return imputed_df.select("record_id", "batch_date", *FREE_TEXT_COLUMNS, "n_filled")
