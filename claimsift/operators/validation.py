"""Schema and business rule validation for billing rows.

All checks run on every row. Results are encoded in ``failures``, an integer bitmask with one bit per check,
which is cheap to filter, store and aggregate. It is decoded into check names only for reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import (
    with_columns_evaluated_once,
    aliased_columns,
    with_columns,
)
from claimsift.functions.parsing import as_number, parse_date
from claimsift.functions.sql import is_in, literal, matching_condition_names
from claimsift.operators.ordering import top_n_per_group
from claimsift.schema import (
    ALLOWED_VALUES,
    BILLING_COLUMNS,
    CHARGE,
    DATE_COLUMNS,
    ID_COLUMNS,
    MAX_AGE,
    MEASURE_COLUMNS,
    MIN_AGE,
    PAYMENT,
    require_columns,
)

APPOINTMENT_PATTERN = r"\AA\d{5}\z"
EXAMPLES_PER_CHECK = 10

NUMERIC_COLUMNS = (*ID_COLUMNS, *MEASURE_COLUMNS)

# Failure predicate for each check. A predicate that evaluates to null counts as a pass.
FAILURE_CONDITIONS = {
    **{
        f"numeric_{column}": f"{column} IS NOT NULL AND parsed_{column} IS NULL"
        for column in NUMERIC_COLUMNS
    },
    **{
        f"category_{column}": f"NOT {is_in(column, allowed)}"
        for column, allowed in ALLOWED_VALUES.items()
    },
    "age_range": f"parsed_age < {MIN_AGE} OR parsed_age > {MAX_AGE}",
    "charge_positive": f"parsed_{CHARGE} <= 0",
    "payment_non_negative": f"parsed_{PAYMENT} < 0",
    "payment_within_charge": f"parsed_{PAYMENT} > parsed_{CHARGE}",
    "appointment_format": f"NOT appointment_id RLIKE r'{APPOINTMENT_PATTERN}'",
    "admission_present": "visit_type = 'Inpatient' AND coalesce(admission_date, '') = ''",
    "discharge_present": "visit_type = 'Inpatient' AND coalesce(discharge_date, '') = ''",
    "date_order": "parsed_discharge_date < parsed_admission_date",
}
CHECK_BITS = {name: 1 << index for index, name in enumerate(sorted(FAILURE_CONDITIONS))}


def require_billing_rows(rows: DataFrame) -> None:
    """Raise if the input is empty or missing billing columns, since row-level checks would be meaningless."""
    require_columns(rows, BILLING_COLUMNS)
    if rows.isEmpty():
        raise InvalidInputError("The input has no rows")


def check_rows(rows: DataFrame) -> DataFrame:
    """Add the ``failures`` bitmask (0 for a valid row) and ``parsed_<column>`` for each numeric and date column.

    Numeric columns may be strings or already typed. Typed columns skip the numeric check, and their NaN
    and infinite values are treated as null.
    """
    require_columns(rows, BILLING_COLUMNS)
    dtypes = dict(rows.dtypes)
    parsed_df = with_columns(
        rows,
        **{
            f"parsed_{column}": as_number(column, dtypes[column])
            for column in NUMERIC_COLUMNS
        },
        **{f"parsed_{column}": parse_date(column) for column in DATE_COLUMNS},
    )
    skipped_checks = {
        f"numeric_{column}" for column in NUMERIC_COLUMNS if dtypes[column] != "string"
    }
    bit_exprs = (
        f"IF({FAILURE_CONDITIONS[name]}, {bit}, 0)"
        for name, bit in CHECK_BITS.items()
        if name not in skipped_checks
    )
    return with_columns_evaluated_once(parsed_df, failures=" | ".join(bit_exprs))


def failed_check_names_expr(failures: str = "failures") -> str:
    """Build a SQL expression that decodes the ``failures`` bitmask into a sorted array of check names."""
    return matching_condition_names(
        {name: f"({failures} & {bit}) != 0" for name, bit in CHECK_BITS.items()}
    )


def get_row_validation_results(rows: DataFrame) -> DataFrame:
    """Return record_id, failed_checks and is_valid for each row."""
    return check_rows(rows).select(
        "record_id",
        *aliased_columns(
            failed_checks=failed_check_names_expr(), is_valid="failures = 0"
        ),
    )


def invalid_rows(checked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter ``check_rows`` output to invalid rows, returning the original ``columns`` and failed_checks."""
    return checked_df.filter("failures != 0").select(
        *columns, *aliased_columns(failed_checks=failed_check_names_expr())
    )


def build_violation_report(invalid_df: DataFrame) -> DataFrame:
    """Report each check's violation count and first failing record IDs from persisted ``invalid_rows`` output."""
    violations_df = invalid_df.selectExpr(
        "explode(failed_checks) AS check_name", "record_id"
    )
    all_checks_df = invalid_df.sparkSession.sql(
        f"SELECT explode({literal(list(CHECK_BITS))}) AS check_name, 0 AS n"
    )
    examples_df = top_n_per_group(
        violations_df, ["check_name"], ["record_id"], EXAMPLES_PER_CHECK
    ).drop("place")
    combined_df = all_checks_df.union(
        violations_df.selectExpr("check_name", "1")
    ).unionByName(examples_df, allowMissingColumns=True)
    return combined_df.groupBy("check_name").agg(
        *aliased_columns(
            n_bad="sum(n)",
            first_record_ids="sort_array(collect_list(record_id))",
            passed="sum(n) = 0",
        )
    )


def summarize_batch_validation(rows: DataFrame) -> DataFrame:
    """Return one row per batch_date showing whether all rows are valid and which checks failed on any row."""
    batches_df = (
        check_rows(rows)
        .groupBy("batch_date")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                invalid_rows="count_if(failures != 0)",
                failures="bit_or(failures)",
            )
        )
    )
    summary_df = with_columns(
        batches_df,
        failed_checks=failed_check_names_expr(),
        n_issues="bit_count(failures)",
        passed="failures = 0",
    )
    return summary_df.drop("failures")


def find_unexpected_values(rows: DataFrame) -> DataFrame:
    """Return each value outside its column's allowed set, with its row count and first and last batch dates."""
    invalid_df = rows.filter(
        " OR ".join(
            FAILURE_CONDITIONS[f"category_{column}"] for column in ALLOWED_VALUES
        )
    )
    bad_value_exprs = {
        column: f"IF({FAILURE_CONDITIONS[f'category_{column}']}, {column}, NULL)"
        for column in ALLOWED_VALUES
    }
    unpivoted_df = with_columns(invalid_df, **bad_value_exprs).unpivot(
        "batch_date", list(bad_value_exprs), "column_name", "bad_value"
    )
    return (
        unpivoted_df.filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                first_batch="min(batch_date)",
                last_batch="max(batch_date)",
            )
        )
    )
