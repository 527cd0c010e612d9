"""All-or-nothing ingestion of billing files. One invalid row rejects the whole file so that the sender resends it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns
from claimsift.operators.cleaning import (
    fill_from_modes,
    compute_modes,
    cast_billing_columns,
)
from claimsift.operators.lookups import Lookup
from claimsift.operators.validation import (
    failed_check_names_expr,
    check_rows,
    invalid_rows,
)
from claimsift.schema import BILLING_COLUMNS
from claimsift.scratch import materialize
from claimsift.sources.billing_csv import IS_SUPPORTED

ROW_KEY = ("file_name", "row_no")


@dataclass(frozen=True)
class IngestionResult:
    """File lines with their validation results, and a ledger of each file's outcome, rows loaded and issues."""

    lines: DataFrame
    ledger: DataFrame

    def failing_rows(self) -> DataFrame:
        """Return the rows that caused their files to be rejected, with the checks they failed."""
        return invalid_rows(self.lines, ROW_KEY)

    def ledger_of(self, file_names_df: DataFrame) -> DataFrame:
        """Return the ledger extended to cover every given file_name. Files that produced no lines are zero-byte files."""
        empty_files_df = file_names_df.join(self.ledger, "file_name", "left_anti")
        outcome_expr = f"IF({IS_SUPPORTED}, 'empty', 'unsupported')"
        return self.ledger.union(
            empty_files_df.selectExpr(
                "file_name", outcome_expr, "0", "0", "array()", "array()"
            )
        )

    def clean_rows(self) -> DataFrame:
        """Return the typed rows of accepted files, with missing values imputed from per-file modes."""
        accepted_files_df = self.ledger.filter("outcome = 'accepted'").select(
            "file_name"
        )
        file_modes = Lookup.of(
            accepted_files_df.join(
                compute_modes(self.lines, ["file_name"]), "file_name", "left"
            )
        )
        accepted_rows_df = file_modes.attach(
            self.lines, ["file_name"], "inner", salt_by="row_no"
        )
        return fill_from_modes(accepted_rows_df).selectExpr(*ROW_KEY, *BILLING_COLUMNS)


def ingest_files(lines_df: DataFrame) -> IngestionResult:
    """Parse and validate every line once, then determine each file's outcome."""
    checked_df = materialize(
        cast_billing_columns(
            check_rows(lines_df), [*ROW_KEY, "status", "missing_columns", "failures"]
        )
    )
    file_stats_df = checked_df.groupBy("file_name", "status", "missing_columns").agg(
        *aliased_columns(
            n_rows="count(row_no)",
            invalid_rows="count_if(failures != 0)",
            failures="bit_or(failures)",
        )
    )
    ledger_df = file_stats_df.select(
        "file_name",
        *aliased_columns(
            outcome="CASE WHEN status != 'ok' THEN status WHEN failures != 0 THEN 'invalid' ELSE 'accepted' END",
            rows_loaded="IF(failures = 0, n_rows, 0)",
            invalid_rows="invalid_rows",
            failed_checks=failed_check_names_expr(),
            missing_columns="coalesce(missing_columns, array())",
        ),
    )
    return IngestionResult(checked_df, materialize(ledger_df))
