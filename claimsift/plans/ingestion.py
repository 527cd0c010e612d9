"""Jobs that ingest billing data from the CSV landing folder and the training extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.errors import NotFoundError
from claimsift.functions.frames import with_columns
from claimsift.functions.sql import comma_separated
from claimsift.operators import validation
from claimsift.operators.cleaning import fill_with_table_modes, cast_billing_columns
from claimsift.operators.file_intake import ingest_files
from claimsift.parallel import run_concurrently
from claimsift.schema import BILLING_COLUMNS
from claimsift.scratch import materialize
from claimsift.sources import billing_csv
from claimsift.sources.folders import read_folder
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_documents, read_table


def read_billing_files(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Read all loadable CSV files in the landing folder as string columns, tagging each row with its source file.

    ``folder`` is a directory or single file to read instead of the billing_files table.
    """
    return billing_csv.parse_loadable_rows(_read_landing_files(spark, data_dir, folder))


def check_file_structure(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Report whether each file in the landing folder is loadable, and which file comes first."""
    return billing_csv.describe_files(_read_landing_files(spark, data_dir, folder))


def ingest_billing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folder: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Ingest the landing folder, or one named file in it, and return the clean rows of files that pass validation.

    Saves the clean rows to ingested_rows, each file's status and issues to file_ledger, and the rows that caused a
    file to be rejected to failing_file_rows. Re-ingesting a file replaces its previous output.
    """
    files = _read_landing_files(spark, data_dir, folder)
    if file_name:
        files = files.filter(col("file_name") == file_name)
    if files.filter(billing_csv.IS_SUPPORTED).isEmpty():
        raise NotFoundError(
            f"There is no CSV file named {file_name or '*.csv'} in {folder or data_dir}"
        )
    outputs = Outputs(spark, output_dir)
    result = ingest_files(billing_csv.parse_file_lines(files))
    clean_df, _, _ = run_concurrently(
        spark,
        lambda: outputs.table("ingested_rows").replace(
            result.clean_rows(), ["file_name"], result.ledger
        ),
        lambda: outputs.table("failing_file_rows").replace(
            result.failing_rows(), ["file_name"], result.ledger
        ),
        lambda: outputs.table("file_ledger").replace(result.ledger, ["file_name"]),
    )
    return clean_df


def ingest_billing_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean the training extract, and return the typed rows used for training.

    Saves the clean rows to clean_extract, invalid rows and their failed checks to quarantined_extract, and the
    violations per check to validation_report.
    """
    return clean_extract(
        read_table(spark, data_dir, "billing_extract"), Outputs(spark, output_dir)
    )


def clean_extract(extract: DataFrame, outputs: Outputs) -> DataFrame:
    """Save the clean rows, quarantined rows and validation report, and return the clean rows."""
    validation.require_billing_rows(extract)
    valid_df, invalid_df = split_extract(extract, BILLING_COLUMNS)

    def save_valid() -> DataFrame:
        return outputs.table("clean_extract").overwrite(fill_with_table_modes(valid_df))

    def save_invalid() -> None:
        quarantined_df = outputs.table("quarantined_extract").overwrite(invalid_df)
        outputs.table("validation_report").overwrite(
            validation.build_violation_report(quarantined_df)
        )

    return run_concurrently(outputs.spark, save_valid, save_invalid)[0]


def split_extract(
    extract: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Validate the extract in one pass and return the valid rows' typed ``columns`` and the raw invalid rows."""
    rejected_row_expr = f"IF(failures != 0, struct({comma_separated(extract.columns)}, {validation.failed_check_names_expr()} AS failed_checks), NULL)"
    typed_df = cast_billing_columns(
        with_columns(validation.check_rows(extract), refusal=rejected_row_expr),
        ["record_id", "refusal"],
    )
    checked_df = materialize(
        typed_df.selectExpr(
            "record_id", *columns, "refusal", "refusal IS NULL AS is_valid"
        )
    )
    return checked_df.filter("is_valid").select(
        "record_id", *columns
    ), checked_df.filter("NOT is_valid").select("refusal.*")


def select_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``check_rows``, cast to their column types without imputing missing values."""
    return cast_billing_columns(checked_df.filter("failures = 0"), ["record_id"])


def _read_landing_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        read_folder(spark, folder)
        if folder
        else read_documents(spark, data_dir, "billing_files")
    )
