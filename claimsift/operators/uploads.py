"""Ingestion of uploaded billing files. Each file is processed as a separate run."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, localtimestamp

from claimsift.functions.frames import aliased_columns
from claimsift.functions.sql import literal
from claimsift.operators.features import FEATURES, get_source_columns
from claimsift.operators.ordering import with_row_number
from claimsift.operators.run_summaries import short_hash
from claimsift.schema import BILLING_COLUMNS, CSV_COLUMN_NAMES
from claimsift.scratch import materialize
from claimsift.sources.billing_csv import parse_file_lines, try_cast_columns

REQUIRED_COLUMNS = get_source_columns(FEATURES)


class Uploads(NamedTuple):
    """Parsed uploads.

    ``files`` holds each upload's status, plus its run_id and run_date if the status is ``ok``.
    ``rows`` holds the billing rows of the ``ok`` uploads.
    """

    files: DataFrame
    rows: DataFrame

    @classmethod
    def of_files(cls, files_df: DataFrame) -> "Uploads":
        return cls.of_lines(
            files_df, parse_file_lines(files_df, required=REQUIRED_COLUMNS)
        )

    @classmethod
    def of_table(cls, df: DataFrame, file_name: str) -> "Uploads":
        """Wrap a billing DataFrame with typed or string columns as a single upload with the current timestamp."""
        input_columns = {column.lower() for column in df.columns}
        missing_columns = sorted(
            CSV_COLUMN_NAMES[column]
            for column in REQUIRED_COLUMNS
            if column not in input_columns
        )
        string_casts = {
            column: f"string({column if column in input_columns else 'NULL'})"
            for column in BILLING_COLUMNS
        }
        staged_df = materialize(
            df.select(
                *aliased_columns(
                    position="monotonically_increasing_id()", **string_casts
                )
            )
        )
        status = (
            "empty"
            if staged_df.isEmpty()
            else "missing_columns" if missing_columns else "ok"
        )
        metadata = {
            "file_name": lit(file_name),
            "status": lit(status),
            "missing_columns": expr(
                f"CAST({literal(missing_columns or None)} AS ARRAY<STRING>)"
            ),
        }
        file_df = df.sparkSession.range(1).withColumns(
            {**metadata, "modified_at": localtimestamp()}
        )
        rows_df = with_row_number(
            staged_df if status == "ok" else staged_df.limit(0),
            [],
            ["position"],
            "row_no",
        ).withColumns(metadata)
        return cls.of_lines(
            file_df,
            rows_df.drop("position").unionByName(
                file_df.select(*metadata), allowMissingColumns=True
            ),
        )

    @classmethod
    def of_lines(cls, files_df: DataFrame, lines_df: DataFrame) -> "Uploads":
        """Build uploads from parsed file lines.

        To keep run IDs unique, each combines the upload time in seconds with a hash of the file name and
        full-precision timestamp.
        """
        typed_df = materialize(try_cast_columns(lines_df))
        statuses_df = typed_df.select(
            "file_name", "status", "missing_columns"
        ).distinct()
        timestamp_expr = "translate(left(string(modified_at), 19), ' -:', '_')"
        run_id = f"concat_ws('_', 'run', {timestamp_expr}, {short_hash('concat(string(modified_at), file_name)')})"
        run_columns = aliased_columns(
            run_id=f"IF(status = 'ok', {run_id}, NULL)",
            run_date="IF(status = 'ok', date(modified_at), NULL)",
        )
        uploads_df = statuses_df.join(
            files_df.select("file_name", "modified_at"), "file_name"
        ).select(*statuses_df.columns, *run_columns)
        rows_df = typed_df.filter("row_no IS NOT NULL").selectExpr(
            "file_name", "row_no AS record_id", *BILLING_COLUMNS
        )
        return cls(materialize(uploads_df), rows_df)
