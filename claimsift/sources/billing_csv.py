"""Validate billing CSV files and parse their rows into string columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimsift.errors import InvalidInputError, NotFoundError
from claimsift.functions import csv_text
from claimsift.functions.frames import (
    with_columns_evaluated_once,
    aliased_columns,
    with_columns,
)
from claimsift.functions.parsing import parse_id, parse_number
from claimsift.functions.sql import comma_separated, literal
from claimsift.operators.lookups import Lookup
from claimsift.parallel import MEGABYTE
from claimsift.schema import (
    BILLING_COLUMNS,
    CSV_COLUMN_NAMES,
    ID_COLUMNS,
    MEASURE_COLUMNS,
)
from claimsift.scratch import materialize
from claimsift.sources.csv_ranges import read_csv_records
from claimsift.sources.filesystem import Location

IS_SUPPORTED = r"file_name RLIKE r'(?i)\.csv\z'"

# Records from files above this size are repartitioned before they are parsed and validated.
LARGE_FILE_BYTES = 4 * MEGABYTE

_HEADER_NAMES = list(CSV_COLUMN_NAMES.values())

_REJECTION_REASONS = {
    "unsupported": "doesn't end in .csv",
    "unreadable": "has a quote that is never closed, or a record with more fields than its header",
    "empty": "has no rows",
    "missing_columns": "lacks required columns: {}",
}


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status, row count, missing and extra columns, and whether it is the default file.

    Statuses, in order of precedence, are unsupported, unreadable, empty, missing_columns and ok. The
    default file is the first supported one by name.
    """
    default_name = files_df.filter(IS_SUPPORTED).agg(F.min("file_name")).scalar()
    has_rows = "status IN ('ok', 'missing_columns')"
    return _inspect_files(files_df, BILLING_COLUMNS).select(
        "file_name",
        "status",
        *aliased_columns(
            n_rows=f"IF({has_rows}, bigint(n_records - 1), NULL)",
            missing_columns=f"IF({has_rows}, missing_columns, NULL)",
            extra_columns=f"IF({has_rows}, sort_array(array_except(header, {literal(_HEADER_NAMES)})), NULL)",
        ),
        col("file_name").eqNullSafe(default_name).alias("is_default"),
    )


def parse_file_lines(
    files_df: DataFrame,
    large_file_bytes: int = LARGE_FILE_BYTES,
    required: Sequence[str] = BILLING_COLUMNS,
) -> DataFrame:
    """Parse the data rows of all loadable files into string columns, with row_no and the file's status.

    A rejected file yields one row with a null row_no, so a single pass covers every file. Missing columns
    that aren't ``required`` are read as null.
    """
    size_expr = (
        "file_size" if "file_size" in files_df.columns else "octet_length(file_text)"
    )
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    small_df = _explode_records(
        files_df.filter(f"{size_expr} <= {large_file_bytes}"), required
    )
    large_df = _explode_records(
        files_df.filter(f"{size_expr} > {large_file_bytes}"), required
    ).repartition(num_partitions, "file_name", "row_no")
    return _split_into_columns(small_df.unionByName(large_df))


def read_large_file_lines(
    spark: SparkSession, path, required: Sequence[str] = BILLING_COLUMNS
) -> DataFrame:
    """Like ``parse_file_lines``, but read files of any size from ``path`` in parallel. Skips zero-byte files."""
    if not Location(spark, path).exists():
        raise NotFoundError(f"{path} does not exist")
    records_df, files_df = read_csv_records(spark, path)
    record_stats_df = records_df.groupBy("file_name").agg(
        *aliased_columns(
            header_record="max(csv_record) FILTER (WHERE record_no = 0)",
            n_records="count(*)",
            most_fields=f"max({csv_text.count_fields('csv_record')})",
        )
    )
    file_stats_df = files_df.join(record_stats_df, "file_name", "left").fillna(
        {"n_records": 0}
    )
    file_metadata = Lookup.of(
        _select_file_metadata(_with_status(file_stats_df, required))
    )
    data_df = records_df.filter("record_no > 0").withColumnRenamed(
        "record_no", "row_no"
    )
    valid_df = file_metadata.attach(
        data_df, ["file_name"], "inner", salt_by="row_no"
    ).filter("status = 'ok'")
    rejected_df = file_metadata.entries.filter("status != 'ok'")
    return _split_into_columns(
        valid_df.unionByName(rejected_df, allowMissingColumns=True)
    )


def parse_loadable_rows(files_df: DataFrame) -> DataFrame:
    """Return file_name, row_no and the billing columns (as strings) for loadable files only."""
    return (
        parse_file_lines(files_df)
        .filter("row_no IS NOT NULL")
        .drop("status", "missing_columns")
    )


def read_batch_csv(spark: SparkSession, path, batch_date: date) -> DataFrame:
    """Read a daily batch from a CSV file or directory of any size, and materialize it with record_id and batch_date.

    A batch is scored as a whole, so a rejected file fails the job rather than silently dropping rows.
    """
    typed_df = try_cast_columns(read_large_file_lines(spark, path))
    batch_df = materialize(
        with_columns(
            typed_df,
            record_id="monotonically_increasing_id()",
            batch_date=literal(batch_date),
        )
    )
    if rejected_file := batch_df.filter("status != 'ok'").first():
        reason = _REJECTION_REASONS[rejected_file.status].format(
            ", ".join(rejected_file.missing_columns or ())
        )
        raise InvalidInputError(f"File {rejected_file.file_name} {reason}")
    if batch_df.isEmpty():
        raise InvalidInputError(f"File {path} {_REJECTION_REASONS['empty']}")
    record_id_expr = (
        "record_id" if Location(spark, path).is_folder() else "row_no AS record_id"
    )
    return batch_df.selectExpr(record_id_expr, "batch_date", *BILLING_COLUMNS)


def try_cast_columns(df: DataFrame) -> DataFrame:
    """Cast id and measure columns to numeric types without validation. Unparseable values become null."""
    return with_columns(
        df,
        **{column: parse_id(column) for column in ID_COLUMNS},
        **{column: parse_number(column) for column in MEASURE_COLUMNS},
    )


def _inspect_files(files_df: DataFrame, required: Sequence[str]) -> DataFrame:
    records_expr = f"IF({IS_SUPPORTED}, {csv_text.split_records('file_text')}, NULL)"
    file_stats_df = with_columns(
        files_df.select("file_name", *aliased_columns(records=records_expr)),
        header_record="get(records, 0)",
        n_records="size(records)",
        most_fields=f"array_max(transform(records, line -> {csv_text.count_fields('line')}))",
        is_unclosed=csv_text.has_open_quote("try_element_at(records, -1)"),
    )
    return _with_status(file_stats_df, required)


def _with_status(file_stats_df: DataFrame, required: Sequence[str]) -> DataFrame:
    required_headers = sorted(CSV_COLUMN_NAMES[column] for column in required)
    headers_df = with_columns(
        file_stats_df, header=csv_text.split_fields("header_record")
    )
    return with_columns(
        with_columns(
            headers_df,
            missing_columns=f"array_except({literal(required_headers)}, header)",
        ),
        status=f"""CASE
            WHEN NOT {IS_SUPPORTED} THEN 'unsupported'
            WHEN is_unclosed OR most_fields > size(header) THEN 'unreadable'
            WHEN n_records < 2 THEN 'empty'
            WHEN size(missing_columns) > 0 THEN 'missing_columns'
            ELSE 'ok'
        END""",
    )


def _select_file_metadata(inspected_df: DataFrame, *extra_columns: str) -> DataFrame:
    positions = comma_separated(
        f"int(array_position(header, '{name}')) - 1" for name in _HEADER_NAMES
    )
    missing_expr = (
        "IF(status = 'missing_columns', missing_columns, NULL) AS missing_columns"
    )
    return inspected_df.selectExpr(
        "file_name",
        "status",
        missing_expr,
        f"array({positions}) AS positions",
        *extra_columns,
    )


def _explode_records(files_df: DataFrame, required: Sequence[str]) -> DataFrame:
    data_expr = "IF(status = 'ok', slice(records, 2, size(records)), NULL)"
    metadata_df = _select_file_metadata(_inspect_files(files_df, required), "records")
    exploded_df = metadata_df.selectExpr(
        "* EXCEPT (records)", f"posexplode_outer({data_expr}) AS (row_no, csv_record)"
    )
    return with_columns(exploded_df, row_no="bigint(row_no + 1)")


def _split_into_columns(records_df: DataFrame) -> DataFrame:
    fields_df = with_columns_evaluated_once(
        records_df, fields=csv_text.split_fields("csv_record")
    )
    fields_df = with_columns(
        fields_df,
        texts=f"transform(positions, at -> {csv_text.null_if_marker('get(fields, at)')})",
    )
    column_exprs = {
        column: f"get(texts, {index})" for index, column in enumerate(BILLING_COLUMNS)
    }
    return fields_df.select(
        "file_name",
        "status",
        "missing_columns",
        "row_no",
        *aliased_columns(**column_exprs),
    )
