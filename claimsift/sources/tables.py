"""Batch and streaming readers for the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import NotFoundError
from claimsift.functions.frames import create_small_dataframe
from claimsift.functions.sql import comma_separated, literal
from claimsift.parallel import MEGABYTE, repartition_small_scan
from claimsift.schema import (
    BILLING_COLUMNS,
    CHARGE,
    IDENTITY_COLUMNS,
    PAYMENT,
    require_columns,
)
from claimsift.sources.filesystem import Location
from claimsift.sources.folders import create_file_stream_reader
from claimsift.sources.outputs import Outputs

DAILY_TABLE = "billing_records"

_NUMERIC_COLUMN_TYPES = {
    "patient_id": "bigint",
    "physician_id": "bigint",
    "age": "int",
    CHARGE: "double",
    PAYMENT: "double",
}
_FILE_TABLE_COLUMNS = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "file_text": "string",
}

TABLE_COLUMNS = {
    "billing_records": {
        "record_id": "bigint",
        "batch_date": "date",
        "received_at": "timestamp_ntz",
        **{
            column: _NUMERIC_COLUMN_TYPES.get(column, "string")
            for column in BILLING_COLUMNS
        },
    },
    "billing_extract": {
        "record_id": "bigint",
        **dict.fromkeys(BILLING_COLUMNS, "string"),
    },
    "billing_files": _FILE_TABLE_COLUMNS,
    "report_files": _FILE_TABLE_COLUMNS,
    "decision_files": _FILE_TABLE_COLUMNS,
    "model_registry": {
        "entry_id": "bigint",
        "model_version": "string",
        "trained_at": "timestamp_ntz",
        "metrics": "string",
        "notes": "string",
        "artifact_dir": "string",
    },
    "past_predictions": {
        "record_id": "bigint",
        "run_date": "date",
        "age": "int",
        PAYMENT: "double",
        CHARGE: "double",
        "is_emergency": "int",
        "claim_status_denied": "int",
        "claim_status_paid": "int",
        "cluster_id": "bigint",
        "score_a": "double",
        "score_b": "double",
    },
    "past_identities": {
        "record_id": "bigint",
        **{
            column: _NUMERIC_COLUMN_TYPES.get(column, "string")
            for column in IDENTITY_COLUMNS
        },
    },
    "decision_replies": {
        "reply_id": "bigint",
        "run_id": "string",
        "replied_at": "timestamp_ntz",
        "model_name": "string",
        "reply_text": "string",
    },
    "drift_log": {
        "run_timestamp": "timestamp_ntz",
        "reference_rows": "bigint",
        "batch_rows": "bigint",
        "column_name": "string",
        "col_type": "string",
        "jsd_score": "double",
        "psi_score": "double",
        "severity": "string",
        "drifted": "boolean",
        "overall_drift": "boolean",
    },
}

# Default Parquet row group size. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 * MEGABYTE


def table_schema(name: str) -> str:
    return comma_separated(
        f"{column} {data_type}" for column, data_type in TABLE_COLUMNS[name].items()
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return create_small_dataframe(spark, [], table_schema(name))


def read_table(
    spark: SparkSession, data_dir, name: str, *, optional: bool = False
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to the table that an earlier job saved under that name in ``data_dir``.

    An ``optional`` table that doesn't exist yet reads as empty.
    """
    parquet_location = Location(spark, data_dir) / f"{name}.parquet"
    saved_table = Outputs(spark, data_dir).table(name)
    if parquet_location.exists():
        df = spark.read.parquet(parquet_location.path)
    elif saved_table.exists():
        df = saved_table.read()
    elif optional:
        df = empty_table(spark, name)
    else:
        raise NotFoundError(f"There is no table {name} in {data_dir}")
    require_columns(df, TABLE_COLUMNS[name], f"Table {name}")
    return df.selectExpr(*TABLE_COLUMNS[name])


def read_batches(
    spark: SparkSession, data_dir, batch_date: date | None = None
) -> DataFrame:
    """Read the daily batch for ``batch_date``, or all batches if no date is given."""
    records = read_table(spark, data_dir, DAILY_TABLE)
    return (
        records.filter(f"batch_date = {literal(batch_date)}") if batch_date else records
    )


def read_documents(
    spark: SparkSession, data_dir, name: str, *, optional: bool = False
) -> DataFrame:
    """Read a table of whole documents, repartitioning small scans because compressed size understates parsing cost."""
    return repartition_small_scan(
        read_table(spark, data_dir, name, optional=optional),
        bytes_per_core=_ROW_GROUP_BYTES,
    )


def read_saved_chunks(spark: SparkSession, data_dir, name: str) -> DataFrame | None:
    """Read the document chunks a job saved under ``name``. Return None if the documents are unchunked or missing."""
    saved_table = Outputs(spark, data_dir).table(name)
    return (
        saved_table.read()
        if saved_table.exists()
        and not (Location(spark, data_dir) / f"{name}.parquet").exists()
        else None
    )


def stream_table(
    spark: SparkSession, data_dir, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<name>.parquet``, which is either a directory that receives new files or a single file."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        table_schema(name)
    )
    data_location = Location(spark, data_dir)
    table_location = data_location / f"{name}.parquet"
    if not table_location.exists():
        raise NotFoundError(f"There is no table {name} in {data_dir}")
    # The file stream source requires a directory or glob, so pass a single file as a glob with one alternative.
    return reader.parquet(
        (
            table_location
            if table_location.is_folder()
            else data_location / f"{{{name}.parquet}}"
        ).path
    )
