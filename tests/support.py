"""Helpers for building test inputs and comparing results. All test patients, physicians and payers are synthetic."""

import math
import os
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from claimsift.sources.folders import assemble_files
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import TABLE_COLUMNS

MODEL_TABLES = ("model_clusters", "model_nodes", "model_frequencies")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_VISIT = {
    "patient_id": 7001,
    "gender": "Female",
    "age": 52,
    "visit_date": "03-02-2026",
    "department": "Neurology",
    "physician_id": 310,
    "diagnosis": "migraine",
    "visit_type": "Outpatient",
    "visit_reason": "Dizziness",
    "appointment_id": "A40417",
    "is_emergency": "No",
    "insurance_id": "PL01-0001",
    "payer_name": "Example Mutual",
    "payer_type": "Insurance",
    "claim_status": "Paid",
    "charge_amount_usd": 420.0,
    "payment_amount_usd": 380.0,
    "admission_date": None,
    "discharge_date": None,
}


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_raw_visit(**overrides) -> dict:
    return {
        **{name: value and str(value) for name, value in VALID_VISIT.items()},
        **overrides,
    }


def make_extract_row(record_id: int, **overrides) -> dict:
    return {"record_id": record_id, **make_raw_visit(**overrides)}


def make_daily_row(record_id: int, day: int = 1, **overrides) -> dict:
    batch_metadata = {
        "batch_date": date(2026, 2, day),
        "received_at": datetime(2026, 2, day, 9),
    }
    return {"record_id": record_id, **batch_metadata, **VALID_VISIT, **overrides}


def make_file_row(name: str, text: str, hour: int = 0) -> dict:
    return {
        "file_name": name,
        "modified_at": datetime(2026, 2, 1, hour),
        "file_text": text,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append the given rows to each named table in ``folder`` as a new Parquet part file."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in TABLE_COLUMNS[name].items()
            ]
        )
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_path)
    return str(folder)


def write_folder(folder: Path, files: list[dict]) -> str:
    """Write each row of a file table to a file in ``folder``, preserving its modification time."""
    folder.mkdir(exist_ok=True)
    for file in files:
        path = folder / file["file_name"]
        path.write_bytes(file["file_text"].encode())
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(folder)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (*TABLE_COLUMNS, *MODEL_TABLES):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys: str) -> dict:
    """Collect a DataFrame into a dict of rows indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_saved_documents(
    spark, output_dir: str, table: str = "report_files"
) -> dict[str, str]:
    return dict(
        assemble_files(Outputs(spark, output_dir).table(table).read())
        .select("file_name", "file_text")
        .collect()
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(found) == list(
            wanted
        ), f"columns {list(found)} instead of {list(wanted)}"
        differences = {
            name: (found[name], wanted[name])
            for name in wanted
            if not _is_close(found[name], wanted[name])
        }
        assert not differences, f"{differences} in {found}"


def _sort_key(row: dict) -> tuple:
    floats = [round(value, 6) for value in row.values() if isinstance(value, float)]
    return [
        repr(value) for value in row.values() if not isinstance(value, float)
    ], floats


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
