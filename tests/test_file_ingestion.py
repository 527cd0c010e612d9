import pytest

from claimsift.errors import NotFoundError
from claimsift.plans import ingestion, reports
from claimsift.sources.billing_csv import parse_file_lines
from claimsift.sources.tables import read_table
from tests import plain_python
from tests.odd_documents import BILLING_FILES, TABLES, csv_file, make_csv_line
from tests.support import (
    assert_same_rows,
    make_file_row,
    collect_rows,
    write_folder,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.check_file_structure, "billing_files"),
        (ingestion.read_billing_files, "billing_files"),
        (reports.run_history, "report_files"),
    ],
)
def test_folder_input_matches_file_table_input(spark, tmp_path, job, table):
    actual_df = job(spark, "unused", folder=write_folder(tmp_path, TABLES[table]))
    assert_same_rows(
        collect_rows(actual_df), list(getattr(plain_python, job.__name__)(TABLES))
    )


def test_reingesting_file_replaces_its_rows(spark, tmp_path, output_dir, saved):
    def ingest(file_name=None, **file_contents):
        folder = write_folder(
            tmp_path / "drop",
            [
                make_file_row(f"{name}.csv", text)
                for name, text in file_contents.items()
            ],
        )
        ingestion.ingest_billing_files(
            spark, "unused", output_dir=output_dir, folder=folder, file_name=file_name
        )
        return sorted(row["file_name"] for row in saved("ingested_rows"))

    valid_csv = csv_file(make_csv_line())
    invalid_csv = csv_file(make_csv_line(), make_csv_line(age="-1", gender="x"))
    assert ingest(a=valid_csv, b=valid_csv, c=csv_file("1", header="age")) == [
        "a.csv",
        "b.csv",
    ]
    assert ingest("b.csv", a=invalid_csv, b=invalid_csv) == ["a.csv"]
    ledger = {row["file_name"]: row for row in saved("file_ledger")}
    assert [ledger[name]["outcome"] for name in sorted(ledger)] == [
        "accepted",
        "invalid",
        "missing_columns",
    ]
    assert len(ledger["c.csv"]["missing_columns"]) == 18
    assert saved("failing_file_rows") == [
        {
            "file_name": "b.csv",
            "row_no": 2,
            "failed_checks": ["age_range", "category_gender"],
        }
    ]


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(NotFoundError, match="no CSV file"):
        ingestion.ingest_billing_files(
            spark,
            write_tables(tmp_path, billing_files=[make_file_row("notes.txt", "")]),
        )
    with pytest.raises(NotFoundError, match="no CSV file"):
        ingestion.ingest_billing_files(
            spark, "unused", folder=write_folder(tmp_path / "empty", [])
        )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    large_file = make_file_row(
        "large.csv", csv_file(*[make_csv_line()] * 50 * parallelism)
    )
    files_df = read_table(
        spark,
        write_tables(tmp_path, billing_files=[large_file, *BILLING_FILES]),
        "billing_files",
    )
    lines = collect_rows(
        parse_file_lines(files_df, large_file_bytes=5000).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    file_partitions = {(line["file_name"], line.pop("task")) for line in lines}
    assert sum(name == "large.csv" for name, _ in file_partitions) == parallelism
    assert_same_rows(lines, collect_rows(parse_file_lines(files_df)))
