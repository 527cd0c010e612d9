"""Tests that CSV batches and uploads are processed without data loss. The malformed files are synthetic."""

import json
import random
from datetime import date

import pytest

from claimsift.errors import InvalidInputError
from claimsift.plans import reports
from claimsift.schema import BILLING_COLUMNS, ID_COLUMNS, MEASURE_COLUMNS
from claimsift.sources.billing_csv import parse_file_lines, read_large_file_lines
from claimsift.sources.folders import read_folder
from tests import plain_python
from tests.odd_documents import BILLING_FILES, csv_file, make_csv_line
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_file_row,
    collect_rows,
    read_saved_documents,
    read_table_rows,
    write_folder,
    write_tables,
)

DAY = date(2026, 2, 1)


@pytest.fixture
def tiny_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_partitioned_csv_read_matches_whole_file_read(spark, tmp_path, tiny_ranges):
    rng = random.Random(0)
    notes = [
        "".join(rng.choices(['""', ",", "\n", "\r\n", "a", ',""'], k=rng.randrange(60)))
        for _ in range(200)
    ]
    multiline_csv = csv_file(
        *(make_csv_line(visit_reason=f'"{note}"', diagnosis='5" cut') for note in notes)
    )
    files = [file for file in BILLING_FILES if file["file_text"]] + [
        make_file_row("tangled.csv", multiline_csv)
    ]
    folder = write_folder(tmp_path / "drop", files)
    assert spark.read.text(f"{folder}/tangled.csv").rdd.getNumPartitions() > 10
    lines = collect_rows(read_large_file_lines(spark, folder))
    assert sum(line["file_name"] == "tangled.csv" for line in lines) == 200
    assert_same_rows(lines, collect_rows(parse_file_lines(read_folder(spark, folder))))


@pytest.mark.parametrize(
    "broken",
    [make_csv_line(visit_reason='"never closed'), make_csv_line() + ",one more"],
)
def test_malformed_record_fails_daily_batch_with_file_name_in_error(
    spark, small_data, tmp_path, broken
):
    (tmp_path / "day.csv").write_text(
        csv_file(*[make_csv_line()] * 10, broken, *[make_csv_line()] * 89)
    )
    with pytest.raises(
        InvalidInputError,
        match="day.csv has a quote that is never closed, or a record with more",
    ):
        reports.build_daily_reports(
            spark, small_data, csv_file=str(tmp_path / "day.csv")
        )


def test_same_day_sources_keep_separate_reports(
    spark, small_data, tmp_path, output_dir, saved
):
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_text(
            csv_file(make_csv_line(), make_csv_line(age="?"))
        )
        reports.build_daily_reports(
            spark, small_data, output_dir=output_dir, csv_file=str(tmp_path / file_name)
        )
    assert sorted(
        collect_by_key(reports.run_history(spark, output_dir), "source_name")
    ) == ["a.csv", "b.csv"]
    assert sorted(
        (row["source_name"], row["record_id"]) for row in saved("unscorable_rows")
    ) == [
        ("a.csv", 2),
        ("b.csv", 2),
    ]


def test_each_upload_is_reported_as_separate_batch(
    spark, small_data, tmp_path, output_dir, saved
):
    files = [*read_table_rows(small_data, "billing_files"), *BILLING_FILES]
    files.append({**files[0], "file_name": "sent again.csv"})
    records = [
        {
            **row,
            **{
                column: plain_python.to_id(row[column])
                for column in (*ID_COLUMNS, "age")
            },
            **{
                column: plain_python.to_number(row[column])
                for column in MEASURE_COLUMNS[1:]
            },
            "record_id": 10_000 * file_index + row["row_no"],
            "batch_date": date.fromordinal(DAY.toordinal() + file_index),
        }
        for file_index, file in enumerate(files)
        for row in plain_python.file_rows(file)
    ]
    data_dir = write_tables(tmp_path, billing_files=files, billing_records=records)
    options = {"output_dir": output_dir, "model_dir": small_data}
    uploads = collect_by_key(
        reports.report_uploaded_files(spark, data_dir, **options), "file_name"
    )
    documents = read_saved_documents(spark, output_dir)

    assert len(uploads) == len(files)
    for metrics in collect_rows(
        reports.build_daily_reports(spark, data_dir, model_dir=small_data)
    ):
        file = files[(metrics.pop("batch_date") - DAY).days]
        upload = uploads[file["file_name"]]
        assert {name: upload[name] for name in metrics} == metrics
        assert upload["run_id"].startswith(f"run_{file['modified_at']:%Y%m%d_%H%M%S}")
        assert (
            json.loads(documents[f"{upload['run_id']}.json"])["batch_info"]["source"]
            == file["file_name"]
        )
    rejected = {
        name: upload for name, upload in uploads.items() if upload["status"] != "ok"
    }
    assert all(set(list(upload.values())[2:]) == {None} for upload in rejected.values())
    assert (
        {file["file_name"] for file in saved("refused_uploads")}
        == rejected.keys()
        >= {"unclosed.csv", "nothing.csv"}
    )
    assert len(documents) == 2 * (len(uploads) - len(rejected))
    assert len(saved("unscorable_upload_rows")) == sum(
        upload["unscored_rows"] or 0 for upload in uploads.values()
    )


def test_file_and_dataframe_uploads_require_only_feature_columns(
    spark, small_data, tmp_path, output_dir, saved
):
    lines = csv_file(
        make_csv_line(), make_csv_line(gender="?"), make_csv_line()
    ).splitlines()
    (tmp_path / "no patients.csv").write_text(
        "\n".join(line.partition(",")[2] for line in lines)
    )
    path = str(tmp_path / "no patients.csv")
    (file_report,) = collect_rows(
        reports.report_uploaded_files(
            spark, small_data, output_dir=output_dir, folder=path
        )
    )
    upload_df = spark.read.csv(path, header=True, inferSchema=True)
    (dataframe_report,) = collect_rows(
        reports.report_uploaded_files(
            spark, small_data, upload_df, output_dir=output_dir
        )
    )
    assert len(upload_df.columns) == len(BILLING_COLUMNS) - 1
    assert (
        list(file_report.values())[4:] == list(dataframe_report.values())[4:]
        and file_report["total_records"] == 2
    )
    assert sorted(
        (row["file_name"], row["row_no"]) for row in saved("unscorable_upload_rows")
    ) == [
        ("inline_dataframe", 2),
        ("no patients.csv", 2),
    ]
    assert len(read_saved_documents(spark, output_dir)) == 4
