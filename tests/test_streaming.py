"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimsift.operators import claims, lookups
from claimsift.plans.claims import upsert_current_claims
from claimsift.scratch import new_scratch_location, scratch_scope
from claimsift.sources.outputs import MAX_LIVE_VERSIONS, Outputs
from claimsift.sources.tables import read_batches
from claimsift.statements import load_statement
from claimsift.streaming import jobs
from claimsift.streaming.updates import update_resubmissions
from tests import odd_rows, plain_python
from tests.odd_documents import BILLING_FILES
from tests.support import (
    MODEL_TABLES,
    assert_same_rows,
    make_daily_row,
    connect_duckdb,
    make_file_row,
    collect_rows,
    read_table_rows,
    write_folder,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "result_table"),
    [
        (jobs.stream_score_batches, "flagged_rows"),
        (jobs.stream_drift_monitor, "window_drift"),
        (jobs.stream_rule_alerts, "rule_alerts"),
        (jobs.stream_duplicate_claims, "resubmitted_claims"),
    ],
)
def test_stream_handles_out_of_order_batches_and_restart(
    spark, small_data, tmp_path, output_dir, stop_before_saving, job, result_table
):
    tables = odd_rows.generate_tables()
    rows = sorted(
        tables["billing_records"], key=lambda row: row["received_at"], reverse=True
    )
    for name in MODEL_TABLES:
        shutil.copy(Path(small_data) / f"{name}.parquet", tmp_path)
    data_dir = write_tables(tmp_path, billing_extract=tables["billing_extract"])
    (tmp_path / "billing_records.parquet").mkdir()
    initial_df = job(spark, data_dir, output_dir=output_dir)
    write_tables(tmp_path, billing_records=rows[:600:2])
    job(spark, data_dir, output_dir=output_dir)
    for batch_rows in (rows[600:], rows[1:600:2]):
        write_tables(tmp_path, billing_records=batch_rows)
    with stop_before_saving(result_table):
        job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
    result_df = job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
    expected = (
        connect_duckdb(data_dir)
        .sql(load_statement(job.__name__))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(collect_rows(result_df), expected)
    assert initial_df.isEmpty() and initial_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    ("job", "step", "result_table"),
    [
        (jobs.stream_score_batches, "files_per_batch", "flagged_rows"),
        (jobs.stream_duplicate_claims, "files_per_batch", "resubmitted_claims"),
        (upsert_current_claims, "batches_per_merge", "claim_states"),
    ],
)
def test_incremental_batches_have_bounded_write_amplification(
    spark, data, tmp_path, output_dir, job, step, result_table
):
    rows = sorted(
        read_table_rows(data, "billing_records"), key=lambda row: row["received_at"]
    )[:4000]
    for name in MODEL_TABLES:
        shutil.copy(Path(data) / f"{name}.parquet", tmp_path)
    for batch_index in range(20):
        day = date(2026, 2, 1 + batch_index * (step == "batches_per_merge"))
        batch_rows = [
            {**row, "batch_date": day} for row in rows[200 * batch_index :][:200]
        ]
        batch_rows[:20] = [
            {**row, "patient_id": 1, "appointment_id": "A00001"}
            for row in batch_rows[:20]
        ]
        data_dir = write_tables(tmp_path, billing_records=batch_rows)
    result = collect_rows(job(spark, data_dir, output_dir=output_dir, **{step: 1}))
    assert_same_rows(
        result,
        connect_duckdb(data_dir)
        .sql(load_statement(job.__name__))
        .to_arrow_table()
        .to_pylist(),
    )

    table = Outputs(spark, output_dir).table(result_table)
    rows_per_commit = {
        commit: sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.folder(commit.version).path).rglob("part-*")
        )
        for commit in table.commits()
    }
    incremental_counts = [
        n_rows
        for commit, n_rows in rows_per_commit.items()
        if "folded" not in commit.label
    ]
    assert len(incremental_counts) == 20 and max(incremental_counts) < 0.12 * len(
        result
    )
    assert (
        sum(rows_per_commit.values()) < 3 * len(result)
        and len(table.live_commits()) <= MAX_LIVE_VERSIONS
    )


def test_large_micro_batch_is_not_materialized_at_every_step(
    spark, tmp_path, output_dir, saved, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)

    def measure_scratch_amplification(label: str, record_ids: range) -> float:
        rows = [
            make_daily_row(record_id, patient_id=record_id if record_id % 50 else 0)
            for record_id in record_ids
        ]
        batch_df = read_batches(
            spark, write_tables(tmp_path / label, billing_records=rows)
        )
        with scratch_scope(spark):
            update_resubmissions(batch_df, label, Outputs(spark, output_dir))
            files = Path(new_scratch_location(spark).path).parent.rglob("part-*")
            return sum(pq.read_metadata(file).num_rows for file in files) / len(rows)

    assert 0 < measure_scratch_amplification("first", range(500)) < 1.5
    assert 0 < measure_scratch_amplification("second", range(500, 1000)) < 3.5
    assert (len(saved("claim_firsts")), len(saved("resubmitted_claims"))) == (981, 19)


def test_large_micro_batch_is_not_recounted_for_join(
    spark, tmp_path, output_dir, saved, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    find_resubmissions = claims.resubmissions

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    def resubmissions_spy(rows, *args, **kwargs):
        return find_resubmissions(
            rows.mapInArrow(count_rows, rows.schema), *args, **kwargs
        )

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(claims, "resubmissions", resubmissions_spy)
    data_dir = write_tables(
        tmp_path,
        billing_records=[make_daily_row(n, patient_id=n % 90) for n in range(100)],
    )
    update_resubmissions(
        read_batches(spark, data_dir), "first", Outputs(spark, output_dir)
    )
    assert (n_read.value, len(saved("resubmitted_claims"))) == (100, 10)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_resubmissions_handle_null_keys_duplicate_ids_and_empty_batches(
    spark, tmp_path, output_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    null_key_rows = [
        make_daily_row(1, patient_id=None),
        make_daily_row(2, appointment_id=None),
    ] * 2
    batches = [
        [
            *null_key_rows,
            *[make_daily_row(3, 2), make_daily_row(4, 3)] * 2,
            make_daily_row(5, appointment_id=""),
        ],
        [],
        [
            *null_key_rows,
            make_daily_row(6, 1, diagnosis=None),
            make_daily_row(7, 2, appointment_id=""),
        ],
    ]
    results = []
    for batch_rows in batches:
        data_dir = write_tables(tmp_path, billing_records=batch_rows)
        duplicates_df = jobs.stream_duplicate_claims(
            spark, data_dir, output_dir=output_dir
        )
        results.append(
            sorted(
                duplicates_df.select(
                    "record_id", "first_record_id", "seconds_after", "identical"
                ).collect()
            )
        )
    assert results[0] == results[1] == [(4, 3, 86_400, True)] * 2
    assert results[2] == [(3, 6, 86_400, False)] * 2 + [(4, 6, 172_800, False)] * 2 + [
        (7, 5, 86_400, True)
    ]


def test_files_in_watched_folder_are_ingested_exactly_once(
    spark, tmp_path, output_dir, saved, stop_before_saving
):
    files = [
        *BILLING_FILES,
        make_file_row("zero bytes+.csv", ""),
        make_file_row("zero.txt", ""),
    ]
    folder = write_folder(tmp_path / "drop", [])
    initial_df = jobs.stream_ingest_files(
        spark, "unused", output_dir=output_dir, folder=folder
    )
    write_folder(tmp_path / "drop", files[::2])
    with stop_before_saving("file_ledger"):
        jobs.stream_ingest_files(spark, "unused", output_dir=output_dir, folder=folder)
    backdated_files = [
        {**file, "modified_at": file["modified_at"].replace(year=2020)}
        for file in files[1::2]
    ]
    write_folder(tmp_path / "drop", backdated_files)
    ledger_df = jobs.stream_ingest_files(
        spark, "unused", output_dir=output_dir, folder=folder
    )
    assert_same_rows(
        collect_rows(ledger_df),
        list(plain_python.stream_ingest_files({"billing_files": files})),
    )
    assert_same_rows(
        saved("ingested_rows"),
        list(plain_python.ingest_billing_files({"billing_files": files})),
    )
    assert initial_df.isEmpty() and initial_df.dtypes == ledger_df.dtypes
