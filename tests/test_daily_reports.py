import csv
import json
import random
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from claimsift.plans import decisions, encoding, housekeeping, quality, reports, scoring
from claimsift.schema import BILLING_COLUMNS, CSV_COLUMN_NAMES, IDENTITY_COLUMNS, RULES
from claimsift.sources.reports import REPORT_SCHEMA
from tests import odd_rows
from tests.odd_documents import csv_file, make_csv_line
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_daily_row,
    make_extract_row,
    collect_rows,
    read_saved_documents,
    read_table_rows,
    write_tables,
)

OBVIOUS_ANOMALY = {
    "visit_type": "Inpatient",
    "is_emergency": "Yes",
    "claim_status": "Denied",
    "payment_amount_usd": 9e4,
}


@pytest.fixture(scope="module")
def records(data) -> list[dict]:
    """Return edge-case rows, a week of sample rows with many nulls, a critical batch and an unscorable batch."""
    week_rows = [
        row
        for row in read_table_rows(data, "billing_records")
        if row["batch_date"] <= date(2026, 2, 7)
    ]
    rows_with_nulls = [
        *week_rows[::2],
        *({**row, "payer_name": None, "diagnosis": None} for row in week_rows[1::2]),
    ]
    critical_rows = [
        make_daily_row(-2000 - i, 19, charge_amount_usd=1e5, **OBVIOUS_ANOMALY)
        for i in range(12)
    ]
    return [
        *odd_rows.billing_records(random.Random(2)),
        *rows_with_nulls,
        *critical_rows,
        make_daily_row(-999, 20, gender=None),
    ]


@pytest.fixture(scope="module")
def scored(spark, data, records, tmp_path_factory) -> list[dict]:
    """Return the raw rows joined with their tiers from running the imputation and scoring jobs separately."""
    raw_dir = write_tables(tmp_path_factory.mktemp("raw"), billing_records=records)
    imputed_by_id = collect_by_key(
        quality.impute_batch_modes(spark, raw_dir), "record_id"
    )
    imputed_rows = [{**row, **imputed_by_id[row["record_id"]]} for row in records]
    tables = {"billing_records": imputed_rows, "billing_extract": [make_extract_row(1)]}
    imputed_dir = write_tables(tmp_path_factory.mktemp("filled"), **tables)
    scores_by_id = collect_by_key(
        scoring.score_daily_batches(spark, imputed_dir, model_dir=data), "record_id"
    )
    return [
        {**row, **scores_by_id[row["record_id"]]}
        for row in records
        if row["record_id"] in scores_by_id
    ]


@pytest.fixture(scope="module")
def reported(spark, data, records, tmp_path_factory) -> tuple[list[dict], str]:
    base_dir = tmp_path_factory.mktemp("reported")
    data_dir = write_tables(base_dir, billing_records=records)
    output_dir = str(base_dir / "output")
    return (
        collect_rows(
            reports.build_daily_reports(
                spark, data_dir, output_dir=output_dir, model_dir=data
            )
        ),
        output_dir,
    )


def test_summary_metrics_match_separate_imputation_and_scoring(
    records, scored, reported
):
    expected = []
    for day, n_rows in Counter(row["batch_date"] for row in records).items():
        rows = [row for row in scored if row["batch_date"] == day]
        tier_counts = Counter(row["tier"] for row in rows)
        dept_counts = Counter(
            row["department"]
            for row in rows
            if row["tier"] == 2 and row["department"] is not None
        )
        expected.append(
            {
                "batch_date": day,
                "total_records": len(rows),
                "unscored_rows": n_rows - len(rows),
                **{f"tier_{tier}": tier_counts[tier] for tier in (3, 2, 1, 0)},
                "anomaly_rate_pct": 100
                * (len(rows) - tier_counts[0])
                / max(len(rows), 1),
                "high_priority_pct": 100
                * (tier_counts[2] + tier_counts[3])
                / max(len(rows), 1),
                **{
                    f"track_{track}_fired": sum(row[f"flag_{track}"] for row in rows)
                    for track in "abc"
                },
                **{f"{rule}_hits": sum(row[rule] for row in rows) for rule in RULES},
                "tier2_top_departments": sorted(
                    sorted(dept_counts), key=dept_counts.get, reverse=True
                )[:3],
            }
        )
    assert_same_rows(reported[0], expected)


def test_reports_include_all_critical_cases_with_raw_fields(spark, scored, reported):
    documents = read_saved_documents(spark, reported[1])
    cases = {}
    for metrics in reported[0]:
        run_id = f"run_{metrics['batch_date']:%Y%m%d}_000000"
        report = json.loads(documents[f"{run_id}.json"])
        assert list(report) == list(REPORT_SCHEMA)
        assert report["anomaly_summary"]["overall_anomaly_rate_pct"] == round(
            metrics["anomaly_rate_pct"], 2
        )
        assert (report["tier_2_summary"] == {"count": 0}) == (metrics["tier_2"] == 0)
        assert (
            documents[f"{run_id}_summary.md"].count("\nCASE ")
            == len(report["tier_3_cases"])
            == metrics["tier_3"]
        )
        cases |= {case["record_index"]: case for case in report["tier_3_cases"]}
    critical_rows = [row for row in scored if row["tier"] == 3]
    assert any(row["diagnosis"] is None for row in critical_rows)
    for row in critical_rows:
        case = cases[row["record_id"]]
        assert [case.get(column) for column in IDENTITY_COLUMNS] == [
            row[column] for column in IDENTITY_COLUMNS
        ]
        assert case["score_A"] == round(row["score_a"], 4)


def test_saved_reports_appear_in_run_history_and_can_be_exported(spark, reported):
    metrics, output_dir = reported
    history = collect_by_key(reports.run_history(spark, output_dir), "run_date")
    tier_1_counts = {str(row["batch_date"]): row["tier_1"] for row in metrics}
    assert {day: run["tier_1"] for day, run in history.items()} == tier_1_counts
    documents = read_saved_documents(spark, output_dir)
    exported = collect_by_key(
        housekeeping.export_documents(spark, output_dir), "file_name"
    )
    paths = {
        name: Path(unquote(urlparse(row["path"]).path))
        for name, row in exported.items()
    }
    assert {
        name: path.read_text().removesuffix("\n") for name, path in paths.items()
    } == documents


def test_large_batch_produces_single_report_and_decision(
    spark, data, tmp_path, output_dir, saved
):
    rows = [
        make_daily_row(record_id, 19, charge_amount_usd=1e5, **OBVIOUS_ANOMALY)
        for record_id in range(12_000)
    ]
    data_dir = write_tables(tmp_path, billing_records=rows)
    reports.build_daily_reports(spark, data_dir, output_dir=output_dir, model_dir=data)
    run_id = "run_20260219_000000"
    exported = collect_by_key(
        housekeeping.export_documents(spark, output_dir), "file_name"
    )
    assert exported.keys() == {f"{run_id}.json", f"{run_id}_summary.md"}
    report = json.loads(
        Path(unquote(urlparse(exported[f"{run_id}.json"]["path"]).path)).read_text()
    )
    assert [case["record_index"] for case in report["tier_3_cases"]] == list(
        range(12_000)
    )

    assert tuple(
        reports.latest_report(spark, output_dir).select("run_id", "tier_3").first()
    ) == (run_id, 12_000)
    assert list(
        collect_by_key(reports.report_decision_status(spark, output_dir), "run_id")
    ) == [run_id]
    cases = collect_rows(reports.saved_report_cases(spark, output_dir))
    assert sorted((case["case_no"], case["record_index"]) for case in cases) == list(
        enumerate(range(12_000), 1)
    )
    (decision,) = collect_rows(
        decisions.build_decision_reports(spark, output_dir, output_dir=output_dir)
    )
    assert (decision["run_id"], decision["tier3_count"]) == (run_id, 12_000)
    brief = read_saved_documents(spark, output_dir, "decision_files")[
        f"{run_id}_brief.txt"
    ]
    assert brief.count("\nCASE ") == 12_000 and "OVERVIEW" in brief
    assert (
        max(
            len(chunk["file_text"])
            for chunk in saved("report_files") + saved("decision_files")
        )
        < 5000
    )

    (run,) = collect_rows(decisions.look_up_runs(spark, output_dir, run_id=run_id))
    assert (run["status"], run["is_fallback"], json.loads(run["report_text"])) == (
        "decided",
        True,
        report,
    )


def test_csv_report_matches_table_report_and_rerun_is_idempotent(
    spark, small_data, tmp_path, output_dir, saved
):
    table_metrics = collect_by_key(
        reports.build_daily_reports(spark, small_data, output_dir=output_dir),
        "batch_date",
    )
    day = max(table_metrics, key=lambda day: table_metrics[day]["total_records"])
    rows = [
        row
        for row in read_table_rows(small_data, "billing_records")
        if row["batch_date"] == day
    ]
    with (tmp_path / "day.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [
                CSV_COLUMN_NAMES.values(),
                *([row[name] for name in BILLING_COLUMNS] for row in rows),
            ]
        )
    options = {"output_dir": output_dir, "csv_file": file.name, "batch_date": day}
    for _ in range(2):
        csv_metrics_df = reports.build_daily_reports(spark, small_data, **options)
    assert_same_rows(collect_rows(csv_metrics_df), [table_metrics[day]])
    source_counts = Counter(
        run["source_name"]
        for run in collect_rows(reports.run_history(spark, output_dir))
    )
    assert source_counts == {"day.csv": 1, "billing_records": len(table_metrics)}
    assert len(saved("unscorable_rows")) == sum(
        row["unscored_rows"] for row in [*table_metrics.values(), table_metrics[day]]
    )


def test_csv_and_table_batches_share_quarantine_table(
    spark, data, tmp_path, output_dir, saved
):
    path = tmp_path / "day.csv"
    path.write_text(csv_file(make_csv_line(age="0.5", gender="?")))
    reports.build_daily_reports(
        spark,
        data,
        output_dir=output_dir,
        csv_file=str(path),
        batch_date=date(2026, 1, 1),
    )
    data_dir = write_tables(tmp_path, billing_records=[make_daily_row(1, gender=None)])
    encoding.encode_batch_features(
        spark, data_dir, output_dir=output_dir, model_dir=data
    )
    assert sorted(row["age"] for row in saved("unscorable_rows")) == [0.5, 52]


def test_rescoring_overwrites_only_corrected_batch(
    spark, data, tmp_path, output_dir, saved, caplog
):
    rows = [
        make_daily_row(1, 1),
        make_daily_row(2, 1, age=None, gender="?"),
        make_daily_row(3, 2),
        make_daily_row(4, 2, visit_type=""),
    ]
    original_dir = write_tables(
        tmp_path / "first",
        billing_records=rows,
        billing_extract=[make_extract_row(1, gender="Male")],
    )
    scoring.score_daily_batches(
        spark, original_dir, output_dir=output_dir, model_dir=data
    )
    assert "2 batches have drifted" in caplog.text
    corrected_dir = write_tables(
        tmp_path / "corrected",
        billing_records=[make_daily_row(4, 2), make_daily_row(5, 3)],
    )
    scoring.score_daily_batches(
        spark,
        corrected_dir,
        output_dir=output_dir,
        model_dir=data,
        batch_date=date(2026, 2, 2),
    )
    assert sorted(row["record_id"] for row in saved("scored_rows")) == [1, 4]
    assert [row["reasons"] for row in saved("unscorable_rows")] == [
        ["age_not_finite", "gender_unknown"]
    ]
