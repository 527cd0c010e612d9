from datetime import date
from pathlib import Path

import pytest

from claimsift.errors import NotFoundError
from claimsift.operators.drift_baseline import Baseline
from claimsift.plans import drift
from claimsift.sources.tables import TABLE_COLUMNS, read_batches
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_daily_row,
    make_extract_row,
    collect_rows,
    write_tables,
)


@pytest.fixture
def prices(tmp_path) -> str:
    """Write a training extract and two batches: day 1 matches it, day 2 has doubled charges and null payments."""
    charges = [400.0 + i for i in range(200)]
    stable_rows = [
        make_daily_row(i, 1, charge_amount_usd=charge)
        for i, charge in enumerate(charges)
    ]
    drifted_rows = [
        make_daily_row(
            -i, 2, charge_amount_usd=2.0 * (400 + i), payment_amount_usd=None
        )
        for i in (1, 2)
    ]
    extract_rows = [
        make_extract_row(i, charge_amount_usd=str(charge))
        for i, charge in enumerate(charges)
    ]
    return write_tables(
        tmp_path / "prices",
        billing_extract=extract_rows,
        billing_records=stable_rows + drifted_rows,
    )


def test_detects_drift_only_in_changed_column(spark, prices):
    scores = collect_by_key(
        drift.monitor_batch_drift(spark, prices), "batch_date", "column_name"
    )
    assert {
        (row["jsd_score"], row["psi_score"])
        for (batch_date, _), row in scores.items()
        if batch_date.day == 1
    } == {(0, 0)}
    assert [key for key, row in scores.items() if row["drifted"]] == [
        (date(2026, 2, 2), "charge_amount_usd")
    ]
    assert scores[date(2026, 2, 2), "payment_amount_usd"]["jsd_score"] is None


def test_unsaved_baseline_detects_drift(spark, prices):
    records_df = read_batches(spark, prices)
    scores_df = Baseline.fit(records_df.filter("record_id >= 0")).check(
        records_df, ["batch_date"]
    )
    assert list(
        collect_by_key(scores_df.filter("drifted"), "batch_date", "column_name")
    ) == [(date(2026, 2, 2), "charge_amount_usd")]


def test_notice_lists_most_drifted_column_first(spark, prices):
    heading, *lines = collect_by_key(
        drift.drift_notices(spark, prices), "overall_drift"
    )[True]["notice"].splitlines()
    assert (
        heading
        == "Batch of 2026-02-02: 1 of 9 columns drifted (2 rows against 200 in training)"
    )
    assert lines[0].startswith("charge_amount_usd: significant drift (JSD 0.8")
    assert lines[8] == "payment_amount_usd: no values (JSD N/A, PSI N/A)"


def test_monitoring_uses_saved_baseline_and_logs_each_check_once(
    spark, prices, tmp_path, output_dir, saved
):
    drift.fit_drift_baseline(spark, prices, output_dir=output_dir)
    new_data_dir = write_tables(
        tmp_path / "later",
        billing_records=[make_daily_row(1, 5), make_daily_row(2, 6, age=None)],
    )
    drift.monitor_batch_drift(
        spark, new_data_dir, output_dir=output_dir, batch_date=date(2026, 2, 6)
    )
    assert len(saved("drift_log")) == 9
    drift.monitor_batch_drift(
        spark, new_data_dir, output_dir=output_dir, baseline_dir=output_dir
    )
    history = saved("drift_log")
    assert len(history) == 18
    assert {
        (row["reference_rows"], row["batch_rows"], row["overall_drift"])
        for row in history
    } == {(200, 1, True)}


def test_missing_baseline_raises(spark, prices, tmp_path):
    with pytest.raises(NotFoundError, match="fit_drift_baseline"):
        drift.monitor_batch_drift(spark, prices, baseline_dir=str(tmp_path))


def test_csv_history_append_is_idempotent_after_interruption(
    spark, small_data, output_dir, stop_before_saving
):
    with stop_before_saving("drift_log"):
        drift.append_drift_history(spark, small_data, output_dir=output_dir)
    first, second = (
        collect_rows(
            drift.append_drift_history(spark, small_data, output_dir=output_dir)
        )
        for _ in range(2)
    )
    assert_same_rows(second, first)
    assert len({tuple(row.values()) for row in first}) == len(first)
    assert (
        next(Path(output_dir).rglob("*.csv"))
        .read_text()
        .startswith(",".join(TABLE_COLUMNS["drift_log"]))
    )
