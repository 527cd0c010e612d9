import random
from datetime import date

import pytest

from claimsift.plans import claims
from claimsift.statements import load_statement
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    make_daily_row,
    connect_duckdb,
    collect_rows,
    write_tables,
)


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path, output_dir, saved):
    rows = [
        row
        for row in odd_rows.billing_records(random.Random(1))
        if row["batch_date"].day <= 3
    ]
    data_dir = write_tables(tmp_path, billing_records=rows)
    for day in (3, 1, 3, 2):
        merged_df = claims.upsert_current_claims(
            spark, data_dir, output_dir=output_dir, batch_date=date(2026, 2, day)
        )
    assert_same_rows(
        collect_rows(merged_df),
        collect_rows(claims.upsert_current_claims(spark, data_dir)),
    )
    assert sum(row["n_submissions"] for row in collect_rows(merged_df)) + len(
        saved("rows_without_claim")
    ) == len(rows)


def test_late_arriving_row_is_counted_without_overwriting_latest(
    spark, tmp_path, output_dir, saved, stop_before_saving
):
    data_dir = write_tables(
        tmp_path,
        billing_records=[
            make_daily_row(1, 1),
            make_daily_row(2, 5, claim_status="Denied"),
        ],
    )
    claims.upsert_current_claims(spark, data_dir, output_dir=output_dir)
    initial_states = saved("claim_states")
    write_tables(tmp_path, billing_records=[make_daily_row(3, 1)])
    with stop_before_saving("claim_states"):
        claims.upsert_current_claims(
            spark, data_dir, output_dir=output_dir, batch_date=date(2026, 2, 1)
        )
    assert saved("claim_states") == initial_states
    merged_df = claims.upsert_current_claims(
        spark, data_dir, output_dir=output_dir, batch_date=date(2026, 2, 1)
    )
    (claim,) = collect_rows(merged_df)
    assert (claim["record_id"], claim["claim_status"], claim["n_submissions"]) == (
        2,
        "Denied",
        3,
    )


def test_version_count_distinguishes_null_columns_and_ignores_sign_of_zero(
    spark, tmp_path
):
    rows = [
        make_daily_row(1, admission_date="1-1-2026", payment_amount_usd=0.0),
        make_daily_row(2, discharge_date="1-1-2026", payment_amount_usd=0.0),
        make_daily_row(3, discharge_date="1-1-2026", payment_amount_usd=-0.0),
    ]
    (claim,) = collect_rows(
        claims.duplicate_claims(spark, write_tables(tmp_path, billing_records=rows))
    )
    assert (claim["n_rows"], claim["n_versions"]) == (3, 2)


@pytest.mark.parametrize("n_usable", [0, 1, 200])
def test_physician_profiles_handle_null_keys_duplicate_ids_and_invalid_charges(
    spark, tmp_path, n_usable
):
    invalid_rows = [
        make_daily_row(1, physician_id=None),
        make_daily_row(2, department=None),
        *(
            make_daily_row(3, charge_amount_usd=charge)
            for charge in (None, 0.0, -5.0, float("nan"), float("inf"))
        ),
    ]
    valid_rows = [
        make_daily_row(
            record_id,
            physician_id=record_id % 17 if record_id % 3 else 0,
            department="Neurology" if record_id % 4 else "",
            patient_id=record_id % 7 or None,
            charge_amount_usd=1.5 + record_id % 23 * 10,
        )
        for record_id in range(n_usable)
    ]
    data_dir = write_tables(
        tmp_path, billing_records=[*invalid_rows, *valid_rows, *valid_rows[::5]]
    )
    expected = (
        connect_duckdb(data_dir)
        .sql(load_statement("physician_billing_profile"))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(
        collect_rows(claims.physician_billing_profile(spark, data_dir)), expected
    )
