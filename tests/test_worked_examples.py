"""Tests against hand-computed results on small datasets with ties, nulls and empty tiers."""

from datetime import date, datetime

import pytest

from claimsift.plans import drift, encoding, evaluation, triage
from claimsift.sources.outputs import Outputs
from tests.support import (
    collect_by_key,
    make_daily_row,
    make_extract_row,
    collect_rows,
    write_tables,
)

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)
ZERO = "paid_claim_zero_payment"
LOW = "paid_claim_low_payment_ratio"
DENIED = "denied_claim_with_payment"


def make_prediction(
    record_id: int,
    payment: float,
    status: str = "paid",
    score: float = 1.0,
    **overrides,
) -> dict:
    return {
        "record_id": record_id,
        "run_date": FIRST,
        "age": 40,
        "payment_amount_usd": payment,
        "charge_amount_usd": 100.0,
        "is_emergency": 0,
        "claim_status_denied": int(status == "denied"),
        "claim_status_paid": int(status == "paid"),
        "cluster_id": 0,
        "score_a": score,
        "score_b": score,
        **overrides,
    }


# The 99th percentile of the 201 scores is the third highest, 1.0. Records 1-6 are tier 3 and 7-10 are tier 2.
PREDICTIONS = [
    make_prediction(1, 0.0),
    make_prediction(2, 0.0),
    make_prediction(3, 40.0),
    make_prediction(4, 10.0, "denied"),
    make_prediction(5, 10.0, "denied", score_a=2.0),
    make_prediction(6, 10.0, "denied", run_date=SECOND),
    *(
        make_prediction(record_id, 80.0, cluster_id=record_id % 2)
        for record_id in range(7, 11)
    ),
    *(
        make_prediction(record_id, 0.0, "submitted", 0.0)
        for record_id in range(100, 291)
    ),
]

# Record 3 has no matching identity row, and record 1 has a duplicate.
IDENTITIES = [
    {"record_id": record_id, "department": department, "payer_name": payer}
    for record_id, department, payer in [
        (1, "Oncology", "North"),
        (1, "Oncology", "North"),
        (2, "Oncology", "north"),
        (4, None, "South"),
        (5, "Cardiology", "South"),
        (6, "Neurology", "South"),
        (7, "Pediatrics", "North"),
        (8, "Oncology", None),
        (9, "cardiology", None),
        (10, "Neurology", None),
    ]
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        past_predictions=PREDICTIONS,
        past_identities=IDENTITIES,
    )


def values(df, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))), key=repr
    )


def test_critical_cases_are_numbered_per_run_and_preserve_nulls(spark, archive):
    columns = "record_id", "case_no", "charge_z_score", "department", "rules_triggered"
    assert values(triage.critical_cases(spark, archive), *columns) == [
        (1, 1, 0.0, "Oncology", [ZERO, LOW]),
        (2, 2, 0.0, "Oncology", [ZERO, LOW]),
        (3, 3, 0.0, None, [LOW]),
        (4, 4, 0.0, None, [DENIED]),
        (5, 5, 0.0, "Cardiology", [DENIED]),
        (6, 1, None, "Neurology", [DENIED]),
    ]


def test_tier_summaries_break_ties_and_include_empty_tiers(spark, archive):
    rows = collect_by_key(triage.tier_summaries(spark, archive), "run_date", "tier")
    tiers = {key: list(row.values())[2:] for key, row in rows.items()}
    cluster_counts = [{"cluster_id": 0, "n_rows": 2}, {"cluster_id": 1, "n_rows": 2}]
    assert tiers[FIRST, 3][:7] == [
        5,
        100,
        12,
        1.2,
        1,
        ["Oncology", "Cardiology"],
        [LOW, ZERO, DENIED],
    ]
    assert tiers[FIRST, 2] == [
        4,
        100,
        80,
        1,
        1,
        ["Neurology", "Oncology", "Pediatrics"],
        [],
        cluster_counts,
    ]
    assert (
        tiers[FIRST, 1]
        == tiers[SECOND, 1]
        == tiers[SECOND, 2]
        == [0, None, None, None, None, [], [], []]
    )


def test_top_anomalies_break_ties_by_record_id(spark, archive):
    top_df = evaluation.top_anomalies(spark, archive)
    assert values(top_df, "place", "record_id") == [
        (1, 5),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_payer_patterns_group_case_variants_and_nulls_separately(spark, archive):
    assert values(triage.payer_anomaly_patterns(spark, archive), "*") == [
        ("North", 2, 2, 1, 1, 0, 100, 0.4),
        ("South", 3, 3, 0, 0, 3, 0, None),
        ("north", 1, 1, 1, 1, 0, 100, 0),
        (None, 195, 4, 0, 1, 0, 60, 0.7),
    ]


def test_report_context_text_includes_per_tier_metrics(spark, archive):
    assert collect_by_key(triage.report_context_text(spark, archive), "run_date")[
        FIRST
    ]["context_text"].splitlines() == [
        "Anomaly digest of 2026-01-01 (run_20260101_000000, source past_predictions)",
        "200 rows were scored and 0 could not be.",
        "",
        "Tier 3, investigate immediately: 5 rows (2.5%)",
        "  Track signals: A 5, B 5, C 5",
        f"  Dominant rules: {LOW} (3), {ZERO} (2), {DENIED} (2)",
        "  Leading departments: Oncology (2), Cardiology (1)",
        "  Average charge $100.00, average payment $12.00",
        "",
        "Tier 2, scheduled review: 4 rows (2.0%)",
        "  Track signals: A 4, B 4, C 0",
        "  Dominant rules: none",
        "  Leading departments: Neurology (1), Oncology (1), Pediatrics (1)",
        "  Average charge $100.00, average payment $80.00",
        "",
        "Tier 0, normal: 191 rows (95.5%)",
    ]


def test_tier_partition_is_directly_readable_and_replaced_on_rerun(
    spark, archive, tmp_path, output_dir
):
    def read_critical_rows():
        return (
            Outputs(spark, output_dir).table("rows_by_tier").read().filter("tier = 3")
        )

    triage.attach_identities(spark, archive, output_dir=output_dir)
    partition_df = spark.read.parquet(f"{output_dir}/rows_by_tier/version=1/tier=3")
    assert (
        sorted(collect_by_key(partition_df, "record_id"))
        == sorted(collect_by_key(read_critical_rows(), "record_id"))
        == [1, 2, 3, 4, 5, 6]
    )
    corrected_dir = write_tables(
        tmp_path, past_predictions=PREDICTIONS[:2], past_identities=IDENTITIES
    )
    triage.attach_identities(spark, corrected_dir, output_dir=output_dir)
    assert sorted(collect_by_key(read_critical_rows(), "record_id")) == [1, 2]


def test_drift_episode_spans_time_gaps_and_ends_only_at_non_drifted_run(
    spark, tmp_path
):
    scores = [
        (1, 0.2),
        (2, 0.0),
        (2, 0.1),
        (9, 0.3),
        (9, 0.3),
        (10, 0.0),
        (11, 0.9),
        (12, 0.9),
        (13, 0.0),
    ]
    points = [("age", *point) for point in scores] + [
        ("gender", day, 0.1) for day in (1, 10, 13)
    ]
    log_rows = [
        {
            "column_name": column,
            "run_timestamp": datetime(2025, 1, day),
            "jsd_score": score,
            "drifted": score > 0,
        }
        for column, day, score in points
    ]
    assert values(
        drift.drift_episodes(spark, write_tables(tmp_path, drift_log=log_rows)), "*"
    ) == [
        ("age", datetime(2025, 1, 1), datetime(2025, 1, 9), 3, 0.3, False),
        ("gender", datetime(2025, 1, 1), datetime(2025, 1, 13), 3, 0.1, True),
    ]


def test_zero_width_bins_are_empty_and_outer_bins_cover_out_of_range_values(
    spark, tmp_path
):
    # With eleven numeric values, the decile edges are the values themselves.
    ages = [
        "10",
        "20",
        "20",
        "20",
        "30",
        "40",
        "50",
        "60",
        "70",
        "80",
        " 9e1 ",
        "old",
        None,
    ]
    extract_rows = [
        make_extract_row(record_id, age=age, payment_amount_usd=None)
        for record_id, age in enumerate(ages)
    ]
    records = [
        make_daily_row(record_id, age=age)
        for record_id, age in enumerate([5, 20, 29, 99, None])
    ]
    bins_df = drift.drift_bin_counts(
        spark,
        write_tables(tmp_path, billing_extract=extract_rows, billing_records=records),
    )
    assert bins_df.filter("column_name = 'payment_amount_usd'").isEmpty()
    assert values(bins_df.filter("column_name = 'age'"), *bins_df.columns[2:]) == [
        (0, 5, 20, 1, 1),
        (1, 20, 20, 0, 0),
        (2, 20, 20, 0, 0),
        (3, 20, 30, 3, 2),
        *((bin_no, 10 * bin_no - 10, 10 * bin_no, 1, 0) for bin_no in range(4, 9)),
        (9, 80, 99, 2, 1),
    ]


def test_frequency_maps_are_saved_without_nulls_and_replaced_on_rerun(
    spark, tmp_path, output_dir, saved
):
    for run_index, departments in enumerate(
        (["Oncology"], ["Neurology", "Neurology", None, "Neurology", ""])
    ):
        records = [
            make_daily_row(record_id, department=name)
            for record_id, name in enumerate(departments)
        ]
        data_dir = write_tables(tmp_path / str(run_index), billing_records=records)
        encoding.fit_frequency_maps(spark, data_dir, output_dir=output_dir)
    department_rows = [
        row for row in saved("frequency_maps") if row["column_name"] == "department"
    ]
    assert {row["category"]: row["freq"] for row in department_rows} == {
        "Neurology": 0.75,
        "": 0.25,
    }
