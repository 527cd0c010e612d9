import pytest

from claimsift.errors import InvalidInputError
from claimsift.operators.features import CORE_FEATURES, Encoder, split_encodable
from claimsift.plans import encoding, ingestion, quality
from claimsift.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_extract_row,
    collect_rows,
    read_table_rows,
    write_tables,
)

INPATIENT_STAY = {
    "visit_type": "Inpatient",
    "admission_date": "3-2-2026",
    "discharge_date": "06-02-2026",
}

VALIDATION_CASES = [
    ({}, []),
    (INPATIENT_STAY, []),
    ({"gender": None, "age": None, "appointment_id": None}, []),
    ({"age": " 1.2e2 ", "payment_amount_usd": "420"}, []),
    ({**INPATIENT_STAY, "admission_date": "2026-03-01"}, []),
    ({"gender": "female"}, ["category_gender"]),
    (
        {"payer_type": "", "is_emergency": "1"},
        ["category_is_emergency", "category_payer_type"],
    ),
    ({"age": "120.5"}, ["age_range"]),
    ({"age": "120d", "patient_id": "P1"}, ["numeric_age", "numeric_patient_id"]),
    ({"charge_amount_usd": "0", "payment_amount_usd": "0"}, ["charge_positive"]),
    ({"payment_amount_usd": "-0.01"}, ["payment_non_negative"]),
    ({"payment_amount_usd": "420.01"}, ["payment_within_charge"]),
    ({"appointment_id": "A40417\n"}, ["appointment_format"]),
    (
        {**INPATIENT_STAY, "admission_date": None, "discharge_date": ""},
        ["admission_present", "discharge_present"],
    ),
    ({**INPATIENT_STAY, "discharge_date": "2-2-2026"}, ["date_order"]),
]


def test_invalid_values_fail_expected_checks(spark, tmp_path):
    rows = [
        make_extract_row(record_id, **overrides)
        for record_id, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    results = collect_by_key(
        quality.validate_rows(spark, write_tables(tmp_path, billing_extract=rows)),
        "record_id",
    )
    for record_id, (overrides, failed_checks) in enumerate(VALIDATION_CASES):
        assert results[record_id]["failed_checks"] == failed_checks, overrides
        assert results[record_id]["is_valid"] == (not failed_checks)


def test_clean_and_quarantined_rows_reconcile_with_extract(
    spark, small_data, output_dir
):
    clean = collect_by_key(
        ingestion.ingest_billing_extract(spark, small_data, output_dir=output_dir),
        "record_id",
    )
    outputs = Outputs(spark, output_dir)
    quarantined = collect_by_key(
        outputs.table("quarantined_extract").read(), "record_id"
    )
    report = collect_rows(outputs.table("validation_report").read())
    record_ids = [
        row["record_id"] for row in read_table_rows(small_data, "billing_extract")
    ]
    assert sorted([*clean, *quarantined]) == sorted(record_ids)
    assert (
        sum(row["n_bad"] for row in report)
        == sum(len(row["failed_checks"]) for row in quarantined.values())
        > 0
    )


def test_ingestion_rejects_empty_extract(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="no rows"):
        ingestion.ingest_billing_extract(
            spark, write_tables(tmp_path, billing_extract=[])
        )


def test_ingestion_error_lists_missing_columns(spark, small_data, tmp_path):
    extract_df = spark.read.parquet(f"{small_data}/billing_extract.parquet")
    extract_df.drop("gender", "department").write.parquet(
        f"{tmp_path}/billing_extract.parquet"
    )
    with pytest.raises(InvalidInputError, match="department, gender"):
        ingestion.ingest_billing_extract(spark, str(tmp_path))


def test_saved_frequencies_reproduce_training_features(spark, small_data, output_dir):
    features_df = encoding.prepare_training_features(
        spark, small_data, output_dir=output_dir
    )
    outputs = Outputs(spark, output_dir)
    encodable_df, unencodable_df = split_encodable(
        ingestion.ingest_billing_extract(spark, small_data)
    )
    reencoded_df = Encoder.of(outputs.table("training_frequencies").read()).encode(
        encodable_df
    )
    assert_same_rows(collect_rows(reencoded_df), collect_rows(features_df))
    assert_same_rows(
        collect_rows(outputs.table("training_features").read()),
        collect_rows(features_df),
    )
    assert (
        collect_by_key(outputs.table("unencodable_extract").read(), "record_id").keys()
        == collect_by_key(unencodable_df, "record_id").keys()
    )


def test_gender_is_not_required_without_optional_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        billing_extract=[
            make_extract_row(1, gender=None),
            make_extract_row(2, is_emergency=None),
        ],
    )
    features_df = encoding.prepare_training_features(
        spark, data_dir, optional_features=False
    )
    assert features_df.columns == ["record_id", *CORE_FEATURES]
    assert list(collect_by_key(features_df, "record_id")) == [1]
