"""Tests that query plans scale to large inputs: column pruning, predicate pushdown and no costly recomputation."""

import re
from datetime import date
from fractions import Fraction
from unittest.mock import Mock

import pytest

from claimsift.operators import audits, validation
from claimsift.operators.quantiles import compute_grouped_quantiles
from claimsift.plans import (
    decisions,
    evaluation,
    ingestion,
    quality,
    reports,
    scoring,
    triage,
)
from claimsift.sources.tables import read_batches, read_table
from tests.support import make_daily_row, write_tables


def get_executed_plan(frame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def stages_of(frame) -> str:
    """Execute the DataFrame and return its formatted final plan, with row and byte counts for each shuffle."""
    frame.collect()
    formatted_plan = frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    return formatted_plan.partition("== Initial Plan ==")[0]


def test_report_scan_prunes_unused_columns(spark, small_data):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(quality.date_sanity(spark, small_data)),
    )
    assert (
        re.sub(r"#\d+", "", columns)
        == "batch_date,visit_date,visit_type,admission_date,discharge_date"
    )


def test_batch_date_filter_is_pushed_down(spark, small_data):
    assert "EqualTo(batch_date,2026-02-03)" in get_executed_plan(
        read_batches(spark, small_data, date(2026, 2, 3))
    )


def test_top_anomalies_pushes_down_score_filter(spark, small_data):
    assert re.search(
        r"PushedFilters: \[.*score_a",
        get_executed_plan(evaluation.top_anomalies(spark, small_data)),
    )


def test_scoring_many_files_needs_no_shuffle(spark, small_data, tmp_path):
    for record_id in range(spark.sparkContext.defaultParallelism):
        write_tables(tmp_path, billing_records=[make_daily_row(record_id)])
    plan = get_executed_plan(
        scoring.score_cluster_forests(spark, str(tmp_path), model_dir=small_data)
    )
    assert plan.count("ArrowEvalPython") == 1 and "ShuffleQueryStage" not in plan


def test_validity_filter_does_not_reparse_columns(spark, small_data):
    validated_df = validation.check_rows(
        read_table(spark, small_data, "billing_extract")
    )
    assert (
        get_executed_plan(
            validated_df.filter("failures = 0").select("parsed_age")
        ).count("RLIKE(age#")
        == 1
    )


def test_ingestion_validates_each_extract_row_once(spark, small_data, monkeypatch):
    n_checked = spark.sparkContext.accumulator(0)
    check_rows = validation.check_rows

    def count_rows(batches):
        for batch in batches:
            n_checked.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        validation,
        "check_rows",
        lambda df: check_rows(df.mapInArrow(count_rows, df.schema)),
    )
    ingestion.ingest_billing_extract(spark, small_data).collect()
    assert n_checked.value == read_table(spark, small_data, "billing_extract").count()


def test_csv_record_split_is_not_repeated_per_column(spark, small_data):
    assert not re.search(
        r"transform\(positions.*split\(",
        get_executed_plan(ingestion.read_billing_files(spark, small_data)),
    )


@pytest.mark.parametrize(
    "job",
    [reports.saved_report_cases, reports.latest_report, decisions.decision_actions],
)
def test_json_is_parsed_once(spark, small_data, job):
    assert get_executed_plan(job(spark, small_data)).count("ArrowEvalPython") == 1


def test_ranking_applies_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(triage.top_flagged_physicians(spark, small_data)),
    )


def test_grouped_quantiles_scan_once(spark, small_data):
    medians_df = compute_grouped_quantiles(
        read_batches(spark, small_data),
        ["department"],
        "age",
        {"median": Fraction(1, 2)},
    )
    assert get_executed_plan(medians_df).count("FileScan") == 1


def test_physician_profiles_shuffle_once_for_patients_and_once_for_medians(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=audits.materialize)
    monkeypatch.setattr(audits, "materialize", materialize_spy)
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id % 100 AS physician_id",
        "'Neurology' AS department",
        "id AS patient_id",
        "id + 1D AS charge_amount_usd",
    )
    step_dfs = [
        audits.profile_physicians(df),
        *(call.args[0] for call in materialize_spy.call_args_list),
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=(.*?)\)",
        "".join(map(stages_of, step_dfs)),
    )
    assert 2 * 20_000 <= sum(map(float, shuffle_row_counts)) < 2.2 * 20_000
