import json

import pytest

from claimsift.errors import InvalidInputError
from claimsift.models.settings import TrainingSettings
from claimsift.plans import drift, end_to_end, packages, reports
from claimsift.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)


def test_resumed_run_matches_uninterrupted_run(
    spark, small_data, output_dir, saved, stop_before_saving
):
    with stop_before_saving("report_files"):
        end_to_end.train_score_decide(spark, small_data, output_dir=output_dir)
    for data_dir, settings in (
        ("elsewhere", TrainingSettings()),
        (small_data, TrainingSettings(n_trees=5)),
    ):
        with pytest.raises(InvalidInputError, match="Finish the stopped run"):
            end_to_end.train_score_decide(
                spark, data_dir, output_dir=output_dir, settings=settings
            )
    batches = collect_rows(
        end_to_end.train_score_decide(spark, small_data, output_dir=output_dir)
    )
    assert len(Outputs(spark, output_dir).versions("models").commits()) == 1
    assert_same_rows(
        collect_rows(
            end_to_end.train_score_decide(spark, small_data, output_dir=output_dir)
        ),
        batches,
    )
    assert len(Outputs(spark, output_dir).versions("models").commits()) == 2

    deployed_reports = collect_by_key(
        reports.build_daily_reports(spark, small_data), "batch_date"
    )
    drift_results = collect_by_key(
        drift.drift_verdicts(spark, small_data), "batch_date"
    )
    assert len(batches) == len(deployed_reports)
    for row in batches:
        for column in (
            "total_records",
            "unscored_rows",
            "rule_2_hits",
            "rule_3_hits",
            "rule_4_hits",
        ):
            assert row[column] == deployed_reports[row["batch_date"]][column]
        assert sum(row[f"tier_{tier}"] for tier in range(4)) == row["total_records"]
        flag_count = sum(row[f"track_{track}_fired"] for track in "abc")
        assert sum(tier * row[f"tier_{tier}"] for tier in range(4)) == flag_count
        assert (row["overall_drift"], row["risk_level"]) == (
            drift_results[row["batch_date"]]["overall_drift"],
            "HIGH",
        )

    assert len(saved("scored_rows")) + len(saved("unscorable_rows")) == len(
        read_table_rows(small_data, "billing_records")
    )
    assert len(saved("drift_log")) == 9 * len(batches)
    assert len({chunk["file_name"] for chunk in saved("decision_files")}) == 3 * len(
        batches
    )
    latest_entry = max(saved("model_registry"), key=lambda entry: entry["entry_id"])
    assert latest_entry["artifact_dir"] == f"{output_dir}/models/version=2"
    assert json.loads(latest_entry["metrics"])["total_records"] == len(
        saved("predictions")
    )
    package_results = collect_rows(
        packages.score_from_model_package(spark, small_data, package_dir=output_dir)
    )
    assert {row["reference_rows"] for row in package_results} == {
        len(saved("clean_extract"))
    }
