"""Tests for scoring from a saved model package and explaining flagged records."""

import math
import shutil
from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from claimsift.errors import NotFoundError
from claimsift.operators.features import FEATURES
from claimsift.plans import drift, encoding, packages, scoring
from claimsift.schema import CHARGE, RULE_LABELS
from tests import plain_python
from tests.support import (
    collect_by_key,
    make_daily_row,
    make_extract_row,
    read_table_rows,
    write_tables,
)

ISOLATED_DATE = date(2026, 5, 1)


@pytest.fixture(scope="module")
def scored(spark, small_data) -> dict:
    return collect_by_key(scoring.score_daily_batches(spark, small_data), "record_id")


def test_model_package_is_self_contained_for_drift_checks_and_scoring(
    spark, small_data, scored, tmp_path
):
    package_dir = (
        packages.save_model_package(spark, small_data, output_dir=str(tmp_path / "out"))
        .first()
        .package_dir
    )
    records = [
        *read_table_rows(small_data, "billing_records"),
        {**make_daily_row(-1, age=None), "batch_date": ISOLATED_DATE},
    ]
    batches_dir = write_tables(tmp_path / "batches", billing_records=records)
    actual = collect_by_key(
        packages.score_from_model_package(spark, batches_dir, package_dir=package_dir),
        "batch_date",
    )

    valid_rows = [
        row
        for row in read_table_rows(small_data, "billing_extract")
        if not plain_python.failed_checks(row)
    ]
    cleaned_dir = write_tables(
        tmp_path / "cleaned", billing_records=records, billing_extract=valid_rows
    )
    tier_counts = Counter((row["batch_date"], row["tier"]) for row in scored.values())
    for day, verdict in collect_by_key(
        drift.drift_verdicts(spark, cleaned_dir), "batch_date"
    ).items():
        day_counts = {f"tier_{tier}": tier_counts[day, tier] for tier in (3, 2, 1, 0)}
        assert actual.pop(day) == {
            **verdict,
            "unscored_rows": verdict["batch_rows"] - sum(day_counts.values()),
            **day_counts,
        }
    assert not actual
    assert scoring.score_daily_batches(
        spark, batches_dir, model_dir=package_dir
    ).count() == len(scored)

    shutil.copytree(
        package_dir,
        tmp_path / "incomplete",
        ignore=shutil.ignore_patterns("drift_baseline*"),
    )
    with pytest.raises(NotFoundError, match="lacks its drift_baseline"):
        packages.score_from_model_package(
            spark, small_data, package_dir=str(tmp_path / "incomplete")
        )


def test_scoring_with_saved_baseline_does_not_require_extract(
    spark, small_data, tmp_path, output_dir
):
    extract_dir = write_tables(
        tmp_path / "export", billing_extract=[make_extract_row(1)]
    )
    drift.fit_drift_baseline(spark, extract_dir, output_dir=output_dir)
    batches_dir = write_tables(
        tmp_path / "batches",
        billing_records=[make_daily_row(1, 1), make_daily_row(2, 2, gender="Male")],
    )
    scored_df = scoring.score_daily_batches(
        spark, batches_dir, model_dir=small_data, baseline_dir=output_dir
    )
    assert dict(scored_df.select("record_id", "batch_drifted").collect()) == {
        1: False,
        2: True,
    }


def test_explanations_match_tree_decision_paths(spark, small_data, scored):
    nodes = {
        node["node_id"]: node for node in read_table_rows(small_data, "model_nodes")
    }
    roots = [node for node in nodes.values() if node["node_depth"] == 0]
    (global_id,) = (
        row["cluster_id"]
        for row in read_table_rows(small_data, "model_clusters")
        if row["is_global"]
    )
    features = collect_by_key(
        encoding.encode_batch_features(spark, small_data), "record_id"
    )

    def compute_feature_shares(row: dict, forest_id: int) -> np.ndarray:
        contributions = np.zeros(len(FEATURES))
        for node in (root for root in roots if root["cluster_id"] == forest_id):
            while not node["is_leaf"]:
                goes_left = row[FEATURES[node["feature_no"]]] <= node["split_value"]
                child = nodes[node["left_id" if goes_left else "right_id"]]
                contributions[node["feature_no"]] += math.log(
                    max(node["n_samples"], 1) / max(child["n_samples"], 1)
                )
                node = child
        return (
            contributions / contributions.sum()
            if contributions.any()
            else compute_feature_shares(row, global_id)
        )

    explanations = collect_by_key(
        scoring.explain_flagged_records(spark, small_data), "record_id"
    )
    assert explanations.keys() == {
        record_id for record_id, row in scored.items() if row["tier"]
    }
    for record_id, actual in explanations.items():
        row, group_key = scored[record_id], (actual["batch_date"], actual["cluster_id"])
        peer_ids = [
            key
            for key, other in scored.items()
            if (other["batch_date"], other["cluster_id"]) == group_key
        ]
        assert record_id in peer_ids and (actual["tier"], actual["peer_rows"]) == (
            row["tier"],
            len(peer_ids),
        )
        assert actual["peer_mean_charge"] == pytest.approx(
            fmean(features[key][CHARGE] for key in peer_ids)
        )
        assert actual["rules_triggered"] == [
            label for rule, label in RULE_LABELS.items() if row[rule]
        ]
        assert all(
            label in actual["explanation"] for label in actual["rules_triggered"]
        )
        for track, forest_id in (("a", row["cluster_id"]), ("b", global_id)):
            expected = compute_feature_shares(features[record_id], forest_id)
            assert actual[f"shares_{track}"] == pytest.approx(expected)
            assert (
                not row[f"flag_{track}"]
                or FEATURES[expected.argmax()] in actual["explanation"]
            )
