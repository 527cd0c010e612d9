import json
from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from claimsift.errors import InvalidInputError
from claimsift.plans import evaluation
from tests.odd_documents import MODEL_REGISTRY
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
    write_tables,
)


def test_saved_report_labels_and_thresholds_are_consistent(
    spark, data, output_dir, saved
):
    (metrics,) = collect_rows(
        evaluation.evaluate_model(spark, data, output_dir=output_dir, percentile=95)
    )
    report = json.loads(saved("evaluation_report")[0]["report_json"])
    labels = saved("tier_labels")
    critical_rows = [row for row in labels if row["tier"] == 3]
    thresholds = [metrics["threshold_a"], metrics["threshold_b"], 95]
    assert (
        list(saved("thresholds")[0].values())
        == list(report["thresholds"].values())
        == thresholds
    )
    assert Counter(row["tier"] for row in labels) == {
        tier: metrics[f"tier_{tier}"] for tier in range(4)
    }
    assert report["tier_distribution"]["tier_3_investigate"] == {
        "count": len(critical_rows),
        "pct": round(100 * len(critical_rows) / len(labels), 2),
    }
    assert report["track_agreement"]["B_vs_C_pct"] == round(metrics["agree_bc_pct"], 2)
    mean_age = sum(row["age"] for row in critical_rows) / len(critical_rows)
    assert report["anomaly_profile"]["tier_3_avg"]["age"] == round(mean_age, 4)
    cluster_sizes = {
        int(cluster_id): entry["total"]
        for cluster_id, entry in report["cluster_breakdown"].items()
    }
    assert cluster_sizes == Counter(row["cluster_id"] for row in labels)


def test_profiles_include_empty_tiers(spark, small_data, tmp_path):
    row = {
        **read_table_rows(small_data, "past_predictions")[0],
        "claim_status_paid": 0,
        "claim_status_denied": 0,
    }
    data_dir = write_tables(tmp_path, past_predictions=[row])
    profiles = collect_by_key(evaluation.tier_profiles(spark, data_dir), "tier")
    assert [(profiles[tier]["pct"], profiles[tier]["mean_age"]) for tier in (2, 3)] == [
        (100, row["age"]),
        (0, None),
    ]
    assert {
        row["separation"]
        for row in collect_rows(evaluation.score_distribution(spark, data_dir))
    } == {"LOW"}


def test_rejects_out_of_range_percentile(spark, small_data):
    with pytest.raises(InvalidInputError):
        evaluation.score_thresholds(spark, small_data, percentile=101)


def test_model_registration_is_idempotent_and_preserves_existing_entries(
    spark, small_data, output_dir, saved
):
    register = partial(
        evaluation.register_model_version, spark, small_data, output_dir=output_dir
    )
    first, second = (
        collect_rows(register(trained_at=datetime(2026, 4, 1))) for _ in range(2)
    )
    assert_same_rows(second, first)
    *existing_entries, new_entry = sorted(
        saved("model_registry"), key=lambda entry: entry["entry_id"]
    )
    assert_same_rows(existing_entries, read_table_rows(small_data, "model_registry"))
    assert (
        json.loads(new_entry["metrics"]).keys()
        >= json.loads(existing_entries[0]["metrics"]).keys()
    )
    assert register(trained_at=datetime(2026, 4, 2)).count() == len(first) + 1
    with pytest.raises(TypeError, match="trained_at"):
        register()


def test_first_registration_creates_registry(spark, small_data, tmp_path):
    data_dir = write_tables(
        tmp_path, past_predictions=read_table_rows(small_data, "past_predictions")
    )
    trained_at = datetime(2026, 3, 8, 2, 30)
    (entry,) = collect_rows(
        evaluation.register_model_version(
            spark, data_dir, trained_at=trained_at, notes="it's ${new}"
        )
    )
    assert list(entry.values())[:4] == [
        1,
        "v20260308_023000",
        trained_at,
        "it's ${new}",
    ]


@pytest.mark.parametrize(
    ("lookup", "entry_ids"),
    [
        ({"latest": True}, [50]),
        ({"version": "v20260201_020000"}, [10]),
        ({"version": "v0"}, []),
    ],
)
def test_registry_lookup_returns_matching_entries(spark, tmp_path, lookup, entry_ids):
    entries_df = evaluation.registry_versions(
        spark, write_tables(tmp_path, model_registry=MODEL_REGISTRY), **lookup
    )
    assert list(collect_by_key(entries_df, "entry_id")) == entry_ids
