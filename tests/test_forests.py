import json

import numpy as np
import pytest

from claimsift.errors import InvalidInputError, NotFoundError
from claimsift.models import forests
from claimsift.models.kernels.trees import Forest, build_trees
from claimsift.models.model import AnomalyModel
from claimsift.models.settings import TrainingSettings
from claimsift.operators.features import CORE_FEATURES
from claimsift.plans import encoding, ingestion, scoring, training
from tests import textbook
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_extract_row,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tests.textbook import collect_matrix

SCORE_COLUMNS = ("record_id", "cluster_id", "score_a", "score_b")


def build_forest_nodes(points: np.ndarray, n_trees: int) -> dict[str, np.ndarray]:
    levels = list(
        build_trees(points, points.shape[1], n_trees, np.random.default_rng(0))
    )
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }


@pytest.mark.parametrize("n_rows", [1, 2, 3, 100, 5000])
def test_bitset_scoring_matches_tree_traversal(n_rows):
    rng = np.random.default_rng(n_rows)
    nodes = build_forest_nodes(
        np.array(
            [rng.lognormal(size=n_rows), rng.integers(0, 2, n_rows), np.ones(n_rows)]
        ),
        7,
    )
    points = np.array(
        [
            rng.choice(nodes["split_value"], 2100),
            rng.integers(-1, 3, 2100),
            rng.normal(size=2100),
        ]
    )
    nodes_by_id = {row[0]: dict(zip(nodes, row)) for row in zip(*nodes.values())}
    roots = [node for node in nodes_by_id.values() if node["node_depth"] == 0]

    def compute_path_length(node: dict, point: np.ndarray) -> float:
        while not node["is_leaf"]:
            node = nodes_by_id[
                node[
                    (
                        "left_id"
                        if point[node["feature_no"]] <= node["split_value"]
                        else "right_id"
                    )
                ]
            ]
        return node["node_depth"] + textbook.average_path_length(node["n_samples"])

    sample_size = min(n_rows, 256)
    mean_lengths = np.array(
        [
            np.mean([compute_path_length(root, point) for root in roots])
            for point in points.T
        ]
    )
    expected = 2 ** (-mean_lengths / (textbook.average_path_length(sample_size) or 1))
    assert Forest(nodes, sample_size, 3).raw_scores(points) == pytest.approx(
        expected, rel=1e-12
    )


def test_trees_partition_samples_and_never_split_on_constant_feature():
    nodes = build_forest_nodes(
        np.array([np.random.default_rng(1).normal(size=1000), np.zeros(1000)]), 20
    )
    node_sizes = dict(zip(nodes["node_id"], nodes["n_samples"]))
    is_internal = ~nodes["is_leaf"]
    assert nodes["n_samples"][nodes["node_depth"] == 0].tolist() == [256] * 20
    assert (
        nodes["node_depth"].max() == 8
        and nodes["n_samples"].min() == 1
        and set(nodes["feature_no"][is_internal]) == {0}
    )
    for node_id, left_id, right_id in zip(
        *(nodes[name][is_internal] for name in ("node_id", "left_id", "right_id"))
    ):
        assert node_sizes[node_id] == node_sizes[left_id] + node_sizes[right_id]


def test_global_forest_correlates_with_reference_and_is_independent_of_row_order(
    spark, data, tmp_path, output_dir
):
    scored_df = training.fit_global_forest(spark, data, output_dir=output_dir)
    scores, labels = collect_matrix(scored_df, ["score_b", "label"]).T
    points = collect_matrix(encoding.prepare_training_features(spark, data))
    assert (
        textbook.rank_correlation(scores, textbook.isolation_forest_scores(points, 1))
        > 0.9
    )
    assert np.percentile(scores, 99) == pytest.approx(0, abs=1e-12)
    assert np.array_equal(labels == -1, scores > 0)

    reversed_rows = read_table_rows(data, "billing_extract")[::-1]
    for part in range(3):
        write_tables(tmp_path, billing_extract=reversed_rows[part::3])
    assert_same_rows(
        collect_rows(training.fit_global_forest(spark, str(tmp_path))),
        collect_rows(scored_df),
    )

    reloaded_model = AnomalyModel.open(spark, f"{output_dir}/global_forests")
    assert_same_rows(
        collect_rows(
            reloaded_model.score_globally(ingestion.ingest_billing_extract(spark, data))
        ),
        collect_rows(scored_df),
    )


def test_fits_separate_forest_for_each_large_cluster(spark, data, output_dir):
    scored_df = training.fit_cluster_forests(spark, data, output_dir=output_dir)
    columns = ["cluster_id", "used_fallback", "score_a", "score_b"]
    cluster_ids, used_fallback, cluster_scores, global_scores = collect_matrix(
        scored_df, columns
    ).T
    points = collect_matrix(encoding.encode_batch_features(spark, data))
    summary = json.loads(
        AnomalyModel.open(spark, f"{output_dir}/candidate_models").folder.read_note(
            "summary.json"
        )
    )
    assert (
        textbook.rank_correlation(
            global_scores, textbook.isolation_forest_scores(points, 1)
        )
        > 0.9
    )
    assert 0 < len(summary["fallback_clusters"]) < summary["k"]
    for cluster_id, size in summary["cluster_sizes"].items():
        in_cluster = cluster_ids == int(cluster_id)
        assert in_cluster.sum() == size and all(
            used_fallback[in_cluster] == (size < 100)
        )
        if size < 100:
            assert int(cluster_id) in summary["fallback_clusters"] and all(
                cluster_scores[in_cluster] == global_scores[in_cluster]
            )
        else:
            assert np.percentile(cluster_scores[in_cluster], 99) == pytest.approx(
                0, abs=1e-12
            )
            assert (
                textbook.rank_correlation(
                    cluster_scores[in_cluster],
                    textbook.isolation_forest_scores(points[in_cluster], 2),
                )
                > 0.8
            )


def test_retraining_compares_deployed_and_candidate_tiers(spark, small_data):
    comparison_df = training.retrain_and_compare_tiers(spark, small_data)
    deployed_df = scoring.score_daily_batches(spark, small_data).selectExpr(
        "record_id", "tier AS old_tier", "flag_c"
    )
    candidate_df = training.fit_cluster_forests(spark, small_data).select(
        "record_id", "score_a", "score_b"
    )
    for expected_df in (deployed_df, candidate_df):
        assert_same_rows(
            collect_rows(comparison_df.select(expected_df.columns)),
            collect_rows(expected_df),
        )
    scores, flags = (
        collect_matrix(comparison_df, [f"{prefix}_a", f"{prefix}_b"])
        for prefix in ("score", "flag")
    )
    assert np.array_equal(flags, scores >= np.percentile(scores, 99, axis=0))
    assert comparison_df.filter("new_tier != flag_a + flag_b + flag_c").isEmpty()


def test_saved_model_reproduces_training_scores_after_failed_retraining(
    spark, small_data, output_dir, monkeypatch
):
    predictions_df = training.train_anomaly_model(
        spark, small_data, output_dir=output_dir
    )
    monkeypatch.setattr(forests, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="too large"):
        training.train_anomaly_model(
            spark, small_data, output_dir=output_dir, settings=TrainingSettings(seed=1)
        )
    monkeypatch.undo()
    rescored_df = AnomalyModel.open(spark, output_dir).score(
        ingestion.ingest_billing_extract(spark, small_data)
    )
    assert_same_rows(
        collect_rows(rescored_df.select(*SCORE_COLUMNS)),
        collect_rows(predictions_df.select(*SCORE_COLUMNS)),
    )

    cluster_ids, charges = collect_matrix(
        rescored_df, ["cluster_id", "charge_amount_usd"]
    ).T
    (z_scores,) = collect_matrix(predictions_df, ["charge_z_score"]).T
    cluster_charges = charges[cluster_ids == 0]
    assert z_scores[cluster_ids == 0] == pytest.approx(
        (cluster_charges - cluster_charges.mean()) / cluster_charges.std(ddof=1)
    )


def test_training_applies_custom_settings(spark, small_data, output_dir):
    settings = TrainingSettings(
        n_trees=5,
        contamination=0.1,
        min_cluster_size=10**6,
        max_k=2,
        optional_features=False,
    )
    predictions_df = training.train_anomaly_model(
        spark, small_data, output_dir=output_dir, settings=settings
    )
    cluster_scores, global_scores = collect_matrix(
        predictions_df, ["score_a", "score_b"]
    ).T
    model = AnomalyModel.open(spark, output_dir)
    assert np.array_equal(cluster_scores, global_scores) and (
        global_scores > 0
    ).mean() == pytest.approx(0.1, abs=0.01)
    assert model.features == CORE_FEATURES
    assert (
        spark.read.parquet(f"{model.folder}/model_nodes.parquet")
        .filter("node_depth = 0")
        .count()
        == 5
    )
    assert (
        not scoring.score_daily_batches(spark, small_data, model_dir=output_dir)
        .filter("rule_3 = 1")
        .isEmpty()
    )


def test_model_trained_on_identical_rows_detects_no_anomalies(spark, tmp_path):
    rows = [make_extract_row(record_id, department=None) for record_id in range(3)]
    predictions = collect_by_key(
        training.train_anomaly_model(
            spark, write_tables(tmp_path, billing_extract=rows)
        ),
        "record_id",
    )
    actual = [
        (row["cluster_id"], row["score_a"], row["charge_z_score"])
        for row in predictions.values()
    ]
    assert actual == [(0, 0, 0)] * 3


def test_scoring_without_trained_model_raises(spark, small_data, tmp_path):
    with pytest.raises(NotFoundError, match="train one first"):
        scoring.score_daily_batches(spark, small_data, model_dir=str(tmp_path))


@pytest.mark.parametrize(
    "setting", [{"n_trees": 0}, {"contamination": 0.6}, {"min_k": 1}, {"seed": -1}]
)
def test_rejects_out_of_range_settings(setting):
    with pytest.raises(InvalidInputError):
        TrainingSettings(**setting)
