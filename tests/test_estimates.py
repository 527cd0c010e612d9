"""Check that sketches and samples stay within their documented error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimsift.plans import drift, evaluation
from claimsift.schema import MEASURE_COLUMNS, TRACK_SCORES
from tests.plain_python import to_number
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_daily_row,
    make_extract_row,
    collect_rows,
    get_sample_data_dir,
    read_table_rows,
    write_tables,
)


def assert_near_quantile(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate).mean() <= probability + tolerance and (
        values <= estimate
    ).mean() >= probability - tolerance


def compute_ks_statistic(sample: list, population: list) -> float:
    """Return the maximum distance between the empirical CDFs of the sample and the population."""
    sample_cdf, population_cdf = (
        np.searchsorted(sorted(values), population, "right") / len(values)
        for values in (sample, population)
    )
    return np.abs(sample_cdf - population_cdf).max()


def test_approx_deciles_are_within_rank_error_bound(spark):
    data_dir = get_sample_data_dir("sf0.1")
    edges = collect_by_key(
        drift.approx_drift_edges(spark, data_dir), "column_name", "edge_no"
    )
    for column in MEASURE_COLUMNS:
        values = pq.read_table(f"{data_dir}/billing_records.parquet", columns=[column])[
            column
        ].to_numpy()
        values = values[np.isfinite(values)]
        deciles = [edges[column, edge_no]["edge"] for edge_no in range(11)]
        assert deciles == sorted(deciles) and (deciles[0], deciles[10]) == (
            values.min(),
            values.max(),
        )
        assert edges[column, 0]["n_values"] == len(values)
        for edge_no, edge in enumerate(deciles):
            assert_near_quantile(values, edge, edge_no / 10)


def test_column_without_finite_values_has_no_bin_edges(spark, tmp_path):
    rows = [make_daily_row(1, charge_amount_usd=float("nan"), payment_amount_usd=None)]
    edges = collect_rows(
        drift.approx_drift_edges(spark, write_tables(tmp_path, billing_records=rows))
    )
    assert [(row["column_name"], row["edge"]) for row in edges] == [("age", 52)] * 11


def test_running_thresholds_update_incrementally_without_earlier_input(
    spark, tmp_path, output_dir
):
    rows = read_table_rows(get_sample_data_dir("sf0.1"), "past_predictions")
    run_dates = sorted({row["run_date"] for row in rows})
    for folder, selected_dates in (("early", run_dates[:9]), ("late", run_dates[8:])):
        data_dir = write_tables(
            tmp_path / folder,
            past_predictions=[row for row in rows if row["run_date"] in selected_dates],
        )
        thresholds = collect_by_key(
            evaluation.approx_running_thresholds(
                spark, data_dir, output_dir=output_dir
            ),
            "run_date",
            "track",
        )
    assert len(thresholds) == 2 * len(run_dates)
    for (run_date, track), result in thresholds.items():
        scores = np.array(
            [row[TRACK_SCORES[track]] for row in rows if row["run_date"] <= run_date]
        )
        assert (result["n_rows"], result["max_score"]) == (len(scores), scores.max())
        assert_near_quantile(scores, result["threshold"], 0.99)


@pytest.mark.parametrize("second_folder", ["same", "other"])
def test_counts_all_rows_of_run_split_across_two_loads(
    spark, small_data, tmp_path, output_dir, second_folder
):
    rows = read_table_rows(small_data, "past_predictions")
    for folder, batch_rows in (("same", rows[::2]), (second_folder, rows[1::2])):
        data_dir = write_tables(tmp_path / folder, past_predictions=batch_rows)
        thresholds = collect_by_key(
            evaluation.approx_running_thresholds(
                spark, data_dir, output_dir=output_dir
            ),
            "run_date",
            "track",
        )
    assert {run_date for run_date, _ in thresholds} == {row["run_date"] for row in rows}
    assert all(
        result["n_rows"] == sum(row["run_date"] <= run_date for row in rows)
        for (run_date, _), result in thresholds.items()
    )


def test_baseline_sample_is_uniform_and_independent_of_row_order(spark, data, tmp_path):
    extract_rows = read_table_rows(data, "billing_extract")
    sample = collect_rows(drift.sample_drift_baseline(spark, data))
    for column in MEASURE_COLUMNS:
        population = {
            row["record_id"]: to_number(row[column])
            for row in extract_rows
            if to_number(row[column]) is not None
        }
        sampled_rows = sorted(
            (row for row in sample if row["column_name"] == column),
            key=lambda row: row["record_id"],
        )
        assert [row["draw_no"] for row in sampled_rows] == list(range(1, 2001))
        assert all(
            row["sample_value"] == population[row["record_id"]] for row in sampled_rows
        )
        assert {row["population_rows"] for row in sampled_rows} == {len(population)}
        assert (
            compute_ks_statistic(
                [row["sample_value"] for row in sampled_rows], list(population.values())
            )
            < 0.06
        )
        assert (
            compute_ks_statistic(
                [row["record_id"] for row in sampled_rows], list(population)
            )
            < 0.06
        )
    for part in range(3):
        write_tables(tmp_path, billing_extract=extract_rows[::-1][part::3])
    assert_same_rows(
        collect_rows(drift.sample_drift_baseline(spark, str(tmp_path))), sample
    )


def test_small_population_is_fully_sampled(spark, tmp_path):
    rows = [
        make_extract_row(1, age="x"),
        make_extract_row(2, age=None, charge_amount_usd=""),
    ]
    data_dir = write_tables(tmp_path, billing_extract=rows)
    sample = collect_by_key(
        drift.sample_drift_baseline(spark, data_dir), "column_name", "record_id"
    )
    assert sorted(sample) == [
        ("charge_amount_usd", 1),
        ("payment_amount_usd", 1),
        ("payment_amount_usd", 2),
    ]
