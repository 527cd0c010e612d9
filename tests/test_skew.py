"""Tests that the skew-resistant replacements for per-group sorts and plain joins are exact and split hot keys."""

from dataclasses import replace
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest

from claimsift.functions.frames import create_small_dataframe
from claimsift.operators import lookups, quantiles
from claimsift.operators.lookups import Lookup
from claimsift.operators.ordering import with_running_total
from claimsift.operators.quantiles import OrderStatistics, compute_grouped_quantiles
from claimsift.parallel import repartition_small_scan
from claimsift.plans import claims, ingestion, reports
from claimsift.statements import load_statement
from claimsift.streaming.jobs import stream_duplicate_claims
from tests.support import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    collect_rows,
    read_table_rows,
    write_tables,
)

PROBABILITIES = [
    Fraction(0),
    Fraction(1, 4),
    Fraction(1, 2),
    Fraction(99, 100),
    Fraction(1),
]


@pytest.fixture(scope="module")
def series() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "amounts": rng.lognormal(6, 2, 20_000).round(2),
        "mostly zero": np.where(rng.random(9000) < 0.6, 0.0, rng.normal(size=9000)),
        "neighbouring doubles": 1 + np.arange(30_000) * 2.0**-52,
        "extremes": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300]),
        "single": np.array([-7.5]),
    }


@pytest.fixture(scope="module")
def values(spark, series):
    rows = [(name, value) for name, samples in series.items() for value in samples]
    return create_small_dataframe(
        spark, [*rows, ("no values", None)], "series string, value double"
    ).repartition(5)


@pytest.fixture
def small_partitions_kept(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_order_statistics_are_exact(series, values):
    ranks = [
        (name, int(p * (len(samples) - 1)))
        for name, samples in series.items()
        for p in PROBABILITIES
    ]
    statistics = OrderStatistics(values)
    assert statistics.at(ranks) == {
        (name, rank): np.sort(series[name])[rank] for name, rank in ranks
    }
    for name, actual in statistics.quantiles(PROBABILITIES).items():
        assert actual == pytest.approx(
            np.quantile(series[name], list(map(float, PROBABILITIES))), rel=1e-12
        )


def test_order_statistics_preserve_ids_beyond_double_precision(spark):
    ids_df = spark.range(2**62, 2**62 + 30_000, 3)
    assert OrderStatistics.of_columns(ids_df, ["id"]).at([("id", 8001)]) == {
        ("id", 8001): 2**62 + 24_003
    }


def test_grouped_quantiles_are_exact(series, values):
    quantile_columns = {f"q{index}": p for index, p in enumerate(PROBABILITIES)}
    actual = collect_by_key(
        compute_grouped_quantiles(
            values.replace("single", None), ["series"], "value", quantile_columns
        ),
        "series",
    )
    assert len(actual) == len(series)
    for name, row in actual.items():
        expected = np.quantile(
            series[name or "single"], list(map(float, PROBABILITIES))
        )
        assert [row[column] for column in quantile_columns] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("max_hot_keys", [lookups.MAX_HOT_KEYS, 1, 0])
def test_sort_based_and_search_based_quantiles_match(values, monkeypatch, max_hot_keys):
    monkeypatch.setattr(quantiles, "MAX_HOT_KEYS", max_hot_keys)
    quantile_columns = {f"q{index}": p for index, p in enumerate(PROBABILITIES)}
    for null_key in ("single", "amounts"):
        df = values.replace(null_key, None)
        group_sizes_df = (
            df.groupBy("series").count().withColumnRenamed("count", "n_rows")
        )
        expected = collect_by_key(
            compute_grouped_quantiles(df, ["series"], "value", quantile_columns),
            "series",
        )
        assert (
            collect_by_key(
                compute_grouped_quantiles(
                    df, ["series"], "value", quantile_columns, group_sizes_df
                ),
                "series",
            )
            == expected
        )


@pytest.mark.parametrize(
    ("max_sorted_rows", "expected"),
    [(100_000, {"extremes", "single"}), (5, {"single"})],
)
def test_large_groups_are_not_sorted_in_one_task(
    values, monkeypatch, max_sorted_rows, expected
):
    sort_spy = Mock(wraps=quantiles._ranked_by_sorting)
    monkeypatch.setattr(quantiles, "_ranked_by_sorting", sort_spy)
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", max_sorted_rows)
    group_sizes_df = (
        values.groupBy("series").count().withColumnRenamed("count", "n_rows")
    )
    compute_grouped_quantiles(
        values, ["series"], "value", {"median": Fraction(1, 2)}, group_sizes_df
    )
    assert {
        row["series"] for row in collect_rows(sort_spy.call_args.args[0])
    } == expected


def test_running_totals_accumulate_across_partitions(spark, small_partitions_kept):
    df = spark.range(3000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 9, id % 5), 1) AS key", "id % 7 AS weight"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY key ORDER BY id) AS running_total",
        "sum(weight) OVER (PARTITION BY key) AS group_total",
    )
    actual_df = with_running_total(df, ["key"], ["id"], "weight").select(
        expected_df.columns
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_large_lookup_salts_hot_key_across_partitions(spark, small_partitions_kept):
    df = spark.range(6000).selectExpr(
        "id AS record_id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    small_lookup = Lookup.of(
        spark.range(4000).selectExpr("nullif(id, 0) AS key", "id + 1 AS found")
    )
    large_lookup = replace(
        small_lookup,
        entries=small_lookup.entries.hint("merge"),
        is_small=False,
        rows_per_salt=50,
    )
    joined_df = large_lookup.attach(df, ["key"])
    key_partitions = collect_rows(
        joined_df.selectExpr("key", "spark_partition_id() AS task")
    )
    partition_ids = [row["task"] for row in key_partitions if row["key"] is None]
    assert small_lookup.is_small
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3
    assert_same_rows(
        collect_rows(joined_df), collect_rows(small_lookup.attach(df, ["key"]))
    )


def test_large_lookup_detects_hot_keys_from_precomputed_counts(
    spark, small_partitions_kept
):
    df = spark.range(6000).selectExpr(
        "id AS record_id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    small_lookup = Lookup.of(
        spark.range(4000).selectExpr("nullif(id, 0) AS key", "id + 1 AS found")
    )
    large_lookup = replace(
        small_lookup,
        entries=small_lookup.entries.hint("merge"),
        is_small=False,
        rows_per_salt=50,
    )
    joined_df = large_lookup.attach(
        df,
        ["key"],
        sizes=df.groupBy("key").count().withColumnRenamed("count", "n_rows"),
    )
    key_partitions = collect_rows(
        joined_df.selectExpr("key", "spark_partition_id() AS task")
    )
    partition_ids = [row["task"] for row in key_partitions if row["key"] is None]
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3
    assert_same_rows(
        collect_rows(joined_df), collect_rows(small_lookup.attach(df, ["key"]))
    )


def test_large_lookup_prefilters_history_with_few_false_positives(spark):
    history_df = spark.range(200_000).selectExpr(
        "nullif(id, 0) AS key", "string(id % 7) AS kind"
    )
    small_lookup = Lookup.of(
        history_df.filter("coalesce(key, 0) % 100 = 0").selectExpr(
            "int(key) AS key", "kind"
        )
    )
    large_lookup = replace(small_lookup, is_small=False)
    expected = collect_rows(small_lookup.matching(history_df, history_df.columns))
    assert_same_rows(
        collect_rows(large_lookup.matching(history_df, history_df.columns)), expected
    )
    assert (
        len(expected)
        == 2000
        <= large_lookup.likely_matches(history_df, history_df.columns).count()
        < 2050
    )


@pytest.mark.parametrize(
    "job",
    [
        claims.charge_outliers,
        ingestion.ingest_billing_files,
        reports.build_daily_reports,
    ],
)
def test_results_are_unchanged_without_broadcast_lookups(
    spark, small_data, monkeypatch, job
):
    expected = collect_rows(job(spark, small_data))
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    assert_same_rows(collect_rows(job(spark, small_data)), expected)


def test_large_micro_batches_detect_duplicates_of_historical_claims(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    rows = read_table_rows(small_data, "billing_records")
    for batch_rows in (rows[::2], rows[1::2]):
        data_dir = write_tables(tmp_path, billing_records=batch_rows)
    expected = (
        connect_duckdb(data_dir)
        .sql(load_statement("stream_duplicate_claims"))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(
        collect_rows(stream_duplicate_claims(spark, data_dir, files_per_batch=1)),
        expected,
    )


def test_only_small_scans_are_repartitioned(spark, small_data):
    scan_df = spark.read.parquet(f"{small_data}/billing_records.parquet")
    assert (
        repartition_small_scan(scan_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(scan_df, bytes_per_core=1) is scan_df
