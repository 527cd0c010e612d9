import re
from collections import Counter

import numpy as np
import pytest

from claimsift.llm import robust_covariance
from claimsift.llm.kernels.covariance import MinCovDetEstimator, chi_square_quantile
from claimsift.llm.quality import drop_low_quality, evaluate_quality
from claimsift.llm.robust_covariance import fit_robust_covariances
from tests.llm.corpus import (
    make_document,
    generate_words,
    generate_prose,
    table,
    split_words,
)
from tests.support import collect_by_key, collect_rows


def generate_menu_text(seed: int) -> str:
    return " | ".join(generate_words(100, seed))


def compute_reference_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_rejects_outliers_relative_to_their_source(spark):
    inliers = [
        make_document(i, generate_prose(30 + i * 11 % 400, i)) for i in range(120)
    ]
    inliers += [
        make_document(200 + i, generate_menu_text(i), source="menus") for i in range(20)
    ]
    inliers += [
        make_document(300, generate_prose(200_000, "long")),
        make_document(None, generate_menu_text(0), None, None),
        inliers[0],
    ]
    outliers = [make_document(400 + i, generate_menu_text(i)) for i in range(25)]
    outliers += [
        make_document(430, generate_prose(200, 1).upper()),
        make_document(431, " ".join(word * 5 for word in generate_words(99, 2))),
    ]
    texts = [
        None,
        "",
        " \n\x0b ",
        "too few\xa0words 🙂",
        "a b c d e f\n\n \n \na b c d e f\r\na b c d e f",
    ]
    base_failures = [
        make_document(500 + i, text) for i, text in enumerate([*texts, "x" * 99_999])
    ]
    docs = inliers + outliers + base_failures

    rows = collect_rows(evaluate_quality(table(spark, docs)))
    assert Counter(row["doc_id"] for row in rows if row["kept"]) == Counter(
        doc["doc_id"] for doc in inliers
    )
    assert sum(row["kept"] is False for row in rows) == len(outliers + base_failures)
    expected = {
        doc["doc_id"]: compute_reference_statistics(doc["text"]) for doc in docs
    }
    for row in rows:
        assert expected[row["doc_id"]].items() <= row.items()
        assert (row["distance"] is None) == row["base_failed"]


def test_rejects_mostly_duplicate_lines_but_keeps_occasional_repeats(spark):
    # Synthetic data: ordinary words, one per line, shuffled so that no 5-gram repeats.
    lines = np.random.default_rng(0).permutation(
        split_words(generate_prose(40, "lines")) * 10
    )
    verses = [
        line
        for seed in range(6)
        for line in (
            generate_prose(10, f"verse {seed}"),
            generate_prose(10, -seed - 1),
            "kalo minu",
        )
    ]
    docs = [make_document(i, generate_prose(200, i)) for i in range(60)]
    docs += [
        make_document(100, "\n".join(lines)),
        make_document(101, "\n".join(verses)),
    ]
    results = collect_by_key(evaluate_quality(table(spark, docs)), "doc_id")
    assert results[100]["n_dup_lines"] >= 360 and results[101]["n_dup_lines"] == 5
    assert not results[100]["base_failed"]
    assert [doc_id for doc_id, result in results.items() if not result["kept"]] == [100]


def test_robust_covariance_uses_all_rows_and_ignores_outlier_cluster(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 4000)
    points = np.vstack([inliers, rng.normal(8, 0.3, (900, 2))])
    rows = [{"group": 1, "point": point} for point in points.tolist()] + [
        {"group": 2, "point": [5.0, 5.0]}
    ] * 3
    points_df = spark.createDataFrame(rows, "group long, point array<double>")
    estimates = collect_by_key(
        fit_robust_covariances(points_df, [0.01, 0.01], start_rows=60), "group"
    )
    local_estimate = MinCovDetEstimator(np.array([0.01, 0.01]), 0.75).best_start(points)
    assert estimates[1]["center"] == pytest.approx([1, 2], abs=0.08)
    assert estimates[1]["log_determinant"] == pytest.approx(
        local_estimate.log_determinant, abs=0.002
    )
    assert estimates[2]["center"] == [5, 5]


def test_quality_filter_handles_heavily_duplicated_sources(spark):
    inliers = [
        make_document(seed, generate_prose(150, seed), source=f"copies {seed}")
        for seed in range(3)
    ] * 5000
    inliers += [make_document(10, generate_prose(150, 10))] * 20_000 + [
        make_document(seed, generate_prose(150, seed)) for seed in range(11, 14)
    ]
    docs_df = table(spark, [*inliers, make_document(20, generate_menu_text(0))])
    result_counts = Counter(
        (row["doc_id"], row["kept"]) for row in collect_rows(evaluate_quality(docs_df))
    )
    assert result_counts == Counter(
        [*((doc["doc_id"], True) for doc in inliers), (20, False)]
    )
    assert drop_low_quality(docs_df).count() == len(inliers)


def test_initial_sample_includes_duplicates_proportionally_and_covers_every_group(
    spark,
):
    points_df = spark.range(200_000).selectExpr(
        "id % 20 AS group", "array(double(if(id < 40000, id % 20, id))) AS point"
    )
    duplicate_counts_df = (
        robust_covariance._sample_of_each_group(points_df, 1000)
        .filter("point[0] = group")
        .groupBy("group")
        .count()
    )
    assert [row["count"] for row in duplicate_counts_df.collect()] == pytest.approx(
        [200] * 20, abs=50
    )
    assert robust_covariance._sample_of_each_group(points_df, 1).count() == 20


def test_raises_when_group_has_no_estimate(spark, monkeypatch):
    original_sampler = robust_covariance._sample_of_each_group
    monkeypatch.setattr(
        robust_covariance,
        "_sample_of_each_group",
        lambda *args: original_sampler(*args).filter("group = 0"),
    )
    with pytest.raises(RuntimeError, match="1 of 2 groups"):
        fit_robust_covariances(
            spark.range(2).selectExpr("id AS group", "array(1D) AS point"), [0.01]
        )


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 8)] == pytest.approx(
        [5.024, 17.535], abs=1e-3
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [])).collect() == []
