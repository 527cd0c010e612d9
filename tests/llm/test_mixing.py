import math
from collections import Counter

import pytest

from claimsift.llm.mixing import cycling_weights, emit_copies, fixed_weights, plan_mix
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_document,
    generate_prose,
    table,
    split_words,
)
from tests.support import collect_rows

SOURCES = {"Z": 300, "a": 40, "b": 2, "é": 30, None: 25}
DOCS = [
    *(
        make_document(
            1000 * source_index + doc_index,
            generate_prose(10 + doc_index * 13 % 70, doc_index),
            source=source,
        )
        for source_index, (source, n_docs) in enumerate(SOURCES.items())
        for doc_index in range(n_docs)
    ),
    *[make_document(7, "a repeated row", source="Z")] * 50,
    make_document(None, "without an id", source="a"),
    make_document(9001, None, source="blank"),
    make_document(9002, "", source="blank"),
]


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


def test_mix_approximates_source_targets_and_is_deterministic(spark, as_if_large):
    rows = collect_rows(plan_mix(table(spark, DOCS), cycling_weights([1, 2, 3])))
    assert_input_columns_preserved(rows)
    assert len(rows) == len(DOCS)
    sizes = Counter()
    for row in rows:
        assert row["size"] == len(split_words(row["text"]))
        sizes[row["source"]] += row["size"]
    targets = compute_redistributed_targets(
        sizes, {"Z": 1, "a": 2, "b": 3, "blank": 1, "é": 2, None: 3}
    )
    assert targets["b"] == 3 * sizes["b"] and targets["Z"] < sizes["Z"]
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        sampling_rate = target / max(sizes[source], 1)
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)

    rerun_df = emit_copies(
        plan_mix(table(spark, DOCS[::-1]).repartition(5), cycling_weights([1, 2, 3]))
    )
    expected_counts = Counter(
        (row["doc_id"], row["text"]) for row in rows for _ in range(row["copies"])
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in collect_rows(rerun_df))
        == expected_counts
    )


def test_fixed_weights_exclude_unlisted_sources(spark):
    docs = [
        make_document(1, "word " * 200_000, source="long"),
        make_document(2, "word " * 200_000, source="unnamed"),
    ]
    plan_df = plan_mix(table(spark, docs), fixed_weights({"long": 1}))
    assert dict(plan_df.select("doc_id", "copies").collect()) == {1: 2, 2: 0}


def test_empty_input_returns_no_rows(spark):
    assert (
        emit_copies(plan_mix(table(spark, []), cycling_weights([1, 2]))).collect() == []
    )
