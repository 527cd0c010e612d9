import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from claimsift.llm.kernels.recompression import find_anchors
from claimsift.llm.kernels.words import Words
from claimsift.llm.repeats import remove_repeats
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_document,
    generate_words,
    generate_prose,
    table,
    split_words,
)
from tests.support import collect_rows


def generate_overlapping_texts(seed: int, n_texts: int) -> list[str]:
    """Build texts from slices of shared sources: prose, repeated words, periodic patterns and a tiny vocabulary."""
    rng = random.Random(seed)
    sources = [
        generate_words(400, seed),
        rng.choices("ab", k=400),
        ["x"] * 400,
        ["p", "q", "q"] * 140,
        generate_words(7, seed) * 60,
        [
            word
            for word in rng.choices("abc", k=60)
            for _ in range(rng.choice([1, 2, 30]))
        ],
    ]
    segments = (
        rng.choice(sources)[rng.randrange(200) :][: rng.randrange(130)]
        for _ in range(3 * n_texts)
    )
    return [
        " ".join([*first, *second, *third])
        for first, second, third in zip(segments, segments, segments)
    ]


def brute_force_deduplicate(docs: list[dict], width: int) -> Counter:
    def hash_windows(doc):
        words = split_words(doc["text"]) if doc["doc_id"] is not None else []
        return [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc in docs:
        for window_hash in hash_windows(doc):
            min_doc_ids[window_hash] = min(
                doc["doc_id"], min_doc_ids.get(window_hash, doc["doc_id"])
            )
    results = Counter()
    for doc in docs:
        starts = [
            start
            for start, window_hash in enumerate(hash_windows(doc))
            if min_doc_ids[window_hash] < doc["doc_id"]
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        words = split_words(doc["text"])
        results[
            doc["doc_id"],
            len(words),
            len(removed),
            *(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return results


@pytest.mark.parametrize("width", [2, 12, 25, 50])
@pytest.mark.parametrize("seed", range(5))
def test_identical_windows_share_an_anchor(seed, width):
    anchors_by_window = defaultdict(list)
    texts = generate_overlapping_texts(seed, 120)
    for batch in (texts[:100], *([text] for text in texts[100:])):
        words = Words(pa.array(batch))
        flat_words = " ".join(batch).split()
        anchors_by_start = defaultdict(set)
        for anchor, first_start, last_start in zip(
            *find_anchors(words, words.hashes(), width)
        ):
            for start in range(first_start, last_start + 1):
                anchors_by_start[start].add(anchor)
        assert sorted(anchors_by_start) == words.window_starts(width).tolist()
        for start, anchors in anchors_by_start.items():
            anchors_by_window[tuple(flat_words[start : start + width])].append(anchors)
    assert all(
        set.intersection(*anchor_sets) for anchor_sets in anchors_by_window.values()
    )


def test_prose_has_far_fewer_anchors_than_words():
    words = Words(pa.array([generate_prose(20_000, 0)]))
    assert len(find_anchors(words, words.hashes(), 50).names) < 20_000 / 15


def test_remove_repeats_matches_brute_force(spark, as_if_large):
    passage = " ".join(generate_words(50, "passage"))
    long_text = generate_prose(200_000, "long")
    docs = [
        make_document(100 + i, text)
        for i, text in enumerate(generate_overlapping_texts(9, 150))
    ]
    docs += [
        make_document(None, passage),
        make_document(1, f"{passage} within {passage}"),
        make_document(1, f"same id {passage}"),
        *[make_document(2, f"  before\t{passage}\n\nafter  all\n")] * 2,
        make_document(3, passage.partition(" ")[2] + " short"),
        make_document(4, None),
        make_document(5, ""),
        make_document(6, long_text),
        make_document(7, f"{long_text[-2000:]} end"),
    ]
    rows = collect_rows(remove_repeats(table(spark, docs)))
    assert_input_columns_preserved(rows)
    actual = Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], *split_words(row["text"]))
        for row in rows
    )
    assert actual == brute_force_deduplicate(docs, 50)
    by_id = {row["doc_id"]: row for row in rows}
    assert (by_id[2]["text"], by_id[2]["removed_spans"]) == (
        "  before\tafter  all\n",
        [{"start": 1, "end": 51}],
    )
    assert (by_id[4]["text"], by_id[5]["text"], by_id[6]["text"]) == (
        None,
        "",
        long_text,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
