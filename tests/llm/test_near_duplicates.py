import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimsift.llm.components import connected_components
from claimsift.llm.kernels.alignment import (
    are_similar,
    candidate_pair_mask,
    pack_sequences,
    unpack_sequences,
)
from claimsift.llm.kernels.order_minhash import order_minhash_signatures
from claimsift.llm.kernels.words import Words
from claimsift.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_document,
    generate_words,
    table,
    split_words,
)
from tests.support import collect_rows


def is_near_duplicate(left: list[str], right: list[str]) -> bool:
    distances = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_distances, distances = distances, [i]
        for j, right_word in enumerate(right):
            distances.append(
                min(
                    prev_distances[j] + (left_word != right_word),
                    prev_distances[j + 1] + 1,
                    distances[j] + 1,
                )
            )
    return 5 * distances[-1] <= max(len(left), len(right))


def apply_random_edits(words: list[str], n_edits: int, seed) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for new_word in generate_words(n_edits, f"edit {seed}"):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [new_word] * rng.randrange(2)
    return words


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(map(labels.get, edge))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def compute_signatures(texts: list[list[str]], n_signatures: int = 32) -> np.ndarray:
    return order_minhash_signatures(
        Words(pa.array([" ".join(words) for words in texts])), 5, 2, n_signatures
    )


def test_banded_alignment_matches_full_edit_distance_and_prefilter_has_no_false_negatives():
    base_texts = [
        random.Random(0).choices("ab", k=25),
        generate_words(30, 0),
        ["a"] * 10,
        [],
    ]
    texts = [
        apply_random_edits(base_text, n_edits, n_edits)
        for base_text in base_texts
        for n_edits in range(16)
    ]
    sequences = unpack_sequences(
        pack_sequences(Words(pa.array([" ".join(words) for words in texts])))
    )
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = np.array(
        [is_near_duplicate(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    assert (are_similar(sequences, left, right, 0.8) == expected).all()
    assert (
        candidate_pair_mask(
            sequences, np.arange(len(texts)), np.arange(len(texts)), 0.8
        )
        .ravel()[expected]
        .all()
    )


def test_signatures_are_sensitive_to_word_order_and_repetition():
    words = generate_words(400, 0)
    original, *variants = compute_signatures(
        [words, words, words[200:] + words[:200], words * 4], 512
    )
    identical_similarity, swapped_similarity, repeated_similarity = (
        (variant == original).mean() for variant in variants
    )
    assert (
        identical_similarity == 1
        and 0.35 < swapped_similarity < 0.6
        and repeated_similarity < 0.2
    )


def test_signatures_are_independent_of_other_texts_in_batch():
    texts = [generate_words(300, 0) * 2, ["few", "words"], []]
    for n_preceding_words in (10, 5000, 70_000):
        assert (
            compute_signatures([generate_words(n_preceding_words, 1), *texts])[1:]
            == compute_signatures(texts)
        ).all()


def test_classes_match_connected_components_of_verified_pairs(spark, as_if_large):
    passage = generate_words(32, "passage")
    texts = [
        apply_random_edits(generate_words(50, "popular"), 3, seed) for seed in range(30)
    ]
    texts += [
        generate_words(seed % 9, seed) + passage + generate_words(seed % 13, -seed)
        for seed in range(1, 50)
    ]
    texts += [generate_words(40, seed) for seed in range(100, 110)]
    for step in range(12):
        texts.append(texts[-1][3:] + generate_words(3, f"chain {step}"))
    texts += [["tiny"], ["tiny"], ["other"], [], []]
    signatures = compute_signatures(texts, NearDuplicateSettings().n_signatures)
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (signatures[a] == signatures[b]).any()
    ]
    edges = [(a, b) for a, b in candidates if is_near_duplicate(texts[a], texts[b])]
    expected = label_connected_components(range(len(texts)), edges)
    assert len(edges) < len(candidates) and {
        expected[doc_id] for doc_id in range(30)
    } == {0}

    docs = [
        make_document(doc_id, " \n"[doc_id % 2].join(words))
        for doc_id, words in enumerate(texts)
    ]
    docs[-1]["text"] = None
    rows = collect_rows(
        near_duplicate_classes(
            table(spark, docs), NearDuplicateSettings(block_words=2000)
        )
    )
    assert (
        len(rows) == len(docs)
        and {row["doc_id"]: row["class_id"] for row in rows} == expected
    )
    class_sizes = Counter(expected.values())
    assert all(row["class_size"] == class_sizes[row["class_id"]] for row in rows)


@pytest.mark.parametrize(("n_edits", "least_recall"), [(15, 0.99), (20, 0.96)])
def test_recall_on_scattered_edits_against_brute_force(spark, n_edits, least_recall):
    texts = [generate_words(100, seed) for seed in range(200)]
    for seed, words in enumerate(list(texts)):
        edit_positions = random.Random(f"places {seed}").sample(range(100), n_edits)
        texts.append(
            [
                f"{word}x" if i in edit_positions else word
                for i, word in enumerate(words)
            ]
        )
    # Two 100-word texts that share fewer than 80 words have an edit distance above 20.
    word_counts = [Counter(words) for words in texts]
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (word_counts[a] & word_counts[b]).total() >= 80
    ]
    edges = [(a, b) for a, b in candidates if is_near_duplicate(texts[a], texts[b])]
    expected = label_connected_components(range(len(texts)), edges)

    docs = [
        make_document(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ]
    class_ids = {
        row["doc_id"]: row["class_id"]
        for row in collect_rows(near_duplicate_classes(table(spark, docs)))
    }
    assert len(edges) == 200 and all(
        expected[doc_id] == expected[class_id] for doc_id, class_id in class_ids.items()
    )
    assert sum(class_ids[a] == class_ids[b] for a, b in edges) >= least_recall * len(
        edges
    )


def test_deduplication_keeps_one_row_per_class(spark):
    long_text = generate_words(200_000, "long")
    text_a, text_b, text_c = (" ".join(generate_words(60, seed)) for seed in range(3))
    expected_docs = [
        make_document(1, " ".join(long_text)),
        make_document(3, text_a),
        make_document(3, text_b),
        make_document(None, text_c),
    ]
    duplicate_docs = [
        make_document(2, " ".join(apply_random_edits(long_text, 300, 0))),
        make_document(4, text_a),
        make_document(None, text_b),
        *expected_docs[1:],
    ]
    rows = collect_rows(
        drop_near_duplicates(table(spark, duplicate_docs + expected_docs))
    )
    assert_input_columns_preserved(rows)
    assert Counter(
        (row["doc_id"], *split_words(row["text"])[:9]) for row in rows
    ) == Counter(
        (doc["doc_id"], *split_words(doc["text"])[:9]) for doc in expected_docs
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 60)), (70, 70)]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert labels == {
        **dict.fromkeys(range(1, 20), 0),
        **dict.fromkeys([*range(51, 60), 99], 50),
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
