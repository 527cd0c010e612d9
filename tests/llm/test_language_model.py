import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimsift.llm.kernels.arrays import CHUNK_BYTES, lengths_to_offsets
from claimsift.llm.kernels.gru import (
    END_TOKEN,
    NetworkLayout,
    Parameters,
    UnrolledWindow,
    log_likelihoods,
)
from claimsift.llm.kernels.vocabulary import token_keys
from claimsift.llm.language_model import LanguageModel, LanguageModelSettings
from tests.llm.corpus import (
    make_document,
    generate_words,
    generate_prose,
    table,
    split_words,
)
from tests.support import collect_rows

LAYOUT = NetworkLayout(
    word_classes=3, class_size=4, single_classes=2, embedding_size=3, hidden_size=5
)
N_IDS = 14
SETTINGS = LanguageModelSettings(
    word_classes=4, class_size=8, tokens_in_tasks=64, learning_rate=0.03
)


@pytest.fixture
def parameters():
    return Parameters(
        LAYOUT, np.random.default_rng(0).normal(0, 0.7, len(Parameters(LAYOUT).flat))
    )


def generate_cyclic_text(seed: int, length: int = 200) -> list[str]:
    """Generate a repeating 12-word sequence with every 17th word replaced by a rare word."""
    rare_words = generate_words(length, seed)
    return [
        rare_words[i] if i % 17 == seed % 17 else f"Step{(seed + i) % 12}"
        for i in range(length)
    ]


def tokenize(text: str | None) -> list:
    return [*(word.encode().lower() for word in split_words(text)), "end"]


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(N_IDS, size=(2, 6, 4))
    hidden_state = rng.normal(0, 0.5, (5, 4)).astype(np.float32)

    def compute_loss(flat_params):
        return -UnrolledWindow(
            Parameters(LAYOUT, flat_params), inputs, targets, hidden_state
        ).log_probabilities.mean(dtype=np.float64)

    perturbations = np.eye(len(parameters.flat)) * 0.01
    expected = [
        (compute_loss(parameters.flat + delta) - compute_loss(parameters.flat - delta))
        / 0.02
        for delta in perturbations
    ]
    assert UnrolledWindow(
        parameters, inputs, targets, hidden_state
    ).gradient().flat == pytest.approx(expected, abs=1e-4)


def test_token_probabilities_sum_to_one(parameters):
    window = UnrolledWindow(
        parameters,
        np.full((1, N_IDS), 5),
        np.arange(N_IDS)[None],
        np.ones((5, N_IDS), np.float32),
    )
    assert np.exp(window.log_probabilities).sum() == pytest.approx(1, abs=1e-5)


def test_log_likelihood_is_invariant_to_windowing_and_batching(parameters):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, N_IDS, size=length), END_TOKEN)
        for length in (0, 1500, 3, *[400] * 20, 0)
    ]
    unbatched_windows = [
        UnrolledWindow(
            parameters,
            np.roll(seq, 1)[:, None],
            seq[:, None],
            np.zeros((5, 1), np.float32),
        )
        for seq in sequences
    ]
    batched_scores = log_likelihoods(
        parameters,
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert batched_scores == pytest.approx(
        [window.log_probabilities.sum() for window in unbatched_windows], rel=1e-4
    )


def test_tokens_map_one_to_one_to_keys_across_chunks():
    texts = [generate_prose(5000, seed) for seed in range(100)]
    assert sum(map(len, texts)) > 2 * CHUNK_BYTES
    keys, offsets = token_keys(pa.array(["sliced off", *texts], pa.binary())[1:])
    tokens = [token for text in texts for token in tokenize(text)]
    assert np.diff(offsets).tolist() == [5001] * 100
    assert (
        len(set(zip(tokens, keys.tolist()))) == len(set(tokens)) == len(np.unique(keys))
    )


def test_model_counts_tokens_exactly_and_learns_word_order(spark):
    train_docs = [
        make_document(doc_id, " ".join(generate_cyclic_text(doc_id)))
        for doc_id in range(150)
    ]
    train_docs += [
        train_docs[0],
        make_document(None, None),
        make_document(150, "ÉCOLE\tÉcole école"),
    ]
    held_out = {
        doc_id: " ".join(generate_cyclic_text(doc_id)) for doc_id in range(200, 210)
    }
    shuffled = {
        -doc_id: " ".join(random.Random(0).sample(text.split(), 200))
        for doc_id, text in held_out.items()
    }
    texts = (
        held_out
        | shuffled
        | {
            None: None,
            1: "",
            2: "ÉCOLE unseen",
            3: " ".join(generate_cyclic_text(3, 30_000)),
        }
    )
    eval_docs = [make_document(doc_id, text) for doc_id, text in texts.items()] + [
        make_document(2, texts[2])
    ]
    rows = collect_rows(
        LanguageModel.fit(table(spark, train_docs), SETTINGS).score(
            table(spark, eval_docs)
        )
    )

    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc["doc_id"] for doc in eval_docs
    )
    token_counts = Counter(
        token for doc in train_docs for token in tokenize(doc["text"])
    )
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    for row in rows:
        tokens = tokenize(texts[row["doc_id"]])
        assert (row["n_tokens"], row["train_tokens"]) == (
            len(tokens),
            token_counts.total(),
        )
        assert row["n_known"] == sum(token in token_counts for token in tokens)
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10((token_counts[token] + 0.1) / smoothed_total)
                for token in tokens
            )
        )
        assert -math.inf < row["score"] < 0
    rows_by_id = {row["doc_id"]: row for row in rows}
    for doc_id in held_out:
        assert (
            rows_by_id[doc_id]["score"]
            > 0.6 * rows_by_id[doc_id]["base_score"]
            > rows_by_id[-doc_id]["score"]
        )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = LanguageModel.fit(table(spark, []), SETTINGS)
    (row,) = collect_rows(model.score(table(spark, [make_document(1, "two words")])))
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0) and -math.inf < row["score"] < 0
    assert model.score(table(spark, [])).collect() == []
