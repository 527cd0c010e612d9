"""Document scoring with a GRU language model trained on the corpus itself.

The most frequent words have dedicated network ids, grouped into classes of similar frequency. Every other word maps
to its word-shape class, where its probability is proportional to its smoothed corpus count. The model therefore covers
the full vocabulary, a table that grows with the corpus, while the network stays small enough to score every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import aliased_columns
from claimsift.llm.kernels.arrays import to_list_array
from claimsift.llm.kernels.gru import (
    END_TOKEN,
    NetworkLayout,
    Parameters,
    Trainer,
    initialize_parameters,
    log_likelihoods,
)
from claimsift.llm.kernels.vocabulary import (
    N_SHAPES,
    TokenIndex,
    iter_text_groups,
    token_keys,
)
from claimsift.llm.rows import hint_shuffle_hash, text_bytes
from claimsift.scratch import materialize

# Additive smoothing: the pseudocount added to every observed token and to one unseen token.
SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training settings. ``window`` is the truncated backpropagation length in tokens.

    Training runs for one epoch, with documents split into rounds in proportion to ``round_shares``. In each round,
    every task trains a model replica on its partition, and the replicas are averaged, weighted by token count. Up to
    ``tokens_in_tasks`` frequent tokens are sent to the tasks and the rest are joined; this does not affect the counts.
    """

    word_classes: int = 32
    class_size: int = 64
    embedding_size: int = 16
    hidden_size: int = 16
    window: int = 16
    learning_rate: float = 0.01
    round_shares: tuple[int, ...] = (1, 2, 5)
    tokens_in_tasks: int = 1 << 19
    seed: int = 0

    def __post_init__(self):
        if (
            min(*self.layout, self.window, *self.round_shares) < 1
            or self.tokens_in_tasks < self.n_words
        ):
            raise InvalidInputError(
                "Sizes and shares must be positive, and the tasks need all the network's words"
            )

    @property
    def layout(self) -> NetworkLayout:
        return NetworkLayout(
            self.word_classes,
            self.class_size,
            N_SHAPES,
            self.embedding_size,
            self.hidden_size,
        )

    @property
    def n_words(self) -> int:
        return self.word_classes * self.class_size


@dataclass(frozen=True)
class TokenCounts:
    """Exact token counts: ``frequent`` tokens as arrays (end token first) and ``rare`` tokens as a DataFrame."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    rare: DataFrame
    tokens_by_shape: np.ndarray
    kinds_by_shape: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, max_frequent_tokens: int) -> Self:
        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in iter_text_groups(batches):
                tokens, counts = np.unique(
                    token_keys(group["text"])[0], return_counts=True
                )
                yield pa.record_batch({"token": tokens, "n": counts})

        vocab = materialize(
            texts.mapInArrow(count_tokens, "token long, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        # Small enough to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = (
            vocab.groupBy(pmod("token", lit(N_SHAPES)), "n")
            .count()
            .toArrow()
            .sort_by([("n", "descending")])
        )
        shapes, counts, n_distinct = (column.to_numpy() for column in histogram.columns)
        max_rare_count = int(
            counts[np.cumsum(n_distinct) > max_frequent_tokens].max(initial=0)
        )
        is_frequent = (col("n") > max_rare_count) | (col("token") == END_TOKEN)
        tokens, token_counts = (
            column.to_numpy() for column in vocab.filter(is_frequent).toArrow().columns
        )
        if not len(tokens):
            tokens, token_counts = np.array([END_TOKEN]), np.array([0])
        order = np.lexsort((tokens, -token_counts, tokens != END_TOKEN))
        shape_totals = (
            np.bincount(shapes, weights, N_SHAPES)
            for weights in (counts * n_distinct, n_distinct)
        )
        return cls(
            tokens[order],
            token_counts[order],
            vocab.filter(~is_frequent),
            *shape_totals,
        )

    def by_network_id(self, n_words: int) -> np.ndarray:
        """Return the smoothed count per network id: the first ``n_words`` tokens, then the rest summed by shape."""
        tokens = self.frequent[:n_words]
        counts = self.frequent_counts[:n_words]
        top_word_totals = np.bincount(
            tokens % N_SHAPES, counts + SMOOTHING * (counts > 0), N_SHAPES
        )
        shape_counts = (
            self.tokens_by_shape
            + SMOOTHING * (self.kinds_by_shape + 1)
            - top_word_totals
        )
        return np.concatenate(
            [counts + SMOOTHING, np.zeros(n_words - len(counts)), shape_counts]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Word-level language model. Each text is tokenized into ASCII-lowercased words followed by an end token."""

    counts: TokenCounts
    weights: np.ndarray
    settings: LanguageModelSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> Self:
        """Count tokens and train on the full texts of ``docs`` (doc_id, text), duplicates included. Nulls count as empty."""
        counts = TokenCounts.of(
            docs.select(text_bytes().alias("text")), settings.tokens_in_tasks
        )
        weights = initialize_parameters(
            settings.layout, counts.by_network_id(settings.n_words), settings.seed
        ).flat
        bucket = pmod(
            xxhash64("doc_id", lit(settings.seed)), lit(sum(settings.round_shares))
        )
        start = 0
        for share in settings.round_shares:
            texts = docs.filter(bucket.between(start, start + share - 1)).select(
                text_bytes().alias("text")
            )
            weights = _train_round(
                texts, counts.frequent[: settings.n_words], weights, settings
            )
            start += share
        return cls(counts, weights, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for each row of ``docs``.

        ``score`` is the log10 probability of the full text, with the hidden state carried from start to end.
        ``base_score`` is its log10 probability under a smoothed unigram model, and ``n_known`` counts the tokens seen
        in training. A null or empty text has only the end token. Rows with null or duplicate ids are scored normally,
        and empty input returns no rows. A model trained on an empty corpus gives a base score of 0. Other columns
        are ignored.
        """
        scored = self._read(
            docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        )
        scored = materialize(scored.withColumn("row_no", monotonically_increasing_id()))
        known_rare = scored.select(
            "row_no", explode("rare_tokens").alias("token")
        ).join(self.counts.rare, "token")
        corrections = known_rare.groupBy("row_no").agg(
            *aliased_columns(
                n_rare="count(*)", gain=f"sum(log10(1 + n / {SMOOTHING}D))"
            )
        )
        return scored.join(hint_shuffle_hash(corrections), "row_no", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_frequent + coalesce(n_rare, 0) AS n_known",
            f"{int(self.counts.tokens_by_shape.sum())}L AS train_tokens",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )

    def _read(self, texts: DataFrame) -> DataFrame:
        """Compute both scores with rare tokens treated as unseen, and return those tokens for later correction."""
        layout = self.settings.layout
        n_words = self.settings.n_words
        weights = self.weights
        frequent_tokens = self.counts.frequent
        was_trained = bool(self.counts.frequent_counts[0])
        log_total = np.log10(
            self.counts.tokens_by_shape.sum()
            + SMOOTHING * (self.counts.kinds_by_shape.sum() + 1)
        )
        # Rare tokens have rank -1, which indexes the appended zero count.
        log_counts = np.log10(np.append(self.counts.frequent_counts, 0) + SMOOTHING)
        log_id_counts = np.log10(
            np.maximum(self.counts.by_network_id(n_words), SMOOTHING)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = TokenIndex(frequent_tokens, n_words)
            parameters = Parameters(layout, weights)
            for group in iter_text_groups(batches):
                keys, offsets = token_keys(group["text"])
                ranks, ids = index.find(keys)
                rare_indices = np.flatnonzero(ranks < 0)
                rare_offsets = np.searchsorted(rare_indices, offsets)
                n_tokens = np.diff(offsets)
                log_count_sums = np.add.reduceat(log_counts[ranks], offsets[:-1])
                in_class_log_probs = log_count_sums - np.add.reduceat(
                    log_id_counts[ids], offsets[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": group["doc_id"],
                        "n_tokens": n_tokens,
                        "n_frequent": (n_tokens - np.diff(rare_offsets)) * was_trained,
                        "base_score": log_count_sums - n_tokens * log_total,
                        "score": log_likelihoods(parameters, ids, offsets) / np.log(10)
                        + in_class_log_probs,
                        "rare_tokens": to_list_array(keys[rare_indices], rare_offsets),
                    }
                )

        score_fields = "base_score double, score double"
        return texts.mapInArrow(
            score_partition,
            f"doc_id long, n_tokens long, n_frequent long, {score_fields}, rare_tokens array<long>",
        )


def _train_round(
    texts: DataFrame,
    vocab: np.ndarray,
    weights: np.ndarray,
    settings: LanguageModelSettings,
):
    """Train one replica per task and average the weights. Each task emits weights * token count, then the count."""
    layout = settings.layout
    n_words = settings.n_words
    window = settings.window
    learning_rate = settings.learning_rate

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TokenIndex(vocab, n_words)
        trainer = Trainer(Parameters(layout, weights), window, learning_rate)
        n_tokens = 0
        for group in iter_text_groups(batches):
            ids = index.find(token_keys(group["text"])[0])[1]
            trainer.learn(ids)
            n_tokens += len(ids)
        if n_tokens:
            yield pa.record_batch(
                {
                    "sums": [
                        (
                            np.append(trainer.parameters.flat, np.float64(1)) * n_tokens
                        ).tobytes()
                    ]
                }
            )

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (
            np.frombuffer(sums.as_buffer())
            for batch in batches
            for sums in batch["sums"]
        )
        yield pa.record_batch(
            {"sums": [sum(vectors, np.zeros(len(weights) + 1)).tobytes()]}
        )

    n_reducers = isqrt(texts.sparkSession.sparkContext.defaultParallelism) + 1
    partial_sums = (
        texts.mapInArrow(train_partition, "sums binary")
        .repartition(n_reducers)
        .mapInArrow(sum_weights, "sums binary")
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()) + np.zeros(
        len(weights) + 1
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else weights
