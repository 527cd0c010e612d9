"""Tokenization for the language model: lowercased words, followed by an end token after each text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from claimsift.llm.kernels.arrays import lengths_to_offsets, byte_lengths, chunk_slices
from claimsift.llm.kernels.gru import END_TOKEN
from claimsift.llm.kernels.hash_table import HashTable
from claimsift.llm.kernels.words import Words

# A word shape is four bits: a long-word flag, a non-ASCII flag, and one of four classes for the last character.
N_SHAPES = 16
_LONG_WORD_BYTES = 8
_LAST_BYTE_CLASSES = np.full(256, 3, np.uint8)
_LAST_BYTE_CLASSES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 0
_LAST_BYTE_CLASSES[list(b".!?")] = 1
_LAST_BYTE_CLASSES[list(b",;:")] = 2

# Groups are large so that they fill the network's batch dimension and make token pre-aggregation more effective.
_BYTES_PER_GROUP = 16 << 20


def iter_text_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into evenly sized groups with at most about ``_BYTES_PER_GROUP`` bytes of ``text``."""
    for batch in batches:
        sizes = byte_lengths(batch["text"])
        total_bytes = int(sizes.sum())
        for chunk in chunk_slices(
            sizes, total_bytes // (total_bytes // _BYTES_PER_GROUP + 1) + 1
        ):
            yield batch[chunk]


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys and per-text offsets. A word's key is its hash, with its shape in the low bits."""
    keys, counts = zip(
        *(
            _chunk_token_keys(texts[chunk])
            for chunk in chunk_slices(byte_lengths(texts))
        )
    )
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(counts))


class TokenIndex:
    """Lookup table of frequent tokens. The first ``n_words`` tokens have dedicated network ids."""

    def __init__(self, frequent_tokens: np.ndarray, n_words: int):
        self._ranks = HashTable(
            frequent_tokens, np.arange(len(frequent_tokens)), missing=-1
        )
        self._n_words = n_words

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank (-1 if rare) and network id (its rank if in the top ``n_words``, else a shape id)."""
        ranks = np.concatenate(
            [
                self._ranks[chunk]
                for chunk in np.array_split(keys, len(keys) // 100_000 + 1)
            ]
        )
        shape_ids = self._n_words + (keys.astype(np.int32) & (N_SHAPES - 1))
        return ranks, np.where((ranks >= 0) & (ranks < self._n_words), ranks, shape_ids)


def _chunk_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    words.lower()
    shapes = _LAST_BYTE_CLASSES[words.data[words.ends - 1]] | (
        words.ends - words.starts > _LONG_WORD_BYTES
    ) * np.uint8(4)
    shapes[
        np.searchsorted(words.ends, np.flatnonzero(words.data >= 0xC0), side="right")
    ] |= 8
    keys = words.hashes().view(np.int64) & -N_SHAPES | shapes
    return np.insert(keys, words.bounds[1:], END_TOKEN), words.counts + 1
