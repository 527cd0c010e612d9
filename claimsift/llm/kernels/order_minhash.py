"""Order MinHash (Marçais et al., 2019) over the word k-mers of a batch of texts."""

import numpy as np

from claimsift.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from claimsift.llm.kernels.words import SpanHasher, Words, combine_hashes, mix64

_SELECTED_SENTINEL = np.iinfo(np.uint64).max


def order_minhash_signatures(
    words: Words, kmer_words: int, kmers_per_signature: int, n_signatures: int
) -> np.ndarray:
    """Return a row of signatures per text. Each hashes the smallest k-mers under one permutation, in text order.

    Each k-mer is labelled with its number of prior occurrences in the text, so repeats are distinct. A text shorter
    than a k-mer is treated as a single k-mer.
    """
    offsets = lengths_to_offsets(np.maximum(words.counts - kmer_words + 1, 1))
    text_indices = parent_indices(offsets)
    starts = concat_ranges(words.bounds[:-1], np.diff(offsets))
    kmers = SpanHasher(words.hashes())(
        starts, np.minimum(starts + kmer_words, words.bounds[1:][text_indices])
    )
    labelled_kmers = combine_hashes(
        kmers, _count_prior_occurrences(combine_hashes(kmers, text_indices))
    )

    # Store each k-mer's position in the low bits of its hash, so that the minimum also gives the argmin.
    position_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
    positions = np.arange(len(kmers), dtype=np.uint64)
    signatures = np.empty((len(words.counts), n_signatures), np.uint64)
    hashes = np.empty_like(labelled_kmers)
    for column, multiplier in enumerate(
        mix64(np.arange(1, n_signatures + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        np.multiply(labelled_kmers, multiplier, out=hashes)
        hashes &= ~position_mask
        hashes |= positions
        selected = []
        for _ in range(kmers_per_signature):
            minima = np.minimum.reduceat(hashes, offsets[:-1])
            selected.append(
                np.where(
                    minima == _SELECTED_SENTINEL,
                    offsets[:-1],
                    (minima & position_mask).view(np.int64),
                )
            )
            hashes[selected[-1]] = _SELECTED_SENTINEL
        signature = np.full(len(signatures), multiplier)
        for kmer_indices in np.sort(selected, axis=0):
            signature = combine_hashes(signature, kmers[kmer_indices])
        signatures[:, column] = signature
    return signatures.view(np.int64)


def _count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    equals_next = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.unique(order[np.concatenate([equals_next, equals_next + 1])])
    repeated = repeated[np.argsort(keys[repeated], kind="stable")]
    prior_counts = np.zeros(len(keys), np.int64)
    prior_counts[repeated] = np.arange(len(repeated)) - np.searchsorted(
        keys[repeated], keys[repeated]
    )
    return prior_counts
