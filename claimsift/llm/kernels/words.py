"""Vectorized word tokenization and hashing. A word is a run of bytes other than ASCII whitespace."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsift.llm.kernels.arrays import flatten_bytes, concat_ranges

# Odd multipliers: 2 ** 64 divided by the golden ratio, and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Words are hashed in vectorized steps of eight bytes. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine a hash with another hash or an integer. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


class Words:
    """A batch of texts tokenized into words. A null text has no words.

    ``data`` holds the concatenated bytes, with a line feed after each text. ``byte_bounds`` holds the byte offsets
    of the texts, and ``starts`` and ``ends`` those of the words. ``bounds`` holds the word offsets of the texts.
    """

    def __init__(self, texts: pa.Array):
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        self.data, self.byte_bounds = flatten_bytes(terminated)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def lower(self) -> None:
        """Lowercase the ASCII letters in ``data``."""
        self.data = self.data | (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = uint64_view[self.starts] & _LOW_BYTES.take(lengths, mode="clip")
        hashes = combine_hashes(lengths.view(np.uint64), first_blocks)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_blocks = uint64_view[self.starts[pending] + offset] & _LOW_BYTES.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], next_blocks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest)
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


class SpanHasher:
    """Position-independent polynomial hash of any span of a hash sequence, computed in constant time."""

    def __init__(self, hashes: np.ndarray, base: np.uint64 = MIX_MULTIPLIER_1):
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self._unshift = np.cumprod(np.full(len(hashes) + 1, inverse))
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), base)), out=self._prefixes[1:]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]
