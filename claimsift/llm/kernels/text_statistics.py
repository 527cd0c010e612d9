"""Per-text statistics used by the quality rules, computed over a batch of whole texts."""

import string

import numpy as np
import pyarrow as pa

from claimsift.llm.kernels.arrays import count_per_item, interval_mask, parent_indices
from claimsift.llm.kernels.words import SpanHasher, Words, combine_hashes

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": ".,;:!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

_WHITE_SPACE = list(b" \t\n\v\f\r")
_UTF8_CONTINUATIONS = slice(0x80, 0xC0)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for each UTF-8 text. The input must not contain nulls."""
    words = Words(texts)
    raw_texts = texts.to_pylist()
    byte_classes = np.zeros((256, 1 + len(CHARACTER_CLASSES)), np.int64)
    byte_classes[:, 0] = 1
    byte_classes[_WHITE_SPACE, 0] = byte_classes[_UTF8_CONTINUATIONS, 0] = 0
    for column, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_classes[list(characters.encode()), column] = 1
    char_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ byte_classes
        for text in raw_texts
    ]
    word_chars, *class_counts = np.array(char_counts).T
    n_lines, n_dup_lines = np.array([_count_lines(text) for text in raw_texts]).T
    n_short_words = count_per_item(
        words.ends - words.starts <= SHORT_WORD_BYTES, words.bounds
    )
    counts = (
        words.counts,
        word_chars,
        n_short_words,
        _count_repeated_words(words),
        n_lines,
        n_dup_lines,
        *class_counts,
    )
    return dict(zip(STATISTICS, counts))


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs at least twice in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = combine_hashes(
        SpanHasher(words.hashes())(starts, starts + REPEAT_WINDOW),
        parent_indices(words.bounds)[starts],
    )
    order = np.argsort(ngram_hashes)
    equals_next = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([equals_next, equals_next + 1])]]
    return count_per_item(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.bounds,
    )
