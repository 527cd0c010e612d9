"""Recompression of word sequences (Jeż, 2015), used to select anchors for word windows.

Two steps alternate. Run compression replaces each run of equal symbols with one symbol. Pair compression labels
every symbol left or right, and replaces each adjacent left-right pair with one symbol. Names and labels are derived
from content hashes, so they are consistent across tasks without a shared dictionary.

Identical passages therefore produce identical symbols, except near their boundaries. To track this, each symbol
stores its *context*: the span of words that determined it. Every occurrence of those words yields the same symbol
with the same context, so symbols whose contexts lie within a window depend only on that window's words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsift.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    count_per_item,
    interval_mask,
    list_lengths,
    parent_indices,
    find_runs,
)
from claimsift.llm.kernels.words import SpanHasher, Words, combine_hashes


class Symbols(NamedTuple):
    """The symbols at one level, each with its name (a hash), first word index and context span ``[low, high)``."""

    names: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors(NamedTuple):
    """Symbols named by their context hash. Each anchors windows starting at words ``first`` through ``last``."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray


def recompress(hashes: np.ndarray, n_levels: int) -> list[Symbols]:
    """Return the symbols at every level: the words, then the result of each round of run and pair compression."""
    positions = np.arange(len(hashes), dtype=np.int32)
    differs_from_previous = np.append(True, hashes[1:] != hashes[:-1])
    levels = [Symbols(hashes, positions, positions, positions + 1)]
    for level in range(n_levels):
        levels.append(
            _compress_pairs(
                _compress_runs(levels[-1], differs_from_previous), level, len(hashes)
            )
        )
    return levels


def find_anchors(words: Words, hashes: np.ndarray, window_size: int) -> Anchors:
    """Anchor each window at the highest-level symbol whose context it contains, breaking ties by smallest hash.

    Identical windows get identical anchors. Every window gets an anchor, because a single word is its own context.
    """
    pending = words.window_starts(window_size)
    span_hash = SpanHasher(hashes)
    anchors = [Anchors(*np.empty((3, 0), np.int64))]
    # Pair compression shortens the sequence by 1/4. Symbols spanning 1/8 of a window have contexts spanning 1/3.
    n_levels = max(round(np.log(window_size / 8) / np.log(4 / 3)), 0)
    for symbols in reversed(recompress(hashes, n_levels)) if len(pending) else ():
        candidates = np.flatnonzero(symbols.high - symbols.low <= window_size)
        low, high = symbols.low[candidates], symbols.high[candidates]
        begin, end = np.searchsorted(pending, high - window_size), np.searchsorted(
            pending, low, side="right"
        )
        low, high, begin, end = (
            values[begin < end] for values in (low, high, begin, end)
        )
        names = span_hash(low, high).view(np.int64)
        trimmed_begin, trimmed_end = _trim_overlapping_ranges(names, begin, end)
        nonempty = trimmed_begin < trimmed_end
        anchors.append(
            Anchors(
                names[nonempty],
                pending[trimmed_begin[nonempty]],
                pending[trimmed_end[nonempty] - 1],
            )
        )
        pending = pending[~interval_mask(begin, end, len(pending))]
        if not len(pending):
            break
    return _merge_adjacent_anchors(Anchors(*map(np.concatenate, zip(*anchors))))


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text lists of (start, end) spans into arrays of text indices, starts and ends."""
    starts, ends = spans.flatten().flatten()
    return (
        parent_indices(lengths_to_offsets(list_lengths(spans))),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def remove_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Remove word spans and their trailing whitespace. Word positions are relative to each span's text.

    Returns each text's remaining content, original and removed word counts, and removed spans with overlapping or
    adjacent ones merged.
    """
    words = Words(texts)
    # Pad each text with one unused position so that spans of adjacent texts are never merged.
    offsets = lengths_to_offsets(words.counts + 1)
    is_removed = interval_mask(
        offsets[text_indices] + starts, offsets[text_indices] + ends, offsets[-1]
    )
    starts, ends = find_runs(is_removed)
    span_offsets = np.searchsorted(starts, offsets)
    text_indices = parent_indices(span_offsets)
    word_starts = np.insert(words.starts, words.bounds[1:], words.byte_bounds[1:] - 1)
    cleaned = texts.to_pylist()
    for index in np.unique(text_indices):
        spans = slice(span_offsets[index], span_offsets[index + 1])
        byte_starts, byte_ends = (
            word_starts[edges[spans]] - words.byte_bounds[index]
            for edges in (starts, ends)
        )
        cleaned[index] = b"".join(
            cleaned[index][start:end]
            for start, end in zip([0, *byte_ends], [*byte_starts, None])
        )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return {
        "text": pa.array(cleaned, pa.binary()),
        "n_words": words.counts,
        "n_removed": count_per_item(is_removed, offsets),
        "removed_spans": to_list_array(spans, span_offsets),
    }


def _compress_runs(symbols: Symbols, differs_from_previous: np.ndarray) -> Symbols:
    """Collapse runs of equal symbols. The two words at a boundary are usually enough context to tell a run ends."""
    names, starts, low, high = symbols
    n_words = len(differs_from_previous)
    low = np.minimum(low, starts - 1)
    high = np.maximum(high, np.append(starts[1:], np.int32(n_words)) + 1)
    ambiguous = np.flatnonzero(~differs_from_previous[starts])
    low[ambiguous] = np.minimum(low[ambiguous], symbols.low[ambiguous - 1])
    high[ambiguous - 1] = np.maximum(high[ambiguous - 1], symbols.high[ambiguous])
    low[ambiguous - 1] = np.minimum(low[ambiguous - 1], symbols.low[ambiguous])
    high[ambiguous] = np.maximum(high[ambiguous], symbols.high[ambiguous - 1])

    duplicates = ambiguous[names[ambiguous] == names[ambiguous - 1]]
    if not len(duplicates):
        return Symbols(names, starts, low, high)
    run_offsets = np.flatnonzero(np.diff(duplicates, prepend=-1) > 1)
    run_starts = duplicates[run_offsets] - 1
    names = names.copy()
    names[run_starts] = combine_hashes(
        names[run_starts], np.diff(run_offsets, append=len(duplicates)) + 1
    )
    low[run_starts] = np.minimum(
        low[run_starts], np.minimum.reduceat(low[duplicates], run_offsets)
    )
    high[run_starts] = np.maximum(
        high[run_starts], np.maximum.reduceat(high[duplicates], run_offsets)
    )
    return _drop_symbols(Symbols(names, starts, low, high), duplicates)


def _compress_pairs(symbols: Symbols, level: int, n_words: int) -> Symbols:
    """Merge left-right pairs. A left symbol's outcome depends on the next symbol, a right one's on the previous."""
    names, starts, low, high = symbols
    is_left = (names & np.uint64(1 << level % 64)) != 0
    neighbors = np.arange(-1, len(names) - 1) + 2 * is_left
    low = np.minimum(low, low.take(neighbors, mode="clip"))
    high = np.maximum(high, high.take(neighbors, mode="clip"))
    if not is_left[0]:
        low[0] = -1
    if is_left[-1]:
        high[-1] = n_words + 1
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    names = names.copy()
    names[pair_starts] = combine_hashes(names[pair_starts], names[pair_starts + 1])
    return _drop_symbols(Symbols(names, starts, low, high), pair_starts + 1)


def _drop_symbols(symbols: Symbols, indices: np.ndarray) -> Symbols:
    keep_mask = np.ones(len(symbols.names), bool)
    keep_mask[indices] = False
    keep_indices = np.flatnonzero(keep_mask)
    return Symbols(*(values.take(keep_indices) for values in symbols))


def _trim_overlapping_ranges(
    names: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each symbol's window range where it overlaps that of a nearby symbol with a smaller hash."""
    begin = begin.astype(np.int32)
    end = end.astype(np.int32)
    trimmed_begin = begin.copy()
    trimmed_end = end.copy()
    for lag in range(1, len(names)):
        earlier = slice(None, -lag)
        later = slice(lag, None)
        if (end[earlier] <= begin[later]).all():
            break
        prefer_earlier = names[earlier] <= names[later]
        should_trim_begin = prefer_earlier & (begin[earlier] <= trimmed_begin[later])
        should_trim_end = ~prefer_earlier & (end[later] >= trimmed_end[earlier])
        trimmed_begin[later] += should_trim_begin * np.maximum(
            end[earlier] - trimmed_begin[later], 0
        )
        trimmed_end[earlier] -= should_trim_end * np.maximum(
            trimmed_end[earlier] - begin[later], 0
        )
    return trimmed_begin, trimmed_end


def _merge_adjacent_anchors(anchors: Anchors) -> Anchors:
    """Merge anchors with the same hash and contiguous window ranges, which occur in periodic text."""
    names, first, last = anchors
    is_boundary = np.ones(len(names) + 1, bool)
    is_boundary[1:-1] = (names[1:] != names[:-1]) | (first[1:] != last[:-1] + 1)
    return Anchors(
        names[is_boundary[:-1]], first[is_boundary[:-1]], last[is_boundary[1:]]
    )
