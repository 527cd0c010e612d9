"""Edit similarity of word sequences: a pair is similar if 1 - edit distance / longer length meets a threshold."""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsift.llm.kernels.arrays import flatten_bytes, parent_indices, chunk_slices
from claimsift.llm.kernels.words import Words

# Limits the number of cells in one batched alignment step or one word-count matrix.
_MAX_CELLS = 1 << 20
_PAIRS_PER_BATCH = 2048
_OUT_OF_BAND = -(1 << 40)
_NO_BUCKET = -1


class Sequences(NamedTuple):
    """Texts represented as sequences of 32-bit word hashes."""

    words: np.ndarray
    bounds: np.ndarray


def pack_sequences(words: Words) -> pa.Array:
    """Serialize each text's word hashes into one binary value."""
    offsets = (4 * words.bounds).astype(np.int32)
    data = words.hashes().astype(np.uint32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(words.counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def unpack_sequences(packed: pa.Array) -> Sequences:
    data, offsets = flatten_bytes(packed)
    return Sequences(data.view(np.uint32), offsets // 4)


def max_edit_distances(longer_lengths: np.ndarray, threshold: float) -> np.ndarray:
    return np.floor((1 - threshold) * longer_lengths + 1e-6).astype(np.int64)


def are_similar(
    sequences: Sequences, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether each pair of sequence indices meets the similarity threshold, using exact edit distance."""
    lengths = np.diff(sequences.bounds)
    max_edits = max_edit_distances(np.maximum(lengths[left], lengths[right]), threshold)
    is_similar = np.zeros(len(left), bool)
    for chunk in chunk_slices(2 * max_edits + 1, _MAX_CELLS // 2):
        is_similar[chunk] = _banded_alignment(
            sequences, left[chunk], right[chunk], max_edits[chunk]
        )
    return is_similar


def link_tile(members: pa.StructArray, threshold: float) -> list[tuple[int, int]]:
    """Return edges connecting the components of similar members, within one block or across two blocks.

    A pair is aligned only in the pool that contains its first shared bucket.
    """
    blocks, components = (
        members.field(name).to_numpy() for name in ("block", "component")
    )
    sequences = unpack_sequences(members.field("words"))
    rows = np.flatnonzero(blocks == blocks.min())
    columns = np.flatnonzero(blocks == blocks.max())
    needs_check = (components[rows, None] != components[columns]) & (
        (rows[:, None] < columns) | (len(rows) < len(members))
    )
    if not needs_check.any():
        return []
    row_idx, col_idx = np.nonzero(
        needs_check & candidate_pair_mask(sequences, rows, columns, threshold)
    )
    left, right = rows[row_idx], columns[col_idx]
    in_pool = _is_first_shared_bucket(members, left, right)
    return link_components(
        sequences, components, left[in_pool], right[in_pool], threshold
    )


def link_components(
    sequences: Sequences,
    components: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Return the edges needed to merge all ``components`` connected by a similar pair.

    Pairs are aligned in batches, skipping those that an earlier batch has already connected.
    """
    components, edges = components.copy(), []
    pending = np.random.default_rng(0).permutation(len(left))
    while len(
        pending := pending[components[left[pending]] != components[right[pending]]]
    ):
        batch = pending[:_PAIRS_PER_BATCH]
        pending = pending[_PAIRS_PER_BATCH:]
        for pair in batch[are_similar(sequences, left[batch], right[batch], threshold)]:
            left_component = int(components[left[pair]])
            right_component = int(components[right[pair]])
            if left_component != right_component:
                edges.append((left_component, right_component))
                components[components == right_component] = left_component
    return edges


def candidate_pair_mask(
    sequences: Sequences, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix that is false only for pairs that can't meet the similarity threshold.

    Each word of one text that is missing from the other costs an edit, as does each word by which the other is
    longer. Words are counted in hash bins, where collisions can cause false positives but never false negatives.
    """
    lengths = np.diff(sequences.bounds)
    n_bins = int(min(6 * lengths.mean(), 4 * _MAX_CELLS / len(lengths))) + 1
    cell_idx = parent_indices(sequences.bounds) * n_bins + sequences.words % n_bins
    counts = (
        np.bincount(cell_idx, minlength=len(lengths) * n_bins)
        .reshape(-1, n_bins)
        .astype(np.float32)
    )
    present = np.sign(counts)
    max_matches = np.minimum(
        counts[rows] @ present[columns].T, present[rows] @ counts[columns].T
    )
    required_matches = (lengths - max_edit_distances(lengths, threshold)).astype(
        np.float32
    ) * np.float32(1 - 1e-5)
    return max_matches >= np.maximum(
        required_matches[rows, None], required_matches[columns]
    )


def _is_first_shared_bucket(
    members: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check that each pair of pool members shares a bucket and that the first shared one belongs to this pool."""
    pools = members.field("pools")
    pool_leaders, positions = pools.flatten().flatten()
    pool_idx = np.repeat(
        np.arange(len(positions)), positions.value_lengths().to_numpy()
    )
    rows = np.repeat(np.arange(len(members)), pools.value_lengths().to_numpy())[
        pool_idx
    ]
    columns = positions.flatten().to_numpy()
    leaders = np.full((len(members), columns.max() + 1), _NO_BUCKET)
    leaders[rows, columns] = pool_leaders.to_numpy()[pool_idx]
    current_leader = members.field("leader")[0].as_py()
    in_pool = np.zeros(len(left), bool)
    for chunk in chunk_slices(np.full(len(left), leaders.shape[1]), _MAX_CELLS):
        left_leaders = leaders[left[chunk]]
        right_leaders = leaders[right[chunk]]
        is_shared = (left_leaders == right_leaders) & (left_leaders != _NO_BUCKET)
        in_pool[chunk] = is_shared.any(axis=1) & (
            leaders[left[chunk], is_shared.argmax(axis=1)] == current_leader
        )
    return in_pool


def _banded_alignment(
    sequences: Sequences, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair is within ``max_edits`` using Ukkonen's banded alignment, vectorized over pairs.

    ``furthest[pair, diagonal]`` is the number of left-sequence words that can be consumed on that diagonal with the
    edits so far. The band contains the diagonals from which the final one is reachable with the remaining edits.
    """
    words, offsets = sequences
    lengths = np.diff(offsets)
    is_similar = np.zeros(len(left), bool)
    pairs = np.arange(len(left))
    furthest = np.zeros((len(left), 1), np.int64)
    for edits in count():
        left_idx = left[pairs, None]
        right_idx = right[pairs, None]
        remaining_edits = max_edits[pairs, None] - edits
        diagonals = np.arange(-edits, edits + 1)
        ends = np.minimum(lengths[left_idx], lengths[right_idx] - diagonals)
        gaps = np.abs(lengths[right_idx] - lengths[left_idx] - diagonals)
        in_band = (
            (gaps <= remaining_edits)
            & (ends >= np.maximum(-diagonals, 0))
            & (furthest >= 0)
        )
        furthest = np.where(in_band, np.minimum(furthest, ends), _OUT_OF_BAND)
        left_pos = offsets[left_idx] + furthest
        right_pos = offsets[right_idx] + furthest + diagonals
        furthest[in_band] += _common_prefix_lengths(
            words, left_pos[in_band], right_pos[in_band], (ends - furthest)[in_band]
        )

        is_aligned = ((gaps == 0) & (furthest == ends)).any(axis=1)
        is_similar[pairs[is_aligned]] = True
        is_active = ~is_aligned & in_band.any(axis=1)
        if not is_active.any():
            return is_similar
        pairs = pairs[is_active]
        padded = np.full((is_active.sum(), len(diagonals) + 4), _OUT_OF_BAND)
        padded[:, 2:-2] = furthest[is_active]
        furthest = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )


def _common_prefix_lengths(
    words: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count the consecutive matching words starting at each pair of positions, up to ``max_lengths``."""
    prefix_lengths = np.zeros(len(left_pos), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    active = active[words[left_pos[active]] == words[right_pos[active]]]
    n_compared, stride = 0, 8
    while len(active):
        offsets = np.arange(n_compared, n_compared + stride)
        left_words, right_words = (
            words.take(start[active, None] + offsets, mode="clip")
            for start in (left_pos, right_pos)
        )
        stop_mask = (left_words != right_words) | (offsets >= max_lengths[active, None])
        prefix_lengths[active] = n_compared + stop_mask.argmax(axis=1)
        active, n_compared = active[~stop_mask.any(axis=1)], n_compared + stride
        stride = min(4 * stride, _MAX_CELLS // (len(active) + 1) + 1)
    return prefix_lengths
