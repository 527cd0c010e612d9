"""Byte-level BPE on padded matrices: each iteration merges the leftmost lowest-ranked pair in every row."""

import heapq
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsift.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    list_lengths,
    concat_ranges,
)
from claimsift.llm.kernels.hash_table import HashTable
from claimsift.llm.kernels.pieces import pretokenize

NO_MERGE = np.iinfo(np.int32).max

# Pieces are padded to the smallest bucket width that fits. Matrix merging is quadratic in the width, so the rare
# longer pieces fall back to an equivalent heap-based merge.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


class PairRanks:
    """Lookup table from a pair of adjacent token ids to the merged token's id, which is also its rank."""

    def __init__(self, ids: dict[bytes, int]):
        merges = [
            (ids[token[:split]], ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        self._ranks = HashTable(left << 32 | right, ranks, missing=NO_MERGE)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if it cannot be merged."""
        return self._ranks[left.astype(np.int64) << 32 | right]


class Codec:
    """BPE encoder and decoder whose token ids are merge ranks. ``tokens[id]`` is None for unused ids."""

    def __init__(self, tokens: Sequence[bytes | None], pattern: str):
        ids = {token: rank for rank, token in enumerate(tokens) if token is not None}
        self._pattern = pattern
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pair_ranks = PairRanks(ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. Pieces are deduplicated across the batch before merging."""
        pieces = pretokenize(
            (text.decode(errors="replace") for text in texts.to_pylist()), self._pattern
        )
        dict_array = pa.array(
            list(chain.from_iterable(pieces)), pa.large_string()
        ).dictionary_encode()
        ids = self._encode_pieces(dict_array.dictionary.cast(pa.large_binary())).take(
            dict_array.indices
        )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, pieces)))],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. A null list yields empty bytes; one with a null or unknown id yields null."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = to_list_array(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)),
            lengths_to_offsets(list_lengths(ids)),
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece by mapping its bytes to ids, then overwriting a prefix of them with the merged ids."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        ids[starts[is_token]], lengths[is_token] = vocab_ids[is_token], 1
        buckets = np.where(lengths > 1, np.searchsorted(BUCKET_WIDTHS, lengths), -1)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            if len(members := np.flatnonzero(buckets == bucket)):
                matrix = ids.take(starts[members, None] + np.arange(width), mode="clip")
                merged, lengths[members] = merge_rows(
                    matrix, lengths[members], self._pair_ranks
                )
                ids[concat_ranges(starts[members], lengths[members])] = merged
        if len(long_indices := np.flatnonzero(buckets == len(BUCKET_WIDTHS))):
            ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            for index in long_indices:
                merged = merge_long_piece(pieces[index].as_py(), ranks)
                ids[starts[index] : starts[index] + len(merged)], lengths[index] = (
                    merged,
                    len(merged),
                )
        return to_list_array(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


def merge_rows(
    matrix: np.ndarray, lengths: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to the first ``lengths`` ids of each row. Return the flattened ids and new row lengths.

    ``ranks[row, i]`` is the rank of the pair at ``i`` and ``i + 1``. Each iteration outputs the rows with no
    mergeable pair, compacts the rest, and recomputes only the two ranks adjacent to each merge.
    """
    result = np.empty_like(matrix)
    final_lengths = np.empty_like(lengths)
    row_ids = np.arange(len(matrix))
    ranks = np.full(matrix.shape, NO_MERGE, np.int32)
    pair_indices = np.flatnonzero(np.arange(matrix.shape[1]) < lengths[:, None] - 1)
    ranks.put(
        pair_indices,
        pair_ranks(matrix.take(pair_indices), matrix.take(pair_indices + 1)),
    )
    while len(matrix):
        rows, width = np.arange(len(matrix)), matrix.shape[1]
        merge_cols = ranks.argmin(axis=1)
        merged = ranks[rows, merge_cols]
        active = merged != NO_MERGE
        done = np.flatnonzero(~active)
        result[row_ids[done], :width], final_lengths[row_ids[done]] = (
            matrix[done],
            lengths[done],
        )

        keep_mask = (np.arange(width) != merge_cols[:, None] + 1) & active[:, None]
        row_ids, merge_cols, merged, lengths = (
            row_ids[active],
            merge_cols[active],
            merged[active],
            lengths[active] - 1,
        )
        matrix, ranks = (
            values[keep_mask].reshape(len(row_ids), width - 1)
            for values in (matrix, ranks)
        )
        flat_indices = np.arange(len(row_ids)) * (width - 1) + merge_cols
        matrix.put(flat_indices, merged)
        ranks.put(flat_indices, NO_MERGE)
        pair_indices = np.concatenate(
            [flat_indices[merge_cols > 0] - 1, flat_indices[merge_cols < lengths - 1]]
        )
        ranks.put(
            pair_indices,
            pair_ranks(matrix.take(pair_indices), matrix.take(pair_indices + 1)),
        )
    return result[np.arange(result.shape[1]) < final_lengths[:, None]], final_lengths


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge one piece like ``merge_rows`` in O(n log n), using a heap and a linked list keyed by byte offset."""
    size = len(piece)
    token_ends = dict(zip(range(size), range(1, size + 1)))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if (
            start >= 0
            and (end := token_ends.get(token_ends[start]))
            and (rank := ranks.get(piece[start:end])) is not None
        ):
            heapq.heappush(heap, (rank, start, end))

    for position in range(size):
        push_pair(position)
    while heap:
        _, start, end = heapq.heappop(heap)
        if start in token_ends and token_ends.get(token_ends[start]) == end:
            del token_ends[token_ends[start]]
            token_ends[start], prev_starts[end] = end, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[piece[start:end]] for start, end in token_ends.items()]
