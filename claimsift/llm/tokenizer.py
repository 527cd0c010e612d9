"""Byte-level BPE encoding and decoding as column functions. Neither requires a shuffle."""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from claimsift.errors import InvalidInputError
from claimsift.llm.kernels.arrays import (
    CHUNK_BYTES,
    byte_lengths,
    list_lengths,
    chunk_slices,
)
from claimsift.llm.kernels.byte_pairs import Codec
from claimsift.llm.rows import text_bytes

# Pre-tokenization pattern used to train the common 50,000-token byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_CHUNK = CHUNK_BYTES // 4


class BytePairTokenizer:
    """Byte-level BPE tokenizer whose vocabulary maps each token's bytes to its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidInputError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._codec = Codec(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pattern,
        )

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as an ``array<int>`` of token ids, without truncation.

        Each match of the split pattern is encoded independently, with no special-token handling. Matches are
        bucketed by length into padded matrices, and each iteration merges the leftmost lowest-ranked pair in every
        row.

        Null or empty text gives an empty array, and invalid UTF-8 is read as U+FFFD. There is no limit on text or word
        length. Every row is encoded, including duplicates, and no other column is read or modified.
        """
        codec = self._codec

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in chunk_slices(byte_lengths(texts)):
                    yield codec.encode(texts[chunk])

        return encode_texts(text_bytes(text_col))

    def decode(self, token_ids_col: str = "token_ids") -> Column:
        """Decode a column of token ids to bytes. Cast the result to string to get the text.

        A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
        """
        codec = self._codec

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for chunk in chunk_slices(list_lengths(ids), _IDS_PER_CHUNK):
                    yield codec.decode(ids[chunk])

        return decode_ids(token_ids_col)
