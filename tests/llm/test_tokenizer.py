import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from claimsift.errors import InvalidInputError
from claimsift.llm.jobs import RANK_FILE, load_tokenizer
from claimsift.llm.tokenizer import SPLIT_PATTERN, BytePairTokenizer
from tests.llm.corpus import make_document, generate_words, generate_prose, table
from tests.support import collect_rows

EDGE_CASE_CHARS = "ab 'sl \n\t\r\x00\x0b\x1c\x1f\x85\xa0 　﻿1²Ⅷ٣éß́漢🙂.-=<|>"
TEXTS = [
    None,
    "",
    "twice",
    "twice",
    "It's  <|endoftext|> we'll   \n\n see ",
    generate_prose(200_000, "long"),
    "a" * 20_001,
    " " * 700 + "=" * 1023 + "\n" * 1025,
    "".join(generate_words(3000, "one word")),
    *(
        "".join(random.Random(seed).choices(EDGE_CASE_CHARS, k=seed))
        for seed in range(300)
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def other():
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, other):
    encoded_df = table(spark, [make_document(None, text) for text in TEXTS]).withColumn(
        "token_ids", tokenizer.encode()
    )
    rows = collect_rows(encoded_df.withColumn("decoded", tokenizer.decode()))
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["token_ids"] == other.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_pretokenization_matches_tiktoken_for_every_code_point(spark, tokenizer, other):
    # The "'s" suffix is one token after a letter or digit, and two after any other symbol.
    words = [
        f"{chr(code_point)}'s"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    docs_df = table(
        spark,
        [
            make_document(None, " ".join(words[start : start + 4096]))
            for start in range(0, len(words), 4096)
        ],
    )
    texts, token_ids = docs_df.select("text", tokenizer.encode()).toArrow().columns
    for text, ids in zip(texts.to_pylist(), token_ids):
        assert np.array_equal(
            ids.values, other.encode_ordinary(text)
        ), f"from U+{ord(text[0]):X} on"


def test_leftmost_pair_merges_first_on_rank_tie(spark):
    small_tokenizer = BytePairTokenizer(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 300, b"ab": 299}
    )
    encoded_df = table(
        spark, [make_document(1, "aaa"), make_document(2, "aab")]
    ).select("doc_id", small_tokenizer.encode())
    assert dict(encoded_df.collect()) == {1: [300, 97], 2: [97, 299]}


def test_unknown_ids_decode_to_null(spark, tokenizer):
    cases = [None, [], [64], [64, 10**6], [-1], [None]]
    ids_df = table(
        spark,
        [{"case": i, "token_ids": ids} for i, ids in enumerate(cases)],
        "case int, token_ids array<int>",
    )
    decoded = [
        text for _, text in sorted(ids_df.select("case", tokenizer.decode()).collect())
    ]
    assert decoded == [b"", b"", b"a", None, None, None]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert table(spark, []).select(tokenizer.encode()).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(InvalidInputError, match="256 bytes"):
        BytePairTokenizer({b"a": 0})
