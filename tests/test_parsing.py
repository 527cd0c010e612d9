"""Tests that number, ID, date and CSV parsing matches the standard library on random and edge-case text."""

import random

import pytest

from claimsift.functions import csv_text
from claimsift.functions.frames import create_small_dataframe
from claimsift.functions.parsing import parse_date, parse_id, parse_number
from claimsift.functions.sql import literal
from claimsift.sources.strict_json import (
    INTEGER,
    NUMBER,
    STRING,
    map_of,
    with_json_fields,
)
from tests import plain_python

EDGE_CASES = [
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9007199254740993.0",
        "1e18",
        "1e19",
    ),
    *(
        "1.0000000000000000000000000000000000000001",
        "1e-400",
        "0e999",
        "1500e-2",
        "1550e-2",
        "1e308",
        "1e309",
        "inf",
    ),
    *(
        "29-2-2024",
        "29-2-2100",
        "31-4-2026",
        "1-1-0001",
        "1-1-0000",
        "31-12-9999",
        "10-10-1582",
    ),
    *(" 1-1-2026", "0-1-2026"),
]


def generate_random_texts(tokens: list[str], count: int, max_tokens: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def evaluate(spark, expression: str, texts: list) -> list:
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(texts), "text string")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_number, plain_python.to_number),
        (parse_id, plain_python.to_id),
        (parse_date, plain_python.to_date),
    ],
)
def test_text_is_parsed_strictly(spark, parse, expected):
    texts = [
        None,
        *EDGE_CASES,
        *generate_random_texts([*"0012.e+-- d\n", "1-2-", "2026"], 5000, 6),
    ]
    assert dict(zip(texts, evaluate(spark, parse("text"), texts))) == {
        text: expected(text) for text in texts
    }


def test_csv_splitting_matches_csv_module(spark):
    texts = generate_random_texts(
        ["a", " ", ",", ",", '"', '"', "\n", "\r\n", "\\"], 5000, 12
    )
    records_expr = csv_text.split_records("text")
    has_open_quote = csv_text.has_open_quote(f"try_element_at({records_expr}, -1)")
    fields_expr = f"IF({has_open_quote}, NULL, transform({records_expr}, line -> {csv_text.split_fields('line')}))"
    assert dict(zip(texts, evaluate(spark, fields_expr, texts))) == {
        text: plain_python.parse_csv_records(text) for text in texts
    }


def test_sql_literals_round_trip(spark):
    values = [
        'it\'s \\ "odd"\n',
        0.1 + 0.2,
        -1e-320,
        2**63 - 1,
        None,
        ["a", "b"],
        {"key": 1.5},
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_unrepresentable_json_values_become_null(spark):
    text = f'{{"whole": {2**63}, "amount": {10**400}, "note": "caf\\u00e9 \\ud800", "counts": {{"a": 1, "b": true}}}}'
    schema = {
        "whole": INTEGER,
        "amount": NUMBER,
        "note": STRING,
        "counts": map_of(INTEGER),
        "list": [STRING],
    }
    row = (
        with_json_fields(
            create_small_dataframe(spark, [[text]], "text string"),
            ["'[]'", "text"],
            schema,
        )
        .drop("text")
        .first()
    )
    assert list(row) == [1, None, None, "café ?", {"a": 1, "b": None}, []]


def test_json_is_validated_at_any_nesting_depth(spark):
    def make_nested_json(inner: str) -> str:
        return (
            '{"deep": '
            + '[1, {"]\\"": ' * 30_000
            + inner
            + "}, []]" * 30_000
            + ', "note": "after"}'
        )

    valid = [
        make_nested_json("null"),
        make_nested_json("9" * 5000),
        f'{{"long": {"9" * 5000}, {make_nested_json("0")[1:]}',
    ]
    # Deliberately malformed: invalid inner values, truncated documents and trailing characters.
    invalid = [
        *map(make_nested_json, ("[1,]", "NaN", "[}", '"')),
        make_nested_json("0")[:-1],
        make_nested_json("0")[:-9000],
        make_nested_json("0") + "][",
    ]
    texts_df = create_small_dataframe(
        spark, enumerate(valid + invalid), "number int, text string"
    )
    notes = (
        with_json_fields(texts_df, ["text"], {"note": STRING})
        .select("number", "note")
        .collect()
    )
    assert [note for _, note in sorted(notes)] == ["after"] * len(valid) + [None] * len(
        invalid
    )
