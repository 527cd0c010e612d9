"""Strict parsing of untrusted JSON: malformed documents are rejected and mistyped values are treated as missing.

Spark's built-in parsers can't do this. ``from_json`` coerces any value to a string, accepts trailing content after the
closing brace and discards a whole array over one mistyped element; VARIANT corrupts non-ASCII text unless the JVM's
default charset is UTF-8. This step therefore runs in Python, one Arrow batch at a time, and returns typed columns.

A schema declares what to read. It is a ``FieldReader``, a dict of schemas (an object, read as a struct) or a list of
one schema (an array whose elements keep their positions; any non-array value reads as an empty array).
"""

import json
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MISSING = ...

# Far deeper than any schema reads, and well within the recursion limit of Python's parser.
_MAX_DEPTH_PER_PASS = 200
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


class FieldReader(NamedTuple):
    data_type: pa.DataType
    read: Callable


class _OversizedInt(str):
    """An integer literal that exceeds Python's digit limit for string-to-int conversion."""


def _read_string(value) -> str | None:
    if type(value) is not str:
        return None
    # JSON escapes can produce lone surrogates, which UTF-8 can't encode.
    return value if value.isascii() else value.encode(errors="replace").decode()


def _read_integer(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _read_number(value) -> float | None:
    return (
        float(value)
        if type(value) in (float, int) and abs(value) <= sys.float_info.max
        else None
    )


def _read_string_or_digits(value) -> str | None:
    return str(value) if type(value) in (int, _OversizedInt) else _read_string(value)


def _read_strings(value) -> list[str]:
    return (
        [_read_string(item) for item in value if type(item) is str]
        if type(value) is list
        else []
    )


def _read_any_value(value) -> tuple | None:
    return (
        None
        if value is _MISSING
        else (_read_string_or_digits(value), _read_number(value))
    )


STRING = FieldReader(pa.string(), _read_string)
INTEGER = FieldReader(pa.int64(), _read_integer)
NUMBER = FieldReader(pa.float64(), _read_number)
STRING_OR_DIGITS = FieldReader(pa.string(), _read_string_or_digits)
STRINGS = FieldReader(pa.list_(pa.string()), _read_strings)

# Null only when the key is absent, for fields whose default must not mask an invalid value.
ANY_VALUE = FieldReader(
    pa.struct({"text": pa.string(), "number": pa.float64()}), _read_any_value
)


def map_of(value_schema) -> FieldReader:
    """Return a reader that converts an object with arbitrary keys to a map."""
    data_type, read = _build_reader(value_schema)
    return FieldReader(
        pa.map_(pa.string(), data_type),
        lambda value: (
            {_read_string(key): read(item) for key, item in value.items()}
            if type(value) is dict
            else None
        ),
    )


def null_if_empty(schema) -> FieldReader:
    """Return a reader that treats an empty object as null."""
    data_type, read = _build_reader(schema)
    return FieldReader(data_type, lambda value: read(value or None))


def with_json_fields(
    df: DataFrame,
    candidate_exprs: Sequence[str],
    schema: Mapping,
    nan_as_null: bool = False,
) -> DataFrame:
    """Add one column per ``schema`` key, from the first of ``candidate_exprs`` that parses as a single JSON object.

    ``candidate_no`` is that candidate's zero-based index. If none parses, it is null and the object is read as empty.
    ``nan_as_null`` accepts the bare NaN that Python writers emit. For duplicate keys, the last value is used.
    """
    fields_type, read_fields = _build_reader(schema)
    result_type = pa.struct([pa.field("candidate_no", pa.int32()), *fields_type])

    @arrow_udf(from_arrow_type(result_type))
    def parse_json(*text_columns: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_constant=({"NaN": None} if nan_as_null else {}).__getitem__
        )
        parsed = (
            _parse_first_object(row, decoder)
            for row in zip(*(column.to_pylist() for column in text_columns))
        )
        return pa.array(
            [(candidate_no, *read_fields(value)) for candidate_no, value in parsed],
            result_type,
        )

    # Wrap the UDF in a generator so that filtering on the fields doesn't make Spark parse the text twice.
    return df.select("*", inline(array(parse_json(*map(expr, candidate_exprs)))))


def _parse_first_object(
    candidates: Sequence[str | None], decoder: json.JSONDecoder
) -> tuple[int | None, dict]:
    for candidate_no, text in enumerate(candidates):
        try:
            value = text and _decode(text, decoder)
        except (ValueError, KeyError):
            continue
        if type(value) is dict:
            return candidate_no, value
    return None, {}


def _decode(text: str, decoder: json.JSONDecoder):
    try:
        return decoder.decode(text)
    except json.JSONDecodeError:
        raise
    except RecursionError:
        return _decode(_prune_deep_values(text, decoder), decoder)
    except ValueError:
        # A parse_int hook is slow, so use it only for documents with oversized integers.
        return _decode(
            text,
            json.JSONDecoder(
                parse_constant=decoder.parse_constant, parse_int=_parse_int
            ),
        )


def _prune_deep_values(text: str, decoder: json.JSONDecoder) -> str:
    """Validate deeply nested values, innermost first, and replace each with an empty array."""
    fragment_stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth == _MAX_DEPTH_PER_PASS * len(fragment_stack):
                fragment_stack[-1].append(text[offset : token.start()])
                fragment_stack.append([])
                offset = token.start()
        elif token[0] in ("]", "}"):
            if depth > 0 and depth % _MAX_DEPTH_PER_PASS == 0:
                _decode(
                    "".join(fragment_stack.pop()) + text[offset : token.end()], decoder
                )
                fragment_stack[-1].append("[]")
                offset = token.end()
            depth -= 1
    if depth:
        raise json.JSONDecodeError("Unbalanced brackets", text, len(text))
    return "".join(fragment_stack[0]) + text[offset:]


def _parse_int(digits: str) -> int | _OversizedInt:
    return (
        int(digits)
        if len(digits) <= sys.get_int_max_str_digits()
        else _OversizedInt(digits)
    )


def _build_reader(schema) -> FieldReader:
    if isinstance(schema, FieldReader):
        return schema
    if isinstance(schema, list):
        item_type, read_item = _build_reader(schema[0])
        return FieldReader(
            pa.list_(item_type),
            lambda value: list(map(read_item, value)) if type(value) is list else [],
        )
    fields = [
        (key, *_build_reader(field_schema)) for key, field_schema in schema.items()
    ]

    def read_object(value) -> tuple | None:
        return (
            tuple([read(value.get(key, _MISSING)) for key, _, read in fields])
            if type(value) is dict
            else None
        )

    return FieldReader(
        pa.struct([(key, data_type) for key, data_type, _ in fields]), read_object
    )
