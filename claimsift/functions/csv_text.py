"""SQL expressions for parsing CSV content stored in a string column.

Spark's CSV reader can't number rows, apply a separate header to each file, or detect unterminated quotes,
and landing-folder ingestion needs all three. Records end in LF or CRLF. A quote opens a quoted field only at
the start of a field; elsewhere it is a literal character, as are backslashes. All regex quantifiers are
possessive, so matching runs in linear time without growing the stack, regardless of field length.
"""

from claimsift.functions.sql import is_in

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Field values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^"\r\n]++|(?<=[^,\n])"|\r(?!\n)'
_RECORD = rf'(?:{_PLAIN_TEXT}|"{_QUOTED_CONTENT}"?+)++'
_CLOSED_RECORD = rf'\A(?:{_PLAIN_TEXT}|"{_QUOTED_CONTENT}")++\z'
_FIELD_AND_COMMA = rf'((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'


def split_records(text: str) -> str:
    """Split CSV text into records, skipping empty lines. An unterminated quote consumes the rest of the file."""
    body = f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
    return f"regexp_extract_all({body}, r'{_RECORD}', 0)"


def has_open_quote(csv_record: str) -> str:
    return f"NOT {csv_record} RLIKE r'{_CLOSED_RECORD}'"


def count_fields(csv_record: str) -> str:
    return f"""IF(contains({csv_record}, '"'),
        size({_fields_with_quotes(csv_record)}),
        octet_length({csv_record}) - octet_length(replace({csv_record}, ',', '')) + 1)"""


def split_fields(csv_record: str) -> str:
    """Split a CSV record into an array of unquoted fields."""
    unquoted = f"""concat(
        replace(regexp_extract(field, r'{_QUOTED_FIELD}', 1), '""', '"'),
        regexp_extract(field, r'{_QUOTED_FIELD}', 2))"""
    return f"""IF(contains({csv_record}, '"'),
        transform({_fields_with_quotes(csv_record)}, field -> IF(startswith(field, '"'), {unquoted}, field)),
        split({csv_record}, ','))"""


def null_if_marker(field: str) -> str:
    is_short = f"octet_length({field}) <= {max(map(len, NULL_MARKERS))}"
    return f"IF({is_short} AND {is_in(field, NULL_MARKERS)}, NULL, {field})"


def _fields_with_quotes(csv_record: str) -> str:
    return f"regexp_extract_all(concat({csv_record}, ','), r'{_FIELD_AND_COMMA}', 1)"
