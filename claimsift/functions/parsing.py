"""Strict parsing of billing strings into numbers, IDs and dates. Invalid values become null.

Spark's casts alone are too lenient: they accept ``120d``, ``NaN`` and hexadecimal floats as numbers.
"""

NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
DATE_PATTERN = r"\A\d{1,2}-\d{1,2}-(?!0000)\d{4}\z"


def is_finite(number: str) -> str:
    """Check that a number is finite: false for infinities and NaN (which Spark sorts above them), null for null."""
    return f"abs(double({number})) < double('inf')"


def finite_or_null(number: str) -> str:
    """Replace non-finite values with null. Modulo infinity maps only those to NaN and evaluates the input once."""
    return f"nanvl(double({number}) % double('inf'), NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def as_number(column: str, data_type: str) -> str:
    """Convert a string or numeric column to a finite double, or null."""
    return parse_number(column) if data_type == "string" else finite_or_null(column)


def parse_id(text: str) -> str:
    """Parse a 64-bit integer in integer, decimal or scientific notation (``17``, ``17.0``, ``1.7e1``).

    IDs are not cast to double, which would make adjacent IDs above 2^53 collide. A value is an integer if its
    exponent plus its number of trailing zeros is at least its number of decimal places.
    """
    digits = f"replace(regexp_extract({text}, r'[\\d.]++', 0), '.', '')"
    significant_digits = f"trim(TRAILING '0' FROM {digits})"
    decimal_places = f"length(regexp_extract({text}, r'\\.(\\d++)', 1))"
    exponent = f"coalesce(try_cast(regexp_extract({text}, r'[eE]([+-]?\\d++)', 1) AS DOUBLE), 0)"
    return f"""CASE
        WHEN {text} RLIKE r'\\A\\d++\\z' THEN try_cast({text} AS BIGINT)
        WHEN NOT {text} RLIKE r'{NUMBER_PATTERN}' THEN NULL
        WHEN {significant_digits} = '' THEN 0
        WHEN {exponent} + length({digits}) - length({significant_digits}) >= {decimal_places}
            THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def parse_date(text: str) -> str:
    """Parse a valid calendar date in d-M-yyyy format. Anything else becomes null."""
    day = f"substring_index({text}, '-', 1)"
    month = f"substring_index(substring_index({text}, '-', 2), '-', -1)"
    year = f"substring_index({text}, '-', -1)"
    return f"IF({text} RLIKE r'{DATE_PATTERN}', try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE), NULL)"
