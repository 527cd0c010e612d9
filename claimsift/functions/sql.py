"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def literal(value) -> str:
    """Render None, a string, number or date, or a list or dict of them, as a SQL literal without precision loss."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE'{value}'"
    if isinstance(value, Mapping):
        return f"map({comma_separated(f'{literal(key)}, {literal(item)}' for key, item in value.items())})"
    if isinstance(value, (list, tuple)):
        return f"array({comma_separated(map(literal, value))})"
    return str(value)


def named_struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"named_struct({comma_separated(f'{literal(name)}, {value}' for name, value in fields.items())})"


def is_in(expression: str, values: Iterable) -> str:
    literals = comma_separated(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def map_lookup(expression: str, mapping: Mapping, default=None) -> str:
    """Look up the value of ``expression`` in ``mapping``, falling back to ``default``."""
    if not mapping:
        return literal(default)
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(default)} END"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, otherwise 0. The result is never null."""
    return f"IF({condition}, 1, 0)"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving order."""
    items = comma_separated(
        f"IF({condition}, {literal(name)}, '')"
        for name, condition in conditions.items()
    )
    return f"array_remove(array({items}), '')"
