"""SQL expressions for formatting human-readable text and LLM prompts."""

from string import Formatter

from claimsift.functions.sql import comma_separated, literal


def render_template(template: str, **values: str) -> str:
    """Replace each ``{name}`` placeholder in ``template`` with its value, or N/A if the value is null.

    A placeholder with no matching keyword argument is treated as a column or struct field reference.
    """
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if name:
            parts.append(format_value(values.get(name, name)))
    return f"concat({comma_separated(parts)})"


def format_value(value: str, default: str = "N/A") -> str:
    """Cast the value to a string, using ``default`` if it is null."""
    return f"coalesce(string({value}), {literal(default)})"


def only_if(condition: str, text: str) -> str:
    """Return the text if the condition is true, otherwise null, which ``lines`` and ``join_paragraphs`` skip."""
    return f"IF({condition}, {text}, NULL)"


def lines(*parts: str) -> str:
    """Join strings or string arrays with newlines, skipping nulls."""
    return f"concat_ws('\\n', {comma_separated(parts)})"


def join_paragraphs(*parts: str) -> str:
    """Join strings or string arrays with blank lines, skipping nulls."""
    return f"concat_ws('\\n\\n', {comma_separated(parts)})"


def format_list(items: str) -> str:
    """Format a string array as "a, b", or "none" if it is null or empty."""
    return f"IF(array_size({items}) > 0, array_join({items}, ', '), 'none')"


def format_currency(amount: str) -> str:
    """Format an amount in dollars, e.g. $1,234.50."""
    return f"concat('$', format_number({amount}, 2))"


def format_decimal(number: str) -> str:
    """Format a number with 1 to 15 decimal places as needed, never in scientific notation."""
    return f"format_number({number}, '0.0##############')"


def format_percent(value: str, total: str = "100") -> str:
    """Format ``value`` as a percentage of ``total``, e.g. 41.0%, or N/A if ``total`` is not positive."""
    return format_value(
        f"IF({total} > 0, concat(format_number({value} / {total} * 100, '0.0'), '%'), NULL)"
    )
