"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

Spark's multi-line CSV reader assigns a whole file to one task. Here, tasks read byte ranges as plain lines. Whether a
line starts a record depends on whether a quote is open before it, so each range is evaluated for both initial quote
states. A small lookup table of ranges then propagates the actual state from one range to the next.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions import csv_text
from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.operators.lookups import Lookup
from claimsift.scratch import materialize
from claimsift.sources.folders import FILE_NAME

_RANGE_KEY = ["file_name", "range_start"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class CsvRecords(NamedTuple):
    """``records`` has file_name, record_no (zero-based) and csv_record, excluding ``files`` flagged is_unclosed."""

    records: DataFrame
    files: DataFrame


def read_csv_records(spark: SparkSession, path) -> CsvRecords:
    """Read CSV records from a file or directory, with the same record boundaries as ``csv_text.split_records``."""
    lines = materialize(_number_within_ranges(_read_lines(spark, path)))
    range_lookup = Lookup.of(_compute_range_starts(lines))
    numbered_lines = with_columns(
        range_lookup.attach(lines, _RANGE_KEY, "inner", salt_by="line_id").filter(
            "NOT is_unclosed"
        ),
        record_no="records_before + records_so_far[first_state] - 1",
        starts_inside=_state_before_expr("first_state"),
    )
    numbered_lines = with_columns(
        numbered_lines, ends_inside="leads_to[starts_inside]"
    ).filter("starts_inside = 1 OR NOT is_blank")
    record_parts = with_columns(
        numbered_lines,
        part=r"IF(ends_inside = 0, regexp_replace(line, r'\r\z', ''), line)",
    )
    is_single_line = "starts_inside + ends_inside = 0"
    concat_expr = r"array_join(sort_array(collect_list(struct(range_start, line_id, part))).part, '\n')"
    multiline_records = (
        record_parts.filter(f"NOT {is_single_line}")
        .groupBy("file_name", "record_no")
        .agg(*aliased_columns(csv_record=concat_expr))
    )
    records = multiline_records.union(
        record_parts.filter(is_single_line).select("file_name", "record_no", "part")
    )
    return CsvRecords(
        records, range_lookup.entries.select("file_name", "is_unclosed").distinct()
    )


def _read_lines(spark: SparkSession, path) -> DataFrame:
    """Read lines. ``leads_to`` maps the quote state before a line to the state after it (1 = quoted, 0 = unquoted)."""
    lines = spark.read.text(str(path), lineSep="\n").selectExpr(
        f"{FILE_NAME} AS file_name",
        "_metadata.file_block_start AS range_start",
        "monotonically_increasing_id() AS line_id",
        "make_valid_utf8(value) AS line",
    )
    open_if_unquoted, open_if_quoted = map(
        csv_text.has_open_quote, ("line", """concat('"', line)""")
    )
    return with_columns(
        lines,
        leads_to=f"""IF(contains(line, '"'), array(int({open_if_unquoted}), int({open_if_quoted})), array(0, 1))""",
        is_blank=r"line IN ('', '\r')",
    )


def _with_cumulative_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Aggregate the window's preceding transitions, each of which keeps, toggles or unconditionally sets the state.

    ``swaps`` counts the toggles. ``base`` is the last state set plus the toggles before it, so those cancel modulo 2.
    """
    with_toggle_counts = with_columns(
        transitions,
        swaps=f"count_if(leads_to[0] > leads_to[1]) OVER ({window} {_PRECEDING_ROWS_FRAME})",
    )
    last_reset_expr = (
        "last(IF(leads_to[0] = leads_to[1], leads_to[0] + swaps, NULL), true)"
    )
    return with_columns(
        with_toggle_counts,
        base=f"{last_reset_expr} OVER ({window} {_PRECEDING_ROWS_FRAME})",
    )


def _state_before_expr(initial_state: str) -> str:
    """Return SQL for the state before a row of ``_with_cumulative_transitions``, given its window's initial state."""
    return f"int((coalesce(base, {initial_state}) + swaps) % 2)"


def _number_within_ranges(lines: DataFrame) -> DataFrame:
    window = "PARTITION BY file_name, range_start ORDER BY line_id"
    count_exprs = (
        f"count_if({_state_before_expr(initial_state)} = 0 AND NOT is_blank) OVER ({window})"
        for initial_state in "01"
    )
    return with_columns(
        _with_cumulative_transitions(lines, window),
        records_so_far=f"array({', '.join(count_exprs)})",
    )


def _compute_range_starts(lines: DataFrame) -> DataFrame:
    """Compute each range's initial quote state and record offset, and whether its file ends with an unclosed quote."""
    end_states_expr = f"array(leads_to[{_state_before_expr('0')}], leads_to[{_state_before_expr('1')}])"
    ranges = lines.groupBy(*_RANGE_KEY).agg(
        *aliased_columns(
            leads_to=f"max_by({end_states_expr}, line_id)",
            n_records="max(records_so_far)",
        )
    )
    window = "PARTITION BY file_name ORDER BY range_start"
    return with_columns(
        _with_cumulative_transitions(ranges, window),
        first_state=_state_before_expr("0"),
    ).select(
        *_RANGE_KEY,
        "first_state",
        *aliased_columns(
            records_before=f"coalesce(sum(n_records[first_state]) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0)",
            is_unclosed="max_by(leads_to[first_state], range_start) OVER (PARTITION BY file_name) = 1",
        ),
    )
