"""Exact quantiles for datasets of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts values in
log-scale histogram cells, each with a relative width of about 1%, and refines only the few cells that contain a
target rank. Duplicate values are aggregated before the shuffle, so neither hot groups nor hot values cause skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import comma_separated, literal
from claimsift.operators.lookups import MAX_HOT_KEYS, join_null_safe

CELLS_PER_DOUBLING = 64
REFINEMENT_FACTOR = 1024

# Fully sorting a group of this size adds at most a few megabytes to its task.
MAX_SORTED_ROWS = 100_000

# At this resolution the logarithm runs out of floating-point precision to distinguish values.
_FINEST_RESOLUTION = 2**46

# Geometric midpoint between a coarse cell and a single double: a factor of 2 ** 23 from each.
_FINE_RESOLUTION = 2**29


def _cell_index_expr(value: str, resolution: int = CELLS_PER_DOUBLING) -> str:
    """Build a cell index that is non-decreasing in ``value``. The offset relies on |log2| < 1,100 for doubles."""
    magnitude = (
        f"floor(log2(abs(double({value}))) * {resolution}) + {1100 * resolution}"
    )
    return f"CASE WHEN {value} > 0 THEN {magnitude} WHEN {value} < 0 THEN -({magnitude}) ELSE 0 END"


class _HistogramCell(NamedTuple):
    series: Hashable
    low: float
    high: float
    size: int
    first_rank: int = 0

    def holds(self, rank: int) -> bool:
        return self.first_rank <= rank < self.first_rank + self.size


class OrderStatistics:
    """Exact order statistics for a few series of finite numbers, given as rows of ``series`` and ``value``.

    Each pass collects a histogram of bounded size and narrows the search about 1,000x. This usually takes two
    passes and at most six. If the number of groups grows with the data, use ``compute_grouped_quantiles``.
    """

    def __init__(self, values: DataFrame):
        self._values = values.filter("value IS NOT NULL")
        self._cells: list[_HistogramCell] = []
        self.sizes: Counter = Counter()
        for cell in _collect_histogram(self._values, _cell_index_expr("value")):
            self._cells.append(cell._replace(first_rank=self.sizes[cell.series]))
            self.sizes[cell.series] += cell.size

    @classmethod
    def of_columns(cls, rows: DataFrame, columns: Iterable[str]) -> OrderStatistics:
        return cls(rows.unpivot([], list(columns), "series", "value"))

    def at(self, ranks: Iterable[tuple[Hashable, int]]) -> dict:
        """Return the value at each (series, rank). Ranks are 0-based, in ascending order of value."""
        target_cells = {
            (series, rank): next(
                cell
                for cell in self._cells
                if cell.series == series and cell.holds(rank)
            )
            for series, rank in ranks
        }
        resolution = CELLS_PER_DOUBLING
        while unresolved_cells := {
            cell for cell in target_cells.values() if cell.low < cell.high
        }:
            resolution *= REFINEMENT_FACTOR
            subcells_by_cell = self._split(unresolved_cells, resolution)
            target_cells = {
                (series, rank): next(
                    subcell
                    for subcell in subcells_by_cell.get(cell, [cell])
                    if subcell.holds(rank)
                )
                for (series, rank), cell in target_cells.items()
            }
        return {target: cell.low for target, cell in target_cells.items()}

    def quantiles(
        self, probabilities: Sequence[Fraction]
    ) -> dict[Hashable, list[float]]:
        """Return the quantiles of each non-empty series, linearly interpolated at position p * (n - 1)."""
        positions = {
            series: [p * (size - 1) for p in probabilities]
            for series, size in self.sizes.items()
        }
        values = self.at(
            (series, round_fn(position))
            for series in positions
            for position in positions[series]
            for round_fn in (floor, ceil)
        )

        def interpolate(series, position):
            lower = values[series, floor(position)]
            upper = values[series, ceil(position)]
            return lower + (upper - lower) * float(position % 1)

        return {
            series: [interpolate(series, position) for position in positions[series]]
            for series in positions
        }

    def _split(
        self, cells: set[_HistogramCell], resolution: int
    ) -> dict[_HistogramCell, list[_HistogramCell]]:
        conditions = []
        for series, series_cells in groupby(
            sorted(cells), key=lambda cell: cell.series
        ):
            ranges = (
                f"value >= {literal(cell.low)} AND value <= {literal(cell.high)}"
                for cell in series_cells
            )
            conditions.append(f"series = {literal(series)} AND ({' OR '.join(ranges)})")
        group_by_value = (
            resolution > _FINEST_RESOLUTION
            or max(cell.size for cell in cells) <= 4 * REFINEMENT_FACTOR
        )
        in_range_df = self._values.filter(" OR ".join(conditions))
        histogram = iter(
            _collect_histogram(
                in_range_df,
                "value" if group_by_value else _cell_index_expr("value", resolution),
            )
        )
        subcells_by_cell = {cell: [] for cell in sorted(cells)}
        for cell, subcells in subcells_by_cell.items():
            rank = cell.first_rank
            while cell.holds(rank):
                subcells.append(next(histogram)._replace(first_rank=rank))
                rank += subcells[-1].size
        return subcells_by_cell


def _collect_histogram(values: DataFrame, cell: str) -> list[_HistogramCell]:
    aggregates = aliased_columns(low="min(value)", high="max(value)", size="count(*)")
    cells_df = values.groupBy("series", *aliased_columns(cell=cell)).agg(*aggregates)
    return sorted(_HistogramCell(*row) for row in cells_df.drop("cell").collect())


def to_exact_fraction(number: float) -> Fraction:
    """Convert a float to a fraction via its decimal form, so 0.99 gives 99/100 rather than a binary approximation."""
    return Fraction(str(number))


def compute_grouped_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, Fraction],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles: one row per group with non-null values, one column per named probability.

    Supports any number of groups and treats null as a regular key. Cells that contain a target rank are split
    into finer cells, so a task processes at most a few million cells or distinct doubles.

    A histogram doesn't help a small group, which has about as many cells as values. Given ``sizes``, a materialized
    table of ``n_rows`` per group, only large groups use histograms; the others are shuffled once and sorted.
    """
    values_df = rows.filter(f"{value} IS NOT NULL").select(
        *keys, *aliased_columns(value=value)
    )
    rank_exprs = {
        name: f"(last_rank * {p.numerator} DIV {p.denominator})"
        for name, p in probabilities.items()
    }

    def quantile_expr(name: str, p: Fraction) -> str:
        lower = f"max(value) FILTER (WHERE first_rank <= {rank_exprs[name]})"
        upper = f"max(value) FILTER (WHERE first_rank <= {rank_exprs[name]} + 1)"
        return f"{lower} + ({upper} - {lower}) * (max(last_rank) * {p.numerator} % {p.denominator} / {p.denominator})"

    def aggregate_quantiles(ranked_df: DataFrame) -> DataFrame:
        return ranked_df.groupBy(*keys).agg(
            *aliased_columns(
                **{name: quantile_expr(name, p) for name, p in probabilities.items()}
            )
        )

    if sizes is None:
        return aggregate_quantiles(
            _rank_by_histogram(values_df, keys, rank_exprs.values())
        )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_groups_df = _find_large_groups(sizes, keys, n_partitions)
    join_condition = xxhash64(*keys) == col("key_hash")
    large_group_values_df = values_df.join(large_groups_df, join_condition, "left_semi")
    # Repartition explicitly, or Spark would coalesce these well-compressed partitions and give each task more to sort.
    small_group_values_df = values_df.join(
        large_groups_df, join_condition, "left_anti"
    ).repartition(n_partitions, *keys)
    large_group_quantiles_df = aggregate_quantiles(
        _rank_by_histogram(large_group_values_df, keys, rank_exprs.values())
    )
    return large_group_quantiles_df.union(
        aggregate_quantiles(_ranked_by_sorting(small_group_values_df, keys))
    )


def _find_large_groups(
    sizes: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Return the key_hash of each group larger than MAX_SORTED_ROWS or the average row count per partition.

    As with hot keys, only the hashes of the largest groups are kept, so that the broadcast size is bounded.
    """
    (total_rows,) = sizes.agg(
        *aliased_columns(all_rows="coalesce(sum(n_rows), 0)")
    ).first()
    large_groups_df = sizes.filter(
        f"n_rows > {min(MAX_SORTED_ROWS, total_rows // n_partitions)}"
    )
    sorted_df = large_groups_df.withColumn("key_hash", xxhash64(*keys)).orderBy(
        desc("n_rows"), "key_hash"
    )
    return broadcast(sorted_df.limit(MAX_HOT_KEYS).select("key_hash"))


def _ranked_by_sorting(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each group, adding every value's 0-based rank as first_rank and the group's maximum rank as last_rank."""
    window_spec = f"PARTITION BY {comma_separated(keys)} ORDER BY value"
    return with_columns(
        values,
        first_rank=f"row_number() OVER ({window_spec}) - 1",
        last_rank=f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) - 1",
    )


def _rank_by_histogram(
    values: DataFrame, keys: Sequence[str], rank_exprs: Iterable[str]
) -> DataFrame:
    """Return the distinct values around the target ranks, each with its first_rank and its group's last_rank."""
    counts_df = values.groupBy(*keys, "value").agg(*aliased_columns(n="count(*)"))
    counts_df = with_columns(
        counts_df,
        cell=_cell_index_expr("value"),
        fine_cell=_cell_index_expr("value", _FINE_RESOLUTION),
    )
    contains_rank_or_next = " OR ".join(
        f"{rank} + 1 BETWEEN first_rank AND first_rank + n" for rank in rank_exprs
    )

    def rank_within(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        offset_expr = f"sum(n) OVER (PARTITION BY {comma_separated(partition_by)} ORDER BY {order_by}) - n"
        return with_columns(df, first_rank=f"first_rank + {offset_expr}")

    def get_candidates(
        ranked_cells_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return join_null_safe(
            counts_df,
            ranked_cells_df.filter(contains_rank_or_next).drop("n"),
            join_keys,
        )

    cell_keys = [*keys, "cell"]
    fine_cell_keys = [*keys, "cell", "fine_cell"]
    count_agg = aliased_columns(n="sum(n)")
    last_rank_expr = f"sum(n) OVER (PARTITION BY {comma_separated(keys)}) - 1"
    cells_df = with_columns(
        counts_df.groupBy(*cell_keys).agg(*count_agg),
        first_rank="0",
        last_rank=last_rank_expr,
    )
    candidates_df = get_candidates(rank_within(cells_df, keys, "cell"), cell_keys)
    fine_cells_df = candidates_df.groupBy(
        *fine_cell_keys, "first_rank", "last_rank"
    ).agg(*count_agg)
    return rank_within(
        get_candidates(
            rank_within(fine_cells_df, cell_keys, "fine_cell"), fine_cell_keys
        ),
        fine_cell_keys,
        "value",
    )
