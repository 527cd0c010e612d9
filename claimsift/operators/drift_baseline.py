"""The drift baseline: training data distributions and the bins used to compare batches against them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.parsing import as_number
from claimsift.functions.sql import map_lookup, comma_separated, literal
from claimsift.operators import sketches
from claimsift.operators.divergence import (
    COLUMN_TYPE,
    DECIMALS,
    IS_NUMERIC,
    N_BINS,
    compute_drift_scores,
)
from claimsift.operators.profiling import value_counts
from claimsift.operators.quantiles import OrderStatistics, compute_grouped_quantiles
from claimsift.operators.sampling import sample_key_expr, sample_cutoff_expr
from claimsift.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS

MONITORED_COLUMNS = (*MEASURE_COLUMNS, *CATEGORY_COLUMNS)
DECILES = [Fraction(edge_no, N_BINS) for edge_no in range(N_BINS + 1)]


@dataclass(frozen=True)
class Baseline:
    """Bin counts of the training data, and bin edges for each numeric column with non-null values."""

    counts: DataFrame
    edges: Mapping[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame) -> Baseline:
        """Fit a baseline on the exact deciles of ``df``. The counts are lazy, so save the baseline before repeated use."""
        numeric_df = cast_numeric_columns(df)
        deciles = OrderStatistics.of_columns(numeric_df, MEASURE_COLUMNS).quantiles(
            DECILES
        )
        edges = {
            column: [round(edge, DECIMALS) for edge in values]
            for column, values in deciles.items()
        }
        return cls(count_bins(with_bins(numeric_df, _edge_literals(edges))), edges)

    @classmethod
    def from_table(cls, df: DataFrame) -> Baseline:
        edges_df = df.filter(f"{IS_NUMERIC} AND bin IS NOT NULL").select(
            "column_name", "bin_edges"
        )
        return cls(df.drop("bin_edges"), dict(edges_df.collect()))

    def to_table(self) -> DataFrame:
        """Combine counts and edges into one DataFrame so they can be saved in a single write."""
        return with_columns(
            self.counts,
            bin_edges=f"CAST({map_lookup('column_name', self.edges, [])} AS ARRAY<DOUBLE>)",
        )

    def binned(self, df: DataFrame) -> DataFrame:
        """Replace each numeric column of a batch or streaming DataFrame with its bin index."""
        return with_bins(cast_numeric_columns(df), _edge_literals(self.edges))

    def check(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute drift for every monitored column in each group of ``df``; see ``compute_drift_scores``."""
        return compute_drift_scores(
            count_bins(self.binned(df), keys), self.counts, keys
        )

    def describe(self) -> DataFrame:
        """Return one row per monitored column, with its edges or categories and their counts as arrays."""
        summary_df = (
            self.to_table()
            .groupBy("column_name", "bin_edges")
            .agg(
                *aliased_columns(
                    reference_rows="sum(n_rows)",
                    n_values="sum(IF(bin IS NULL, 0, n_rows))",
                    bins="sort_array(collect_list(struct(bin, n_rows)) FILTER (WHERE bin IS NOT NULL))",
                )
            )
        )
        decile_counts = f"transform(sequence(0, {N_BINS - 1}), n -> coalesce(map_from_entries(bins)[string(n)], 0))"
        return summary_df.select(
            "column_name",
            *aliased_columns(col_type=COLUMN_TYPE),
            "reference_rows",
            "n_values",
            "bin_edges",
            *aliased_columns(
                categories=f"IF({IS_NUMERIC}, array(), bins.bin)",
                bin_counts=f"IF(size(bin_edges) > 0, {decile_counts}, bins.n_rows)",
            ),
        )


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the numeric columns, whether strings or already typed, to finite doubles or null."""
    dtypes = dict(df.dtypes)
    return with_columns(
        df, **{column: as_number(column, dtypes[column]) for column in MEASURE_COLUMNS}
    )


def bin_index_expr(value: str, edges: str) -> str:
    """Build SQL for the bin index: the number of inner edges <= ``value``. Unlike ``Bucketizer``, allows duplicate edges."""
    last_bin = N_BINS - 1
    when_clauses = " ".join(
        f"WHEN {value} < {edges}[{bin_no + 1}] THEN '{bin_no}'"
        for bin_no in range(last_bin)
    )
    return (
        f"CASE {when_clauses} WHEN {value} >= {edges}[{last_bin}] THEN '{last_bin}' END"
    )


def with_bins(numeric_df: DataFrame, edge_exprs: Mapping[str, str]) -> DataFrame:
    """Replace each numeric column with its bin index. ``edge_exprs`` maps each column to a SQL array of edges."""
    return with_columns(
        numeric_df,
        **{column: bin_index_expr(column, edge_exprs[column]) for column in edge_exprs},
    )


def count_bins(
    binned_df: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Count rows per group, column and bin in a single pass."""
    return value_counts(binned_df, columns, keys).withColumnRenamed("category", "bin")


def compute_edges_by_stratum(
    numeric_df: DataFrame, stratum: str, edge_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per stratum, with an array of decile edges for each numeric column."""
    map_entries = comma_separated(f"'{column}', {column}" for column in edge_columns)
    values_df = numeric_df.selectExpr(
        stratum, f"explode(map({map_entries})) AS (column_name, value)"
    )
    edge_names = {f"edge_{edge_no}": decile for edge_no, decile in enumerate(DECILES)}
    deciles_df = compute_grouped_quantiles(
        values_df, [stratum, "column_name"], "value", edge_names
    )
    edges_expr = (
        f"array({comma_separated(f'round({name}, {DECIMALS})' for name in edge_names)})"
    )
    pivot_exprs = {
        name: f"max(edges) FILTER (WHERE column_name = '{column}')"
        for column, name in edge_columns.items()
    }
    return (
        with_columns(deciles_df, edges=edges_expr)
        .groupBy(stratum)
        .agg(*aliased_columns(**pivot_exprs))
    )


def estimate_edges(df: DataFrame) -> DataFrame:
    """Estimate each numeric column's decile edges with a sketch. Takes one pass, whereas exact edges take two or more."""
    values_df = cast_numeric_columns(df).unpivot(
        [], list(MEASURE_COLUMNS), "column_name", "value"
    )
    edges_expr = f"array({comma_separated(sketches.approx_quantile_expr(float(decile)) for decile in DECILES)})"
    sketches_df = sketches.sketch_values(values_df, ["column_name"])
    edges_df = sketches_df.selectExpr(
        "*", f"posexplode({edges_expr}) AS (edge_no, edge)"
    )
    return edges_df.select("column_name", "edge_no", "n_values", "edge")


def sample_baseline(
    df: DataFrame, sample_size: int = 2000, seed: int = 42
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` non-null values per numeric column, or all of them if there are fewer."""
    numeric_df = cast_numeric_columns(df)
    population_sizes = (
        numeric_df.agg(
            *aliased_columns(
                **{column: f"count({column})" for column in MEASURE_COLUMNS}
            )
        )
        .first()
        .asDict()
    )
    values_df = numeric_df.unpivot(
        "record_id", list(MEASURE_COLUMNS), "column_name", "sample_value"
    )
    candidates_df = with_columns(
        values_df, lot=sample_key_expr(seed, "column_name")
    ).filter(
        f"lot < {sample_cutoff_expr('column_name', population_sizes, sample_size)} AND sample_value IS NOT NULL"
    )
    ranked_df = with_columns(
        candidates_df,
        place="row_number() OVER (PARTITION BY column_name ORDER BY lot, record_id)",
    )
    return ranked_df.filter(f"place <= {sample_size}").select(
        "column_name",
        *aliased_columns(
            draw_no="row_number() OVER (PARTITION BY column_name ORDER BY record_id)",
            population_rows=f"bigint({map_lookup('column_name', population_sizes)})",
        ),
        "record_id",
        "sample_value",
    )


def _edge_literals(edges: Mapping[str, list[float]]) -> dict[str, str]:
    return {
        column: f"CAST({literal(edges.get(column))} AS ARRAY<DOUBLE>)"
        for column in MEASURE_COLUMNS
    }
