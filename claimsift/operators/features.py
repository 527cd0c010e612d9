"""Encoding of billing rows as numeric features for the anomaly model. Features are not scaled."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.parsing import is_finite
from claimsift.functions.sql import (
    map_lookup,
    flag,
    is_in,
    literal,
    matching_condition_names,
)
from claimsift.operators.lookups import Lookup
from claimsift.operators.profiling import value_counts, value_frequencies
from claimsift.parallel import run_concurrently
from claimsift.schema import ALLOWED_VALUES, CHARGE, PAYMENT, require_columns

NUMERIC_FEATURES = ("age", PAYMENT, CHARGE)
FREQUENCY_COLUMNS = ("department", "diagnosis", "visit_reason")

# The value encoded as 1 for each binary column.
BINARY_POSITIVE_VALUES = {
    "is_emergency": "Yes",
    "visit_type": "Inpatient",
    "gender": "Male",
}

# Maps each feature to its source billing column, in model input order.
FEATURE_SOURCES = {
    **{column: column for column in (*NUMERIC_FEATURES, *BINARY_POSITIVE_VALUES)},
    **{f"{column}_freq": column for column in FREQUENCY_COLUMNS},
    **{
        f"claim_status_{status.lower()}": "claim_status"
        for status in sorted(ALLOWED_VALUES["claim_status"])
    },
}
OPTIONAL_COLUMNS = ("claim_status", "visit_type", "gender")

FEATURES = tuple(FEATURE_SOURCES)
CORE_FEATURES = tuple(
    name for name, source in FEATURE_SOURCES.items() if source not in OPTIONAL_COLUMNS
)

STATUS_FLAGS = {
    f"claim_status_{status.lower()}": flag(f"claim_status = '{status}'")
    for status in ALLOWED_VALUES["claim_status"]
}


def get_source_columns(features: Sequence[str]) -> list[str]:
    """Return the distinct billing columns that the given features are derived from."""
    return list(dict.fromkeys(FEATURE_SOURCES[feature] for feature in features))


def split_encodable(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into encodable rows and rejected rows, adding a ``reasons`` column to the latter.

    Encodable rows have finite numeric values and known binary values. Unknown categories and statuses are allowed.
    """
    require_columns(df, get_source_columns(features))
    failure_conditions = {
        **{
            f"{column}_not_finite": f"({is_finite(column)}) IS NOT TRUE"
            for column in NUMERIC_FEATURES
        },
        **{
            f"{column}_unknown": _is_unknown(column)
            for column in BINARY_POSITIVE_VALUES
            if column in features
        },
    }
    is_invalid = " OR ".join(failure_conditions.values())
    return df.filter(f"NOT ({is_invalid})"), with_columns(
        df.filter(is_invalid), reasons=matching_condition_names(failure_conditions)
    )


def fit_frequencies(df: DataFrame) -> DataFrame:
    """Fit the frequency encoding: n_rows, ``freq`` and fallback_freq (for unseen values) per column_name and category."""
    frequencies_df = value_frequencies(df, FREQUENCY_COLUMNS)
    return frequencies_df.withColumnsRenamed(
        {"share": "freq", "smallest_share": "fallback_freq"}
    )


def get_fallback_frequencies(frequencies_df: DataFrame) -> dict[str, float]:
    """Return each column's minimum frequency, used to encode null and unseen values as rare."""
    min_freq_df = (
        frequencies_df.filter(is_in("column_name", FREQUENCY_COLUMNS))
        .groupBy("column_name")
        .agg(F.min("freq"))
    )
    return dict(min_freq_df.collect())


@dataclass(frozen=True)
class Encoder:
    """Feature encoder backed by a frequency table of column_name, category and freq."""

    frequencies: Lookup
    fallbacks: dict[str, float]

    @classmethod
    def of(cls, frequencies_df: DataFrame) -> "Encoder":
        entries_df = frequencies_df.select("column_name", "category", "freq")
        spark = entries_df.sparkSession
        return cls(
            *run_concurrently(
                spark,
                lambda: Lookup.of(entries_df),
                lambda: get_fallback_frequencies(entries_df),
            )
        )

    def encode(
        self,
        df: DataFrame,
        passthrough_columns: Sequence[str] = (),
        features: Sequence[str] = FEATURES,
    ) -> DataFrame:
        """Return record_id, ``passthrough_columns`` and the encoded features. Rows must have passed ``split_encodable``."""
        for column in FREQUENCY_COLUMNS:
            df = self._categories_of(column).attach(df, [column])
        feature_exprs = {
            **{column: f"double({column})" for column in NUMERIC_FEATURES},
            **{
                column: flag(f"{column} = '{positive_value}'")
                for column, positive_value in BINARY_POSITIVE_VALUES.items()
            },
            **{
                f"{column}_freq": f"coalesce({column}_freq, {literal(self.fallbacks.get(column))})"
                for column in FREQUENCY_COLUMNS
            },
            **STATUS_FLAGS,
        }
        return df.select(
            "record_id",
            *passthrough_columns,
            *aliased_columns(
                **{feature: feature_exprs[feature] for feature in features}
            ),
        )

    def _categories_of(self, column: str) -> Lookup:
        """Return the column's lookup. The rarest categories use the fallback instead, since one-off notes bloat the table."""
        is_common = (
            f"column_name = '{column}' AND freq > {literal(self.fallbacks.get(column))}"
        )
        projection = aliased_columns(**{column: "category", f"{column}_freq": "freq"})
        return self.frequencies.part(
            lambda entries_df: entries_df.filter(is_common).select(projection)
        )


def find_unknown_binary_values(df: DataFrame) -> DataFrame:
    """Count the binary column values that cannot be encoded, including null, per batch_date."""
    invalid_df = df.filter(" OR ".join(map(_is_unknown, BINARY_POSITIVE_VALUES)))
    unpivoted_df = invalid_df.unpivot(
        ["batch_date", "record_id"],
        list(BINARY_POSITIVE_VALUES),
        "column_name",
        "bad_value",
    )
    allowed_values_expr = map_lookup(
        "column_name",
        {column: ALLOWED_VALUES[column] for column in BINARY_POSITIVE_VALUES},
    )
    return (
        unpivoted_df.filter(
            f"array_contains({allowed_values_expr}, bad_value) IS NOT TRUE"
        )
        .groupBy("batch_date", "column_name", "bad_value")
        .agg(*aliased_columns(n_rows="count(*)", first_record_id="min(record_id)"))
    )


def count_unseen_categories(df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Count the rows and distinct values that fall back to the minimum frequency, per batch_date and encoded column."""
    counts_df = value_counts(df, FREQUENCY_COLUMNS, ["batch_date"])
    joined_df = counts_df.join(
        frequencies_df.select("column_name", "category", "freq"),
        ["column_name", "category"],
        "left",
    )
    return joined_df.groupBy("batch_date", "column_name").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            unseen_rows="sum(IF(freq IS NULL, n_rows, 0))",
            null_rows="sum(IF(category IS NULL, n_rows, 0))",
            unseen_values="count_if(freq IS NULL AND category IS NOT NULL)",
            fallback_freq=f"double({map_lookup('column_name', get_fallback_frequencies(frequencies_df))})",
        )
    )


def _is_unknown(column: str) -> str:
    return f"({is_in(column, ALLOWED_VALUES[column])}) IS NOT TRUE"
