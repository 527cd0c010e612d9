"""Quality filtering that rejects documents whose statistics are outliers for their language and source."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    isnull,
    sqrt,
    try_divide,
    xxhash64,
)

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import with_columns
from claimsift.functions.sql import comma_separated
from claimsift.llm.kernels.arrays import byte_lengths, chunk_slices
from claimsift.llm.kernels.covariance import chi_square_quantile
from claimsift.llm.kernels.text_statistics import STATISTICS, text_statistics
from claimsift.llm.robust_covariance import fit_robust_covariances, squared_distance
from claimsift.llm.rows import broadcast_if_small, pack_rows, text_bytes, unpack_rows
from claimsift.scratch import materialize

# Feature expressions mapped to their minimum standard deviations. Square roots approximately stabilize the variance
# of the ratios. The minimums are larger where valid text can differ widely from its group, such as a numeric table
# or a refrain. A ratio is at most 1, so its minimum standard deviation must be well below 1 / cutoff for that
# feature alone to reject a text.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_short_words / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_digits / word_chars)": 0.12,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_punctuation / word_chars)": 0.04,
}


@dataclass(frozen=True)
class QualitySettings:
    """Quality thresholds. The base rules require at least ``min_words`` words, at most ``max_repeat_percent`` repeated.

    A document that passes is rejected if its distance exceeds the ``cutoff_quantile`` for a normally distributed
    group. Ratios are noisy in short texts, so the squared distance is scaled by n_words / (n_words + ``noise_words``).
    ``support`` is the fraction of each group assumed to be inliers.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    cutoff_quantile: float = 0.9999
    noise_words: int = 20

    def __post_init__(self):
        if (
            self.min_words < 1
            or self.noise_words < 0
            or not (0.5 <= self.support < 1 and 0 < self.cutoff_quantile < 1)
        ):
            raise InvalidInputError(
                "min_words must be positive, support from 0.5 to below 1, and a quantile below 1"
            )


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return doc_id, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each row of ``docs``.

    For each language and source, an outlier-robust minimum covariance determinant (MCD) estimate of the ``FEATURES``
    is fitted on the documents that pass the base rules. ``distance`` is the Mahalanobis distance under that estimate,
    or null if the base rules failed.

    A null or empty text has no words and fails. A null language or source forms a separate group. A group's only
    document is its center and is kept. Duplicate rows all count and get the same result, and empty input returns no
    rows. Columns other than doc_id, text, lang and source are ignored.
    """
    features = materialize(_compute_quality_features(docs, settings).drop("row"))
    evaluated = _apply_quality_thresholds(features, _fit(features, settings), settings)
    return evaluated.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Features are computed twice to avoid shuffling text."""
    features = _compute_quality_features(docs, settings)
    estimates = _fit(
        materialize(features.select("group", "point", "base_failed")), settings
    )
    return unpack_rows(
        _apply_quality_thresholds(features, estimates, settings).filter("kept")
    )


def _compute_quality_features(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    @arrow_udf(comma_separated(f"{name} long" for name in STATISTICS))
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(byte_lengths(texts)):
                yield pa.record_batch(text_statistics(texts[chunk])).to_struct_array()

    group_key = xxhash64(isnull("lang"), "lang", isnull("source"), "source")
    packed = pack_rows(docs, doc_id=col("doc_id").cast("long"), group=group_key)
    # Wrap the UDF in a generator so that Spark does not re-evaluate it when filtering on the statistics.
    stats = packed.select(
        "*", inline(array(compute_statistics(text_bytes("row.text"))))
    )
    base_failed = f"n_words < {settings.min_words} OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    return with_columns(
        stats,
        base_failed=base_failed,
        point=f"if({base_failed}, NULL, array({comma_separated(FEATURES)}))",
    )


def _fit(features: DataFrame, settings: QualitySettings) -> DataFrame:
    return fit_robust_covariances(
        features.filter("NOT base_failed"),
        list(FEATURES.values()),
        support=settings.support,
    )


def _apply_quality_thresholds(
    features: DataFrame, estimates: DataFrame, settings: QualitySettings
) -> DataFrame:
    reliability = try_divide("n_words", col("n_words") + settings.noise_words)
    cutoff = chi_square_quantile(settings.cutoff_quantile, len(FEATURES)) ** 0.5
    return (
        features.join(broadcast_if_small(estimates), "group", "left")
        .withColumn("distance", sqrt(squared_distance(len(FEATURES)) * reliability))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= cutoff))
    )
