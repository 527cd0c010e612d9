"""Rule-based URL filtering that falls back to the likelihood ratio of two character n-gram models.

Implemented entirely in Spark SQL. The models are tables of character n-gram counts, so they grow with the data.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    translate,
    var_pop,
    when,
    xxhash64,
)

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import aliased_columns
from claimsift.llm.rows import (
    pack_with_row_ids,
    pack_rows,
    hint_shuffle_hash,
    unpack_rows,
)
from claimsift.scratch import materialize

_CLASSES = ("accepted", "rejected")

# Control characters used as start and end markers for a URL.
_START, _END = "\x02", "\x03"

# Probability that an untrained model assigns to any character.
_UNIFORM_PROBABILITY = 1 / 256

# Keeps the calibration finite when the held-out ratios have no within-class variance.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule matching URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    min_probability: float = 0.5,
    **model_options,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``accept_probability`` and ``verdict`` (allow or block).

    The longest matching rule applies, with ties going to the first listed. URLs that match a rule are the training
    data for ``score_urls``, which receives ``model_options``. Unmatched URLs are allowed if their probability is at
    least ``min_probability``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it and ends before ``?`` or ``#``. If the URL is null or has no ``://``, both are empty and the models
    determine the verdict. Duplicate rows are kept and get the same verdict, and empty input gives empty output. Other
    columns pass through, unless replaced by an output column of the same name.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pack_rows(
        pages,
        url=url,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )
    labeled = (
        parsed.withColumn("found", _longest_matching_rule(rules))
        .select("*", "found.*")
        .drop("found")
    )
    scored = score_urls(labeled, col("allowed"), **model_options)
    is_allowed = coalesce("allowed", col("accept_probability") >= min_probability)
    verdict = when(is_allowed, "allow").otherwise("block")
    return unpack_rows(
        scored, "host", "path", "rule", "accept_probability", verdict=verdict
    )


def score_urls(
    pages: DataFrame,
    accepted: Column,
    *,
    order: int = 4,
    held_out_one_in: int = 5,
    grams_in_tasks: int = 100_000,
) -> DataFrame:
    """Add each URL's ``log_ratio`` and ``accept_probability``, training on rows where ``accepted`` is not null.

    One Markov model is trained on accepted URLs and another on rejected URLs. Each interpolates context lengths from
    ``order`` down to 0 with Witten-Bell smoothing, favoring the longest well-supported context. The log ratio is the
    difference in per-character log-likelihood over the whole URL and its end marker. One in ``held_out_one_in``
    labeled URLs is held out from training and used to calibrate the ratio to a probability, assuming equal class
    priors.

    Up to ``grams_in_tasks`` frequent n-grams are broadcast and the rest use a shuffle join; scores are unaffected.

    A null URL is scored as an empty string. Without held-out examples of both classes, every probability is 0.5.
    """
    if order < 0 or held_out_one_in < 2:
        raise InvalidInputError(
            "order must not be negative, and held_out_one_in must be at least 2"
        )
    packed = pack_with_row_ids(pages, url=coalesce("url", lit("")), accepted=accepted)
    is_held_out = pmod(xxhash64("url"), lit(held_out_one_in)) == 0
    training_set = packed.filter(col("accepted").isNotNull() & ~is_held_out)
    counts = _count_ngrams_all_orders(
        training_set.select("accepted", _explode_ngrams(order))
    )
    ngrams = packed.select("row_no", _explode_ngrams(order))
    ngram_ratios = materialize(
        _log_ratios(
            ngrams.groupBy("gram").agg(*aliased_columns(n_uses="count(*)")),
            counts,
            order,
        )
    )
    scored = packed.join(
        hint_shuffle_hash(
            materialize(_mean_log_ratios(ngrams, ngram_ratios, grams_in_tasks))
        ),
        "row_no",
    )
    slope, midpoint = _calibrate(
        scored.filter(col("accepted").isNotNull() & is_held_out)
    )
    probability = 1 / (1 + exp(-slope * (col("log_ratio") - midpoint)))
    return unpack_rows(scored, "log_ratio", accept_probability=probability)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(str(rule)).alias("rule"), lit(rule.allow).alias("allowed")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, allowed: boolean>"),
    )


def _explode_ngrams(order: int) -> Column:
    """Explode the URL into one n-gram per character and end marker, each including ``order`` preceding characters."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_suffixes(ngrams: DataFrame) -> DataFrame:
    """Return one row per n-gram ``suffix``, with its ``width`` and ``context`` (all but its last character)."""
    widths = ngrams.selectExpr("*", "explode(sequence(1, length(gram))) AS width")
    return widths.selectExpr(
        "*",
        "right(gram, width) AS suffix",
        "left(right(gram, width), width - 1) AS context",
    )


def _count_ngrams_all_orders(ngrams: DataFrame) -> DataFrame:
    top_order_counts = ngrams.groupBy("gram").agg(
        *aliased_columns(
            accepted="count_if(accepted)", rejected="count_if(NOT accepted)"
        )
    )
    sums = (F.sum(label).alias(f"{label}_count") for label in _CLASSES)
    return materialize(
        _explode_suffixes(top_order_counts).groupBy("suffix", "context").agg(*sums)
    )


def _mean_log_ratios(
    ngrams: DataFrame, ngram_ratios: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Compute the mean log ratio for each row.

    N-grams with a relative frequency above 1 / ``broadcast_limit``, of which there are fewer than ``broadcast_limit``,
    are broadcast and aggregated map-side. Only occurrences of the other n-grams are shuffled, so no join key is hot.
    """
    total_count = ngram_ratios.agg(F.sum("n_uses")).first()[0] or 0
    is_common = col("n_uses").cast("double") * broadcast_limit > total_count
    common, rare = (
        ngram_ratios.filter(condition).drop("n_uses")
        for condition in (is_common, ~is_common)
    )
    common_scores = ngrams.join(broadcast(common), "gram")
    rare_scores = ngrams.join(broadcast(common), "gram", "left_anti").join(
        rare.hint("merge"), "gram"
    )
    return (
        common_scores.unionByName(rare_scores)
        .groupBy("row_no")
        .agg(avg("log_ratio").alias("log_ratio"))
    )


def _log_ratios(ngrams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram with its ``n_uses`` and the accepted-to-rejected log-likelihood ratio of its last character.

    Probabilities are computed from the shortest suffixes up, so the rows per join key are bounded by the alphabet size.
    All these tables grow with the data and are never broadcast.
    """
    contexts = counts.groupBy("context").agg(
        *aliased_columns(
            **{f"{label}_total": f"sum({label}_count)" for label in _CLASSES}
        ),
        *aliased_columns(
            **{f"{label}_kinds": f"count_if({label}_count > 0)" for label in _CLASSES}
        ),
    )
    suffixes = (
        _explode_suffixes(ngrams)
        .groupBy("width", "suffix", "context")
        .agg(F.sum("n_uses").alias("n_uses"))
    )
    suffix_stats = suffixes.join(contexts.hint("merge"), "context", "left")
    suffix_stats = materialize(
        suffix_stats.join(
            counts.drop("context").hint("merge"), "suffix", "left"
        ).fillna(0)
    )
    uniform = {f"{label}_probability": lit(_UNIFORM_PROBABILITY) for label in _CLASSES}
    smoothed = _interpolate_probabilities(
        suffix_stats.filter("width = 1").withColumns(uniform)
    )
    for width in range(2, order + 2):
        lower_order = smoothed.select(col("gram").alias("shorter"), *uniform).hint(
            "merge"
        )
        current_order = suffix_stats.filter(col("width") == width).withColumn(
            "shorter", substr("suffix", lit(2))
        )
        smoothed = _interpolate_probabilities(
            current_order.join(lower_order, "shorter")
        )
    return smoothed.selectExpr(
        "gram", "n_uses", "ln(accepted_probability / rejected_probability) AS log_ratio"
    )


def _interpolate_probabilities(suffixes: DataFrame) -> DataFrame:
    """Apply Witten-Bell smoothing, weighting the backoff by the number of distinct characters following the context."""

    def interpolate(label: str) -> Column:
        count, total, n_distinct, backoff = (
            col(f"{label}_{stat}")
            for stat in ("count", "total", "kinds", "probability")
        )
        smoothed = when(
            total > 0, (count + n_distinct * backoff) / (total + n_distinct)
        ).otherwise(backoff)
        return smoothed.alias(f"{label}_probability")

    return suffixes.select(
        col("suffix").alias("gram"), "n_uses", *map(interpolate, _CLASSES)
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and midpoint, assuming each class's ratios are Gaussian with a shared variance."""
    moments = (
        held_out.groupBy("accepted")
        .agg(avg("log_ratio"), var_pop("log_ratio"))
        .collect()
    )
    if len(moments) < 2:
        return 0.0, 0.0
    (_, rejected_mean, rejected_variance), (_, accepted_mean, accepted_variance) = (
        sorted(moments)
    )
    variance = max((rejected_variance + accepted_variance) / 2, _MIN_VARIANCE)
    return (
        max(accepted_mean - rejected_mean, 0.0) / variance,
        (accepted_mean + rejected_mean) / 2,
    )
