"""Source mixing to target weights by systematic sampling, implemented entirely in Spark SQL."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from claimsift.errors import InvalidInputError
from claimsift.llm.prefix_sums import with_prefix_sums
from claimsift.llm.rows import (
    pack_with_row_ids,
    hint_shuffle_hash,
    unpack_rows,
    word_count,
)
from claimsift.operators.lookups import Lookup
from claimsift.scratch import materialize

# Fixed-point scale for expected copy counts, so that sums are exact regardless of summation order.
PARTS_PER_COPY = 1 << 24

# Adds a ``weight`` column to a DataFrame with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources get ``default_weight``."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumns({"is_null": isnull("source"), "sources": lit(1)})
        ranked = with_prefix_sums(counted, [], ["is_null", "source"], ["sources"])
        index = (col("sources_before") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` to sample of each document, plus its ``size``, ``source_size`` and ``target``.

    ``docs`` must have doc_id and source; ``size`` defaults to the word count of text. A budget of ``share`` times
    the total size is allocated to the sources by weight. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources by weight.

    A document's expected copy count is ``target / source_size``. These counts are summed cumulatively within each
    source and shifted by a seeded random offset per source. A document is sampled once for every integer that its
    interval crosses, so it gets its expected count rounded down or up. Because documents are sorted by size, a
    source's sampled size differs from its target by at most about its largest document. Results are deterministic
    regardless of partitioning.

    A null source is treated as a separate source. A null or empty text has size 0 and is sampled normally, and a
    source with size or weight 0 contributes nothing. Rows with null or duplicate ids are sampled individually, and
    empty input returns no rows. Other columns pass through, unless overwritten by an added column of the same name.
    """
    if share < 0 or max_epochs <= 0:
        raise InvalidInputError(
            "share must not be negative, and max_epochs must be positive"
        )
    packed = pack_with_row_ids(
        docs,
        source=col("source").cast("string"),
        size=greatest((word_count() if size is None else size).cast("long"), lit(0)),
        lot=xxhash64("doc_id", lit(seed)),
    )
    sources = materialize(
        packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = Lookup.of(
        _with_targets(materialize(weighting(sources)), share, max_epochs)
    )
    expected = F.round(try_divide("target", "source_size") * PARTS_PER_COPY).cast(
        "long"
    )
    sampling_rates = targets.attach(packed.drop("row"), ["source"], salt_by="row_no")
    sampling_rates = sampling_rates.withColumn("expected", coalesce(expected, lit(0)))
    cumulative = with_prefix_sums(
        sampling_rates, ["source"], ["size", "lot", "row_no"], ["expected"]
    )
    start = f"(expected_before + pmod(xxhash64(source, {seed}), {PARTS_PER_COPY}))"
    copies_expr = (
        f"({start} + expected) DIV {PARTS_PER_COPY} - {start} DIV {PARTS_PER_COPY}"
    )
    plan = cumulative.selectExpr(
        "row_no", "source_size", "target", f"{copies_expr} AS copies"
    )
    return unpack_rows(
        packed.join(hint_shuffle_hash(plan), "row_no"),
        "size",
        "source_size",
        "target",
        "copies",
    )


def emit_copies(plan: DataFrame) -> DataFrame:
    """Explode each row from ``plan_mix`` into ``copies`` rows, numbered by a zero-based ``copy_no``."""
    return plan.filter("copies > 0").withColumn(
        "copy_no", expr("explode(sequence(0, copies - 1))")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources use the remaining budget."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        ).first()
        candidate = (
            (share * total_size - max_epochs * (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if candidate <= size_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(cap, weight * size_per_weight).alias("target"),
            )
        size_per_weight = candidate
