"""Deterministic hash-based sampling.

Each row's sample key is a hash of its record_id, so samples don't depend on row order, partitioning or retries.
"""

from collections.abc import Mapping
from math import sqrt

from claimsift.functions.sql import map_lookup


def sample_key_expr(seed: int, group_expr: str = "0") -> str:
    """Build a SQL expression for a per-record sample key in [0, 1), independent across seeds and groups."""
    return f"(shiftrightunsigned(xxhash64(record_id, {group_expr}, {seed}L), 11) / {2**53})"


def sample_cutoff_expr(group_expr: str, group_sizes: Mapping, sample_size: int) -> str:
    """Build a SQL expression for the cutoff that retains each group's ``sample_size`` lowest sample keys, plus a margin.

    Filtering on the cutoff before a shuffle bounds the size of each group. With a margin of eight standard
    deviations, the probability of retaining too few rows is less than 1 in 10^14.
    """
    padded_size = sample_size + 8 * sqrt(sample_size) + 64
    return map_lookup(
        group_expr,
        {key: padded_size / size for key, size in group_sizes.items() if size},
        0.0,
    )
