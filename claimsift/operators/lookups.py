"""Skew-tolerant joins against lookup tables with one entry per join key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    desc,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.parallel import MEGABYTE
from claimsift.scratch import materialize, new_scratch_location

BROADCAST_BYTES = 16 * MEGABYTE

# A key's entry is replicated once per ROWS_PER_SALT rows. The cap exceeds any shuffle's partition count.
ROWS_PER_SALT = 10_000
MAX_SALTS = 1_000_000

# Only the most frequent keys are salted. Any other key accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Number of 64-bit words in a large lookup's key bitmap. Takes at most 16 MB, including the word indexes.
BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that is broadcast if small, and otherwise joined with salted hot keys."""

    entries: DataFrame
    is_small: bool
    rows_per_salt: int = ROWS_PER_SALT

    @classmethod
    def of(cls, entries: DataFrame) -> Lookup:
        """Eagerly materialize ``entries`` and check whether the result is small enough to broadcast."""
        location = new_scratch_location(entries.sparkSession)
        # Write uncompressed so that the size on disk reflects the size in memory.
        materialized_df = materialize(
            entries,
            location,
            **{"compression": "none", "parquet.enable.dictionary": "false"},
        )
        return cls(materialized_df, location.size() <= BROADCAST_BYTES)

    def part(self, select_subset: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a lookup over a subset of rows and columns. Its size is rechecked only if this lookup is large."""
        subset_df = select_subset(self.entries)
        return (
            replace(self, entries=subset_df) if self.is_small else Lookup.of(subset_df)
        )

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        salt_by: str = "record_id",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Add the lookup's columns to ``rows`` with a null-safe join on ``keys``.

        ``salt_by`` is a column that varies among rows with the same key. Pass ``sizes``, a materialized table of
        ``n_rows`` per key, to find the hot keys without another scan of ``rows``.
        """
        if self.is_small:
            return join_null_safe(rows, broadcast(self.entries), keys, how)
        # Identify hot keys by hash so that the broadcast size is bounded regardless of key length.
        key_hash = xxhash64(*keys).alias("key_hash")
        if sizes is None:
            hot_keys_df = self._hot_keys(rows.select(key_hash), "count(*)")
        else:
            frequent_keys_df = sizes.filter(f"n_rows > {self.rows_per_salt}")
            hot_keys_df = self._hot_keys(
                frequent_keys_df.select(key_hash, "n_rows"), "sum(n_rows)"
            )

        def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_salt_counts_df = (
                df.select("*", key_hash)
                .join(hot_keys_df, "key_hash", "left")
                .fillna({"n_salts": 1})
            )
            return with_columns(with_salt_counts_df, salt=salt_expr).drop(
                "key_hash", "n_salts"
            )

        # Align the key types, since equal values only hash the same if their types match.
        entries_df = self.entries.withColumns(
            {key: col(key).cast(rows.schema[key].dataType) for key in keys}
        )
        salted_df = with_salt(rows, f"pmod(xxhash64({salt_by}), n_salts)")
        replicated_entries_df = with_salt(
            entries_df, "explode(sequence(0, n_salts - 1))"
        )
        return join_null_safe(
            salted_df, replicated_entries_df, [*keys, "salt"], how
        ).drop("salt")

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join ``rows`` to the lookup. Assumes ``rows`` has no hot keys.

        The input is scanned once and only likely matches are shuffled, so ``rows`` can be a large history table.
        """
        if self.is_small:
            return join_null_safe(rows, broadcast(self.entries), keys, "left_semi")
        return join_null_safe(
            self.likely_matches(rows, keys), self.entries, keys, "left_semi"
        )

    def likely_matches(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Apply a single-hash Bloom filter without shuffling ``rows``. The false positive rate is 1.5% per million entries."""

        def get_bitmap_position(df: DataFrame) -> tuple[Column, Column]:
            key_hash = xxhash64(
                *(df[key].cast(rows.schema[key].dataType) for key in keys)
            )
            return pmod(shiftright(key_hash, 6), BITMAP_WORDS), pmod(key_hash, 64).cast(
                "int"
            )

        positions_df = self.entries.select(*get_bitmap_position(self.entries)).toDF(
            "word_no", "bit"
        )
        bitmap_df = positions_df.groupBy("word_no").agg(
            *aliased_columns(word="bit_or(shiftleft(1L, bit))")
        )
        word_index, bit_index = get_bitmap_position(rows)
        is_bit_set = (word_index == bitmap_df["word_no"]) & (
            bit_get(bitmap_df["word"], bit_index) == 1
        )
        return rows.join(broadcast(bitmap_df), is_bit_set, "left_semi")

    def _hot_keys(self, key_hashes_df: DataFrame, size: str) -> DataFrame:
        n_salts_expr = f"least(ceil({size} / {self.rows_per_salt}), {MAX_SALTS})"
        salt_counts_df = key_hashes_df.groupBy("key_hash").agg(
            *aliased_columns(n_salts=n_salts_expr)
        )
        return broadcast(
            materialize(
                salt_counts_df.filter("n_salts > 1")
                .orderBy(desc("n_salts"))
                .limit(MAX_HOT_KEYS)
            )
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys``, keeping the key columns from ``left`` only."""
    right_key_aliases = {key: f"other_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), expr(condition), how
    ).drop(*right_key_aliases.values())
