"""Exact top-k search by integer inner product over a pivot-distance index (iDistance; Jagadish et al., 2005).

Vectors are keyed by their nearest pivot and their distance to it, sorted by that key, and stored in bounded-size
buckets called *rings*. A pivot with more vectors has more rings. A search first scans the rings containing the query
keys to get a lower bound on each query's k-th score. It then scans only the rings, and the distance ranges within
them, that the triangle inequality can't prune. Queries are batched into blocks and joined to the rings.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
    xxhash64,
)

from claimsift.errors import InvalidInputError
from claimsift.llm.kernels.pivots import (
    NO_LOWER_BOUND,
    as_matrix,
    choose_pivots,
    distance_keys,
    downcast_integers,
    own_distances,
    serialize_arrays,
    promising_distances,
    scan_ring,
    deserialize_arrays,
)
from claimsift.llm.rows import broadcast_if_small
from claimsift.operators.ordering import top_n_per_group
from claimsift.scratch import materialize

QUERIES_PER_BLOCK = 512

# The inner product of two vectors with squared norms below this limit fits in a long.
_MAX_SQUARED_NORM = 2.0**62


def quantize_embedding(embedding_col: str, scale: float) -> Column:
    """Quantize an embedding to an integer vector by mapping each component x to floor(``scale`` * x).

    Returns null if any component is null or non-finite, or if the vector's inner products could overflow.
    """
    scaled = transform(
        embedding_col, lambda component: component.cast("double") * scale
    )
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + component * component
    )
    return when(
        squared_norm < _MAX_SQUARED_NORM,
        transform(scaled, lambda component: floor(component)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """An iDistance index. Indexed rows and queries have a ``vec_id`` and a ``vector`` from ``quantize_embedding``.

    Rows with a null id or vector are skipped. Shorter vectors are zero-padded. Other columns are ignored.
    """

    pivots: np.ndarray
    extents: np.ndarray
    rings: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        max_pivots: int = 512,
        sample_rows: int = 16_384,
        ring_size: int = 4096,
    ) -> Self:
        """Index every row. Pivots are chosen from a sample of up to ``sample_rows`` and affect only performance."""
        vectors = _select_valid_vectors(vectors)
        n_rows, dimensions = vectors.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        oversampled = vectors.sample(min(1.0, 2 * sample_rows / (n_rows + 1)), seed=0)
        sample = (
            oversampled.orderBy(xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = choose_pivots(
            as_matrix(sample, dimensions), min(max_pivots, isqrt(n_rows) // 4 + 1)
        )

        def pack_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, pivot_ids, distances = (
                    batch[name].to_numpy() for name in ("vec_id", "pivot", "distance")
                )
                matrix = as_matrix(batch["vector"], dimensions)
                offset_in_pivot = np.arange(len(ids)) - np.searchsorted(
                    pivot_ids, pivot_ids
                )
                for rows in np.split(
                    np.arange(len(ids)),
                    np.flatnonzero(offset_in_pivot % ring_size == 0),
                )[1:]:
                    ring = {
                        "pivot": pivot_ids[rows[0]],
                        "inner": distances[rows[0]],
                        "outer": distances[rows[-1]],
                        "norm": np.linalg.norm(matrix[rows], axis=1).max(),
                        "ring": serialize_arrays(
                            ids=ids[rows],
                            distances=distances[rows],
                            vectors=downcast_integers(matrix[rows]),
                        ),
                    }
                    yield pa.RecordBatch.from_pylist([ring])

        schema = "pivot long, inner double, outer double, norm double, ring binary"
        rings = _sort_by_distance_key(vectors, pivots).mapInArrow(pack_rings, schema)
        rings = materialize(rings.withColumn("ring_id", monotonically_increasing_id()))
        extents = np.zeros((len(pivots), 3))
        for pivot, *extent in (
            rings.groupBy("pivot")
            .agg(F.min("inner"), F.max("outer"), F.max("norm"))
            .collect()
        ):
            extents[pivot] = extent
        return cls(pivots, extents, rings)

    def search(
        self, queries: DataFrame, k: int, *, skip_own_id: bool = True
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query, as query_id, rank, vec_id and score.

        Ties are broken by ascending vec_id. ``skip_own_id`` excludes rows with the query's id. Duplicate index rows
        are separate candidates. Queries are deduplicated by id, keeping the lexicographically smallest vector.
        The result is empty if the index is empty or there are no queries.
        """
        if k < 1:
            raise InvalidInputError("k must be at least 1")
        truncated_vector = F.slice(F.min("vector"), 1, self.pivots.shape[1]).alias(
            "vector"
        )
        unique_queries = materialize(
            _select_valid_vectors(queries).groupBy("vec_id").agg(truncated_vector)
        )
        initial_hits = self._scan(
            unique_queries.withColumn("floor", lit(NO_LOWER_BOUND)),
            own_distances,
            k,
            skip_own_id,
        )
        lower_bounds = (
            initial_hits.filter(f"place = {k}")
            .groupBy("query_id")
            .agg(F.max("score"))
            .toDF("vec_id", "floor")
        )
        bounded_queries = unique_queries.join(
            broadcast_if_small(lower_bounds), "vec_id", "left"
        ).fillna({"floor": NO_LOWER_BOUND})
        hits = self._scan(bounded_queries, promising_distances, k, skip_own_id).drop(
            "place"
        )
        top_k = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def _scan(
        self, queries: DataFrame, distance_range_fn: Callable, k: int, skip_own_id: bool
    ) -> DataFrame:
        """Score each query block against the rings that overlap its distance range for each pivot."""
        pivots, extents = self.pivots, self.extents

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, QUERIES_PER_BLOCK):
                    rows = batch.slice(start, QUERIES_PER_BLOCK)
                    vectors = downcast_integers(
                        as_matrix(rows["vector"], pivots.shape[1])
                    )
                    block = {
                        "ids": rows["vec_id"].to_numpy(),
                        "floors": rows["floor"].to_numpy(),
                        "vectors": vectors,
                    }
                    low, high = distance_range_fn(block, pivots, extents)
                    yield pa.record_batch(
                        {
                            "low": [low],
                            "high": [high],
                            "block": [serialize_arrays(**block)],
                        }
                    )

        def scan_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, ring, pivot in zip(
                    batch["block"], batch["ring"], batch["pivot"].to_numpy()
                ):
                    yield pa.record_batch(
                        scan_ring(
                            deserialize_arrays(block),
                            deserialize_arrays(ring),
                            pivots[pivot],
                            k,
                            skip_own_id,
                        )
                    )

        block_schema = "low array<double>, high array<double>, block binary"
        blocks = _sort_by_distance_key(queries, pivots).mapInArrow(
            pack_blocks, block_schema
        )
        blocks = materialize(
            blocks.withColumn("block_id", monotonically_increasing_id())
        )
        search_ranges = blocks.selectExpr(
            "block_id", "posexplode(arrays_zip(low, high)) AS (pivot, span)"
        )
        ring_bounds = broadcast_if_small(
            self.rings.select("pivot", "inner", "outer", "ring_id")
        )
        overlaps = search_ranges.join(ring_bounds, "pivot").filter(
            "span.low <= outer AND span.high >= inner"
        )
        pairs = (
            overlaps.select("block_id", "ring_id")
            .join(blocks, "block_id")
            .join(self.rings, "ring_id")
        )
        hit_schema = "query_id long, vec_id long, score long, place long"
        return pairs.select("block", "ring", "pivot").mapInArrow(scan_pairs, hit_schema)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()


def _sort_by_distance_key(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Range-partition and sort by pivot, distance and id. The id spreads identical vectors across partitions."""

    @arrow_udf("pivot long, distance double")
    def distance_key_udf(batch: pa.Array) -> pa.Array:
        keys = distance_keys(as_matrix(batch, pivots.shape[1]), pivots)
        return pa.StructArray.from_arrays(keys, ["pivot", "distance"])

    sort_cols = "pivot", "distance", "vec_id"
    keyed = vectors.withColumn("key", distance_key_udf("vector")).select(
        *vectors.columns, "key.*"
    )
    return keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
