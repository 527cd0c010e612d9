"""Feature rows cached as matrix blocks for iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsift.models.kernels import as_points, pack_block, unpack_blocks
from claimsift.operators.sampling import sample_key_expr
from claimsift.parallel import repartition_small_scan

_BLOCK_SCHEMA = "height bigint, width bigint, compressed binary"

# Takes a block's sample keys (the "lot" column) and its points, one point per column.
BlockFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PointBlocks:
    """Context manager that caches rows as compressed blocks of a few thousand points each.

    Converting rows to Arrow costs far more than a k-means iteration, so it is done once. The cache keeps its
    lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], seed: int = 0):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pack_block(as_points(batch.columns)) for batch in batches)

        self.spark = rows.sparkSession
        self.features = features
        self._blocks = repartition_small_scan(
            rows.selectExpr(f"{sample_key_expr(seed)} AS lot", *features)
        ).mapInArrow(pack_batches, _BLOCK_SCHEMA)

    def __enter__(self) -> "PointBlocks":
        self._blocks.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._blocks.unpersist()

    def total(self, block_fn: BlockFunction, shape) -> np.ndarray:
        """Sum the arrays of fixed ``shape`` that ``block_fn`` returns for each block.

        Each task computes a partial sum, and the partial sums are combined by a shuffle on the cell index.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                (block_fn(block[0], block[1:]) for block in unpack_blocks(batches)),
                np.zeros(shape),
            )
            yield pa.record_batch(
                {"cell": np.arange(partial_sum.size), "amount": partial_sum.reshape(-1)}
            )

        cell_sums = (
            self._blocks.mapInArrow(sum_partition, "cell bigint, amount double")
            .groupBy("cell")
            .sum("amount")
            .toArrow()
        )
        total = np.zeros(shape)
        total.flat[cell_sums.column(0).to_numpy()] = cell_sums.column(1).to_numpy()
        return total

    def draw(self, mask_fn: BlockFunction) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample keys and points of the rows selected by ``mask_fn``, sorted by sample key.

        The result is collected to the driver, so the mask must select a bounded number of rows.
        """

        def filter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in unpack_blocks(batches):
                selected = block[:, mask_fn(block[0], block[1:])]
                if selected.size:
                    yield pack_block(selected)

        sample = np.hstack(
            list(
                unpack_blocks(
                    [self._blocks.mapInArrow(filter_blocks, _BLOCK_SCHEMA).toArrow()]
                )
            )
        )
        sample = sample.take(np.argsort(sample[0]), axis=1)
        return sample[0], sample[1:]
