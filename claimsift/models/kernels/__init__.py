"""NumPy kernels that tasks apply to one Arrow batch or one bounded sample at a time.

This code is pickled by value and shipped with the tasks, so executors need NumPy and PyArrow but not this package.
It therefore must not import anything else from the package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_points(columns) -> np.ndarray:
    """Convert Arrow columns to a matrix of shape (n_features, n_records), filling nulls with 0."""
    return np.array(
        [column.fill_null(0).to_numpy() for column in columns], dtype=np.float64
    )


def pack_block(matrix: np.ndarray) -> pa.RecordBatch:
    """Serialize and compress a matrix into a single-row record batch."""
    height, width = matrix.shape
    compressed = pa.compress(matrix.tobytes(), asbytes=True)
    return pa.record_batch(
        {"height": [height], "width": [width], "compressed": [compressed]}
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for height, width, compressed in zip(*batch.columns):
            shape = height.as_py(), width.as_py()
            yield np.frombuffer(
                pa.decompress(compressed.as_buffer(), 8 * shape[0] * shape[1])
            ).reshape(shape)
