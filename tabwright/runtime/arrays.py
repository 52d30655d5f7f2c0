"""Conversions between Arrow and NumPy, and aggregation of DataFrames into fixed-size arrays."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

# Maximum total size of the partial aggregates merged on the driver or in a single task.
MERGE_BYTES = 64 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return to_lists(pa.array(matrix.ravel()), np.full(num_rows, num_cols))


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def reduce_batches(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Map each batch of `rows` to an array of `shape` with `summarize`, then reduce with `merge`.

    An array of zeros is the initial value and represents empty input.
    """
    return aggregate_batches(
        rows, lambda acc, batch: merge(acc, summarize(batch)), shape, merge
    )


def aggregate_batches(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Fold each partition's batches into a zero-initialized array, then merge the partial results.

    Uses a tree reduction on the executors if the partial results are too large for the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = reduce(accumulate, filter(len, batches), np.zeros(shape))
        yield pa.record_batch({"summary": [summary.tobytes()]})

    def deserialize(row: Row) -> np.ndarray:
        return np.frombuffer(row.summary).reshape(shape)

    partials_df = rows.mapInArrow(aggregate_partition, "summary binary")
    num_partitions = partials_df.rdd.getNumPartitions()
    fan_in = max(MERGE_BYTES // (8 * math.prod(shape)), 2)
    if num_partitions <= fan_in:
        return reduce(merge, map(deserialize, partials_df.collect()), np.zeros(shape))
    return partials_df.rdd.map(deserialize).treeReduce(
        merge, math.ceil(math.log(num_partitions, fan_in))
    )
