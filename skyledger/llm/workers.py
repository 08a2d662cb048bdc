"""Helpers for processing Arrow batches with NumPy inside Spark tasks, in bounded memory.

Numeric arrays are packed into binary columns, which Spark transfers without per-element processing.
"""

import gc
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.plans.frames import bind_to_session
from skyledger.plans.shipping import distribute_library
from skyledger.session import clone_session

Batches = Iterator[pa.RecordBatch]

_SETTINGS = {
    # Intermediate arrays use about 30 times the memory of the input batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    "spark.sql.execution.arrow.useLargeVarTypes": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Parquet options for rows up to several megabytes. By default the writer buffers at least 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def with_worker_session(
    df: DataFrame, settings: dict[str, str] | None = None
) -> DataFrame:
    """Distribute this library to the executors and bind `df` to a session that uses small Arrow batches."""
    distribute_library(df.sparkSession)
    return bind_to_session(
        clone_session(df.sparkSession, _SETTINGS | (settings or {})), df
    )


@cache
def freeze_heap() -> None:
    """Exclude this worker's existing objects from cyclic garbage collection. Subsequent calls are no-ops.

    Workers run GC after every task, and scanning all loaded modules can take longer than a short task itself.
    Frozen objects are still freed by reference counting.
    """
    gc.freeze()


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column where row i contains `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column. The column must not contain nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = (
        np.frombuffer(offsets_buffer, np.int32, len(column) + 1, 4 * column.offset)
        if len(column)
        else np.zeros(1, int)
    )
    values = np.frombuffer(
        memoryview(data_buffer or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]).astype(np.int64) // values.itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sum_count_vectors(
    df: DataFrame, size: int, count_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the length-`size` vectors that `count_fn` returns for each batch. Each task emits a single partial sum."""

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(map(count_fn, batches), np.zeros(size, np.int64))
        (slots,) = partial_sum.nonzero()
        yield pa.record_batch({"slot": slots, "n": partial_sum[slots].astype(np.int64)})

    sums = (
        df.mapInArrow(sum_partition, "slot bigint, n bigint")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
