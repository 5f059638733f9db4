"""Helpers for processing Arrow batches as NumPy arrays, in slices that limit per-task memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
MAX_BATCH_BYTES = 2**22
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured. Does not affect results.

    Several copies of each batch are held outside the executor heap. For long texts, these can far exceed
    a container's typical memory overhead allowance.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a limit on batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    func_factory: Callable[[], ArrayFunction],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over texts. Each task calls ``func_factory`` once and applies the result to every slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in _rebatch(batches, slice_bytes):
            func = func or func_factory()
            yield func(texts)
        # Python workers are reused and would otherwise retain this memory while running tasks from other stages.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF as nondeterministic so the optimizer does not evaluate it twice when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``slice_bytes`` plus one row. Lists are sized by element count."""
    boundaries = find_run_boundaries(
        sizes_to_offsets(_sizes(texts))[:-1] // slice_bytes
    ).tolist()
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the end offset. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from Arrow or NumPy arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows equal in all columns, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between consecutive offsets, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def _sizes(texts: pa.Array) -> np.ndarray:
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return sizes.fill_null(0).to_numpy()


def _rebatch(batches: Iterator[pa.Array], slice_bytes: int) -> Iterator[pa.Array]:
    """Split or combine the input batches into arrays of approximately ``slice_bytes``."""
    buffer, buffer_size = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch, slice_bytes):
            buffer.append(batch[row_slice])
            buffer_size += (_sizes(buffer[-1]) + 1).sum()
            if buffer_size > slice_bytes * 3 // 4:
                texts = pa.concat_arrays(buffer)
                buffer = []
                buffer_size = 0
                yield texts
    if buffer:
        yield pa.concat_arrays(buffer)
