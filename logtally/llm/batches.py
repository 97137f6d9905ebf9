"""Apply vectorized kernels to a column in size-bounded slices, regardless of the row sizes in an Arrow batch."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import ColumnOrName
from logtally.llm.corpus import sanitize_text
from logtally.shipping import ship_library

SLICE_BYTES = 4 << 20


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column of ``return_type`` computed by applying ``kernel`` to arrays of sanitized, non-null texts."""
    ship_library(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice].cast(pa.string()))
                for row_slice in _iter_slice_bounds(texts, slice_bytes)
            ]
        )

    return F.arrow_udf(run, return_type)(sanitize_text(text))


def map_slices(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to a DataFrame's ``slices``. Each result is emitted immediately, which suits large outputs."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: map(kernel, slices(batches, column)), schema)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in _iter_slice_bounds(batch[column], slice_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a non-null string array's data buffer, and the string offsets into it."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build a string or binary array, the inverse of ``get_string_buffers``. Offsets count elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def _iter_slice_bounds(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    # Size the slices evenly to avoid a small trailing slice.
    target_bytes = offsets[-1] // (offsets[-1] // slice_bytes + 1) + 1
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])
    pa.default_memory_pool().release_unused()
