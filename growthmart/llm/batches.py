"""Helpers for vectorized text processing on size-limited Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on rows containing full texts while limiting off-heap memory usage.

    Spark's default 64 MB batch is copied several times in both the JVM and Python, so a smaller size is set on the
    session unless one is already configured. Workers are reused across tasks, so unused pool memory is released.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def map_and_release_memory(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_and_release_memory, schema)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    output_ddl: str,
    func: Callable[..., Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns declared in ``output_ddl`` without a shuffle, replacing any with the same names.

    ``func`` takes one Arrow array per input column and returns one sequence per output column. Each call
    receives about ``slice_bytes`` of the first input, which must be a string or binary column. Other columns
    pass through regardless of their names.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]
    num_inputs = len(input_cols)
    input_df = df.select(
        *[column.alias(uuid.uuid4().hex) for column in input_cols], "*"
    ).drop(*output_schema.names)
    schema = StructType(input_df.schema.fields[num_inputs:] + output_schema.fields)
    column_names = schema.names

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, slice_bytes):
            outputs = [
                pa.array(values, dtype)
                for values, dtype in zip(func(*batch.columns[:num_inputs]), arrow_types)
            ]
            yield pa.record_batch(
                batch.columns[num_inputs:] + outputs, names=column_names
            )

    return map_text_batches(
        input_df.toDF(*[f"column_{i}" for i in range(len(input_df.columns))]),
        add_columns,
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing at most ``slice_bytes`` of ``column``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // slice_bytes)
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of Python objects, with ``None`` for null."""
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
