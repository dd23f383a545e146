"""Run Python on executors over Arrow batches, sliced to limit worker memory usage."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 19
SLICE_ROWS = 256


def slice_bounds(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of a string or list array, each about `slice_size` bytes or elements.

    An oversized value gets its own slice and is never split.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + slice_size, "right")) - 1
        )
        end = max(
            min(max_end, start + SLICE_ROWS * slice_size // SLICE_SIZE), start + 1
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_size` bytes or elements of `column` each."""
    return _iter_and_release_memory(
        batch[bounds]
        for batch in batches
        for bounds in slice_bounds(batch[column], slice_size)
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to its input one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _iter_and_release_memory(
            func(values[bounds])
            for values in batches
            for bounds in slice_bounds(values, slice_size)
        )

    return arrow_udf(apply, return_type)


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
    batch_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Stream each partition through `func`, which takes named tuples and yields tuples."""
    input_cols = df.columns
    output_schema = StructType.fromDDL(output_ddl)
    result_type = pa.struct(to_arrow_schema(output_schema))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        record_cls = namedtuple("Record", input_cols)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                columns = batch[start : start + SLICE_ROWS].columns
                yield from map(record_cls, *(column.to_pylist() for column in columns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _iter_and_release_memory(
            chunk_by_weight(func(iter_records(batches)), batch_rows)
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, result_type))

    return df.mapInArrow(apply, output_schema)


def _iter_and_release_memory(items: Iterable) -> Iterator:
    """Yield all items, then release unused Arrow memory that a reused worker would retain."""
    yield from items
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_by_weight(
    items: Iterable, target_weight: int, weight_func: Callable = lambda item: 1
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once it reaches `target_weight`."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_func(item)
        if weight >= target_weight:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return the list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
