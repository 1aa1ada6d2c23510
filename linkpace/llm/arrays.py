"""Utilities for processing Arrow columns with NumPy in blocks of bounded size."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 * 2**20


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `compute` to each block of `input_col` in an Arrow UDF.

    Only `input_col` is sent to Python workers. Existing columns with the same names as the outputs are replaced.
    """
    schema = StructType.fromDDL(output_ddl)
    names = schema.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                yield pa.StructArray.from_arrays(compute(block), names)
        # The worker is reused across stages and would otherwise retain the memory of its largest block.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {name: col(temp_col)[name] for name in names}
    return (
        df.withColumn(temp_col, compute_udf(input_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_blocks(values: pa.Array | pa.RecordBatch, block_bytes: int) -> Iterator:
    """Yield consecutive slices of `values` of at most `block_bytes`. An oversized row gets its own slice."""
    if len(values) <= 1 or values.nbytes <= block_bytes:
        if len(values):
            yield values
        return
    num_blocks = min(len(values), int(1.2 * values.nbytes / block_bytes) + 1)
    for start, end in pairwise(np.linspace(0, len(values), num_blocks + 1).astype(int)):
        yield from iter_blocks(values.slice(start, end - start), block_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and `offsets` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of the segments selected by `indices`."""
    return flatten_lists(to_list_array(values, offsets).take(indices))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
