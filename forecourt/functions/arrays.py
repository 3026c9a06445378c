"""Helpers for tasks that work on NumPy arrays. Conversions avoid per-element Python objects."""

import tempfile
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa

_MALLOC_WARMUP_BYTES = 30_000_000


def retain_freed_memory() -> None:
    """Warm up the allocator so this process reuses the memory of large temporary arrays.

    malloc releases such memory to the OS immediately unless an even larger block has already been
    freed. Reallocating it for every image takes about 20% of an augmentation task's runtime.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read all input batches before yielding any, spilling to a temp file if there are several.

    Intended for tasks with both large input and large output, whose socket to the JVM can stall for
    minutes when its buffers are full in both directions.
    """
    first_batches = list(islice(batches, 2))
    if len(first_batches) < 2:
        yield from first_batches
        return
    write_options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with tempfile.TemporaryFile() as file:
        with pa.ipc.new_stream(
            file, first_batches[0].schema, options=write_options
        ) as writer:
            for batch in chain(first_batches, batches):
                writer.write_batch(batch)
        del first_batches, batch
        file.seek(0)
        yield from pa.ipc.open_stream(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists or :func:`packed_floats` to a matrix."""
    if lists.type in (pa.binary(), pa.large_binary()):
        return as_bytes(lists).view(np.float32)
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def packed_floats(lists: pa.Array) -> pa.Array:
    """Pack equal-length lists into float32 binary values, which Spark copies without conversion."""
    return as_binary(as_matrix(lists).astype(np.float32).view(np.uint8))


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a uint8 matrix, one row each."""
    width = len(values[0].as_py())
    fixed = values.cast(pa.binary(width))
    return np.ndarray(
        (len(fixed), width), np.uint8, fixed.buffers()[1], fixed.offset * width
    )


def as_padded_matrix(lists: pa.Array, filler: int) -> np.ndarray:
    """Convert an array of integer lists to a matrix, right-padding short rows with ``filler``."""
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.full(mask.shape, filler, np.int32)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_binary(stack: np.ndarray) -> pa.Array:
    """Convert a byte array to an Arrow array with one binary value per entry along axis 0."""
    data = np.ascontiguousarray(stack, np.uint8)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data[0].size
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(data), buffers)
