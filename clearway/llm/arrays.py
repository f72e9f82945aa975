"""Vectorized conversions between Arrow columns and NumPy arrays within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The SplitMix64 finalizer's multipliers, and the generator's odd increment.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the row offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    if not len(column) or data_buffer is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows hold the bytes of the values between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_starts(sorted_values)), len(sorted_values))


def split_batch_by_size(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of data in ``column``; oversized rows stay whole."""
    _, offsets = flatten_bytes(batch[column])
    for start, end in pairwise(run_bounds(offsets[:-1] // max_bytes)):
        yield batch.slice(start, end - start)
