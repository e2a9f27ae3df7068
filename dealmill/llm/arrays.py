"""Executor-side helpers that represent texts and ragged arrays as flat NumPy arrays.

A ragged array is a pair: its flat ``values``, and ``offsets`` holding the start of each row plus the end of the last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8. Nulls become empty, and invalid bytes are replaced with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_slices(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Split a ragged array into row slices of at most ``max_values`` values. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def byte_slices(
    texts: pa.Array, target_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a binary array without nulls into ragged arrays of about ``target_bytes`` to bound task scratch memory."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)
    for start, end in row_slices(offsets, target_bytes):
        yield values[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with the bytes of each row of a ragged array."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every bit depends on all others (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
