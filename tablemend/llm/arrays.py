"""Executor-side helpers for variable-length Arrow columns as flat NumPy arrays with offsets.

Row ``i`` of a flat array spans ``offsets[i]`` to ``offsets[i + 1]``, and offsets start at 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Storage type for token ids: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of a list column, treating nulls as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct_values(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield row slices of at most ``size`` bytes or elements; an oversized row gets its own."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


class MemoizedArrowFunction:
    """Memoize an element-wise Arrow function, clearing the cache when it exceeds ``max_bytes``."""

    def __init__(self, function: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._function = function
        self._max_bytes = max_bytes
        self._known: tuple[pa.Array, pa.Array] | None = None

    def __call__(self, values: pa.Array) -> pa.Array:
        cached_keys, results = self._known or (values[:0], self._function(values[:0]))
        distinct, indices = distinct_values(pa.concat_arrays([cached_keys, values]))
        results = pa.concat_arrays(
            [results, self._function(distinct[len(cached_keys) :])]
        )
        is_full = distinct.nbytes + results.nbytes > self._max_bytes
        self._known = None if is_full else (distinct, results)
        return results.take(indices[len(cached_keys) :])
