"""Utilities for ragged NumPy arrays and for converting them to and from Arrow arrays.

A ragged array is a flat array of values with `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    if len(non_empty_rows):
        sums[non_empty_rows] = np.add.reduceat(
            values, offsets[non_empty_rows], dtype=dtype
        )
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of consecutive equal keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def binary_array_to_numpy(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array_to_numpy(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
