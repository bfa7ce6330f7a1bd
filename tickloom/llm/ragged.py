"""Ragged array utilities. Variable-length rows are stored as a flat array of values plus an array of row sizes."""

import numpy as np
import pyarrow as pa


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1`` of all rows."""
    offsets = row_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, row_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys using only the high bits that fit in a 64-bit integer alongside an index.

    Sorting these packed integers is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = keys.view(np.uint64) >> max(
        int(keys.max(initial=0)).bit_length() + index_bits - 64, 0
    )
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative keys, and each key's index into them."""
    order = approximate_argsort(keys)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        return np.unique(keys, return_inverse=True)
    starts, sizes = find_runs(sorted_keys)
    codes = np.empty_like(order)
    codes[order] = row_indices(sizes)
    return sorted_keys[starts], codes


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted keys, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    index = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[index] == queries, index, -1)


# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash for each row of 64-bit integer columns. The hash depends on column order."""
    state = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        state += column.view(np.uint64)
        state += GOLDEN_GAMMA
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            state ^= state >> shift
            state *= multiplier
        state ^= state >> 31
    return state


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column without nulls as fixed-width values and row sizes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each row's fixed-width values into a binary column."""
    offsets = row_offsets(sizes) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def to_list(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(row_offsets(sizes), pa.int32()), values)


def to_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode non-negative integers as a binary column of varints (7 bits per byte) to reduce shuffle size."""
    max_value = int(values.max(initial=0))
    values, widths = values.astype(np.min_scalar_type(max_value)), np.ones(
        len(values), np.uint8
    )
    for bits in range(7, max_value.bit_length(), 7):
        widths += (values >= 1 << bits).view(np.uint8)
    offsets = row_offsets(widths)
    # One leading padding byte makes each varint's end offset the index of its last byte.
    data = np.empty(offsets[-1] + 1, np.uint8)
    positions = offsets[1:]
    data[positions] = values.astype(np.uint8) & 127
    while len(pending := np.flatnonzero(values > 127)):
        values = values.take(pending) >> 7
        positions = positions.take(pending) - 1
        data[positions] = values.astype(np.uint8) | 128
    return to_binary(data[1:], np.diff(offsets[row_offsets(sizes)]))


def from_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``to_varints`` into values and row sizes."""
    data, byte_sizes = from_binary(column)
    ends = np.flatnonzero(data < 128)
    # Most varints are one or two bytes long. Decoding those at every offset is cheaper than gathering them first.
    prev_bytes = np.roll(data, 1)
    is_continuation = prev_bytes > 127
    values = (
        ((prev_bytes * is_continuation & 127).astype(np.uint16) << 7 | data)
        .take(ends)
        .astype(np.int64)
    )
    pending = np.flatnonzero((is_continuation & np.roll(is_continuation, 1)).take(ends))
    lookback = 2
    while len(pending):
        positions = ends[pending] - lookback
        values[pending] |= (data[positions] & 127).astype(np.int64) << 7 * lookback
        pending = pending[is_continuation[positions]]
        lookback = lookback + 1
    return values, np.diff(np.searchsorted(ends, row_offsets(byte_sizes)))
