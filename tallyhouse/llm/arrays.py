"""NumPy and Arrow helpers for ragged arrays: variable-length runs stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by `run_start_mask`."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def positions_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    starts, lengths = run_starts_and_lengths(is_run_start)
    return np.arange(len(is_run_start)) - np.repeat(starts, lengths)


def in_multi_row_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a run of more than one row."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`. Oversized rows get their own slice."""
    cumulative = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    return np.diff(_get_offsets(values))


def _get_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32, count
    )
    return offsets[values.offset :].astype(np.int64)


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string array without nulls."""
    offsets = _get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `unpack_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the length of each list."""
    return lists.flatten().to_numpy(), get_value_lengths(lists)


def pack_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and lengths. Inverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_structs(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
