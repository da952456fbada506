"""NumPy helpers for ragged arrays, represented as flat values plus row sizes."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    values = np.repeat(starts - offsets[:-1], sizes)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*keys))


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size `length` marking the indices covered by at least one [start, end)."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(fields[record_dtype.names[0]]), record_dtype)
    for name in record_dtype.names:
        result[name] = fields[name]
    return result


def list_column(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row sizes of a list column, which must not contain nulls."""
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()).astype(
        np.int64
    )


def binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values into one binary value, which Spark transfers faster than an array."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values.view(np.uint8))]
    )


def binary_values(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `binary_column` without copying. Also reads the bytes of a string column."""
    column = column.cast(pa.binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets).astype(np.int64) // values.itemsize
