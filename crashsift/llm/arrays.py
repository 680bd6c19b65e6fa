"""Ragged NumPy arrays and their Arrow forms, for work inside tasks.

A ragged array is a flat array of values with ``bounds``: row i is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at a time; its working memory is some dozen times this.
CHUNK_BYTES = 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into parts of about ``size`` bytes in the given columns."""
    for batch in batches:
        weights = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        firsts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(weights)[:-1] // size)
        )
        for first, end in pairwise([*firsts, batch.num_rows]):
            yield batch.slice(first, end - first)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all values end to end, and their bounds. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    content = data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
    return content, bounds - bounds[0]


def to_binary_array(values: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per row."""
    offsets = pa.array(bounds * memoryview(values).itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """The bounds of rows with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def take_rows(
    values: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, as another."""
    starts = bounds[rows]
    lengths = bounds[1:][rows] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a row and a 32-bit code, in order, and how often each occurs."""
    keys = np.sort((rows.astype(np.int64, copy=False) << 32) | codes)
    firsts = np.flatnonzero(run_start_mask(keys))
    distinct = keys[firsts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(firsts, append=len(keys))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a fixed bijection of unsigned 64-bit values that looks random."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
