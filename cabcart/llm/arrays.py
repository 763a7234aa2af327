"""NumPy helpers for ragged arrays, stored as flat values plus segment offsets.

``offsets`` always has one more entry than there are segments: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Multipliers from the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Elements per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Booleans are summed as integers."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def blocks(length: int) -> Iterator[slice]:
    """Split ``length`` elements into slices that fit in the CPU cache."""
    return (
        slice(begin, begin + _BLOCK_SIZE) for begin in range(0, length, _BLOCK_SIZE)
    )


def apply_in_blocks(
    func: Callable[..., np.ndarray],
    columns: Sequence[np.ndarray],
    dtype: DTypeLike = np.int64,
) -> np.ndarray:
    """Evaluate an element-wise ``func(*columns)`` in blocks to avoid large temporary arrays.

    The columns may come from ``downcast``; ``func`` always receives 64-bit integers.
    """
    result = np.empty(len(columns[0]), dtype)
    for block in blocks(len(result)):
        result[block] = func(
            *(column[block].astype(np.int64, copy=False) for column in columns)
        )
    return result


def smallest_dtype(values: np.ndarray) -> np.dtype:
    """Return the smallest unsigned dtype that fits, or the input dtype if any value is negative."""
    bits = np.bitwise_or.reduce(values)
    return values.dtype if bits < 0 else np.min_scalar_type(bits)


def downcast(values: np.ndarray) -> np.ndarray:
    """Downcast integers to save memory. Safe to copy and compare, but arithmetic may overflow."""
    return values.astype(smallest_dtype(values), copy=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to ``uint64`` with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds one segment's raw bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
