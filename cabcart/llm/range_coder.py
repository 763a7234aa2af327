"""Adaptive arithmetic coding for one block of token ids, starting from an empty model.

The block is split into equal-length lanes, each with its own 64-bit range coder. Lanes advance in
lockstep, so each numpy operation is vectorised over thousands of them. All lanes share one
``ContextMixture``. The decoder replays the encoder's model updates, so no model is stored.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

from cabcart.llm.arrays import lengths_to_offsets
from cabcart.llm.context_mixing import ID_BITS, TOTAL_BITS, ContextMixture

_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_FULL_RANGE = np.iinfo(np.uint64).max
_STRIP_ROWS = 64


class Code(NamedTuple):
    """A block of ``count`` ids encoded as 32-bit ``digits``, with ``lane_sizes`` digits per lane.

    ``occurs`` is a mask of the ids in use; the model assigns no probability to any other id.
    """

    count: int
    occurs: np.ndarray
    lane_sizes: np.ndarray
    digits: np.ndarray


def encode(ids: np.ndarray) -> Code:
    """Compress token ids, which must be below ``2 ** ID_BITS``."""
    if (max_id := int(ids.max(initial=0))) >> ID_BITS:
        raise ValueError(f"token id {max_id} does not fit into {ID_BITS} bits")
    occurs = np.zeros(max_id + 1, bool)
    occurs[ids] = occurs[0] = True
    num_lanes, lane_length = _lane_layout(len(ids))
    grid = np.zeros((num_lanes, lane_length), np.int32)
    grid.ravel()[: len(ids)] = ids
    grid = _transposed_lookup(np.cumsum(occurs, dtype=np.int32) - 1, grid)

    # Between emitted digits, ``low`` grows by less than ``width``, so it overflows at most once.
    low, carry = np.zeros(num_lanes, np.uint64), np.zeros(num_lanes, bool)
    width = np.full(num_lanes, _FULL_RANGE, np.uint64)
    emitted = []
    lane_dtype = np.min_scalar_type(num_lanes)

    def emit_digits(lanes: np.ndarray) -> None:
        lows = low[lanes]
        emitted.append((lanes.astype(lane_dtype), carry[lanes], lows >> _DIGIT_BITS))
        carry[lanes] = False
        low[lanes] = lows << _DIGIT_BITS
        width[lanes] <<= _DIGIT_BITS

    model = ContextMixture(num_lanes, int(occurs.sum()))
    for symbols in grid:
        starts, sizes = model.advance(symbols)
        width >>= TOTAL_BITS
        increment = np.multiply(starts, width, out=starts)
        low += increment
        carry |= low < increment
        width *= sizes
        emit_digits((width <= _DIGIT_MASK).nonzero()[0])
    for _ in range(2):
        emit_digits(np.arange(num_lanes))
    lane_ids, carries, digits = map(np.concatenate, zip(*emitted))
    emitted.clear()
    digits |= carries.astype(np.uint64) << _DIGIT_BITS
    digits_by_lane = digits[np.argsort(lane_ids, kind="stable")]
    return Code(
        len(ids), occurs, np.bincount(lane_ids), _propagate_carries(digits_by_lane)
    )


def decode(code: Code) -> np.ndarray:
    """Decompress the output of ``encode`` into little-endian 32-bit token ids."""
    num_lanes, lane_length = _lane_layout(code.count)
    grid = np.empty((lane_length, num_lanes), np.int32)
    digits = code.digits.astype(np.uint32)
    cursors = lengths_to_offsets(code.lane_sizes)[:-1] + 1
    range_offset = (
        digits[cursors - 1].astype(np.uint64) << _DIGIT_BITS | digits[cursors]
    )
    width = np.full(num_lanes, _FULL_RANGE, np.uint64)
    alphabet = np.flatnonzero(code.occurs).astype("<u4")
    model = ContextMixture(num_lanes, len(alphabet))
    for symbols in grid:
        width >>= TOTAL_BITS
        symbols[:] = model.locate((range_offset // width).astype(np.int32))
        starts, sizes = model.advance(symbols)
        range_offset -= np.multiply(starts, width, out=starts)
        width *= sizes
        refill_lanes = (width <= _DIGIT_MASK).nonzero()[0]
        cursors[refill_lanes] = next_pos = cursors[refill_lanes] + 1
        range_offset[refill_lanes] = (
            range_offset[refill_lanes] << _DIGIT_BITS | digits[next_pos]
        )
        width[refill_lanes] <<= _DIGIT_BITS
    return _transposed_lookup(alphabet, grid).ravel()[: code.count]


def _transposed_lookup(table: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Compute ``table[grid.T]`` in strips that fit in the CPU cache."""
    result = np.empty(grid.T.shape, table.dtype)
    for start in range(0, len(grid), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        result[:, strip] = table.take(grid[strip]).T
    return result


def _lane_layout(count: int) -> tuple[int, int]:
    """Return the lane count and length. More lanes are faster, but each adds ten bytes."""
    lane_length = isqrt(count // 2) + 16
    return -(-count // lane_length), lane_length


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry each digit's overflow into the previous digit. A lane's first digit never overflows."""
    while (overflow := digits >> _DIGIT_BITS).any():
        digits &= _DIGIT_MASK
        digits[:-1] += overflow[1:]
    return digits
