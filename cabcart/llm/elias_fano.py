"""Elias-Fano coding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of all values are bit-packed. The high bits are unary-coded: value ``i`` sets bit
``high + i`` of a bit vector.
"""

import struct
from functools import cached_property

import numpy as np

from cabcart.llm.arrays import blocks

_HEADER = struct.Struct("<QQ")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty ascending array of integers from 0 to ``2 ** 56``. Allows duplicates."""
    count, max_value = len(values), int(values[-1])
    width = max((max_value // count).bit_length() - 1, 0)
    packed = np.zeros(_low_word_count(count, width), "<u8")
    unary = np.zeros((max_value >> width) + count + 2, bool)
    for block in blocks(count):
        block_values = values[block]
        index = np.arange(block.start, block.start + len(block_values))
        lows = (block_values & ((1 << width) - 1)).view(np.uint64)
        bit_offsets = index * width
        shifts = (bit_offsets & 63).view(np.uint64)
        np.add.at(packed, bit_offsets >> 6, lows << shifts)
        np.add.at(packed[1:], bit_offsets >> 6, lows >> (64 - shifts))
        unary[(block_values >> width) + index] = True
    return b"".join([_HEADER.pack(count, width), packed, np.packbits(unary)])


class Sequence:
    """Provides vectorised, in-place access to the output of ``encode``.

    The low bits are never copied. The select indexes over the high bits are built lazily in memory,
    since a task reads a large part of a sequence.
    """

    def __init__(self, encoded: np.ndarray):
        self.count, self._width = _HEADER.unpack_from(encoded)
        low_bytes = 8 * _low_word_count(self.count, self._width)
        self._lows = np.ndarray(
            low_bytes - 7, "<i8", encoded, _HEADER.size, strides=(1,)
        )
        self._unary = encoded[_HEADER.size + low_bytes :]
        self._mask = (1 << self._width) - 1

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._width | self._low(positions)

    def successor(
        self, values: np.ndarray, within: tuple[np.ndarray, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the position of the first element >= each value, or ``count`` if there is none.

        ``within`` clips each result to an inclusive position range, which narrows the search.
        """
        starts = self._bucket_starts
        buckets = np.minimum(values >> self._width, len(starts) - 2)
        begin = starts[buckets].astype(np.int64)
        end = starts[1:][buckets].astype(np.int64)
        if within is not None:
            begin = begin.clip(*within)
            end = end.clip(*within)
        # Sort the binary searches by step count so the active ones always form a suffix.
        sizes = end - begin
        search_steps = np.frexp(sizes)[1].astype(np.uint8)
        order = np.argsort(search_steps, kind="stable")
        left = begin[order]
        sizes = sizes[order]
        lows = values[order] & self._mask
        for done in np.cumsum(np.bincount(search_steps))[:-1]:
            half = sizes[done:] >> 1
            left[done:] += (self._low(left[done:] + half) < lows[done:]) * (
                sizes[done:] - half
            )
            sizes[done:] = half
        begin[order] = left
        return begin

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (self._lows[bit_offsets >> 3] >> (bit_offsets & 7)) & self._mask

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._unary).view(bool)).astype(np.uint32)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """Start position of each high-bits bucket: the number of elements in lower buckets."""
        zeros = np.flatnonzero(np.unpackbits(~self._unary).view(bool))
        return np.append(0, zeros - np.arange(len(zeros))).astype(np.uint32)


def _low_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2
