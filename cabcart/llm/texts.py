"""Vectorized word splitting and hashing for batches of text, with no Python object per word."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabcart.llm.arrays import mix64, lengths_to_offsets, concat_ranges, segment_sums

_PADDING = 32
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within a batch, in ascending order. ``offsets`` groups them by text."""

    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """A batch of texts in one contiguous UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        """Copy ``column`` into a padded buffer, lowercasing A-Z if ``fold_case`` is set."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        self.offsets = offsets - offsets[0]
        padded = np.zeros(self.offsets[-1] + _PADDING, np.uint8)
        self.data = padded[:-_PADDING]
        self.data[:] = np.frombuffer(data_buffer, np.uint8, len(self.data), offsets[0])
        self._eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        if fold_case:
            self.data += self.is_between("A", "Z") * np.uint8(ord("a") - ord("A"))

    def is_between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_any(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return reduce(
            np.logical_or, (self.data == ord(character) for character in characters)
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.is_between("\t", "\r")

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        begins = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(begins, ends, np.searchsorted(begins, self.offsets))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the first 8 bytes of each range as a uint64, zero-padding shorter ranges."""
        return self._eights[positions] & _BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        lengths = spans.ends - spans.begins
        hashes = mix64(self.load(spans.begins, lengths)) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunk_hashes = mix64(
            self.load(spans.begins[span_idx] + offsets, lengths[span_idx] - offsets)
        )
        hashes[long_idx] += segment_sums(
            mix64(chunk_hashes + offsets.view(np.uint64)),
            lengths_to_offsets(chunk_counts),
        )
        return hashes


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams within each text, and their per-text offsets."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(n):
        hashes = mix64(hashes + word_hashes[shift : shift + num_windows])
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
