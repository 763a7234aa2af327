"""Content-defined chunking of text.

A 16-bit rolling gear hash, ``h = 2 * h + GEAR[byte]``, depends only on the last 16 bytes. A chunk
ends after each word whose hash is the minimum of some sliding window of words. Boundaries therefore
depend only on local context: an insertion shifts only nearby boundaries, and a passage is chunked
the same way wherever it appears. Using window minima instead of a hash threshold also caps the
chunk length at the window size.
"""

from dataclasses import dataclass

import numpy as np

from cabcart.llm.arrays import mix64, segment_ids, concat_ranges
from cabcart.llm.texts import Spans, Texts

_HASH_BITS = 16
GEAR = mix64(np.arange(1, 257)).astype(np.uint16)


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of at most ``window`` words, averaging about half that.

    Chunks this short repeat by chance, so each is extended with the following chunks to at least
    ``min_words`` words before comparison. Shorter duplicates are never detected.
    """

    window: int = 10
    min_words: int = 24

    @property
    def certain_words(self) -> int:
        """Duplicate length that guarantees detection: covers hash warm-up and one full span."""
        return _HASH_BITS // 2 + 2 * self.window + self.min_words - 2

    def cuts(self, texts: Texts, words: Spans) -> np.ndarray:
        """Return the index of each chunk's first word, followed by the total word count."""
        sort_keys = gear_hashes(texts, words) << 32 | np.arange(len(words.ends))
        window_min = sort_keys.copy()
        for shift in range(1, self.window):
            np.minimum(window_min[:-shift], sort_keys[shift:], out=window_min[:-shift])
        windows_per_text = np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], windows_per_text)
        is_boundary = np.zeros(len(sort_keys) + 1, bool)
        is_boundary[(window_min[window_starts] & 0xFFFFFFFF) + 1] = is_boundary[
            words.offsets
        ] = True
        return np.flatnonzero(is_boundary)

    def stretches(self, texts: Texts) -> Spans:
        """Extend chunks to spans of at least ``min_words``, plus one covering each text's tail."""
        words = texts.words()
        boundaries = self.cuts(texts, words)
        text_end = words.offsets[
            np.searchsorted(words.offsets, boundaries[:-1], "right")
        ]
        has_min_words = boundaries[:-1] + self.min_words <= text_end
        span_start = boundaries[:-1][has_min_words]
        text_end = text_end[has_min_words]
        span_end = boundaries[np.searchsorted(boundaries, span_start + self.min_words)]

        needs_tail = np.flatnonzero(
            (np.diff(text_end, append=-1) != 0) & (span_end < text_end)
        )
        begins = words.begins[
            np.insert(span_start, needs_tail + 1, span_start[needs_tail])
        ]
        ends = words.ends[np.insert(span_end, needs_tail + 1, text_end[needs_tail]) - 1]
        return Spans(begins, ends, np.searchsorted(begins, texts.offsets))


def gear_hashes(texts: Texts, words: Spans) -> np.ndarray:
    """Compute the rolling hash at the end of each word, resetting it for each text."""
    hashes = np.append(np.uint16(0), GEAR[texts.data])
    shift = 1
    while shift < _HASH_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    text_start = texts.offsets[segment_ids(words.offsets)]
    carryover = hashes[text_start] << np.minimum(words.ends - text_start, _HASH_BITS)
    return (hashes[words.ends] - carryover) & ((1 << _HASH_BITS) - 1)
