"""Language-independent structural features for classifying lines as prose or noise."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabcart.llm.arrays import changes, mix64, segment_ids, segment_sums
from cabcart.llm.texts import Spans, Texts

_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
_CHARS_BY_CLASS = {
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _SYMBOL: string.punctuation,
    _PUNCTUATION: ".,;:?'\"()-",
}
_CLASS_BY_BYTE = {
    ord(char): char_class
    for char_class, chars in _CHARS_BY_CLASS.items()
    for char in chars
}
_CHAR_CLASS_TABLE = bytes(_CLASS_BY_BYTE.get(byte, _OTHER) for byte in range(256))

# Scaled-down features need larger weights, which regularisation penalises, so a line's own
# features dominate those of its neighbours.
_NEIGHBOUR_SCALE = 0.25


class Lines(NamedTuple):
    """Lines with at least one word. ``linked`` is true for all but the first line of each text."""

    offsets: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    linked: np.ndarray
    features: np.ndarray


def extract_line_features(column: pa.Array) -> Lines:
    """Split texts into lines and compute their features. ``begins`` and ``sizes`` are in bytes."""
    texts = Texts(column)
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    first_words = np.searchsorted(words.begins, lines.begins)
    has_words = np.diff(first_words, append=len(words.begins)) > 0
    begins = lines.begins[has_words]
    sizes = (lines.ends - lines.begins)[has_words]
    word_offsets = np.append(first_words[has_words], len(words.begins))
    offsets = np.searchsorted(begins, texts.offsets)
    text_ids = segment_ids(offsets)
    features = _compute_features(texts, words, word_offsets)
    return Lines(
        offsets, begins - texts.offsets[text_ids], sizes, ~changes(text_ids), features
    )


def with_neighbours(features: np.ndarray, has_previous: np.ndarray) -> np.ndarray:
    """Append the scaled features of the previous and next lines, zero-padded at text boundaries."""
    scale = _NEIGHBOUR_SCALE * has_previous[:, None]
    previous = np.roll(features, 1, axis=0) * scale
    following = np.roll(features * scale, -1, axis=0)
    return np.hstack([features, previous, following])


def _compute_features(
    texts: Texts, words: Spans, word_offsets: np.ndarray
) -> np.ndarray:
    char_classes = np.frombuffer(
        texts.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
    )
    byte_offsets = np.append(words.begins[word_offsets[:-1]], len(char_classes))
    lengths = words.ends - words.begins
    first_class = char_classes[words.begins]
    last_class = char_classes[words.ends - 1]
    n_words = np.diff(word_offsets)
    n_bytes = segment_sums(lengths, word_offsets)
    word_flags = [
        *_flag_repetitions(texts, words),
        lengths <= 3,
        lengths > 20,
        first_class == _CAPITAL,
        first_class == _SYMBOL,
        last_class == _SYMBOL,
    ]
    ratios = np.column_stack(
        [
            segment_sums(char_classes == char_class, byte_offsets) / n_bytes
            for char_class in _CHARS_BY_CLASS
        ]
        + [segment_sums(flags, word_offsets) / n_words for flags in word_flags]
    )
    line_features = [
        np.ones(len(n_words)),
        np.log(n_words),
        np.log(n_bytes / n_words),
        first_class[word_offsets[:-1]] == _CAPITAL,
        last_class[word_offsets[1:] - 1] == _PUNCTUATION,
    ]
    return np.column_stack([*line_features, ratios, np.sqrt(ratios)])


def _flag_repetitions(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Flag words that repeat the previous word, and words that end a repeated bigram, per text."""
    text_ids = segment_ids(words.offsets)
    hashes = texts.hashes(words) + mix64(text_ids)
    previous = np.roll(hashes, 1) * ~changes(text_ids)
    index_bits = len(text_ids).bit_length()
    bigram_keys = np.sort(
        (mix64(previous) + hashes).view(np.int64) << index_bits
        | np.arange(len(text_ids))
    )
    seen_before = np.empty(len(text_ids), bool)
    seen_before[bigram_keys & ((1 << index_bits) - 1)] = ~changes(
        bigram_keys >> index_bits
    )
    return hashes == previous, seen_before
