"""Encode text to token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at word boundaries and each worker caches the
ids of recent words in a fixed-size hash table. The result matches tokenizing each text whole.
"""

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import punctuation, whitespace
from threading import Timer
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from cabcart.llm.arrays import (
    binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from cabcart.llm.texts import Texts

_SLOT_BITS = 21
_POOL_IDS = 1 << 24
_KEY_BYTES = 23
_WORDS_PER_CALL = 256
_IDLE_SECONDS = 1.0
_CLOSING_PUNCTUATION = ".,!?;:#$%&*"

# Pre-tokenizer regex for BPE vocabularies with an end-of-word suffix. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"

# Latin, Greek and Cyrillic. Unicode normalization never combines adjacent letters in these scripts.
_SIMPLE_SCRIPTS = range(0x530)
_FIRST_ACCENT_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer's JSON definition and an optional end token id to append to every document.

    Special tokens that appear literally in a text get their special ids, as in ``tokenizers``.
    """

    definition: str = field(repr=False)
    end_id: int | None = None

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, end_id: int | None = None
    ) -> Self:
        """Load a file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian uint32 token ids and per-text offsets. Null is treated as empty."""
        _cancel_release()
        ids, offsets = _worker_encoder(self.definition).encode(column)
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """An encoder that caches each word's token ids in a hash table.

    Each slot holds four uint64 values: three for the word's bytes and one for the location of its
    ids in the pool. Keys are compared in full, so a hash collision only causes a cache miss.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _encodes_word_by_word(config)
        use_fast_path = self._by_word and _supports_alphabetic_fast_path(config)
        self._letter_words = (
            _AlphabeticFastPath(self._tokenizer) if use_fast_path else None
        )
        self._table = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(_POOL_IDS, "<u4")
        self._used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._tokenize(column.fill_null("").to_pylist())
        texts = Texts(column)
        if self._letter_words:
            self._letter_words.unify(texts)
        boundaries = _word_boundaries(texts)
        locations = self._places(texts, boundaries).view(np.int64)
        counts = locations & 0xFFFFFFFF
        ids = self._pool.take(concat_ranges(locations >> 32, counts))
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)],
        )

    def _places(self, texts: Texts, boundaries: np.ndarray) -> np.ndarray:
        """Return each word's pool offset (high 32 bits) and token count (low 32 bits)."""
        if self._used > _POOL_IDS * 0.9:
            self._table.fill(0)
            self._used = 0
        lengths = np.diff(boundaries)
        keys = np.zeros((3, len(lengths)), np.uint64)
        keys[0] = texts.load(boundaries[:-1], lengths)
        for part, offset in zip(keys[1:], (8, 16)):
            long_idx = np.flatnonzero(lengths > offset)
            part[long_idx] = texts.load(
                boundaries[long_idx] + offset, lengths[long_idx] - offset
            )
        keys[2] |= lengths.view(np.uint64) << 56
        slots = (mix64(keys[0] + mix64(keys[1] + keys[2])) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        *slot_keys, locations = self._table.take(slots, axis=0).T
        is_mismatch = (
            (slot_keys[0] != keys[0])
            | (slot_keys[1] != keys[1])
            | (slot_keys[2] != keys[2])
        )
        misses = np.flatnonzero(is_mismatch | (lengths > _KEY_BYTES))

        words = binary_column(texts.data, boundaries).take(misses).dictionary_encode()
        locations[misses] = self._learn(words.dictionary)[words.indices.to_numpy()]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._table[slots[cacheable]] = np.column_stack(
            [part[cacheable] for part in (*keys, locations)]
        )
        return locations

    def _learn(self, words: pa.Array) -> np.ndarray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        strategies = [
            (_is_plain_word, self._tokenize_together),
            (lambda word: True, self._tokenize),
        ]
        if self._letter_words:
            strategies.insert(
                0, (self._letter_words.pattern.fullmatch, self._tokenize_letters)
            )
        locations = np.empty(len(strings), np.int64)
        remaining = np.arange(len(strings))
        for predicate, tokenize in strategies:
            is_match = np.fromiter(
                map(predicate, strings[remaining]), bool, len(remaining)
            )
            matched = remaining[is_match]
            remaining = remaining[~is_match]
            for start in range(0, len(matched), _WORDS_PER_CALL):
                batch_idx = matched[start : start + _WORDS_PER_CALL]
                locations[batch_idx] = self._keep(
                    *tokenize(strings[batch_idx].tolist())
                )
        return locations

    def _keep(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, 2 * self._used)
        self._pool[start : self._used] = ids
        return (start + offsets[:-1]) << 32 | np.diff(offsets)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids_per_text = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids_per_text), np.int64))
        return (
            np.fromiter(chain.from_iterable(ids_per_text), "<u4", offsets[-1]),
            offsets,
        )

    def _tokenize_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words as one string (2x faster), falling back on a word count mismatch."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        offsets = run_offsets(np.array(encoding.word_ids))
        if len(offsets) != len(words) + 1:
            return self._tokenize(words)
        return np.array(encoding.ids, "<u4"), offsets

    def _tokenize_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Use the fast path (another 2x), falling back if a word has no end-of-word token."""
        ids, offsets = self._letter_words.tokenize(words)
        return (
            (ids, offsets) if len(offsets) == len(words) + 1 else self._tokenize(words)
        )


class _AlphabeticFastPath:
    """Passes words that match ``pattern`` directly to a BPE model with an end-of-word suffix.

    For these words, normalization and pre-tokenization only map each letter independently, yet take
    half the runtime. The mapping is precomputed once per letter instead of running for every word.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, _SIMPLE_SCRIPTS)):
            (normalized, _), *extra_pieces = pre_tokenize(normalize(f"a{letter}a"))
            if not extra_pieces:
                self._spelling[ord(letter)] = normalized[1:-1]
        self.pattern = re.compile(
            f"[{whitespace}]*[{''.join(map(chr, self._spelling))}]+"
        )
        self._spelling |= dict.fromkeys(map(ord, whitespace), " ")
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocab = self._model.get_vocab()
        self._ends_word = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self._ends_word[list(vocab.values())] = [
            token.endswith(_WORD_END) for token in vocab
        ]

    def unify(self, texts: Texts) -> None:
        """Normalize differences the tokenizer ignores, in place, so fewer words need caching.

        Newlines become spaces. If the tokenizer is case-insensitive, an uppercase letter after a
        space is lowercased, unless it might be followed by a combining accent.
        """
        data = texts.data
        data[data == ord("\n")] = ord(" ")
        if self._spelling[ord("A")] == "a":
            upper_idx = np.flatnonzero(texts.is_between("A", "Z")[1:-1]) + 1
            can_lower = (data[upper_idx - 1] == ord(" ")) & (
                data[upper_idx + 1] < _FIRST_ACCENT_BYTE
            )
            data[upper_idx[can_lower]] += ord("a") - ord("A")

    def tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the word offsets derived from end-of-word tokens."""
        text = " ".join(words).translate(self._spelling)
        ids = np.array(self._model.encode_batch_fast([text])[0].ids, "<u4")
        return ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)


_worker_encoder = lru_cache(maxsize=1)(_CachingEncoder)
_pending_release: list[Timer] = []


def release_when_idle() -> None:
    """Free this worker's tokenizer and word cache after a timeout, unless it encodes again first.

    Spark reuses Python workers, which would otherwise hold this memory through all later stages.
    """
    _cancel_release()
    timer = Timer(_IDLE_SECONDS, _worker_encoder.cache_clear)
    timer.daemon = True
    timer.start()
    _pending_release.append(timer)


def _cancel_release() -> None:
    while _pending_release:
        _pending_release.pop().cancel()


def _is_plain_word(word: str) -> bool:
    return word[0] == " " and word[1:].isalpha()


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets of text boundaries, whitespace runs and closing punctuation after a letter."""
    data = texts.data
    is_boundary = np.append(texts.is_space(), True)
    is_boundary[1:] &= data > ord(" ")
    # Don't split after a character with one of these UTF-8 lead bytes: it may also be whitespace.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= ~texts.is_between("\xe1", "\xe3")[:-2]
    is_letter = texts.is_between("a", "z") | texts.is_between("A", "Z")
    is_boundary[1:-1] |= is_letter[:-1] & texts.is_any(_CLOSING_PUNCTUATION)[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_word_by_word(config: dict) -> bool:
    """Return True if no tokenizer step depends on context across ``_word_boundaries``."""
    normalizers = _steps(config["normalizer"], "normalizers")
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    normalizes_per_char = all(
        step["type"] in ("NFC", "NFD", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in normalizers
    )
    splits_words = any(
        step.get("use_regex")
        or (step.get("pattern"), step.get("invert")) == ({"Regex": _WORD_PATTERN}, True)
        for step in pre_tokenizers[:1]
    )
    adds_no_prefix = all(
        step["type"] in ("Split", "ByteLevel") and not step.get("add_prefix_space")
        for step in pre_tokenizers
    )
    has_simple_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(rf"[\s{_CLOSING_PUNCTUATION}]", token["content"])
        for token in config["added_tokens"]
    )
    return (
        normalizes_per_char
        and splits_words
        and adds_no_prefix
        and has_simple_added_tokens
    )


def _supports_alphabetic_fast_path(config: dict) -> bool:
    """Return True if the model sees a run of letters as one word and adds an end-of-word suffix."""
    split_step, *later_steps = _steps(config["pre_tokenizer"], "pretokenizers")
    return (
        config["model"].get("end_of_word_suffix") == _WORD_END
        and split_step.get("behavior") == "Removed"
        and all(
            step["type"] == "ByteLevel" and not step.get("use_regex", True)
            for step in later_steps
        )
        and all(token["content"][0] in punctuation for token in config["added_tokens"])
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
