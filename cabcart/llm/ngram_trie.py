"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Contexts are stored in reverse order, last word first. Each context node has a back-off weight and
points to its successor words, which have smoothed probabilities. A level consists of three arrays:
each parent's child offset, the children's word ids, and a one-byte quantised logarithm per child.
Each id is offset by the last value of the previous parent, which makes the whole level monotonic,
so a child lookup is a single successor search relative to that value.

N-grams are passed as columns of word ids: the predicted word, then its context, nearest word first.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from cabcart.llm import elias_fano
from cabcart.llm.arrays import (
    blocks,
    changes,
    apply_in_blocks,
    downcast,
    lengths_to_offsets,
    run_offsets,
)

Unigrams = Callable[[np.ndarray], np.ndarray]
Bigrams = Callable[[Sequence[np.ndarray]], np.ndarray]

ID_BITS = 36

_ID_MASK = (1 << ID_BITS) - 1
# Byte b encodes the log10 value -(b / 64) ** 2. Precision is highest for values near 1, which is
# typical of back-off weights.
_QUANTISATION_STEPS = 64
_LOG10_TABLE = -((np.arange(256) / _QUANTISATION_STEPS) ** 2)
# Fibonacci hashing spreads out the lowest ids, which belong to the most frequent words.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class SharedBigrams(NamedTuple):
    """Corpus-wide statistics for context words whose n-grams are split across shards.

    These words have the lowest ids, which index ``totals`` and ``back_offs``. ``counts`` holds the
    continuation counts of this shard's bigrams with those contexts, sorted by context, then word.
    """

    counts: np.ndarray
    totals: np.ndarray
    back_offs: np.ndarray


def group_ngrams(
    ngrams: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Group equal n-grams into runs by sorting on hashes of the context and predicted word.

    Hash collisions can occasionally split equal n-grams across runs. Returns one n-gram per run,
    the sort indices, and the run offsets into those indices.
    """
    count = len(ngrams[0])
    index_bits = count.bit_length()
    bits = (64 - index_bits) // len(ngrams)

    # Sorting keys with the index packed into their low bits is several times faster than argsort.
    order = np.arange(count)
    for block in blocks(count):
        hashes = np.uint64(0)
        for words in (*ngrams[1:], ngrams[0]):
            hashes = hashes << bits | words[block].astype(
                np.uint64
            ) * _GOLDEN_RATIO >> (64 - bits)
        order[block] |= (hashes << index_bits).view(np.int64)
    order.sort()
    order &= (1 << index_bits) - 1

    ordered = [downcast(words).take(order) for words in ngrams]
    is_boundary = np.ones(count + 1, bool)
    is_boundary[:-1] = np.logical_or.reduce([changes(words) for words in ordered])
    offsets = np.flatnonzero(is_boundary)
    run_ngrams = (words.take(offsets[:-1]) for words in ordered)
    return (
        [w.astype(src.dtype, copy=False) for w, src in zip(run_ngrams, ngrams)],
        order,
        offsets,
    )


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    unigrams: Unigrams,
    discounts: Sequence[float],
    shared: SharedBigrams | None = None,
) -> bytes:
    """Apply interpolated Kneser-Ney smoothing to n-gram counts and serialise the result as a trie.

    ``discounts`` are subtracted from counts of 1, 2 and so on; the last also applies to all higher
    counts. ``unigrams`` maps word ids to their unigram probabilities.
    """
    contexts = []
    nodes = np.zeros(len(counts), np.int64)
    for context_words in ngrams[1:]:
        # ``group_ngrams`` puts equal contexts in runs, so only one key per run needs sorting.
        keys = nodes << ID_BITS | context_words
        runs = run_offsets(keys)
        keys, run_nodes = np.unique(keys[runs[:-1]], return_inverse=True)
        nodes = np.repeat(run_nodes, np.diff(runs))
        contexts.append(keys)

    # Lower orders use continuation counts: the number of distinct longer n-grams with that suffix.
    orders, keys = [], nodes << ID_BITS | ngrams[0]
    for context_keys in reversed(contexts):
        keys, inverse = np.unique(keys, return_inverse=True)
        orders.append((context_keys, keys, np.bincount(inverse, counts), inverse))
        keys = context_keys[keys >> ID_BITS] & ~_ID_MASK | keys & _ID_MASK
        counts = None

    sections = []
    lower_probs = unigrams(keys)
    num_parents = 1
    for context_keys, keys, counts, inverse in reversed(orders):
        context = keys >> ID_BITS
        is_shared = shared is not None and not sections
        if is_shared:
            counts[: len(shared.counts)] = shared.counts
        discount = np.take([0, *discounts], counts.astype(np.int64), mode="clip")
        totals = np.bincount(context, counts)
        back_off = np.bincount(context, discount) / totals
        if is_shared:
            ids = context_keys[context_keys < len(shared.totals)]
            totals[: len(ids)], back_off[: len(ids)] = (
                shared.totals[ids],
                shared.back_offs[ids],
            )
        smoothed = (counts - discount) / totals[context] + back_off[
            context
        ] * lower_probs
        sections += _Level.encode(context_keys, num_parents, back_off)
        sections += _Level.encode(keys, len(context_keys), smoothed)
        lower_probs = smoothed[inverse]
        num_parents = len(context_keys)
    return b"".join([np.array([len(sections), *map(len, sections)], "<i8"), *sections])


class Trie:
    """Zero-copy reader for the output of ``build_trie``, which may be a memory-mapped file."""

    def __init__(self, buffer):
        (count,) = np.frombuffer(buffer, "<i8", 1)
        sizes = np.frombuffer(buffer, "<i8", count, offset=8)
        payload = np.frombuffer(buffer, np.uint8, offset=8 * (count + 1))
        sections = np.split(payload, np.cumsum(sizes)[:-1])
        levels = [_Level(*sections[start : start + 3]) for start in range(0, count, 3)]
        self._orders = list(zip(levels[::2], levels[1::2]))

    def log10_probabilities(
        self,
        ngrams: Sequence[np.ndarray],
        unigrams: Unigrams,
        bigrams: Bigrams | None = None,
    ) -> np.ndarray:
        """Return the longest match's log10 probability plus all longer contexts' back-off weights.

        ``bigrams`` returns log10 probabilities that override the trie's, except where NaN.
        A lower-order n-gram is looked up only if the higher-order one is missing.
        """
        ngrams, order, offsets = group_ngrams(ngrams)
        path = [np.zeros(len(ngrams[0]), np.int64)]
        for (contexts, _), context_words in zip(self._orders, ngrams[1:]):
            path.append(contexts.find(path[-1], context_words))
        log_probs = self._longest_first(
            ngrams[: len(path)], path[1:], unigrams, bigrams
        )
        result = np.empty(len(order))
        result[order] = np.repeat(log_probs, np.diff(offsets))
        return result

    def _longest_first(
        self,
        ngrams: Sequence[np.ndarray],
        path: Sequence[np.ndarray],
        unigrams: Unigrams,
        bigrams: Bigrams | None,
    ) -> np.ndarray:
        """Look up log10 probabilities, recursively backing off to lower orders.

        ``path`` holds each n-gram's context nodes from shortest to longest, or -1 where missing.
        """
        if not path:
            return np.log10(unigrams(ngrams[0]))
        contexts, successors = self._orders[len(path) - 1]
        matches = successors.find(path[-1], ngrams[0])
        log_probs = successors.log10(matches)
        missing = np.flatnonzero(matches < 0)
        lower_order = [words[missing] for words in ngrams[:-1]], [
            nodes[missing] for nodes in path[:-1]
        ]
        weights = contexts.log10(path[-1][missing])
        log_probs[missing] = (
            self._longest_first(*lower_order, unigrams, bigrams) + weights
        )
        if len(path) == 1 and bigrams is not None:
            overrides = bigrams(ngrams)
            return np.where(np.isnan(overrides), log_probs, overrides)
        return log_probs


class _Level:
    """One trie level, holding the children of all nodes in the previous level."""

    def __init__(self, pointers: np.ndarray, ids: np.ndarray, codes: np.ndarray):
        self._pointers = elias_fano.Sequence(pointers)
        self._ids = elias_fano.Sequence(ids)
        self._codes = codes

    @staticmethod
    def encode(keys: np.ndarray, num_parents: int, values: np.ndarray) -> list[bytes]:
        """Encode a level's three arrays from sorted ``parent << ID_BITS | word_id`` keys."""
        parent = keys >> ID_BITS
        ids = (keys & _ID_MASK) + 1
        gaps = ids - np.roll(ids, 1) * ~changes(parent)
        codes = np.rint(_QUANTISATION_STEPS * np.sqrt(np.abs(np.log10(values))))
        return [
            elias_fano.encode(
                lengths_to_offsets(np.bincount(parent, minlength=num_parents))
            ),
            elias_fano.encode(lengths_to_offsets(gaps)),
            np.minimum(codes, 255).astype(np.uint8).tobytes(),
        ]

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given id, or -1 if there is none.

        A parent of -1 also returns -1. Consecutive identical lookups share one search.
        """
        return apply_in_blocks(self._find, [parents, ids])

    def log10(self, children: np.ndarray) -> np.ndarray:
        """Return each child's stored log10 value, or 0 for an index of -1."""
        if not len(self._codes):
            return np.zeros(len(children))
        return _LOG10_TABLE.take(self._codes.take(children) * (children >= 0))

    def _find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        keys = parents << ID_BITS | ids
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        children = np.full(len(keys), -1)
        has_parent = keys >= 0
        children[has_parent] = self._search(keys[has_parent])
        return np.repeat(children, np.diff(offsets))

    def _search(self, keys: np.ndarray) -> np.ndarray:
        parents = keys >> ID_BITS
        is_run_start = changes(parents)
        parents = parents[np.flatnonzero(is_run_start)]
        run_ids = np.cumsum(is_run_start) - 1
        starts = self._pointers[parents]
        ends = self._pointers[parents + 1]
        targets = self._ids[starts][run_ids] + (keys & _ID_MASK) + 1
        position = self._ids.successor(
            targets, within=(starts[run_ids] + 1, ends[run_ids])
        )
        return position * (self._ids[position] == targets) - 1
