"""Vectorised variational inference of topic mixtures for a batch of documents.

A document is a sparse vector of word feature indices (``slots``) and their ``weights``.
``word_topic_weights`` has one row per feature index and one column per topic.

This module is pickled by value for executors, so it must not import the rest of the package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_TOLERANCE = 1e-3
_EPSILON = 1e-100
_WORDS_PER_BATCH = 1 << 16
_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


def geometric_means(concentrations: np.ndarray) -> np.ndarray:
    """Return the geometric mean, ``exp(E[log x])``, of each component of each row's Dirichlet."""
    digammas = _digamma(np.column_stack([concentrations, concentrations.sum(axis=1)]))
    return np.exp(digammas[:, :-1] - digammas[:, -1:])


def infer_main_topics(
    slots: pa.Array,
    weights: pa.Array,
    word_topic_weights: np.ndarray,
    start: np.ndarray,
) -> pa.Array:
    """Return the topic with the largest proportion in each document."""
    main_topics = np.zeros(len(slots), np.int32)
    for rows, word_ids, word_weights in _iter_padded_batches(slots, weights):
        main_topics[rows] = _infer_topic_mixtures(
            word_topic_weights[word_ids], word_weights, start
        ).argmax(axis=1)
    return pa.array(main_topics)


def compute_expected_counts(
    batches: Iterable[pa.RecordBatch], word_topic_weights: np.ndarray, start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the expected weighted count per topic for each ``slot`` present in the input.

    A ``document`` sampled several times counts once per draw, but is inferred only once per batch.
    """
    counts = np.zeros(word_topic_weights.shape[::-1])
    is_present = np.zeros(len(word_topic_weights), bool)
    for batch in batches:
        doc_ids = batch["document"].to_numpy()
        _, first_indices, draw_counts = np.unique(
            doc_ids, return_index=True, return_counts=True
        )
        unique_docs = batch.take(first_indices)
        is_present[unique_docs["slots"].flatten().to_numpy()] = True
        for rows, word_ids, word_weights in _iter_padded_batches(
            unique_docs["slots"], unique_docs["weights"]
        ):
            doc_word_topics = word_topic_weights[word_ids]
            topic_weights = geometric_means(
                _infer_topic_mixtures(doc_word_topics, word_weights, start)
            )
            ratios = (
                _weight_likelihood_ratios(doc_word_topics, word_weights, topic_weights)
                * draw_counts[rows, None]
            )
            for total, topic_weight in zip(counts, topic_weights.T):
                total += np.bincount(
                    word_ids.ravel(),
                    (ratios * topic_weight[:, None]).ravel(),
                    len(total),
                )
    names = ["slot", *(f"topic_{topic}" for topic in range(len(counts)))]
    yield pa.record_batch(
        [np.flatnonzero(is_present), *(counts * word_topic_weights.T)[:, is_present]],
        names,
    )


def _iter_padded_batches(
    slots: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch documents by length, yielding row indices, word ids and zero-padded weights."""
    lengths = slots.value_lengths().to_numpy()
    word_ids = slots.flatten().to_numpy()
    word_weights = weights.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    pending_rows = np.argsort(-lengths, kind="stable")
    while len(pending_rows):
        positions = np.arange(lengths[pending_rows[0]])
        rows, pending_rows = np.split(
            pending_rows, [_WORDS_PER_BATCH // (len(positions) + 1) + 1]
        )
        is_word = positions < lengths[rows, None]
        flat_indices = (offsets[rows, None] + positions) * is_word
        yield rows, word_ids[flat_indices].astype(np.intp), word_weights[
            flat_indices
        ] * is_word


def _infer_topic_mixtures(
    own: np.ndarray, word_weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return each document's Dirichlet concentrations from the iteration where it first converges.

    ``own`` holds the word-topic weights of each document's words, with shape (documents, words,
    topics). ``start`` holds the initial concentrations.
    """
    num_topics, rows, is_active = (
        len(start),
        np.arange(len(own)),
        np.ones(len(own), bool),
    )
    result, current = np.empty((len(own), num_topics)), start[None]
    while len(rows):
        topic_weights = geometric_means(current)
        previous = current
        current = (
            topic_weights
            * (
                _weight_likelihood_ratios(own, word_weights, topic_weights)[:, None]
                @ own
            )[:, 0]
            + 1 / num_topics
        )
        has_changed = np.abs(current - previous).sum(axis=1) / num_topics > _TOLERANCE
        if (newly_converged := is_active & ~has_changed).any():
            result[rows[newly_converged]] = current[newly_converged]
            is_active &= has_changed
            # Dropping converged documents copies the rest, so wait until enough have converged.
            if np.count_nonzero(is_active) <= 0.75 * len(rows):
                rows, own, word_weights, current, is_active = (
                    values[is_active]
                    for values in (rows, own, word_weights, current, is_active)
                )
    return result


def _weight_likelihood_ratios(
    own: np.ndarray, word_weights: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by its likelihood under its document's topic mixture."""
    return word_weights / ((own @ topic_weights[:, :, None])[:, :, 0] + _EPSILON)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with the asymptotic series at ``x + 6``.

    The recurrence back to ``x`` subtracts six reciprocals, which are summed in pairs.
    """
    shifted, pair_product = x + 6, x * (x + 5)
    reciprocal_sum = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    inverse_square = 1 / (shifted * shifted)
    series = np.zeros_like(x)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    return np.log(shifted) - 0.5 / shifted + series - reciprocal_sum
