"""Tests that the sharded, quantised trie matches a dictionary-based Kneser-Ney reference."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabcart.llm import elias_fano, ngram_trie, packets, vocabulary
from cabcart.llm.lm_scoring import NgramModel
from cabcart.workspace import ScratchDir
from tests.inspection import physical_plan, work_done
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    prose,
)

DISCOUNTS = (0.9, 1.3, 1.6)
END_TOKEN = " "


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        ngrams = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in ngrams.elements())
        self.denominator = self.words.total() + len(self.words) + 1
        for _ in range(order - 1):
            for ngram, count in ngrams.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngrams = Counter(ngram[1:] for ngram in ngrams)
        self.sums = {
            context: (counts.total(), sum(map(self.discount, counts.values())))
            for context, counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [
            *[END_TOKEN] * (self.order - 1),
            *split_lowercase_words(text),
            END_TOKEN,
        ]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def discount(self, count):
        return count and DISCOUNTS[min(count, 3) - 1]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 1) / self.denominator
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        (total, backoff_mass), count = (
            self.sums[ngram[:-1]],
            self.followers[ngram[:-1]][ngram[-1]],
        )
        return (
            count - self.discount(count) + backoff_mass * self.probability(ngram[1:])
        ) / total


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**55), min_size=1),
    st.integers(0, 2**56),
)
def test_elias_fano_supports_random_access_and_successor_queries(numbers, extra_query):
    values = np.sort(numbers)
    sequence = elias_fano.Sequence(np.frombuffer(elias_fano.encode(values), np.uint8))
    assert np.array_equal(sequence[np.arange(len(values))], values)
    queries = np.concatenate([values, values + 1, [0, extra_query]])
    assert np.array_equal(sequence.successor(queries), np.searchsorted(values, queries))


def test_elias_fano_meets_space_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert len(elias_fano.encode(values)) * 8 / len(values) < 2 + 10 + 0.1


def test_probabilities_sum_to_one_per_context():
    ngrams = np.minimum(np.random.default_rng(0).zipf(1.5, (3, 20_000)), 199)

    def uniform(ids):
        return np.full(len(ids), 1 / 200)

    serialized = ngram_trie.build_trie(ngrams, np.ones(20_000), uniform, DISCOUNTS)
    assert len(serialized) < 5 * len(set(zip(*ngrams)))
    for context in [(1, 1), (2, 150), (1, 0), (0, 0)]:
        queries = [np.arange(200), *(np.full(200, word) for word in context)]
        log_probs = ngram_trie.Trie(serialized).log10_probabilities(queries, uniform)
        assert (10**log_probs).sum() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("order", [3, 4])
def test_scores_match_reference_kneser_ney(
    spark, corpus, tmp_path, no_broadcast, order
):
    seen = {100 + seed: prose(150, seed % 25) for seed in range(40)}
    unseen = {
        200 + seed: prose(seed * 20, 50 + seed) + " UNSEEN the" for seed in range(10)
    }
    train_df = corpus([*EDGE_CASE_ROWS, *seen.items()])
    NgramModel.train(train_df, str(tmp_path), order, DISCOUNTS, shard_tokens=8000)
    model = NgramModel.load(spark, str(tmp_path))
    reference = ReferenceKneserNey((EDGE_CASE_TEXTS | seen).values(), order)
    texts = EDGE_CASE_TEXTS | seen | unseen
    assert model.counts.tokens == reference.words.total() and model.shards > 5

    rows = model.score(train_df.union(corpus(unseen.items()))).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        ngrams = reference.grams(texts[row.doc_id])
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(ngram[-1] in reference.words for ngram in ngrams)
        unigram_score = sum(
            math.log10(reference.probability(ngram[-1:])) for ngram in ngrams
        )
        exact_score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert row.score == pytest.approx(exact_score, rel=0.01, abs=0.1)


@pytest.mark.parametrize("order", [3, 4])
def test_sharding_frequent_words_preserves_scores(spark, corpus, tmp_path, order):
    seen = {seed: prose(150, seed % 15) for seed in range(20)}
    # Synthetic texts of known words in random order, so that most trigrams back off.
    permuted = {
        100 + n: " ".join(random.Random(n).sample(seen[n].split(), 150))
        for n in range(10)
    }
    texts = seen | permuted | {200: "the UNSEEN of the"}
    scores = []
    for shard_tokens in (40, 10**6):
        model_dir = str(tmp_path / str(shard_tokens))
        NgramModel.train(
            corpus(seen.items()), model_dir, order, DISCOUNTS, shard_tokens
        )
        rows = NgramModel.load(spark, model_dir).score(corpus(texts.items())).collect()
        scores.append({row.doc_id: row.score for row in rows})
    sharded_scores, unsharded_scores = scores
    assert sharded_scores == unsharded_scores
    reference = ReferenceKneserNey(seen.values(), order)
    for doc_id, text in texts.items():
        expected = sum(
            math.log10(reference.probability(ngram)) for ngram in reference.grams(text)
        )
        assert sharded_scores[doc_id] == pytest.approx(expected, rel=0.01, abs=0.1)


def test_sharded_model_learns_from_corpus_with_skewed_bigram(corpus, tmp_path):
    def make_text(seed):
        keys = random.Random(seed).choices(range(200), k=100)
        return " ".join(f"of the key{key} value{key}" for key in keys)

    texts = {seed: make_text(seed) for seed in range(60)}
    model = NgramModel.train(corpus(texts.items()), str(tmp_path), shard_tokens=500)
    permuted_text = " ".join(random.Random(0).sample(make_text(99).split(), 400))
    eval_df = corpus([(1, make_text(99)), (2, permuted_text)])
    original, permuted = sorted(model.score(eval_df).collect())
    assert permuted.score < original.base_score < 2 * original.score


def test_empty_corpora(corpus, tmp_path):
    model = NgramModel.train(corpus([]), str(tmp_path))
    assert model.score(corpus([(1, "two words")])).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(corpus([])).isEmpty()


def test_multi_hop_routing_delivers_records_to_their_addresses(frame):
    addresses = np.random.default_rng(0).integers(0, 50, 2000)
    values = np.append(np.arange(1998) * 10**9, [-(2**63), 2**63 - 1])
    routing = packets.Routing(50, fanout_bits=2)
    sent = routing.send(addresses, [values])
    assert len(sent["route"]) <= 4
    received = []
    for route, packet in routing.deliver(
        frame(packets.PACKET_SCHEMA, zip(*sent.values()))
    ).collect():
        received += [(route, value) for value in packets.decompress(packet)[1]]
    assert sorted(received) == sorted(zip(addresses, values))


def test_bigrams_are_routed_to_tries_without_join(corpus, tmp_path, monkeypatch):
    plans, build_tries = [], NgramModel._build_tries

    def spy_build_tries(*args):
        sizes_df = build_tries(*args)
        plans.append(physical_plan(sizes_df))
        return sizes_df

    monkeypatch.setattr(NgramModel, "_build_tries", spy_build_tries)
    # Synthetic text in which one word has more continuations than fit in a single trie.
    text = " ".join(f"the word{i}" for i in range(100))
    model = NgramModel.train(corpus([(1, text)]), str(tmp_path), shard_tokens=40)
    assert max(model.bigram_tries) == 3
    assert "Join" not in plans[0]


def test_frequent_words_do_not_shuffle_or_write_one_row_per_bigram(
    spark, corpus, tmp_path
):
    # Synthetic text in which every word is too frequent for a small shard and follows every other.
    words = random.Random(0).choices([f"word{i}" for i in range(80)], k=40_000)
    docs_df = corpus([(1, " ".join(words))])
    num_bigrams = len(set(pairwise(words)))
    with work_done(spark) as metrics:
        sharded_model = NgramModel.train(
            docs_df, str(tmp_path / "spread"), shard_tokens=400
        )
    assert sum(sharded_model.bigram_tries) == 80
    assert metrics["shuffled"] < num_bigrams / 2 and metrics["wrote"] < num_bigrams / 2
    unsharded_model = NgramModel.train(docs_df, str(tmp_path / "whole"))
    assert (
        sharded_model.score(docs_df).collect()
        == unsharded_model.score(docs_df).collect()
    )


def test_stored_trigrams_skip_backoff_lookups(monkeypatch):
    ngrams = np.random.default_rng(0).integers(1, [[5000], [20], [20]], (3, 40_000))
    lookup_counts = []
    successor = elias_fano.Sequence.successor
    backoff_ids = []

    def spy_successor(sequence, values, **kwargs):
        lookup_counts.append(len(values))
        return successor(sequence, values, **kwargs)

    def uniform(ids):
        backoff_ids.append(ids.tolist())
        return np.full(len(ids), 1 / 5000)

    trie = ngram_trie.Trie(
        ngram_trie.build_trie(ngrams, np.ones(40_000), uniform, DISCOUNTS)
    )
    monkeypatch.setattr(elias_fano.Sequence, "successor", spy_successor)
    trie.log10_probabilities(np.hstack([ngrams, ngrams, [[0], [1], [1]]]), uniform)
    num_nodes = sum(
        len(set(zip(*columns))) for columns in (ngrams[1:2], ngrams[1:], ngrams)
    )
    assert sum(lookup_counts) < 1.01 * num_nodes
    assert backoff_ids[1:] == [[0]]


@pytest.mark.parametrize("order", [3, 12])
def test_batched_trie_lookups_match_single_lookups(order):
    rng = np.random.default_rng(0)
    ids = np.append([0, 1, 2], rng.integers(1, 2**35, 500))
    ngrams = ids[np.minimum(rng.zipf(1.6, (order, 60_000)), 502)]

    def uniform(word_ids):
        return np.full(len(word_ids), 1 / 503)

    trie = ngram_trie.Trie(
        ngram_trie.build_trie(ngrams[:, ::2], np.ones(30_000), uniform, DISCOUNTS)
    )
    batch_log_probs = trie.log10_probabilities(ngrams, uniform)
    for index in range(0, 60_000, 301):
        assert (
            trie.log10_probabilities(ngrams[:, [index]], uniform)
            == batch_log_probs[index]
        )


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**55), min_size=1), st.integers(0, 99)
)
def test_elias_fano_clips_successors_to_index_range(numbers, seed):
    values = np.sort(numbers)
    sequence = elias_fano.Sequence(np.frombuffer(elias_fano.encode(values), np.uint8))
    queries = np.concatenate([values, values + 1])
    first, last = np.sort(
        np.random.default_rng(seed).integers(0, len(values), (2, len(queries))), 0
    )
    expected = np.searchsorted(values, queries).clip(first, last)
    assert np.array_equal(sequence.successor(queries, within=(first, last)), expected)


def test_packets_preserve_record_order_and_values():
    rng = np.random.default_rng(0)
    addresses = rng.integers(0, 300, 50_000) * 3
    bounds = [
        (0, 0),
        (0, 255),
        (0, 256),
        (0, 2**32),
        (0, 2**63 - 1),
        (-(2**63), 2**63 - 1),
    ]
    columns = [rng.choice(pair, 50_000) for pair in bounds]
    columns.append(rng.choice([-(2**31), 2**31 - 1], 50_000).astype(np.int32))
    sent = packets.Routing(900).send(addresses, columns)
    assert np.array_equal(sent["route"], np.unique(addresses))
    (received,) = packets.iter_record_batches([pa.record_batch(sent)])
    expected = np.array([addresses, *columns])[:, np.argsort(addresses, kind="stable")]
    assert np.array_equal(received, expected)
    empty = packets.Routing(900).send(addresses[:0], [columns[0][:0]])
    assert len(empty["route"]) == len(empty["packet"]) == 0


def test_common_word_id_lookup_avoids_shuffle(spark, frame, no_broadcast, monkeypatch):
    # Synthetic texts with identical words, one text per batch.
    text = " ".join(f"word{i}" for i in range(1000))
    texts_df = frame(
        "doc_id bigint, text string", [(doc_id, text) for doc_id in range(20)]
    )
    monkeypatch.setattr(vocabulary, "_BATCH_BYTES", len(text))
    with ScratchDir(spark, "words") as scratch:
        batches_df = scratch.save(vocabulary.tokenize_to_batches(texts_df))
        vocab_df = scratch.save(vocabulary.build_vocabulary(batches_df, scratch)[0])
        with work_done(spark) as metrics:
            rows = vocabulary.with_word_ids(batches_df, vocab_df, scratch).collect()
    assert [sorted(packets.decompress(row.ids)[0]) for row in rows] == [
        [*range(1, 1002)]
    ] * 20
    assert metrics["shuffled"] < 2000


def test_words_beyond_broadcast_limit_stay_in_vocabulary(corpus, tmp_path, monkeypatch):
    texts = [(seed, prose(150, seed)) for seed in range(12)]
    scores = []
    for limit in (16, 10**6):
        monkeypatch.setattr(vocabulary, "_BROADCAST_WORDS", limit)
        model = NgramModel.train(corpus(texts[:9]), str(tmp_path / str(limit)))
        scores.append(sorted(model.score(corpus(texts)).collect()))
    assert scores[0] == scores[1]
    assert all(row.n_known == row.n_tokens for row in scores[0][:9])
