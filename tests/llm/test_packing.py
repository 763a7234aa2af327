"""Tests that packing preserves all tokens, fills bins maximally and beats best-fit decreasing."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabcart.llm import packing
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best) if best < len(free_space) else capacity) - length,
        )
    return len(free_space)


@given(st.lists(st.integers(1, 30), max_size=25))
def test_plan_packs_all_pieces_in_no_more_bins_than_longest_first(lengths):
    plan = packing.plan_sequences(Counter(lengths), 30)
    bins = [
        list(pattern.lengths.elements())
        for pattern in plan
        for _ in range(pattern.repeats)
    ]
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        sum(items) <= 30 for items in bins
    )
    baseline_plan = packing.fill_bins(Counter(lengths), 30, packing.longest_first)
    assert len(bins) <= sum(pattern.repeats for pattern in baseline_plan)


@pytest.mark.parametrize("fill", [packing.longest_first, packing.sparing_the_short])
@given(lengths=st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_is_maximally_filled_given_longest_remaining_piece(fill, lengths):
    remaining = Counter(lengths)
    for pattern in packing.fill_bins(Counter(lengths), 30, fill):
        for _ in range(pattern.repeats):
            *others, longest = sorted(remaining.elements())
            sums = {longest}
            for length in others:
                sums |= {total + length for total in sums if total + length <= 30}
            assert pattern.lengths <= remaining and sum(
                pattern.lengths.elements()
            ) == max(sums)
            remaining -= pattern.lengths
    assert not remaining


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    lengths = random.Random(1).choices(range(200, 500), k=20_000)
    num_sequences = sum(
        pattern.repeats for pattern in packing.plan_sequences(Counter(lengths), 1024)
    )
    assert sum(lengths) / 1024 <= num_sequences < best_fit_decreasing(lengths, 1024)


def test_sequences_preserve_all_token_ids(corpus, encoder, plain_ids, no_broadcast):
    extra_texts = {100 + seed: prose(seed % 9 * 7, seed % 5) for seed in range(80)}
    packed_df = packing.pack(
        packing.split_into_pieces(
            corpus([*EDGE_CASE_ROWS, *extra_texts.items()]), encoder, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    ids_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        ids_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert ids_by_doc == {
        doc_id: plain_ids(text)
        for doc_id, text in (EDGE_CASE_TEXTS | extra_texts).items()
    }
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 64
    assert len(sequences) <= sum(map(len, ids_by_doc.values())) // 64 + 8


def test_empty_corpus_produces_no_sequences(corpus, encoder):
    assert packing.pack(
        packing.split_into_pieces(corpus([]), encoder, 64), 64
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(
            frame("doc_id bigint, piece int, length bigint", [(1, 0, length)]), 64
        )
