"""Tests that exact, edited and high-frequency benchmark copies are found without false positives."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabcart.llm.alignment import GAP, MATCH, MISMATCH, align
from cabcart.llm.decontamination import find_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@pytest.fixture
def benchmark(frame):
    return lambda rows: frame(
        "item_id bigint, text string, item int", [(*row, 0) for row in rows]
    )


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_batched_alignment_matches_reference_smith_waterman(pairs):
    items, passages = (
        [np.array(pair[side], np.uint64) for pair in pairs] for side in (0, 1)
    )
    for (item, passage), score, begin, end in zip(
        pairs, *align(items, passages), strict=True
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[begin:end])
        )


def test_detects_edited_copies_without_false_positives(corpus, benchmark, no_broadcast):
    items = {key: words(40, seed=9000 + key) for key in range(8)}
    injected = {
        0: " ".join(items[0]),
        1: "“" + ", ".join(items[1]).upper() + "”!",
        2: replace_random_words(items[2], 10, seed=1),
        3: " ".join(word for i, word in enumerate(items[3]) if i % 5),
        4: " ".join(
            f"{word} um" if i % 4 == 0 else word for i, word in enumerate(items[4])
        ),
        5: " ".join(items[5][10:23]),
        6: " ".join(items[6][:7]),
        7: " ".join(reversed(items[7])),
    }
    texts = {
        n: f"{prose(50, n)} {injected.get(n, '')} {prose(200, 500 + n)}"
        for n in range(99)
    }
    texts |= {key: f"{prose(key % 30, key)} {injected[2]}" for key in range(100, 200)}
    benchmark_df = benchmark((key, " ".join(item)) for key, item in items.items())
    matches = find_contamination(corpus(texts.items()), benchmark_df).collect()
    expected = [(key, key) for key in range(6)] + [(key, 2) for key in range(100, 200)]
    assert sorted(row[:2] for row in matches) == expected
    assert min(matches) == (0, 0, 80, 1.0, 50, 90)


def test_detects_edited_copies_regardless_of_frequency(corpus, benchmark, no_broadcast):
    # Synthetic benchmark items and deliberately corrupted copies of them.
    items = [words(40, seed=7000 + key) for key in range(4)]

    def corrupt_item(key, positions, replacement):
        return " ".join(
            replacement if i in positions else word for i, word in enumerate(items[key])
        )

    every_fifth = range(4, 40, 5)
    all_but_one_trigram = range(3, 40, 3)
    copies = [(0, corrupt_item(0, every_fifth, "x")) for _ in range(1000)]
    copies += [(1, corrupt_item(1, every_fifth, f"x{i}")) for i in range(1000)]
    copies += [(2, corrupt_item(2, every_fifth, "x")), *[(2, " ".join(items[2]))] * 100]
    copies += [(3, corrupt_item(3, all_but_one_trigram, "x"))] * 100
    texts = [
        f"{prose(n % 30, n)} {text} end {prose(9, n)}"
        for n, (_, text) in enumerate(copies)
    ]
    benchmark_df = benchmark(enumerate(map(" ".join, items)))
    matches = sorted(
        find_contamination(corpus(enumerate(texts)), benchmark_df).collect()
    )
    assert len(matches) == len(copies)
    assert [row[:2] for row in matches] == [
        (n, key) for n, (key, _) in enumerate(copies)
    ]
    assert {row.score for row in matches[:2001]} == {32 * MATCH + 7 * MISMATCH}


def test_edge_case_rows(corpus, benchmark):
    suffix = " ".join(EDGE_CASE_TEXTS[5].split()[-20:])
    items = [(1, None), (2, ""), (3, "the lowest id")]
    items += [(4, suffix), (4, suffix), (None, EDGE_CASE_TEXTS[8])]
    assert_same_rows(
        find_contamination(corpus(EDGE_CASE_ROWS), benchmark(items)),
        [(5, 4, 40, 1.0, 59_980, 60_000), (8, None, 80, 1.0, 0, 40)],
    )


def test_empty_tables(corpus, benchmark):
    assert find_contamination(corpus([]), benchmark([(1, prose(30, 1))])).isEmpty()
    assert find_contamination(corpus([(1, prose(30, 1))]), benchmark([])).isEmpty()
