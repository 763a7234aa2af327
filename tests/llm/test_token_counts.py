"""Tests that statistics from the length histogram match a full scan of the documents."""

import numpy as np

from cabcart.llm import token_counts
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, prose


def test_totals_percentiles_and_truncation_match_direct_count(
    corpus, encoder, plain_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, prose(seed * 37 % 300, seed % 20)) for seed in range(60)),
    ]
    lengths = np.sort([len(plain_ids(text)) for _, text in rows])
    histogram_df = token_counts.length_histogram(
        token_counts.token_lengths(corpus(rows), encoder)
    )

    actual = token_counts.with_percentiles(histogram_df).collect()
    assert sorted(row.n_tokens for row in actual) == sorted(set(lengths))
    for row in actual:
        upper_tail = lengths[lengths >= row.n_tokens]
        assert row.documents == (lengths == row.n_tokens).sum()
        assert (row.documents_at_least, row.tokens_at_least) == (
            len(upper_tail),
            upper_tail.sum(),
        )
        assert (row.total_documents, row.total_tokens) == (len(rows), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
    assert sorted(
        (percent, row.n_tokens) for row in actual for percent in row.percentiles
    ) == [
        (percent, lengths[-(-percent * len(rows) // 100) - 1])
        for percent in range(1, 101)
    ]

    limits = [0, 1, 2, 77, 512, 4096, 10**7]
    retained_counts = [int(np.minimum(lengths, limit).sum()) for limit in limits]
    assert_same_rows(
        token_counts.truncated_totals(histogram_df, limits),
        [
            (
                limit,
                retained,
                int(lengths.sum()) - retained,
                int((lengths > limit).sum()),
            )
            for limit, retained in zip(limits, retained_counts)
        ],
    )


def test_empty_corpus_produces_empty_histogram(corpus, encoder):
    histogram_df = token_counts.length_histogram(
        token_counts.token_lengths(corpus([]), encoder)
    )
    assert token_counts.with_percentiles(histogram_df).isEmpty()
