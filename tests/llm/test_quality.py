"""Tests that the CRF computes exact marginals and classifies each line as prose or junk."""

import re
from itertools import product

import numpy as np
import pytest

from cabcart.llm.crf import ChainCrf
from cabcart.llm.quality import QualityModel
from tests.llm.corpora import EDGE_CASE_ROWS, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(count, seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    text = prose(count, seed)
    source, replacement = [
        (text.upper(), r"\1!!"),
        (text, r"\1 |"),
        (text, r"\1 \1 \1"),
    ][seed % 3]
    return re.sub(r"(\S+)", replacement, source)


@pytest.fixture
def model(corpus, frame):
    texts = {100 + i: (prose if i % 4 else junk)(20 + i, i) for i in range(200)}
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts] + [
        (None, 1),
        (1, 0),
        (8, None),
        (100, 1),
    ]
    docs_df = corpus([*texts.items(), *EDGE_CASE_ROWS])
    return QualityModel.fit(
        docs_df, frame(LABEL_SCHEMA, labels), max_documents=180, max_lines=600
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    linked = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    crf = ChainCrf(rng.normal(size=3) * 2, coupling=1.5)
    labellings = np.array(list(product([0, 1], repeat=9)))
    agreements = ((labellings == np.roll(labellings, 1, axis=1)) & linked).sum(axis=1)
    weights = np.exp(labellings @ crf.evidence(features) + 1.5 * agreements)
    assert crf.marginals(features, linked) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_fit_recovers_true_chain_parameters():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(20_000) < 0.1) % 2
    features = np.column_stack(
        [np.ones(20_000), labels - 0.5 + rng.normal(size=20_000)]
    )
    crf = ChainCrf.fit(features, np.arange(20_000) > 0, labels)
    assert (crf.coupling, crf.weights[1]) == pytest.approx((np.log(9), 1), abs=0.1)


def test_lines_are_labelled_and_weighted_by_length(spark, corpus, model):
    good_text = prose(360, seed=901)
    bad_text = junk(144, seed=902)
    docs_df = corpus(
        [
            (1, good_text),
            (2, bad_text),
            (3, f"{good_text}\n\n{bad_text}\n{prose(360, 903)}"),
        ]
    )
    scores = dict(docs_df.select("doc_id", model.score(spark)).collect())
    assert scores[1] > 0.95 and scores[2] < 0.05

    lines = sorted(model.label_lines(docs_df).filter("doc_id = 3").collect())
    assert [line.p_good > 0.5 for line in lines] == [True] * 10 + [False] * 4 + [
        True
    ] * 10
    lengths = [line.end - line.begin for line in lines]
    assert scores[3] == pytest.approx(
        np.average([line.p_good for line in lines], weights=lengths)
    )


def test_scores_all_edge_case_rows(spark, corpus, model):
    rows = corpus(EDGE_CASE_ROWS).select("doc_id", "text", model.score(spark)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for doc_id, text, score in rows:
        assert 0 <= score <= bool(text and text.strip())
        assert score > 0.9 or doc_id not in (5, 8)
    assert corpus([]).select(model.score(spark)).isEmpty()


def test_model_without_labels_defaults_to_high_score(spark, corpus, frame):
    docs_df = corpus([(1, junk(50, seed=1))])
    untrained_model = QualityModel.fit(docs_df, frame(LABEL_SCHEMA, []))
    assert docs_df.select(untrained_model.score(spark)).first()[0] > 0.8
