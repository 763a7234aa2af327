"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from cabcart.llm import near_dedup
from cabcart.llm.minhash import MinHash
from cabcart.llm.near_dedup import near_duplicate_groups
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    split_lowercase_words,
    prose,
    words,
)


def brute_force_duplicate_groups(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(filter(shingles.get, texts), 2):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize(("percent", "slice_seats"), [(80, 512), (85, 6)])
def test_groups_match_brute_force_near_threshold(
    corpus, no_broadcast, percent, slice_seats
):
    templates = [words(120, seed) for seed in range(3)]
    texts = {
        i: replace_random_words(templates[i % 3], 4 - i % 4, seed=i) for i in range(150)
    }
    texts |= {
        200 + i: replace_random_words(templates[0], 1, seed=1).upper()
        for i in range(60)
    }
    source_words = words(400, seed=9)
    texts |= {
        300 + i * 7 % 30: " ".join(source_words[i * 6 :][:100]) for i in range(30)
    }
    expected = brute_force_duplicate_groups(texts, percent)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 150
    groups_df = near_duplicate_groups(
        corpus(texts.items()), MinHash(percent), slice_seats
    )
    assert_same_rows(groups_df, expected)


def test_large_clusters_and_shared_passage_scale_linearly(corpus, monkeypatch):
    base = words(200, seed=1)
    passage = " ".join(words(80, seed=2))
    duplicates = {i: replace_random_words(base, 1, seed=i) for i in range(1500)}
    distinct = {
        i: f"{passage} {replace_random_words(base[:22], 22, seed=i)}"
        for i in range(1500, 3000)
    }
    row_counts, map_groups = [], near_dedup.map_groups

    def spy_map_groups(df, key, *args):
        row_counts.append(df.count() * (key == "meeting"))
        return map_groups(df, key, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    groups_df = near_duplicate_groups(
        corpus((duplicates | distinct).items()), slice_seats=32
    )
    assert sorted(row.doc_id for row in groups_df.filter("kept").collect()) == [
        0,
        *distinct,
    ]
    assert sum(row_counts) < 10 * 3000


def test_edge_case_rows_and_exact_threshold(corpus):
    base = [f"w{i}" for i in range(104)]
    extra_texts = {
        20: None,
        21: "\x0bONE ",
        22: "one one",
        23: EDGE_CASE_TEXTS[5] + " postscript",
        24: " ".join(base),
        25: " ".join(base[:89]),
        26: " ".join(base[16:]),
    }
    actual = near_duplicate_groups(
        corpus([*EDGE_CASE_ROWS, *extra_texts.items()]), MinHash(85)
    ).collect()
    assert_same_rows(
        actual, brute_force_duplicate_groups(EDGE_CASE_TEXTS | extra_texts, 85)
    )
    assert {row.doc_id for row in actual if not row.kept} == {21, 23, 25}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words(corpus, rows):
    assert_same_rows(
        near_duplicate_groups(corpus(rows)),
        brute_force_duplicate_groups(dict(rows), 80),
    )


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(85), MinHash(70, miss_probability=0.01)]
)
def test_banding_and_pruning_stay_within_miss_probability(scheme):
    similarity = scheme.percent / 100
    false_negative_rate = (1 - similarity**scheme.band_rows) ** scheme.bands
    for batch, min_hits in scheme.pruning_schedule:
        false_negative_rate += sum(
            comb(batch.stop, hits)
            * similarity**hits
            * (1 - similarity) ** (batch.stop - hits)
            for hits in range(min_hits)
        )
    assert scheme.miss_probability / 10 < false_negative_rate <= scheme.miss_probability


def test_signatures_prune_dissimilar_texts_and_estimate_similarity():
    scheme, base = MinHash(), words(1000, seed=1)
    texts = [
        " ".join(base),
        replace_random_words(base, 10, 1),
        replace_random_words(base, 130, 2),
        prose(1000, 3),
    ]
    signatures = scheme.signatures(*scheme.shingle_sets(pa.array(texts)))
    assert scheme.survivors(signatures, 0, np.arange(1, 4)).tolist() == [1]
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        [1, 0.9, 0.33, 0], abs=0.1
    )
