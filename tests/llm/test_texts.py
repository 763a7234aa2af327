"""Tests that batched word splitting, hashing and tokenization match per-text results."""

import json
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabcart.llm import bloom, tokens
from cabcart.llm.documents import deduplicate_by_key, exclude_documents
from cabcart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cabcart.llm.tasks import text_slices
from cabcart.llm.texts import Texts
from cabcart.llm.tokens import TextEncoder
from tests.inspection import work_done
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    prose,
)

CHARACTERS = "aB é\n\t\r.,!'s1<\x00\x1c\x85\xa0\u2003\u3000\u0301ΣİK日"
FRAGMENTS = [*CHARACTERS, "  ", "word" * 3, "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)


def split_by_offsets(values, offsets):
    return [values[begin:end].tolist() for begin, end in pairwise(offsets)]


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    texts = Texts(pa.array(["skipped", *batch], pa.string())[1:], fold_case=True)
    spans = texts.words()
    expected = [split_lowercase_words(text) for text in batch]
    assert np.diff(spans.offsets).tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = texts.hashes(spans).tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder.load(name)
    reference = Tokenizer.from_str(encoder.definition)

    @settings(max_examples=600, deadline=None)
    @given(TEXTS)
    def assert_matches_reference(batch):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert (
            split_by_offsets(*encoder.encode(pa.array(batch, pa.string()))) == expected
        )

    assert_matches_reference()


def test_alphabetic_words_bypass_tokenizer_preprocessing(monkeypatch):
    encoder = TextEncoder.load(WORD_TOKENIZER)
    tokens._worker_encoder.cache_clear()
    worker_encoder = tokens._worker_encoder(encoder.definition)
    reference = worker_encoder._tokenizer
    text = prose(2000, 1).replace(".", "") + "\r\n\tΟΔΟΣ  Привет"
    monkeypatch.setattr(worker_encoder, "_tokenizer", Mock(wraps=reference))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
    assert len(worker_encoder._tokenizer.method_calls) == 0


def test_word_is_cached_once_regardless_of_sentence_position():
    encoder = TextEncoder.load(WORD_TOKENIZER)
    tokens._worker_encoder.cache_clear()
    ids, _ = encoder.encode(pa.array([" badefi Badefi\nbadefi\nBadefi"]))
    assert 4 * tokens._worker_encoder(encoder.definition)._used == len(ids)


def _add_special_token(definition):
    added_tokens = definition["added_tokens"]
    added_tokens.append(
        added_tokens[-1] | {"id": added_tokens[-1]["id"] + 1, "content": "ba"}
    )


def _add_second_split(definition):
    split = {
        "type": "Split",
        "pattern": {"String": "ba"},
        "behavior": "Removed",
        "invert": False,
    }
    definition["pre_tokenizer"]["pretokenizers"].append(split)


@pytest.mark.parametrize(
    "change",
    [
        lambda definition: None,
        lambda definition: definition.update(normalizer=None),
        lambda definition: definition.update(normalizer={"type": "NFD"}),
        lambda definition: definition["model"].update(
            vocab={"b": 0, "a</w>": 1}, merges=[]
        ),
        _add_special_token,
        _add_second_split,
    ],
    ids=[
        "unchanged",
        "cased",
        "decomposed",
        "few word ends",
        "special word",
        "second split",
    ],
)
def test_unicode_token_ids_match_reference_tokenizer(change):
    definition = json.loads(TextEncoder.load(WORD_TOKENIZER).definition)
    change(definition)
    encoder = TextEncoder(json.dumps(definition))
    batch = [
        prose(300, 1),
        *(f"{c}{c} A{c}\n{c}b {c}" for c in map(chr, range(0x1200))),
    ]
    batch.append(
        "x J\u030c J\u0323\u030c\nI\u0307 Ba <|Endoftext|>\n<|endoftext|>\n\n It'S Z"
    )
    reference = Tokenizer.from_str(encoder.definition)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in batch]
    assert split_by_offsets(*encoder.encode(pa.array(batch))) == expected


def test_token_ids_are_correct_after_cache_overflow(monkeypatch, encoder, plain_ids):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "_POOL_IDS", 100)
    small_cache_encoder = TextEncoder(encoder.definition + " ", encoder.end_id)
    for seed in (1, 2, 1):
        text = prose(300, seed)
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(encoder):
    definition = json.loads(encoder.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition_json = json.dumps(definition)
    text = "first\nsecond, third"
    ids, _ = TextEncoder(definition_json).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(definition_json).encode(text).ids


def test_slices_contain_every_row_exactly_once():
    batch = pa.record_batch({"text": [None, "a" * 900, "", *["b" * 30] * 20]})
    slices = list(text_slices([batch, batch.slice(0, 0)], slice_bytes=200))
    assert len(slices) > 3 and pa.concat_batches(slices) == batch


def test_deduplicate_by_key_keeps_one_row_per_id(corpus):
    docs_df = corpus(EDGE_CASE_ROWS)
    deduped_df = deduplicate_by_key(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == sorted(
        EDGE_CASE_TEXTS.items()
    )


@pytest.mark.parametrize(("cell_bits", "most_shuffled"), [(22, 5_000), (1, 60_000)])
def test_exclude_documents_is_exact_even_with_saturated_bloom_filter(
    spark, no_broadcast, monkeypatch, cell_bits, most_shuffled
):
    monkeypatch.setattr(bloom, "_MOST_CELL_BITS", cell_bits)
    docs_df = spark.range(50_000).selectExpr("'some text' AS text", "int(id) AS doc_id")
    with work_done(spark) as metrics:
        remaining = exclude_documents(
            docs_df, spark.range(0, 50_000, 100).toDF("doc_id")
        ).collect()
    assert sorted(remaining) == [
        ("some text", doc_id) for doc_id in range(50_000) if doc_id % 100
    ]
    assert metrics["shuffled"] < most_shuffled
