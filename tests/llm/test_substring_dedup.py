"""Tests that duplicate passages are removed at any offset, keeping first occurrences and other text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcart.llm.chunking import GEAR, Chunker, gear_hashes
from cabcart.llm.substring_dedup import remove_duplicate_passages
from cabcart.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose, words


def chunks(text):
    texts = Texts(pa.array([text]))
    return [
        tuple(chunk)
        for chunk in np.split(text.split(), Chunker().cuts(texts, texts.words()))
    ]


def stretches(*batch):
    texts = Texts(pa.array(batch))
    begins, ends, offsets = Chunker().stretches(texts)
    last_text_spans = list(zip(begins, ends))[offsets[-2] :]
    return {texts.data[begin:end].tobytes() for begin, end in last_text_spans}


@given(st.lists(st.text("ab é\n", max_size=40), max_size=4))
def test_gear_hash_matches_bytewise_rolling_hash(batch):
    expected = []
    for content in (text.encode() + b" " for text in batch):
        rolling_hash = 0
        for byte, next_byte in zip(content, content[1:]):
            rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
            if byte not in b" \n" and next_byte in b" \n":
                expected.append(rolling_hash)
    texts = Texts(pa.array(batch, pa.string()))
    assert gear_hashes(texts, texts.words()).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    source = words(2000, seed=1)
    before = chunks(" ".join(source))
    after = chunks(" ".join([*source[:77], "new", *source[77:]]))
    assert max(map(len, before)) <= Chunker().window and len(set(map(len, before))) > 5
    assert len(set(before) - set(after)) <= 4


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 40), st.booleans())
def test_50_word_duplicates_always_share_a_span(seed, prefix_length, single_char_words):
    assert Chunker().certain_words == 50
    passage = " ".join(
        word[0] if single_char_words else word for word in words(50, seed)
    )
    text = f"{prose(prefix_length, seed + 1)} {passage} {prose(20, seed + 2)}"
    assert stretches(text) & stretches(
        "a text before", f"{prose(9, seed + 3)}\n{passage}"
    )


def test_removes_only_later_occurrences_of_long_passages(corpus, no_broadcast):
    passage = prose(80, seed=1000)
    footer = prose(15, seed=1001)
    unique_parts = {i: (prose(20 + i, i), prose(30, i + 500)) for i in range(60)}
    texts = {
        doc_id: f"{head} {passage if doc_id % 2 else ''} {tail}\n{footer}"
        for doc_id, (head, tail) in reversed(unique_parts.items())
    }
    docs_df = corpus(texts.items())
    result_df = remove_duplicate_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "removed_bytes"]
    for row in result_df.collect():
        original, (head, tail) = texts[row.doc_id].encode(), unique_parts[row.doc_id]
        if row.doc_id % 2 and row.doc_id > 1:
            ((begin, end),) = row.removed_spans
            assert row.text.encode() == original[:begin] + original[end:]
            assert row.removed_bytes == end - begin > 0.6 * len(passage)
            assert head in row.text and tail[10:] in row.text
        else:
            assert (row.text, row.removed_spans, row.removed_bytes) == (
                texts[row.doc_id],
                [],
                0,
            )
    assert sorted(remove_duplicate_passages(docs_df.coalesce(1)).collect()) == sorted(
        result_df.collect()
    )


def test_edge_case_rows_exact_duplicates_and_intra_document_repeats(corpus):
    passage = prose(100, seed=77)
    originals = {21: f"{passage}\n{passage}", 22: "spam " * 3000}
    duplicates = {30: EDGE_CASE_TEXTS[5], 31: originals[21], 32: "spam " * 500}
    result_df = remove_duplicate_passages(
        corpus([*EDGE_CASE_ROWS, *originals.items(), *duplicates.items()])
    )
    deduped = dict(result_df.select("doc_id", "text").collect())
    remaining_text = deduped.pop(21)
    assert remaining_text.startswith(passage) and len(remaining_text) < 1.2 * len(
        passage
    )
    assert Chunker().min_words <= len(deduped.pop(22).split()) < Chunker().certain_words
    assert deduped == EDGE_CASE_TEXTS | {30: "", 31: "", 32: " "}


def test_keeps_only_first_occurrence_in_first_document(corpus):
    passage = words(100, seed=88)
    unique_parts = {
        doc_id: [prose(30, 10 * doc_id + i) for i in range(6)] for doc_id in (1, 2)
    }
    texts = {
        doc_id: f" {' '.join(passage)} ".join(parts)
        for doc_id, parts in unique_parts.items()
    }
    deduped = dict(
        remove_duplicate_passages(corpus(texts.items()))
        .select("doc_id", "text")
        .collect()
    )
    assert [
        deduped[doc_id].count(" ".join(passage[25:75])) for doc_id in unique_parts
    ] == [1, 0]
    assert deduped[1].startswith(
        f"{unique_parts[1][0]} {' '.join(passage)} {unique_parts[1][1]}"
    )
    assert all(
        part in deduped[doc_id]
        for doc_id, parts in unique_parts.items()
        for part in parts
    )


def test_corpus_without_words(corpus):
    assert remove_duplicate_passages(corpus([])).isEmpty()
    assert remove_duplicate_passages(corpus([(1, None)])).first().text is None
