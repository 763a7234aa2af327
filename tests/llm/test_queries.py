"""Integration tests that run the operators on the sample tables with production settings."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabcart.llm import queries
from cabcart.llm.__main__ import QUERIES, main
from cabcart.llm.tokens import TextEncoder
from cabcart.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_matches_sql
from tests.test_lost_work import simulate_executor_loss


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def windows(words, size):
    return set(zip(*(words[shift:] for shift in range(size))))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.near_duplicate_components, queries.nearest_vectors],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)


def test_language_model_has_exact_counts_and_beats_unigram_baseline(
    spark, data_dir, texts
):
    scores_df = queries.language_model_scores(spark, data_dir)
    folds = pa.table(
        {
            "doc_id": list(texts),
            "held_out": [assign_fold(doc_id, 7) == 2 for doc_id in texts],
        }
    )
    assert_matches_sql(scores_df.drop("score"), data_dir, "unigram_scores", folds=folds)
    gain_df = scores_df.filter("held_out").agg(
        F.median(F.col("score") - F.col("base_score"))
    )
    assert gain_df.first()[0] > 0


def test_quality_model_predicts_held_out_labels(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir)
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_deduplicated_documents_share_no_50_word_passage(spark, data_dir, texts):
    def find_shared_ngrams(documents, size):
        doc_counts = Counter(
            ngram for text in documents for ngram in windows(text.split(" "), size)
        )
        return {ngram for ngram, count in doc_counts.items() if count > 1}

    deduped = queries.deduplicated_passages(spark, data_dir).collect()
    assert len(deduped) == len(texts) and find_shared_ngrams(texts.values(), 50)
    assert not find_shared_ngrams([row.text for row in deduped], 50)
    corpus_bytes = "\0".join(texts.values()).encode()
    for row in deduped:
        for begin, end in row.removed_spans:
            prefix = re.match(
                rb"\S+(\s+\S+){23}", texts[row.doc_id].encode()[begin:end]
            )[0]
            assert corpus_bytes.find(prefix) < corpus_bytes.rfind(prefix)


def test_contamination_detects_every_13_gram_overlap(spark, data_dir, texts):
    def find_overlapping_pairs(size):
        def extract_ngrams(text):
            return windows(re.findall(r"[^\W_]+", text.lower()), size)

        benchmark = read_table(spark, data_dir, "benchmark").collect()
        items = {item: extract_ngrams(text) for item, text in benchmark}
        docs = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
        return {
            (doc_id, item)
            for doc_id in docs
            for item in items
            if items[item] & docs[doc_id]
        }

    detected_pairs = {
        row[:2] for row in queries.benchmark_contamination(spark, data_dir).collect()
    }
    assert (
        set()
        < find_overlapping_pairs(13)
        <= detected_pairs
        <= find_overlapping_pairs(6)
    )


def test_token_queries_match_tokenizer(spark, data_dir, texts, plain_ids):
    ids = {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()}
    total = sum(map(len, ids.values()))
    assert queries.token_length_histogram(
        spark, data_dir
    ).first().total_tokens == total - len(ids)

    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == total
    assert len({piece.sequence_id for piece in pieces}) <= 1.005 * total / 1024 + 1
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_manifest_matches_encoded_corpus(spark, data_dir, texts):
    tokenizer = Tokenizer.from_str(TextEncoder.load(queries.WORD_TOKENIZER).definition)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected, start = [], 0
    for doc_id, encoding in zip(texts, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_manifest(spark, data_dir).collect()) == expected


@pytest.mark.parametrize(
    "query",
    [queries.packed_pieces, queries.token_file_manifest, queries.deduplicated_passages],
)
def test_results_are_unchanged_after_executor_loss(
    spark, tiny_dir, no_broadcast, query
):
    result_df = query(spark, tiny_dir)
    rows = result_df.collect()
    assert rows and simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), rows)


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    assert len(QUERIES) == 10
    main(["nearest_vectors", "--data", tiny_dir, "--output", f"{tmp_path}/found"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/found"), tiny_dir, "nearest_vectors"
    )
