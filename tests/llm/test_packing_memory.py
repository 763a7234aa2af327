"""Tests that packing keeps memory usage low in an executor's Python workers."""

import time

from pyspark.sql import functions as F

from cabcart.llm import packing, tokens
from tests.llm.corpora import prose


def test_idle_worker_evicts_cached_tokenizer(corpus, encoder, plain_ids, monkeypatch):
    # Run the task function in this process so that its tokenizer cache can be inspected.
    monkeypatch.setattr(
        packing, "map_texts", lambda df, func, schema: (df.toArrow(), func)
    )
    table, split_batch = packing.split_into_pieces(
        corpus([(1, prose(50, 1))]), encoder, 1024
    )
    for _ in range(2):
        pieces = split_batch(table.to_batches()[0])
        assert pieces["length"].tolist() == [len(plain_ids(prose(50, 1)))]
        deadline = time.monotonic() + 10
        while (
            tokens._worker_encoder.cache_info().currsize and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert tokens._worker_encoder.cache_info().currsize == 0


def test_workers_receive_texts_in_small_batches(spark):
    def measure_batch(batch):
        sizes = [batch.nbytes] * len(batch)
        ones = [1] * len(batch)
        return {
            "doc_id": batch["id"],
            "piece": ones,
            "length": ones,
            "batch_bytes": sizes,
        }

    texts_df = spark.range(0, 2000, 1, 1).withColumn(
        "text", F.repeat(F.lit("a"), 10_000)
    )
    schema = "doc_id bigint, piece int, length bigint, batch_bytes bigint"
    packed_df = packing.pack(
        packing.map_texts(texts_df, measure_batch, schema, slice_bytes=1 << 30), 8
    )
    row_count, max_batch_bytes = packed_df.agg(
        F.count("*"), F.max("batch_bytes")
    ).first()
    assert row_count == 2000 and max_batch_bytes < 3_000_000
