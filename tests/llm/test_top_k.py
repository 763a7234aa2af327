"""Tests that pruned top-k search returns the same results as brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cabcart.llm import top_k
from tests.comparison import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, score string, weights string"


def brute_force_top_k(vectors, query_ids, k):
    int_vectors = {
        vec_id: [math.floor(1024 * float(x)) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        ranked = sorted(
            (
                -min(
                    sum(x * y for x, y in zip(int_vectors[query_id], vector)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in int_vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.fixture
def quantised(frame):
    return lambda rows: top_k.quantise(
        frame(VECTOR_SCHEMA, [(*row, "clash", "clash") for row in rows])
    )


def test_search_matches_brute_force_with_multiple_shards_and_ties(quantised):
    embeddings = (
        np.random.default_rng(0).integers(-2, 3, (600, 4)).astype(np.float32) / 3
    )
    embeddings[::3] = embeddings[0]
    vectors = dict(enumerate(embeddings.tolist(), start=-50))
    vectors_df = quantised(vectors.items())
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_k.search(
        vectors_df, queries_df, 7, block_size=4, shard_size=150, group_size=25
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(-50, 550, 10), 7))


def test_search_handles_edge_case_vectors_and_empty_inputs(quantised):
    valid_vectors = {
        1: [0.5, -0.25],
        2: [0.5],
        3: [],
        4: [2.0**20 + 1, 3.0, 1.0],
        5: [2.0**80, -0.0001],
    }
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantised(
        [*valid_vectors.items(), (1, valid_vectors[1]), *invalid_rows]
    )
    assert_same_rows(
        top_k.search(vectors_df, vectors_df),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )
    assert top_k.search(vectors_df, quantised([])).isEmpty()
    assert top_k.search(quantised([]), vectors_df).isEmpty()


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(1)
    weights = np.repeat(rng.integers(-500, 500, (100, 16)), 32, axis=0)
    weights += rng.integers(-20, 20, weights.shape)
    shard = pa.table({"vec_id": range(3200), "weights": weights.astype(float).tolist()})
    index = top_k.BlockIndex(shard, block_size=32)
    result = index.search(shard[::100], 10, skip_own_id=False)
    assert np.array_equal(
        result["score"], -np.sort(-weights[::100] @ weights.T)[:, :10].ravel()
    )
    assert index.visits < 0.05 * 32 * 100


def test_prunes_most_blocks_with_many_shards(spark):
    num_shards = 40
    shard_size = 16384
    block_size = 128
    num_topics = 32
    all_ids_df = spark.range(num_shards * shard_size).toDF("vec_id")
    shard_ids_df = all_ids_df.filter(
        top_k.shard_of(num_shards, shard_size, block_size) == 0
    )
    ids = shard_ids_df.toArrow()["vec_id"].to_numpy()
    assert shard_size / 2 < len(ids) < shard_size * 2

    weights = (
        np.random.default_rng(1).integers(0, 5, (len(ids), num_topics)).astype(float)
    )
    weights[np.arange(len(ids)), ids // block_size % num_topics] = 1000
    shard = pa.table({"vec_id": ids, "weights": list(weights)})
    index = top_k.BlockIndex(shard, block_size)
    queries = shard.take(np.arange(0, len(ids), 100))
    index.search(queries, 10, skip_own_id=True)
    assert index.visits < 0.1 * len(queries) * len(ids) / block_size
