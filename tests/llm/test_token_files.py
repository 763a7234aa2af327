"""Tests for token file round trips, compression and corruption detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cabcart.llm import range_coder
from cabcart.llm.arrays import mix64
from cabcart.llm.token_files import Block, DamagedBlock, read_tokens, write_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose


def bits_per_id(ids):
    encoded = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(encoded), ids)
    return 32 * len(encoded.digits) / len(ids)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**20 - 1), max_size=300))
def test_range_coder_round_trip(ids):
    assert range_coder.decode(range_coder.encode(np.array(ids, "<u4"))).tolist() == ids


def test_random_and_constant_ids_compress_close_to_entropy():
    assert bits_per_id(np.random.default_rng(0).integers(0, 1024, 300_000)) < 10.3
    assert bits_per_id(np.full(300_000, 7)) < 0.3


@pytest.mark.parametrize("order", [1, 2])
def test_range_coder_learns_markov_dependencies_of_each_order(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(0, 40, (40, 40))
    ids = rng.integers(0, 40, 200_000)
    for i in np.flatnonzero(rng.random(len(ids)) < 0.95):
        ids[i] = transitions[ids[i - order], ids[i - 1]]
    assert bits_per_id(ids) < 1.2


@pytest.mark.parametrize(
    ("alphabet", "checksum"),
    [(1, "f84701ad"), (300, "7fd1399e"), (50_000, "d2a728e5"), (1_048_576, "aa6b2317")],
)
def test_block_format_is_backward_compatible(alphabet, checksum):
    hashes = mix64(np.arange(100_000))
    ids = (hashes % alphabet >> (hashes >> 60)).astype("<u4")
    serialized = Block(np.array([5]), np.array([len(ids)]), ids).to_bytes()
    assert serialized[-4:].hex() == checksum
    assert np.array_equal(Block.from_bytes(serialized).ids, ids)


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="does not fit"):
        range_coder.encode(np.array([2**20]))


def test_detects_corruption_at_any_byte():
    data = Block(np.array([5]), np.array([30]), np.arange(30, dtype="<u4")).to_bytes()
    for i in range(len(data)):
        # Simulate corruption by truncating the block or flipping a bit.
        for corrupted in (data[:i], data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :]):
            with pytest.raises(DamagedBlock):
                Block.from_bytes(corrupted)


def test_documents_round_trip_in_id_order(spark, corpus, encoder, plain_ids, tmp_path):
    extra_texts = {1000 - seed: prose(seed * 400, seed) for seed in range(30)}
    output_dir = str(tmp_path / "with space")
    docs_df = corpus([*EDGE_CASE_ROWS, *extra_texts.items()])
    write_tokens(docs_df, encoder, output_dir, block_ids=1000, blocks_per_file=2)

    expected, start = [], 0
    for doc_id, text in sorted((EDGE_CASE_TEXTS | extra_texts).items()):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    # Orphan files left by failed tasks are not in the index, so they are never read.
    (tmp_path / "with space/blocks/shard-000000-lost.tok").write_bytes(b"half a block")
    assert sorted(read_tokens(spark, output_dir).collect()) == expected
    block_files = list(tmp_path.glob("*/blocks/*.tok"))
    assert sum(file.stat().st_size for file in block_files) < start

    with pytest.raises(FileExistsError):
        write_tokens(docs_df, encoder, output_dir)
    largest_file = max(block_files, key=lambda file: file.stat().st_size)
    largest_file.write_bytes(largest_file.read_bytes()[::-1])
    with pytest.raises(PythonException, match="DamagedBlock"):
        read_tokens(spark, output_dir).collect()


def test_empty_corpus_round_trip(spark, corpus, encoder, tmp_path):
    write_tokens(corpus([]), encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).isEmpty()
