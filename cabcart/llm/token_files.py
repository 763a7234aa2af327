"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

A token folder contains ``blocks/shard-*.tok`` and the Parquet table ``index``, which records each
block's location. A file is a sequence of blocks. Each block holds whole documents and has its own
compression model and checksum, so it can be read and verified independently. Little-endian layout:

    header       "CCT1", document count, id count, max id + 1, lane count, digit count, ids CRC-32
    doc_ids      4-byte-aligned array of 8 bytes each
    lengths      4 bytes each
    digits       4 bytes each, from the range coder
    lane sizes   2 bytes each
    ids in use   1 bit each
    checksum     CRC-32 of all of the above
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart import filesystem
from cabcart.errors import CabcartError
from cabcart.llm import files, range_coder
from cabcart.llm.arrays import binary_column, lengths_to_offsets
from cabcart.llm.documents import distinct_texts
from cabcart.llm.tasks import RowType, text_slices, working_tables
from cabcart.llm.tokens import TextEncoder
from cabcart.operators.running import running_totals
from cabcart.operators.sizing import num_heavy_tasks
from cabcart.session import shuffle_partitions

_MAGIC = b"CCT1"
_HEADER = struct.Struct("<4sIQIIQI")
_CHECKSUM = struct.Struct("<I")
_INDEX_SCHEMA = "shard int, first_doc_id bigint, n_ids bigint, file string, position bigint, size bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class DamagedBlock(CabcartError):
    """Raised when a token block fails checksum verification."""


class Block(NamedTuple):
    """A group of documents: their ids, token counts and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the block to its on-disk format."""
        encoded = range_coder.encode(self.ids)
        sizes = map(
            len,
            (
                self.doc_ids,
                self.ids,
                encoded.occurs,
                encoded.lane_sizes,
                encoded.digits,
            ),
        )
        sections = [
            _HEADER.pack(_MAGIC, *sizes, zlib.crc32(self.ids)),
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<u4"),
            encoded.digits.astype("<u4"),
            encoded.lane_sizes.astype("<u2"),
            np.packbits(encoded.occurs),
        ]
        body = b"".join(sections)
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a block, verifying the checksums of the raw bytes and the decoded ids."""
        body = data[: -_CHECKSUM.size]
        checksum = data[-_CHECKSUM.size :]
        if not body.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
            raise DamagedBlock("the bytes of a token block have changed")
        _, num_docs, num_ids, alphabet_size, num_lanes, digits, ids_checksum = (
            _HEADER.unpack_from(body)
        )
        offsets = np.cumsum(
            [_HEADER.size, 8 * num_docs, 4 * num_docs, 4 * digits, 2 * num_lanes]
        )
        doc_ids, lengths, digits, lane_sizes = (
            np.frombuffer(body[start:end], dtype).astype(np.int64)
            for (start, end), dtype in zip(
                pairwise(offsets), ("<i8", "<u4", "<u4", "<u2")
            )
        )
        used_mask = np.unpackbits(
            np.frombuffer(body[offsets[-1] :], np.uint8), count=alphabet_size
        )
        ids = range_coder.decode(
            range_coder.Code(num_ids, used_mask, lane_sizes, digits)
        )
        if zlib.crc32(ids) != ids_checksum:
            raise DamagedBlock("a token block decodes to other ids than were written")
        return cls(doc_ids, lengths, ids)


def write_tokens(
    documents: DataFrame,
    encoder: TextEncoder,
    folder: str,
    block_ids: int = 1 << 22,
    blocks_per_file: int = 64,
) -> None:
    """Tokenize documents into a new token folder, writing ``index`` only after all the blocks.

    A block is flushed once it holds at least ``block_ids`` token ids, so a long document can make
    it larger. Null text is treated as empty, and ``doc_id`` is deduplicated as in
    ``deduplicate_by_key``. An empty corpus produces an empty index.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.list_names(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} holds tokens already")
    schema = RowType(spark, _INDEX_SCHEMA)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        blocks = _encode_blocks(batches, encoder, block_ids)
        for first_block in blocks:
            with files.new_file(f"{folder}/blocks", f"shard-{shard:06}", ".tok") as (
                name,
                stream,
            ):
                for block in chain([first_block], islice(blocks, blocks_per_file - 1)):
                    location = name, stream.tell(), stream.write(block.to_bytes())
                    row = shard, block.doc_ids[0], len(block.ids), *location
                    yield schema.batch(
                        {key: [value] for key, value in zip(schema.struct.names, row)}
                    )

    texts_df = distinct_texts(documents)
    sorted_df = texts_df.repartitionByRange(
        num_heavy_tasks(texts_df), "doc_id"
    ).sortWithinPartitions("doc_id")
    with working_tables(spark, "token-blocks") as scratch:
        index_df = running_totals(
            scratch.save(sorted_df.mapInArrow(write_shard, schema.struct)),
            keys=[],
            block=F.col("shard"),
            order=["first_doc_id"],
            sums={"ids_through": F.col("n_ids")},
        )
        index_df.write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in a token folder. A corrupt block raises ``DamagedBlock``.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, and
    ``ids`` as little-endian 32-bit integers.
    """
    folder = filesystem.qualify_path(spark, folder)
    schema = RowType(spark, _DOCUMENT_SCHEMA)

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_file(f"{folder}/blocks", entry["file"]) as source:
                block = Block.from_bytes(
                    source.read_at(entry["size"], entry["position"])
                )
            offsets = lengths_to_offsets(block.lengths)
            yield schema.batch(
                {
                    "doc_id": block.doc_ids,
                    "start": entry["ids_through"] - entry["n_ids"] + offsets[:-1],
                    "n_tokens": block.lengths,
                    "ids": binary_column(block.ids, offsets),
                }
            )

    index_df = spark.read.parquet(f"{folder}/index")
    partitioned_df = index_df.repartitionByRange(
        shuffle_partitions(spark), "first_doc_id"
    )
    return partitioned_df.mapInArrow(read_blocks, schema.struct)


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, block_ids: int
) -> Iterator[Block]:
    pending: list[Block] = []

    def flush() -> Block:
        block = Block(*map(np.concatenate, zip(*pending)))
        pending.clear()
        return block

    for batch in text_slices(batches):
        ids, offsets = encoder.encode(batch["text"])
        pending.append(Block(np.array(batch["doc_id"]), np.diff(offsets), ids))
        if sum(len(block.ids) for block in pending) >= block_ids:
            yield flush()
    if pending:
        yield flush()
