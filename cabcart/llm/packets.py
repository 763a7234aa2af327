"""Compressed packets of integer records, used to avoid shuffling one row per word.

A record of three word ids takes about five bytes in a packet, versus over forty as a separate row.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cabcart.llm.arrays import (
    blocks,
    apply_in_blocks,
    smallest_dtype,
    lengths_to_offsets,
    concat_ranges,
)
from cabcart.llm.tasks import Columns, map_groups

PACKET_SCHEMA = "route bigint, packet binary"

_RECORDS_PER_BATCH = 1 << 20


def compress(columns: Sequence[np.ndarray]) -> bytes:
    """Compress non-empty, equal-length integer columns, one byte plane at a time."""
    minima = [int(column.min()) for column in columns]
    widths = [
        ((int(c.max()) - base).bit_length() + 7) // 8
        for c, base in zip(columns, minima)
    ]
    parts = [np.array([len(columns), len(columns[0]), *minima, *widths], "<i8")]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    for column, base, width in zip(columns, minima, widths):
        deltas = (column - base).astype(column.dtype.newbyteorder("<"), copy=False)
        for plane in deltas.view(np.uint8).reshape(len(column), -1).T[:width]:
            parts += stream.compress(plane.copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def decompress(packet: bytes, out: np.ndarray | None = None) -> np.ndarray:
    """Decompress a packet into a matrix with one row per input column, using ``out`` if given."""
    num_cols, length = _shape(packet)
    minima, widths = np.frombuffer(packet, "<i8", 2 * num_cols, offset=16).reshape(
        2, -1
    )
    payload = np.frombuffer(
        zstandard.decompress(packet[16 * (num_cols + 1) :]), np.uint8
    )
    planes = iter(payload.reshape(-1, length))
    columns = np.zeros((num_cols, length, 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte in range(width):
            column[:, byte] = next(planes)
    deltas = columns.view("<i8")[..., 0]
    return np.add(deltas, minima[:, None], out=deltas if out is None else out)


def iter_record_batches(
    batches: Iterable[pa.RecordBatch], column: str = "packet"
) -> Iterator[np.ndarray]:
    """Yield decompressed records in batches of about a million. The first column is the address."""
    pending, num_records = [], 0
    for batch in batches:
        for packet in batch[column].drop_null():
            pending.append(packet.as_py())
            num_records += _shape(pending[-1])[1]
            if num_records >= _RECORDS_PER_BATCH:
                yield _concat_packets(pending)
                pending, num_records = [], 0
    if pending:
        yield _concat_packets(pending)


class Routing:
    """Partitions records by an integer address below ``num_addresses``.

    Each batch is split into at most ``2 ** fanout_bits`` packets to keep packets large. If there
    are more addresses, records are partitioned by the high bits, then repartitioned by the rest.
    """

    def __init__(self, num_addresses: int, fanout_bits: int = 10):
        self._shifts = range(0, max((num_addresses - 1).bit_length(), 1), fanout_bits)[
            ::-1
        ]

    def send(self, addresses: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
        """Encode records as ``PACKET_SCHEMA`` rows. Called inside a task."""
        return _bundle([addresses, *columns], self._shifts[0])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Regroup records so that each packet's ``route`` is the address of all its records."""
        for shift in self._shifts[1:]:

            def regroup(
                _route: int, batches: Iterable[pa.RecordBatch], shift: int = shift
            ):
                return (
                    _bundle(columns, shift) for columns in iter_record_batches(batches)
                )

            packets = map_groups(packets, "route", regroup, PACKET_SCHEMA)
        return packets


def _shape(packet: bytes) -> list[int]:
    """Read the column count and record count from a packet's header."""
    return np.frombuffer(packet, "<i8", 2).tolist()


def _concat_packets(packets: Sequence[bytes]) -> np.ndarray:
    column_counts, lengths = np.transpose([_shape(packet) for packet in packets])
    result = np.empty((column_counts[0], lengths.sum()), np.int64)
    for packet, (begin, end) in zip(packets, pairwise(lengths_to_offsets(lengths))):
        decompress(packet, result[:, begin:end])
    return result


def _bundle(columns: Sequence[np.ndarray], shift: int) -> Columns:
    # Routes within a batch differ only in their low bits, and 16-bit keys allow a radix sort.
    routes = apply_in_blocks(
        lambda addresses: addresses >> shift, columns[:1], np.uint16
    )
    offsets = lengths_to_offsets(np.bincount(routes))
    cursors = offsets[:-1].copy()
    partitioned = [np.empty(len(column), smallest_dtype(column)) for column in columns]
    # Partition block by block so each column is read from memory once, not once per route.
    for block in blocks(len(routes)):
        order = np.argsort(routes[block], kind="stable")
        sizes = np.bincount(routes[block], minlength=len(cursors))
        positions = concat_ranges(cursors, sizes)
        cursors += sizes
        for source, target in zip(columns, partitioned):
            target[positions] = source[block].astype(target.dtype).take(order)
    offsets = np.unique(offsets)
    packets = [
        compress([c[begin:end] for c in partitioned])
        for begin, end in pairwise(offsets)
    ]
    return {
        "route": partitioned[0][offsets[:-1]].astype(np.int64) >> shift,
        "packet": packets,
    }
