"""Pack documents into training sequences, minimising padding and splitting.

Only documents longer than a sequence are split. Sequences are filled using minimum bin slack (Gupta
and Ho, 1999), in Fleszar and Hindi's variant that starts each bin with the longest remaining piece.
A subset-sum table then finds the combination that best fills the remaining space.

Pieces of equal length are interchangeable, so one plan is computed for the whole corpus from its
length histogram, which has at most ``capacity`` rows. Spark then ranks the pieces of each length
and assigns them to their planned positions.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket
from cabcart.functions.text import quote_name
from cabcart.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from cabcart.llm.documents import distinct_texts
from cabcart.llm.tasks import Columns, map_texts
from cabcart.llm.tokens import TextEncoder, release_when_idle
from cabcart.operators.running import running_totals
from cabcart.session import overridden, shuffle_partitions
from cabcart.workspace import materialize

# Takes the remaining piece counts by length, the lengths that fit (ascending) and a bin's free
# space. Returns the piece counts to add to that bin.
FillStrategy = Callable[[Counter[int], list[int], int], Counter[int]]

_SLACKS = (0, 1, 2, 4, 16, 64)
# Sending a batch to a worker keeps several copies of it in memory, all outside the executor heap.
_BATCH_BYTES = 1 << 21
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


class Pattern(NamedTuple):
    """A packing pattern: piece counts by length, shared by ``repeats`` sequences."""

    lengths: Counter[int]
    repeats: int


def split_into_pieces(
    documents: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Encode documents and split them into pieces of ``capacity`` ids; only the first may be short.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document's ids,
    its ``length``, and its ``ids`` as little-endian 32-bit integers. Null text is treated as empty
    and yields only the end id, or no piece if the encoder has none. Documents are deduplicated by
    ``doc_id`` as in ``deduplicate_by_key``.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(batch["text"])
        release_when_idle()
        doc_lengths = np.diff(offsets)
        num_pieces = -(-doc_lengths // capacity)
        doc_index = segment_ids(lengths_to_offsets(num_pieces))
        piece = concat_ranges(0, num_pieces)
        end = doc_lengths[doc_index] - (num_pieces[doc_index] - 1 - piece) * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece,
            "start": end - length,
            "length": length,
            "ids": binary_column(ids, lengths_to_offsets(length)),
        }

    return map_texts(distinct_texts(documents), split_batch, _PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty
    input returns no rows.
    """
    spark = pieces.sparkSession
    with overridden(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Unlike a list of rows, an Arrow table can be read without starting extra Python workers.
    plan = np.array(list(_places(plan_sequences(histogram, capacity))), np.int64)
    placements = spark.createDataFrame(
        pa.table(list(plan.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS)
    )

    ranked = running_totals(
        pieces.select(
            "length", F.struct(*map(quote_name, pieces.columns)).alias("row")
        ),
        ["length"],
        block=hash_bucket(shuffle_partitions(spark), "row.doc_id", "row.piece"),
        order=["row.doc_id", "row.piece"],
        sums={"number": F.lit(1)},
    )
    # Safe to broadcast: the plan's size depends only on the capacity, not on the corpus size.
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        (F.col("first_rank") < F.col("number")) & (F.col("number") <= F.col("end_rank"))
    )
    return assigned.withColumn("index", F.expr("number - 1 - first_rank")).selectExpr(
        "row.*",
        "first_sequence + index DIV per_sequence AS sequence_id",
        "first_offset + index % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Try several fill strategies and return the plan with the fewest sequences.

    Filling one bin optimally can use up short pieces that later bins need. Depending on the length
    distribution, it may be best to avoid short pieces, to take the longest first, or to allow a few
    tokens of padding in favour of longer pieces (relaxed minimum bin slack). A relaxed plan is
    chosen only if it needs fewer sequences.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    best_plan, best_size = [], math.inf
    strategies = [partial(longest_first, slack=slack) for slack in _SLACKS]
    for strategy in (strategies[0], sparing_the_short, *strategies[1:]):
        plan = list(fill_bins(histogram, capacity, strategy))
        if (size := sum(pattern.repeats for pattern in plan)) < best_size:
            best_plan, best_size = plan, size
        if size == lower_bound:
            break
    return best_plan


def fill_bins(
    histogram: Mapping[int, int], capacity: int, fill: FillStrategy
) -> Iterator[Pattern]:
    """Yield packing patterns until every piece in the length histogram is assigned.

    An optimal pattern stays optimal as pieces are consumed, so each is reused as often as possible.
    """
    counts = Counter(histogram)
    available = sorted(histogram)
    while available:
        longest = available[-1]
        room = capacity - available[-1]
        counts[longest] -= 1
        lengths = Counter([longest]) + fill(
            counts, available[: bisect_right(available, room)], room
        )
        counts[longest] += 1
        repeats = min(counts[length] // count for length, count in lengths.items())
        for length, count in lengths.items():
            counts[length] -= count * repeats
            if not counts[length]:
                del available[bisect_right(available, length) - 1]
        yield Pattern(lengths, repeats)


def longest_first(
    stock: Counter[int], fitting: list[int], room: int, slack: int = 0
) -> Counter:
    """Select pieces that come within ``slack`` of the best fill, preferring the longest.

    Bit ``s`` of ``sums[i]`` is set if pieces of the ``i`` shortest lengths can sum to ``s``.
    """
    sums = [1]
    for length in fitting:
        if sums[-1].bit_count() > room:
            break
        sums.append(_extend_reachable_sums(sums[-1], length, stock[length], room))

    selected = Counter()
    remaining = sums[-1].bit_length() - 1
    index = len(fitting)
    while (index := min(index, bisect_right(fitting, remaining)) - 1) >= 0:
        length = fitting[index]
        shorter_sums = sums[min(index, len(sums) - 1)] << slack
        count = min(stock[length], remaining // length)
        while not shorter_sums >> (remaining - count * length) & ((2 << slack) - 1):
            count -= 1
        selected[length], remaining = count, remaining - count * length
    return selected


def sparing_the_short(stock: Counter[int], fitting: list[int], room: int) -> Counter:
    """Select the best fill, breaking ties by maximising the length of the shortest piece."""
    reachable, history = 1, []
    for length in reversed(fitting):
        if reachable >> room:
            break
        history.append((length, reachable))
        reachable = _extend_reachable_sums(reachable, length, stock[length], room)

    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, longer_sums in reversed(history):
        while not longer_sums >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _extend_reachable_sums(reachable: int, length: int, count: int, room: int) -> int:
    """Extend a subset-sum bitset with up to ``count`` pieces of ``length``, capped at ``room``."""
    for _ in range(min(count, room // length)):
        reachable |= (reachable << length) & ((2 << room) - 1)
    return reachable


def _places(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_COLUMNS`` rows mapping each length's rank ranges to sequence positions."""
    used, sequence = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in lengths.items():
            yield length, used[length], used[
                length
            ] + count * repeats, count, sequence, offset
            used[length] += count * repeats
            offset += count * length
        sequence += repeats
