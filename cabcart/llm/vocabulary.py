"""Assign word ids by frequency when neither the corpus nor the vocabulary fits on one machine.

Each batch of documents is dictionary-encoded: tokens are indices into the batch's distinct words.
Only these dictionaries are joined with the vocabulary, so even the most frequent word has just one
row per batch. Most dictionary entries are common words, which skip the join and are resolved
through a fixed-size broadcast lookup table.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket
from cabcart.llm import packets
from cabcart.llm.arrays import downcast, lengths_to_offsets
from cabcart.llm.ngram_trie import ID_BITS
from cabcart.llm.tasks import Columns, map_rows, map_texts, text_slices
from cabcart.llm.texts import Texts
from cabcart.operators.running import running_totals
from cabcart.workspace import ScratchDir

_END_OF_TEXT = 0
_BATCH_BYTES = 12 << 20
_MAX_COMMON_WORDS = 1 << 15
_BROADCAST_WORDS = 1 << 19
_BATCH_SCHEMA = "batch bigint, words array<bigint>, counts array<int>, documents binary, slots binary"


class WordCounts:
    """Training frequency of each word id. Id 0 represents all out-of-vocabulary words.

    Ids are assigned by descending count, so only the number of words per count is stored. ``N``
    tokens have at most ``sqrt(2N)`` distinct counts, few enough to fit in every task's memory.
    """

    def __init__(self, words_by_count: Sequence[Sequence[int]]):
        frequency_classes = [(0, 1), *sorted(words_by_count, reverse=True)]
        self.counts, self.words = np.array(frequency_classes, np.int64).T
        self.first_ids = lengths_to_offsets(self.words)[:-1]
        self.tokens, self.distinct = int(self.counts @ self.words), int(
            self.words[1:].sum()
        )
        self._commonest = self._search(np.arange(_MAX_COMMON_WORDS))

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each word id."""
        counts = self._commonest.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _MAX_COMMON_WORDS)
        counts[rare_indices] = self._search(ids[rare_indices])
        return counts

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, reserving one count for the unknown word."""
        return (self.of(ids) + 1) / (self.tokens + self.distinct + 1)

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


class _CommonWordLookup:
    """Hash-to-id lookup for the most frequent words. At most 6 MB, regardless of corpus size."""

    def __init__(self, vocabulary: DataFrame):
        rows = (
            vocabulary.filter(F.col("id") <= _BROADCAST_WORDS).toArrow().sort_by("word")
        )
        # Append a sentinel with id 0 to handle hashes greater than the largest in the table.
        self._words = np.append(rows["word"].to_numpy(), 0)
        self._ids = downcast(np.append(rows["id"].to_numpy(), 0))

    def ids_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's id, or 0 if it is not in the lookup table."""
        order = np.argsort(words)
        ids = np.empty_like(words)
        sorted_words = words[order]
        positions = np.searchsorted(self._words[:-1], sorted_words)
        ids[order] = self._ids[positions] * (self._words[positions] == sorted_words)
        return ids


def tokenize_to_batches(texts: DataFrame) -> DataFrame:
    """Tokenize documents into one row per batch.

    A document's tokens are its ASCII-lowercased words followed by an end-of-text token.
    """

    def tokenize(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        content = Texts(chunk["text"], fold_case=True)
        words = content.words()
        hashes = np.insert(content.hashes(words), words.offsets[1:], _END_OF_TEXT)
        return hashes.view(np.int64), np.diff(words.offsets) + 1

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        hashes, lengths = map(np.concatenate, zip(*map(tokenize, text_slices([batch]))))
        encoded = pa.array(hashes).dictionary_encode()
        doc_ids = batch["doc_id"].to_numpy()
        slots = encoded.indices.to_numpy()
        return {
            "batch": doc_ids[:1],
            "words": [encoded.dictionary.to_numpy()],
            "counts": [np.bincount(slots).astype(np.int32)],
            "documents": [packets.compress([doc_ids, lengths])],
            "slots": [packets.compress([slots])],
        }

    return map_texts(texts, encode_batch, _BATCH_SCHEMA, _BATCH_BYTES)


def build_vocabulary(
    batches: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the vocabulary (``word`` hash and ``id``) and the number of words with each count."""
    batch_counts = batches.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    totals = scratch.save(
        batch_counts.groupBy("word").agg(F.sum("count").alias("total"))
    )
    words_by_count = [tuple(row) for row in totals.groupBy("total").count().collect()]
    word_counts = WordCounts(words_by_count)
    # Rank equally frequent words in blocks. Block count and size both grow as the square root of
    # the number of tied words.
    num_blocks = np.sqrt(word_counts.words).astype(np.int64) // 4 + 1
    classes = pa.table(
        {
            "total": word_counts.counts,
            "first_id": word_counts.first_ids,
            "blocks": num_blocks,
        }
    )
    ranked = running_totals(
        totals.join(
            F.broadcast(batches.sparkSession.createDataFrame(classes)), "total"
        ),
        ["total"],
        block=hash_bucket(F.col("blocks"), "word"),
        order=["word"],
        sums={"rank": F.lit(1)},
    )
    return ranked.selectExpr("word", "first_id + rank - 1 AS id"), words_by_count


def with_word_ids(
    batches: DataFrame, vocabulary: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Map tokens to vocabulary ids, returning one packed row per batch for ``unpack_token_ids``."""
    common_lookup = batches.sparkSession.sparkContext.broadcast(
        _CommonWordLookup(vocabulary)
    )

    def find_unmatched_words(row: pa.StructScalar) -> Iterator[Columns]:
        words = row["words"].values.to_numpy()
        slots = np.flatnonzero(common_lookup.value.ids_of(words) == 0)
        batch_ids = np.full_like(slots, row["batch"].as_py())
        yield {"batch": batch_ids, "slot": slots, "word": words[slots]}

    schema = "batch bigint, slot bigint, word bigint"
    unmatched = map_rows(batches.select("batch", "words"), find_unmatched_words, schema)
    packed_entry = F.shiftleft("slot", ID_BITS) + F.col("id")
    rare_entries = (
        unmatched.join(vocabulary, "word")
        .groupBy("batch")
        .agg(F.collect_list(packed_entry).alias("ids"))
    )

    def encode_token_ids(row: pa.StructScalar) -> Iterator[Columns]:
        (slots,) = packets.decompress(row["slots"].as_py())
        ids = common_lookup.value.ids_of(row["words"].values.to_numpy())
        if row["ids"].is_valid:
            rare_slots, rare_ids = np.divmod(row["ids"].values.to_numpy(), 1 << ID_BITS)
            ids[rare_slots] = rare_ids
        tokens = downcast(ids).take(slots)
        yield {
            "documents": [row["documents"].as_py()],
            "ids": [packets.compress([tokens])],
        }

    joined = batches.drop("counts").join(scratch.save(rare_entries), "batch", "left")
    return map_rows(joined, encode_token_ids, "documents binary, ids binary")


def unpack_token_ids(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a ``with_word_ids`` row into document ids, document offsets and token ids."""
    doc_ids, lengths = packets.decompress(row["documents"].as_py())
    return (
        doc_ids,
        lengths_to_offsets(lengths),
        packets.decompress(row["ids"].as_py())[0],
    )
