"""Detect training documents that contain exact or edited copies of benchmark test items.

Each item's rare word n-grams serve as seeds. An equi-join on the seeds finds candidate passages,
and only those are aligned with the item using Smith-Waterman, which tolerates word substitutions,
insertions and deletions. Case and punctuation are ignored. The benchmark can be any size, because
only a bounded-size Bloom filter is sent to every task.

Contamination itself makes an item's n-grams frequent, so frequent n-grams are used as seeds in
pairs instead of being dropped. A copy with any two intact n-grams is therefore aligned regardless
of corpus frequencies.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket
from cabcart.llm.alignment import GAP, MATCH, align
from cabcart.llm.arrays import binary_column
from cabcart.llm.bloom import BloomFilter
from cabcart.llm.documents import distinct_texts, join_subset
from cabcart.llm.tasks import Columns, map_texts, working_tables
from cabcart.llm.texts import Texts, ngram_hashes
from cabcart.operators.joins import lookup_join
from cabcart.workspace import materialize

_ITEMS_PER_ROW = 1024
_PAIRS_PER_ALIGNMENT = 512


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and match thresholds.

    An n-gram of ``seed_words`` words is rare if it has at most ``rare_count`` uses in the corpus,
    or at most one per ``rare_documents`` documents. To count duplicates only once, uses are the
    number of distinct preceding or following words, whichever is smaller. The least frequent of any
    ``seed_window`` consecutive n-grams in an item is always treated as rare. A rare n-gram triggers
    an alignment by itself; any other needs a second seed close enough to share an alignment.

    An alignment scores +2 per matching word and -1 per edit. It counts as a copy if it reaches the
    score of an exact match of a ``share`` fraction of the item, or of ``enough_words`` words. It
    must always reach the score of ``least_words`` words, as ordinary text gets that far by chance.
    """

    seed_words: int = 3
    seed_window: int = 4
    rare_count: int = 10
    rare_documents: int = 10_000
    share: float = 0.5
    enough_words: int = 13
    least_words: int = 6

    def is_copy(self, score: int, item_length: int) -> bool:
        """Return whether ``score`` meets the threshold for an item of ``item_length`` words."""
        required_words = max(
            min(self.share * item_length, self.enough_words), self.least_words
        )
        return score >= MATCH * required_words


class _Candidate(NamedTuple):
    doc_id: int
    item: int
    item_words: np.ndarray
    passage: np.ndarray
    passage_start: int


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    The result has ``doc_id``, ``item_id``, the best alignment's ``score``, its ``similarity`` (1
    for an exact match of the whole item), and the document word range ``[first_word, end_word)``.
    Null, empty and too-short texts never match. Items are deduplicated, and those without an id are
    reported with a null ``item_id``. Documents are deduplicated as in ``deduplicate_by_key``. Long
    texts are not truncated, and ties go to the first alignment. Other columns are ignored. The
    result is empty if either input is empty.
    """
    texts = distinct_texts(documents)
    with working_tables(documents.sparkSession, "decontamination") as scratch:
        distinct_items = benchmark.select(
            "item_id", F.col("text").cast("string")
        ).distinct()
        items = scratch.save(
            distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
        )
        item_ngrams = scratch.save(_ngrams(items, "item", config.seed_words))
        bloom = BloomFilter(item_ngrams, F.col("gram"), bits_per_row=64)
        hits = scratch.save(_ngrams(texts, "doc_id", config.seed_words, bloom))
        seeds = scratch.save(_find_seeds(item_ngrams, hits, config, texts.count()))

        candidate_docs = join_subset(
            texts, scratch.save(_find_candidate_items(hits, seeds, items))
        )
        aligned = scratch.save(_align_candidates(candidate_docs, config))
        with_item_ids = lookup_join(aligned, items.select("item", "item_id"), "item")
        columns = "doc_id", "item_id", "score", "similarity", "first_word", "end_word"
        return materialize(with_item_ids.select(*columns), "contamination")


def hash_normalised_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric words and their per-text offsets."""
    texts = Texts(pc.utf8_lower(column))
    in_word = (
        texts.is_between("a", "z") | texts.is_between("0", "9") | (texts.data >= 0x80)
    )
    # These UTF-8 lead bytes cover the Unicode punctuation, space and symbol blocks.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        separator_starts = np.flatnonzero(texts.data == lead_byte)
        in_word[separator_starts[:, None] + np.arange(length)] = False
    words = texts.runs(in_word)
    return texts.hashes(words), words.offsets


def _ngrams(
    df: DataFrame, key: str, n: int, bloom: BloomFilter | None = None
) -> DataFrame:
    """Return ``key``, ``gram`` and ``position`` for each n-gram, optionally Bloom-filtered.

    ``before`` and ``after`` are the previous and next n-gram hashes, or 0 at a text boundary.
    """

    def explode_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams, offsets = ngram_hashes(*hash_normalised_words(batch["text"]), n)
        indices = bloom.passing(ngrams) if bloom else np.arange(len(ngrams))
        text_index = np.searchsorted(offsets, indices, "right") - 1
        gram = ngrams[indices].view(np.int64)
        position = indices - offsets[text_index]
        before = ngrams[indices - 1] * (position > 0)
        after = ngrams.take(indices + 1, mode="clip") * (
            indices + 1 < offsets[text_index + 1]
        )
        context = {"before": before.view(np.int64), "after": after.view(np.int64)}
        return {
            key: batch[key].take(text_index),
            "gram": gram,
            "position": position,
            **context,
        }

    schema = f"{key} bigint, gram bigint, position int, before bigint, after bigint"
    return map_texts(df.select(key, "text"), explode_ngrams, schema)


def _find_seeds(
    item_ngrams: DataFrame, hits: DataFrame, config: MatchConfig, n_docs: int
) -> DataFrame:
    """Return each ``gram`` of an ``item`` found in the corpus, with its first ``item_position``.

    Also adds the ``is_rare`` flag and ``span``, an upper bound on the alignment length in words.
    """
    uses = F.least(F.count_distinct("before"), F.count_distinct("after"))
    counts = hits.groupBy("gram").agg(F.count("*").alias("count"), uses.alias("uses"))
    with_counts = lookup_join(item_ngrams, counts, "gram", "left").fillna(0, "count")
    item_length = F.max("position").over(Window.partitionBy("item")) + config.seed_words
    window = Window.partitionBy("item").orderBy("position")
    lookahead = config.seed_window - 1
    max_uses = max(config.rare_count, n_docs // config.rare_documents)
    return (
        with_counts.withColumn(
            "rarest_ahead", F.min("count").over(window.rowsBetween(0, lookahead))
        )
        .withColumn(
            "is_whole_window", F.lead("count", lookahead).over(window).isNotNull()
        )
        .withColumn(
            "rarest_ahead", F.when(F.col("is_whole_window"), F.col("rarest_ahead"))
        )
        .withColumn(
            "limit", F.max("rarest_ahead").over(window.rowsBetween(-lookahead, 0))
        )
        .withColumn("span", item_length * (1 + MATCH // -GAP))
        .filter(F.col("count") > 0)
        .withColumn(
            "is_rare",
            (F.col("uses") <= max_uses) | (F.col("count") <= F.zeroifnull("limit")),
        )
        .groupBy("item", "gram", "span")
        .agg(
            F.min("position").alias("item_position"),
            F.bool_or("is_rare").alias("is_rare"),
        )
    )


def _find_candidate_items(
    hits: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Collect each document's candidate items, with their word hashes and estimated starts."""

    def hash_item_words(batch: pa.RecordBatch) -> Columns:
        return {
            "item": batch["item"],
            "words": binary_column(*hash_normalised_words(batch["text"])),
        }

    words = map_texts(
        items.select("item", "text"), hash_item_words, "item bigint, words binary"
    )
    seed_hits = lookup_join(hits.select("doc_id", "gram", "position"), seeds, "gram")
    position = F.col("position")
    window = Window.partitionBy("doc_id", "item").orderBy("position")
    prev_position = F.lag(position).over(window)
    next_position = F.lead(position).over(window)
    pairs = (
        seed_hits.withColumn(
            "nearest", F.least(position - prev_position, next_position - position)
        )
        .filter(F.col("is_rare") | (F.col("nearest") < F.col("span")))
        .groupBy("doc_id", "item")
        .agg(F.collect_set(position - F.col("item_position")).alias("starts"))
    )
    return (
        lookup_join(pairs, words, "item", skewed_like=seed_hits)
        .groupBy(
            "doc_id",
            hash_bucket(items.count() // _ITEMS_PER_ROW + 1, "item").alias("part"),
        )
        .agg(F.collect_list(F.struct("item", "words", "starts")).alias("leads"))
    )


def _align_candidates(candidate_docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the best alignment per document and candidate item, if it meets the threshold."""
    columns = "doc_id", "item", "score", "similarity", "first_word", "end_word"

    def align_batch(batch: pa.RecordBatch) -> Columns:
        best, candidates = {}, _extract_candidates(batch)
        while pairs := list(islice(candidates, _PAIRS_PER_ALIGNMENT)):
            for pair, (score, begin, end) in zip(pairs, _align_distinct_pairs(pairs)):
                n_words = len(pair.item_words)
                key = pair[:2]
                start = pair.passage_start
                if config.is_copy(score, n_words) and (
                    key not in best or score > best[key][2]
                ):
                    best[key] = (
                        *key,
                        score,
                        score / (MATCH * n_words),
                        start + begin,
                        start + end,
                    )
        return {
            name: [row[index] for row in best.values()]
            for index, name in enumerate(columns)
        }

    schema = "doc_id bigint, item bigint, score int, similarity double, first_word int, end_word int"
    return map_texts(candidate_docs, align_batch, schema)


def _align_distinct_pairs(pairs: list[_Candidate]) -> list[tuple[int, int, int]]:
    """Return ``(score, begin, end)`` for each pair, aligning duplicate pairs only once."""
    keys = [(pair.item, pair.passage.tobytes()) for pair in pairs]
    distinct = {key: (pair.item_words, pair.passage) for key, pair in zip(keys, pairs)}
    items, passages = zip(*distinct.values())
    alignments = dict(zip(distinct, zip(*align(items, passages))))
    return [alignments[key] for key in keys]


def _extract_candidates(batch: pa.RecordBatch) -> Iterator[_Candidate]:
    """Yield a passage around each start, padded to allow for edits. Nearby starts share one."""
    hashes, offsets = hash_normalised_words(batch["text"])
    documents = zip(
        batch["doc_id"].to_pylist(), np.split(hashes, offsets[1:-1]), batch["leads"]
    )
    for doc_id, words, candidates in documents:
        for candidate in candidates.as_py():
            item_words = np.frombuffer(candidate["words"], np.uint64)
            n_words = len(item_words)
            for bucket in sorted({start // n_words for start in candidate["starts"]}):
                begin = max((bucket - 1) * n_words, 0)
                end = (bucket + 3) * n_words
                yield _Candidate(
                    doc_id, candidate["item"], item_words, words[begin:end], begin
                )
