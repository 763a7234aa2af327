"""Distributed n-gram language model for training on a full corpus and scoring its documents.

Words and n-grams are never pruned, so the model grows with the corpus and no task loads all of it.
It is sharded by the last word of the context. Each shard is one memory-mapped trie file holding
all orders for its contexts. Scoring shuffles each token to the shard of its context and returns
only per-document partial sums.

To handle skew, a hot word (one too frequent for a single shard) is salted across several shards by
the preceding word, which keeps each longer context in one shard. Its bigram counts are aggregated
into dedicated tries that all those shards back off to, so scores do not depend on the sharding.
The number of hot words grows with the corpus, so these counts are shuffled in packets, like the
n-grams.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart import filesystem
from cabcart.llm import files, ngram_trie, packets, vocabulary
from cabcart.llm.arrays import (
    changes,
    apply_in_blocks,
    mix64,
    downcast,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from cabcart.llm.documents import distinct_texts
from cabcart.llm.ngram_trie import ID_BITS
from cabcart.llm.tasks import Columns, map_groups, map_rows, working_tables
from cabcart.session import shuffle_partitions
from cabcart.workspace import ScratchDir, materialize, write_and_read

# Log-probabilities are summed in fixed point so the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-24
_GRAMS_PER_ROW = 1 << 14
_ROUTED_GRAMS_SCHEMA = "route bigint, grams binary, bigrams binary"


@dataclass(frozen=True)
class NgramModel:
    """A model stored in ``folder`` as a ``vocabulary`` table, ``tries/`` and ``model.json``.

    ``bigram_tries`` holds the number of bigram tries for each hot word, indexed by word id.
    """

    folder: str
    order: int
    shard_tokens: int
    words_by_count: Sequence[Sequence[int]]
    bigram_tries: Sequence[int]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str,
        order: int = 3,
        discounts: Sequence[float] = (0.9, 1.3, 1.6),
        shard_tokens: int = 1 << 19,
    ) -> Self:
        """Train on ``documents`` and write the model to a new folder shared by all executors.

        Uses interpolated Kneser-Ney smoothing over add-one unigrams, with ``discounts`` for counts
        of 1, 2 and higher. An empty corpus gives a model in which every word is out of vocabulary.
        """
        if order < 3:
            raise ValueError(
                "the order must be 3 or more, so that frequent words can be spread"
            )
        spark = documents.sparkSession
        folder = filesystem.qualify_path(spark, folder)
        with working_tables(spark, "ngram-training") as scratch:
            with ScratchDir(spark, "words") as vocab_scratch:
                batches = vocab_scratch.save(
                    vocabulary.tokenize_to_batches(distinct_texts(documents))
                )
                vocab, words_by_count = vocabulary.build_vocabulary(
                    batches, vocab_scratch
                )
                vocab = write_and_read(vocab, f"{folder}/vocabulary")
                corpus = scratch.save(
                    vocabulary.with_word_ids(batches, vocab, vocab_scratch)
                )
            model = cls(folder, order, shard_tokens, words_by_count, bigram_tries=())
            shard_counts = scratch.save(model._gather(corpus))
            bigrams = scratch.save(model._summed_bigrams(shard_counts))
            n_successors, totals, back_offs = model._context_sums(bigrams, discounts)
            model = replace(
                model, bigram_tries=(-(-n_successors // shard_tokens)).tolist()
            )
            trie_sizes = model._build_tries(
                shard_counts, bigrams, totals, back_offs, discounts
            )
            trie_sizes.write.parquet(f"{folder}/shards")
        settings = {
            name: value for name, value in asdict(model).items() if name != "folder"
        }
        filesystem.write_text(spark, f"{folder}/model.json", json.dumps(settings))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by a completed ``train`` run."""
        settings = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        return cls(filesystem.qualify_path(spark, folder), **settings)

    @cached_property
    def counts(self) -> vocabulary.WordCounts:
        """The training corpus's word counts."""
        return vocabulary.WordCounts(self.words_by_count)

    @property
    def shards(self) -> int:
        """The number of shards, excluding the dedicated bigram tries."""
        return self.counts.tokens // self.shard_tokens + 1

    @cached_property
    def _spread_words(self) -> int:
        """The number of hot words. Their ids run from 1 to this value."""
        return int(self.counts.words[self.counts.counts >= self.shard_tokens].sum())

    @cached_property
    def _bigram_offsets(self) -> np.ndarray:
        """Each hot word's first bigram trie id. Bigram tries are numbered after the shards."""
        return self.shards + lengths_to_offsets(np.array(self.bigram_tries))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the log10 probability of the full text, and ``base_score`` is its unigram-only
        equivalent. A null or blank text is scored as a single end token. Ids are deduplicated as in
        ``deduplicate_by_key``. Other columns are ignored, and an empty corpus returns no rows.
        """
        spark = documents.sparkSession
        with working_tables(spark, "ngram-scoring") as scratch:
            with ScratchDir(spark, "words") as vocab_scratch:
                batches = vocabulary.tokenize_to_batches(distinct_texts(documents))
                batches = vocab_scratch.save(batches.drop("counts"))
                vocab = spark.read.parquet(f"{self.folder}/vocabulary")
                corpus = scratch.save(
                    vocabulary.with_word_ids(batches, vocab, vocab_scratch)
                )
            scores = self._unigram_scores(corpus).join(
                self._trie_scores(corpus), "doc_id"
            )
            return materialize(scores, "ngram-scores")

    def _gather(self, corpus: DataFrame) -> DataFrame:
        """Aggregate each shard's n-gram counts (``grams``) and hot-word ``bigrams`` into packets.

        N-grams are routed to their shard, and bigrams to the reducer that sums their counts.
        """
        routing = packets.Routing(self.shards)

        def count_ngrams(row: pa.StructScalar) -> Iterator[Columns]:
            _, offsets, ids = vocabulary.unpack_token_ids(row)
            grams, _, runs = ngram_trie.group_ngrams(self._ngrams(ids, offsets))
            yield routing.send(self._shard_of(grams), [*grams, np.diff(runs)])

        def merge_counts(
            shard: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[Columns]:
            buffer = np.zeros((self.order + 1, 0), np.int64)
            limit = 4 * self.shard_tokens
            for chunk in packets.iter_record_batches(batches):
                buffer = np.hstack([buffer, chunk[1:]]) if buffer.size else chunk[1:]
                if buffer.shape[1] > limit:
                    buffer = np.array(_sum_by_ngram(buffer))
                    limit = max(limit, 2 * buffer.shape[1])
            buffer = np.array(_sum_by_ngram(buffer))
            for begin in range(0, buffer.shape[1], _GRAMS_PER_ROW):
                grams = packets.compress(buffer[:, begin : begin + _GRAMS_PER_ROW])
                yield {"route": [shard], "grams": [grams], "bigrams": [None]}
            words, contexts, counts = _continuation_counts(
                buffer[:, buffer[1] <= self._spread_words]
            )
            if len(words):
                # Salt by the word after the context so a bigram's partial counts reach one reducer.
                reducers = self._shard_of([words, contexts, words])
                routed = routing.send(
                    reducers, [np.full_like(words, shard), words, contexts, counts]
                )
                routes = routed["route"]
                yield {
                    "route": routes,
                    "grams": [None] * len(routes),
                    "bigrams": routed["packet"],
                }

        partial_counts = routing.deliver(
            map_rows(corpus, count_ngrams, packets.PACKET_SCHEMA)
        )
        return map_groups(partial_counts, "route", merge_counts, _ROUTED_GRAMS_SCHEMA)

    def _summed_bigrams(self, shard_counts: DataFrame) -> DataFrame:
        """Aggregate hot-word bigrams into packets of word, context and continuation count.

        ``sums`` holds each bigram once, sorted by context. ``replies`` holds one copy per source
        shard, prefixed with the shard id. Each trigram belongs to exactly one shard, so the partial
        counts add up to the corpus total and there are never more replies than trigrams.
        """

        def sum_counts(
            _route: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[Columns]:
            _, shards, words, contexts, partial_counts = np.hstack(
                list(packets.iter_record_batches(batches))
            )
            keys = contexts << ID_BITS | words
            _, first_idx, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            counts = np.bincount(inverse, partial_counts).astype(np.int64)
            yield {
                "sums": [
                    packets.compress([words[first_idx], contexts[first_idx], counts])
                ],
                "replies": [
                    packets.compress([shards, words, contexts, counts[inverse]])
                ],
            }

        bigram_packets = shard_counts.select(
            "route", F.col("bigrams").alias("packet")
        ).dropna()
        shuffled = packets.Routing(self.shards).deliver(bigram_packets)
        return map_groups(shuffled, "route", sum_counts, "sums binary, replies binary")

    def _context_sums(
        self, bigrams: DataFrame, discounts: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct successor counts, total counts and back-off weights by hot word id."""
        names = ["total", *(f"discount_{index}" for index in range(len(discounts)))]

        def sum_by_context(row: pa.StructScalar) -> Iterator[Columns]:
            _, contexts, counts = packets.decompress(row["sums"].as_py())
            offsets = run_offsets(contexts)
            discount_idx = np.minimum(counts, len(discounts)) - 1
            discount_masks = [discount_idx == index for index in range(len(discounts))]
            stats = (
                segment_sums(values, offsets) for values in (counts, *discount_masks)
            )
            yield {"context": contexts[offsets[:-1]], **dict(zip(names, stats))}

        schema = ", ".join(f"{name} bigint" for name in ("context", *names))
        partial_sums = map_rows(bigrams.select("sums"), sum_by_context, schema)
        sums = np.zeros((self._spread_words + 1, len(names)), np.int64)
        for word, *stats in partial_sums.groupBy("context").sum(*names).collect():
            sums[word] = stats
        totals, n_successors = sums[:, 0], sums[:, 1:]
        return (
            n_successors.sum(axis=1),
            totals,
            n_successors @ discounts / np.maximum(totals, 1),
        )

    def _build_tries(
        self,
        shard_counts: DataFrame,
        bigrams: DataFrame,
        totals: np.ndarray,
        back_offs: np.ndarray,
        discounts: Sequence[float],
    ) -> DataFrame:
        """Write a file for every trie, including empty ones, and return their sizes."""
        spark = shard_counts.sparkSession
        offsets = self._bigram_offsets
        routing = packets.Routing(int(offsets[-1]))

        def route_bigrams(row: pa.StructScalar) -> Iterator[Columns]:
            sums, replies = (
                packets.decompress(row[name].as_py()) for name in ("sums", "replies")
            )
            trie_ids, *columns = np.hstack(
                [replies, [self._bigram_trie_of(*sums[:2]), *sums]]
            )
            yield routing.send(trie_ids, columns)

        def write_trie(
            shard: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[Columns]:
            batch_list = list(batches)
            bigram_counts = np.hstack(
                [np.zeros((4, 0), np.int64), *packets.iter_record_batches(batch_list)]
            )[1:]
            bigram_counts = bigram_counts[:, np.lexsort(bigram_counts[:2])]
            if shard < self.shards:
                empty = np.zeros((self.order + 1, 0), np.int64)
                entries = np.hstack(
                    [empty, *packets.iter_record_batches(batch_list, "grams")]
                )
            else:
                # Add an unused sentinel id so a trie with no successors keeps the back-off weight.
                context = np.searchsorted(offsets, shard, "right") - 1
                entries = bigram_counts = np.hstack(
                    [bigram_counts, [[self.counts.distinct + 1], [context], [0]]]
                )
            shared = ngram_trie.SharedBigrams(bigram_counts[-1], totals, back_offs)
            unigrams = self.counts.probabilities
            trie = ngram_trie.build_trie(
                entries[:-1], entries[-1], unigrams, discounts, shared
            )
            files.write_atomically(*self._trie_file(shard), trie)
            yield {"shard": [shard], "bytes": [len(trie)]}

        routed_bigrams = routing.deliver(
            map_rows(bigrams, route_bigrams, packets.PACKET_SCHEMA)
        )
        trie_inputs = (
            shard_counts.select("route", "grams")
            .dropna()
            .unionByName(routed_bigrams, allowMissingColumns=True)
            .unionByName(
                spark.range(int(offsets[-1])).toDF("route"), allowMissingColumns=True
            )
        )
        return map_groups(
            trie_inputs, "route", write_trie, "shard bigint, bytes bigint"
        )

    def _unigram_scores(self, corpus: DataFrame) -> DataFrame:
        def score_batch(row: pa.StructScalar) -> Iterator[Columns]:
            doc_ids, offsets, ids = vocabulary.unpack_token_ids(row)
            log_probs = apply_in_blocks(
                lambda block: np.log10(self.counts.probabilities(block)), [ids], float
            )
            yield {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(ids > 0, offsets),
                "base_score": segment_sums(log_probs, offsets),
            }

        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
        return map_rows(corpus, score_batch, schema)

    def _trie_scores(self, corpus: DataFrame) -> DataFrame:
        n_partitions = shuffle_partitions(corpus.sparkSession)
        lookup_routing = packets.Routing(self.shards)
        score_routing = packets.Routing(n_partitions)

        def route_lookups(row: pa.StructScalar) -> Iterator[Columns]:
            doc_ids, offsets, ids = vocabulary.unpack_token_ids(row)
            grams = self._ngrams(ids, offsets)
            shards = self._shard_of(grams)
            token_doc_ids = np.repeat(downcast(doc_ids), np.diff(offsets))
            yield lookup_routing.send(
                self._spread(shards), [shards, token_doc_ids, *grams]
            )

        def score_lookups(
            _route: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[Columns]:
            for _, shards, *columns in packets.iter_record_batches(batches):
                unique_shards = np.unique(shards[changes(shards)])
                for shard in unique_shards:
                    in_shard = (
                        shards == shard if len(unique_shards) > 1 else slice(None)
                    )
                    token_doc_ids, *grams = (column[in_shard] for column in columns)
                    log_probs = self._look_up(shard, grams, self._shared_bigram_logs)
                    offsets = run_offsets(token_doc_ids)
                    units = np.rint(log_probs / _FIXED_POINT_UNIT).astype(np.int64)
                    sums = token_doc_ids[offsets[:-1]], segment_sums(units, offsets)
                    yield score_routing.send(
                        mix64(sums[0]).view(np.int64) % n_partitions, sums
                    )

        lookups = lookup_routing.deliver(
            map_rows(corpus, route_lookups, packets.PACKET_SCHEMA)
        )
        partial_scores = score_routing.deliver(
            map_groups(lookups, "route", score_lookups, packets.PACKET_SCHEMA)
        )
        return map_groups(
            partial_scores, "route", _sum_shard_scores, "doc_id bigint, score double"
        )

    def _look_up(
        self,
        shard: int,
        grams: Sequence[np.ndarray],
        bigrams: ngram_trie.Bigrams | None = None,
    ) -> np.ndarray:
        with files.open_file(*self._trie_file(shard)) as source:
            trie = ngram_trie.Trie(source.read_buffer())
            return trie.log10_probabilities(grams, self.counts.probabilities, bigrams)

    def _shared_bigram_logs(self, grams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log10 bigram probability of each token that follows a hot word, else NaN."""
        words, contexts = grams[:2]
        log_probs = np.full(len(words), np.nan)
        hot_idx = np.flatnonzero(self._is_spread(contexts))
        trie_ids = self._bigram_trie_of(words[hot_idx], contexts[hot_idx])
        for trie_id in np.unique(trie_ids[changes(trie_ids)]):
            lookup_idx = hot_idx[trie_ids == trie_id]
            log_probs[lookup_idx] = self._look_up(
                trie_id, [words[lookup_idx], contexts[lookup_idx]]
            )
        return log_probs

    def _ngrams(self, ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return token ids at lags 0 to ``order - 1``, left-padding each text with end tokens."""
        grams = [downcast(ids)]
        for lag in range(1, self.order):
            grams.append(np.roll(grams[0], lag))
            grams[-1][
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
            ] = ids[-1]
        return grams

    def _shard_of(self, grams: Sequence[np.ndarray]) -> np.ndarray:
        def assign_shards(
            last_words: np.ndarray, preceding_words: np.ndarray
        ) -> np.ndarray:
            hashes = (mix64(last_words) >> 2).view(np.int64)
            hot_idx = np.flatnonzero(self._is_spread(last_words))
            n_salts = self.counts.of(last_words[hot_idx]) // self.shard_tokens + 1
            hashes[hot_idx] += mix64(preceding_words[hot_idx]).view(np.int64) % n_salts
            return hashes % self.shards

        return apply_in_blocks(
            assign_shards, grams[1:3], np.min_scalar_type(self.shards)
        )

    def _is_spread(self, ids: np.ndarray) -> np.ndarray:
        return (ids > 0) & (ids <= self._spread_words)

    def _bigram_trie_of(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        begin = self._bigram_offsets[contexts]
        end = self._bigram_offsets[contexts + 1]
        return begin + words % (end - begin)

    def _spread(self, shards: np.ndarray) -> np.ndarray:
        """Rebalance a skewed shard's lookups across tasks, as any task can memory-map any trie."""
        lookup_counts = np.bincount(shards)
        n_tasks = lookup_counts // (4 * len(shards) // self.shards + 64) + 1
        if n_tasks.max() == 1:
            return shards
        return (
            shards + np.arange(len(shards)) * n_tasks[shards] // len(shards)
        ) % self.shards

    def _trie_file(self, shard: int) -> tuple[str, str]:
        return f"{self.folder}/tries/{shard // 1000}", f"shard-{shard}.trie"


def _continuation_counts(
    grams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram's word, context and number of distinct preceding words."""
    bigrams, inverse = np.unique(grams[1] << ID_BITS | grams[0], return_inverse=True)
    trigrams = np.sort(inverse << ID_BITS | grams[2])
    contexts, words = np.divmod(bigrams, 1 << ID_BITS)
    return words, contexts, np.bincount(trigrams[changes(trigrams)] >> ID_BITS)


def _sum_shard_scores(
    _route: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sum the per-shard partial scores into one score per document."""
    totals = []
    for _, doc_ids, units in packets.iter_record_batches(batches):
        partial_sums = pa.concat_tables(
            [*totals, pa.table({"doc_id": doc_ids, "units": units})]
        )
        summed = partial_sums.group_by("doc_id", use_threads=False).aggregate(
            [("units", "sum")]
        )
        totals = [summed.rename_columns({"units_sum": "units"})]
    for total in totals:
        yield {
            "doc_id": total["doc_id"].to_numpy(),
            "score": total["units"].to_numpy() * _FIXED_POINT_UNIT,
        }


def _sum_by_ngram(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the last column by n-gram. Grouping sorts by hash, so a few duplicates may remain."""
    grams, sort_idx, runs = ngram_trie.group_ngrams(columns[:-1])
    return [*grams, np.diff(lengths_to_offsets(columns[-1][sort_idx])[runs])]
