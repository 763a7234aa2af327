"""Deduplicate passages across a corpus, regardless of their position within documents.

Texts are split into content-defined chunks, and only 128-bit digests and positions are shuffled.
The first occurrence of each digest, ordered by ``doc_id`` and position, is kept. Later occurrences
are removed unless they overlap it. A few words at each end of a duplicate passage also remain,
because their chunks extend beyond the passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cabcart.functions.text import quote_name
from cabcart.llm.arrays import changes, mix64, segment_ids
from cabcart.llm.chunking import Chunker
from cabcart.llm.documents import join_subset, deduplicate_by_key, select_texts
from cabcart.llm.tasks import Columns, map_texts, text_slices, working_tables
from cabcart.llm.texts import Texts
from cabcart.workspace import materialize

_SPAN_SCHEMA = (
    "high bigint, low bigint, doc_id bigint, begin int, end int, is_repeat boolean"
)
_LOCAL_DEDUP_BYTES = 1 << 24


def remove_duplicate_passages(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove duplicate passages from each document's ``text``, preserving other columns.

    Adds or replaces ``removed_spans`` (``begin`` and ``end`` UTF-8 byte offsets in the original
    text) and ``removed_bytes``. Null, empty and short texts are unchanged. Duplicates within a
    document are also removed. Rows are deduplicated by ``doc_id`` using ``deduplicate_by_key``.
    Long texts are not truncated, and an empty corpus returns no rows.
    """
    documents = deduplicate_by_key(documents.drop("removed_spans", "removed_bytes"))
    with working_tables(documents.sparkSession, "chunks"):
        spans_df = materialize(
            _find_duplicate_spans(select_texts(documents), chunker), "repeated-spans"
        )
    rows_df = documents.select(
        "doc_id", F.struct(*map(quote_name, documents.columns)).alias("row")
    )
    spans, text = F.col("spans"), F.col("row.text")
    cleaned_text = F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["begin"]
    )
    return (
        join_subset(rows_df, spans_df, "left")
        .withColumn("row", F.col("row").withField("text", cleaned_text))
        .select(
            "row.*",
            F.coalesce(spans, F.array()).alias("removed_spans"),
            F.coalesce(removed_bytes, F.lit(0)).cast("bigint").alias("removed_bytes"),
        )
    )


def _find_duplicate_spans(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return ``doc_id`` and sorted, disjoint ``spans`` for documents with duplicate passages."""
    spans = map_texts(
        texts,
        lambda batch: _mark_batch_duplicates(batch, chunker),
        _SPAN_SCHEMA,
        _LOCAL_DEDUP_BYTES,
    )
    occurrence = F.rank().over(
        Window.partitionBy("high", "low").orderBy("doc_id", "begin")
    )
    flagged = spans.withColumn("is_repeat", F.col("is_repeat") | (occurrence > 1))

    doc_window = Window.partitionBy("doc_id").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flagged.filter("is_repeat")
        .withColumn("opens_span", F.col("begin") > prev_max_end)
        .withColumn("span", F.count_if("opens_span").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    )


def _mark_batch_duplicates(batch: pa.RecordBatch, chunker: Chunker) -> Columns:
    """Return a batch's spans, flagging those that lie entirely after an identical one in the batch.

    Flagged spans get a salted digest, and overlapping identical spans are merged into one row. This
    avoids skew: however common a passage is, its digest is shuffled only once per batch.
    """
    parts = [
        _compute_span_digests(part, chunker)
        for part in text_slices([batch.sort_by("doc_id")])
    ]
    spans = np.hstack(parts)
    high, low, doc_id, begin, end = spans[:, np.argsort(spans[0], kind="stable")]
    is_new_digest = changes(high) | changes(low)
    first = np.flatnonzero(is_new_digest)[np.cumsum(is_new_digest) - 1]
    is_repeat = (doc_id != doc_id[first]) | (begin >= end[first])
    is_new_span = changes(doc_id) | changes(is_repeat) | (begin > np.roll(end, 1))
    run_starts = np.flatnonzero(is_new_digest | is_new_span)
    high ^= is_repeat * mix64(mix64(doc_id).view(np.int64) + end).view(np.int64)
    return {
        "high": high[run_starts],
        "low": low[run_starts],
        "doc_id": doc_id[run_starts],
        "begin": begin[run_starts],
        "end": np.maximum.reduceat(end, run_starts),
        "is_repeat": is_repeat[run_starts],
    }


def _compute_span_digests(batch: pa.RecordBatch, chunker: Chunker) -> np.ndarray:
    texts = Texts(batch["text"])
    begins, ends, offsets = chunker.stretches(texts)
    content = texts.data.tobytes()
    doc_index = segment_ids(offsets)
    passages = map(content.__getitem__, map(slice, begins.tolist(), ends.tolist()))
    high, low = (
        np.frombuffer(b"".join(map(xxh3_128_digest, passages)), "<i8").reshape(-1, 2).T
    )
    start = texts.offsets[doc_index]
    return np.array(
        [high, low, batch["doc_id"].to_numpy()[doc_index], begins - start, ends - start]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_retained_parts(content: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["begin"], F.length(content)),
            lambda begin, end: F.substr(content, begin + 1, end - begin).cast("string"),
        )

    # Pass the bytes through a lambda so the text is cast once, not once per part.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), extract_retained_parts)[0], ""
    )
