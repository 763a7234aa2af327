"""Corpus token counts and truncation statistics for arbitrary context limits.

The corpus is tokenized once and aggregated into a histogram of document lengths. The histogram is
exact and small (``N`` tokens allow at most ``sqrt(2N)`` distinct lengths), and all other statistics
are derived from its suffix sums without rescanning the text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.llm.documents import select_texts
from cabcart.llm.tasks import Columns, map_texts
from cabcart.llm.tokens import TextEncoder
from cabcart.operators.running import running_totals
from cabcart.workspace import materialize

_LENGTHS_PER_BLOCK = 4096


def token_lengths(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including those with duplicate or null ids.

    Null text is treated as empty, long texts are not truncated, and other columns are ignored.
    """

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        _, offsets = encoder.encode(batch["text"])
        return {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}

    return map_texts(
        select_texts(documents), count_tokens, "doc_id bigint, n_tokens bigint"
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. An empty corpus produces no rows.

    ``documents`` counts the documents of exactly that length. ``documents_at_least`` counts those
    of that length or longer, and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the
    token count after truncating every document to that length. ``total_documents`` and
    ``total_tokens`` are corpus totals, repeated on every row.
    """
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    counts_df = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    cumulative_df = running_totals(
        materialize(counts_df, "length-histogram"),
        keys=[],
        block=-F.floor(length / _LENGTHS_PER_BLOCK),
        order=[length.desc()],
        sums={"documents_at_least": doc_count, "tokens_at_least": doc_count * length},
        group_sums={"total_documents": doc_count, "total_tokens": doc_count * length},
    )
    return cumulative_df.withColumn("truncated_tokens", _tokens_kept_at_limit(length))


def with_percentiles(
    histogram: DataFrame, percents: Sequence[float] = range(1, 101)
) -> DataFrame:
    """Add a ``percentiles`` column listing the ``percents`` whose percentile is the row's length.

    Uses the nearest-rank method: percentile ``p`` is the smallest length that at least ``p``
    percent of the documents do not exceed. All ``percents`` must be greater than 0.
    """
    total_docs = F.col("total_documents")
    num_shorter = total_docs - F.col("documents_at_least")

    def is_in_bin(percent: Column) -> Column:
        rank = percent * total_docs
        return (100 * num_shorter < rank) & (
            rank <= 100 * (num_shorter + F.col("documents"))
        )

    return histogram.withColumn(
        "percentiles", F.filter(F.lit(list(percents)), is_in_bin)
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``cut_documents`` for each ``context_limit``.

    Each histogram row gives an upper bound on the tokens kept at a limit. The bound is exact for
    the smallest length above the limit.
    """
    limit = F.col("context_limit")
    total_tokens = F.max("total_tokens")
    kept_tokens = F.least(F.min(_tokens_kept_at_limit(limit)), total_tokens)
    num_truncated = F.max(
        F.when(F.col("n_tokens") > limit, F.col("documents_at_least")).otherwise(0)
    )
    return (
        histogram.withColumn("context_limit", F.explode(F.lit(list(limits))))
        .groupBy(limit)
        .agg(
            kept_tokens.alias("kept_tokens"),
            (total_tokens - kept_tokens).alias("lost_tokens"),
            num_truncated.alias("cut_documents"),
        )
    )


def _tokens_kept_at_limit(limit: Column) -> Column:
    """Sum the tokens of documents below the row's length, plus ``limit`` per remaining document."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )
