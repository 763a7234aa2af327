"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on its neighbours' features and labels. A document's
score is the expected fraction of its bytes that are in good lines.

Labels exist only at document level, so each training line inherits its document's label. Training
documents are concatenated in pairs so the CRF sees transitions between good and bad text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcart.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from cabcart.llm.crf import ChainCrf
from cabcart.llm.documents import deduplicate_by_key, select_texts
from cabcart.llm.line_features import Lines, extract_line_features, with_neighbours
from cabcart.llm.tasks import (
    Columns,
    map_texts,
    ship_library,
    text_slices,
    working_tables,
)

_NUM_FEATURES = extract_line_features(pa.array([""])).features.shape[1]
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with a few dozen parameters, using only the text as input."""

    field: ChainCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 80_000,
    ) -> Self:
        """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1); other values are ignored.

        Uses a deterministic sample of at most ``max_documents`` whole documents and ``max_lines``
        total lines. Conflicting labels resolve to 0. With no labels, all lines are rated good.
        """
        sample = _sample(documents, labels, max_documents, max_lines)
        line_counts = sample["lines"].to_numpy()
        features = np.frombuffer(b"".join(sample["features"].to_pylist())).reshape(
            -1, _NUM_FEATURES
        )
        linked = np.ones(len(features), bool)
        linked[lengths_to_offsets(line_counts)[:-1:2]] = False
        line_labels = np.repeat(sample["quality"].to_numpy(), line_counts)
        return cls(ChainCrf.fit(with_neighbours(features, linked), linked, line_labels))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a score column from 0 to 1, usable in any ``select`` or ``where``.

        Null and blank texts score 0. Long texts are not truncated. The score depends only on
        ``text``, so duplicate rows get the same score.
        """
        ship_library(spark)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = text_slices([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([self._scores(batch["text"]) for batch in batches])
            )

        return quality_score(text)

    def label_lines(self, documents: DataFrame) -> DataFrame:
        """Score each line that contains a word.

        Returns ``doc_id``, the line's ``begin`` and ``end`` byte offsets, and ``p_good``.
        """

        def label_batch(batch: pa.RecordBatch) -> Columns:
            lines = extract_line_features(batch["text"])
            return {
                "doc_id": batch["doc_id"].take(segment_ids(lines.offsets)),
                "begin": lines.begins,
                "end": lines.begins + lines.sizes,
                "p_good": self._marginals(lines),
            }

        schema = "doc_id bigint, begin int, end int, p_good double"
        return map_texts(select_texts(documents), label_batch, schema)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        lines = extract_line_features(texts)
        good_bytes = segment_sums(self._marginals(lines) * lines.sizes, lines.offsets)
        return (
            good_bytes / np.maximum(segment_sums(lines.sizes, lines.offsets), 1)
        ).round(_SCORE_DIGITS)

    def _marginals(self, lines: Lines) -> np.ndarray:
        return self.field.marginals(
            with_neighbours(lines.features, lines.linked), lines.linked
        )


def _sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample labelled documents in deterministic hash order, with line counts and features."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        lines = extract_line_features(batch["text"])
        return {
            "draw": batch["draw"],
            "quality": batch["quality"],
            "lines": np.diff(lines.offsets),
            "features": binary_column(
                lines.features.ravel(), lines.offsets * _NUM_FEATURES
            ),
        }

    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    labelled = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    with working_tables(documents.sparkSession, "quality-sample") as scratch:
        schema = "draw bigint, quality int, lines bigint, features binary"
        features = scratch.save(map_texts(labelled, extract_features, schema))
        eligible = deduplicate_by_key(features, "draw", "features")
        eligible = eligible.filter(F.col("lines").between(1, max_lines))
        totals = eligible.select(
            "draw", F.sum("lines").over(Window.orderBy("draw")).alias("total")
        )
        within_limit = totals.filter(F.col("total") <= max_lines)
        return (
            eligible.join(F.broadcast(within_limit), "draw", "semi")
            .toArrow()
            .sort_by("draw")
        )
