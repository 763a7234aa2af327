"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

In each iteration, tasks infer their documents' topic mixtures, and Spark aggregates the expected
word counts per topic. Only the model, one value per word slot and topic, reaches the driver.

Given the same seed and partitioning, the model matches Spark ML's ``LDA`` with a subsampling rate
and learning offset of 1 and fixed priors. Spark ML infers one document at a time and is far slower.
"""

import struct
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.models import topic_inference

_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
# Spark ML always scores with this seed, regardless of the training seed.
_SCORING_SEED = 1421925485

cloudpickle.register_pickle_by_value(topic_inference)


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: topic-word ``concentrations`` and the initial topic mixture, ``start``."""

    concentrations: np.ndarray
    start: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, slots: int, topics: int, iterations: int, seed: int
    ) -> Self:
        """Fit the model to the sparse ``features`` vectors, each of size ``slots``.

        Each iteration samples the documents with replacement, at a fraction of 1.0.
        """
        spark = vectors.sparkSession
        rng = spark._jvm.java.util.Random(seed)
        seeds = deque(rng.nextLong() for _ in range(2 * iterations + 1))
        concentrations = _sample_gamma(
            spark, [seeds.popleft()], topics * slots
        ).reshape(topics, slots)
        document_id = F.monotonically_increasing_id().alias("document")
        documents = vectors.select(document_id, *_sparse_vector_columns()).persist()
        try:
            num_partitions, num_updates = documents.rdd.getNumPartitions(), 0
            for _ in range(iterations):
                sampled = documents.sample(True, 1.0, seeds.popleft())
                initial_mixtures = _sample_gamma(
                    spark, range(seeds[0], seeds[0] + num_partitions), topics
                )
                if (
                    expected_counts := _aggregate_expected_counts(
                        sampled, concentrations, initial_mixtures
                    )
                ) is None:
                    continue
                seeds.popleft()
                num_updates += 1
                if expected_counts.any():
                    rate = (1 + num_updates) ** -_LEARNING_DECAY
                    concentrations = (1 - rate) * concentrations + rate * (
                        expected_counts + 1 / topics
                    )
        finally:
            documents.unpersist()
        return cls(concentrations, _sample_gamma(spark, [_SCORING_SEED], topics)[0])

    def main_topic(self) -> Column:
        """Return a column with the dominant topic of each row's ``features``."""
        affinities = _word_topic_affinities(self.concentrations)
        initial_mixture = self.start

        @F.arrow_udf("int")
        def main_topic(slots: pa.Array, weights: pa.Array) -> pa.Array:
            return topic_inference.infer_main_topics(
                slots, weights, affinities, initial_mixture
            )

        return main_topic(*_sparse_vector_columns())


def _sparse_vector_columns() -> tuple[Column, Column]:
    vector = F.unwrap_udt("features")
    return vector["indices"].alias("slots"), vector["values"].alias("weights")


def _word_topic_affinities(concentrations: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(topic_inference.geometric_means(concentrations).T)


def _aggregate_expected_counts(
    documents: DataFrame, concentrations: np.ndarray, initial_mixtures: np.ndarray
) -> np.ndarray | None:
    """Return the expected counts per topic and slot, or ``None`` if the documents have no words."""
    affinities = _word_topic_affinities(concentrations)

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        return topic_inference.compute_expected_counts(
            batches, affinities, initial_mixture
        )

    topic_columns = [f"topic_{topic}" for topic in range(len(concentrations))]
    schema = ", ".join(["slot bigint", *(f"{name} double" for name in topic_columns)])
    slots, *sums = (
        documents.mapInArrow(infer_partition, schema)
        .groupBy("slot")
        .sum(*topic_columns)
        .toArrow()
        .columns
    )
    if not len(slots):
        return None
    expected_counts = np.zeros_like(concentrations)
    expected_counts[:, slots.to_numpy()] = [column.to_numpy() for column in sums]
    return expected_counts


def _sample_gamma(spark: SparkSession, seeds: Iterable[int], count: int) -> np.ndarray:
    """Sample one row of gamma-distributed values near 1 per seed, using Spark ML's sampler."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    # A small seed would reach the JVM as an int, which seeds differently from a long's two halves.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    rows = []
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(
            ">ii", struct.pack(">Q", seed % 2**64)
        )
        sampler = gamma(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_halves)),
        )
        rows.append(
            np.fromiter(map(float, sampler.sample(count).mkString(" ").split()), float)
        )
    return np.array(rows)
