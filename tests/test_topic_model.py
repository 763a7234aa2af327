"""Test that batched LDA inference yields the same model as Spark ML's per-document inference."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from cabcart.models.topic_model import TopicModel


@pytest.mark.parametrize(("documents", "seed"), [(300, 0), (2, -7)])
def test_topics_match_spark_ml_lda(spark, setting, documents, seed):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "32")
    # Synthetic documents of one to nine numeric tokens, drawn from three overlapping ranges.
    word_expr = "string(id % 3 * 20 + pmod(hash(id, n), 25))"
    words_expr = f"transform(sequence(0, id % 9), n -> {word_expr}) AS words"
    hashing_tf = HashingTF(numFeatures=128, inputCol="words", outputCol="features")
    features_df = hashing_tf.transform(
        spark.range(0, documents, 1, 3).selectExpr(words_expr)
    )

    model = TopicModel.fit(features_df, slots=128, topics=4, iterations=6, seed=seed)
    lda = LDA(k=4, maxIter=6, subsamplingRate=1.0, learningOffset=1.0, seed=seed)
    lda = lda.setOptimizeDocConcentration(False).fit(features_df)
    assert np.allclose(
        model.concentrations, lda.topicsMatrix().toArray().T, rtol=0, atol=1e-7
    )
    scored = (
        lda.transform(features_df)
        .select(model.main_topic(), "topicDistribution")
        .collect()
    )
    assert [topic for topic, _ in scored] == [
        weights.toArray().argmax() for _, weights in scored
    ]
