"""Predict whether a review has a low rating from its text alone.

The model is a logistic regression on hashed words. Its size is independent of the vocabulary, so
scoring needs no shuffle. Feature vectors are L2-normalised so long reviews carry no extra weight.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.nulls import all_not_null
from cabcart.functions.text import words
from cabcart.operators.sizing import spread
from cabcart.plans.sales import LOW_RATING
from cabcart.sources.tables import read_table
from cabcart.workspace import ScratchDir, new_scratch_path

_NUM_FEATURES = 2**16
_ITERATIONS = 25

# L2 penalty relative to the summed loss, so regularisation weakens as the training set grows.
_REG_PARAM = 0.4


def is_low() -> Column:
    """Return whether a review's rating is low, or null if it is not between 1 and 5."""
    return F.when(F.col("rating").between(1, 5), F.col("rating") <= LOW_RATING)


def fit_low_rating_model(reviews: DataFrame, model_path: str) -> None:
    """Train on reviews with a valid rating and save the model to a new directory."""
    spark = reviews.sparkSession
    labelled = reviews.select("body", is_low().cast("double").alias("label")).filter(
        all_not_null("label")
    )
    # Add one empty example per class so the model stays defined when a class is missing.
    placeholders = spark.range(2, numPartitions=1).select(
        F.lit(""), F.col("id").cast("double")
    )
    texts = spread(labelled.union(placeholders))
    with ScratchDir(spark, "review-features") as scratch:
        examples = scratch.save(_with_features(texts).select("features", "label"))
        estimator = LogisticRegression(
            standardization=False, maxIter=_ITERATIONS, tol=1e-4
        )
        model = estimator.setRegParam(_REG_PARAM / examples.count()).fit(examples)
    model.save(model_path)


def score_reviews(reviews: DataFrame, model_path: str) -> DataFrame:
    """Add ``low_score``, the saved model's predicted probability of a low rating."""
    scored = LogisticRegressionModel.load(model_path).transform(_with_features(reviews))
    return scored.select(
        *reviews.columns, vector_to_array("probability")[1].alias("low_score")
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=_NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    return normalizer.transform(
        hashing_tf.transform(reviews.withColumn("words", words("body")))
    )


def low_rating_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Train on the rated reviews before ``cutoff`` and score all remaining reviews."""
    reviews = read_table(spark, data_dir, "reviews")
    model_path = new_scratch_path(spark, "low-ratings")
    is_training = is_low().isNotNull() & (
        F.col("created_at") < wallclock.timestamp_literal(cutoff)
    )
    fit_low_rating_model(reviews.filter(is_training), model_path)
    scored = score_reviews(reviews.filter(~is_training.eqNullSafe(True)), model_path)
    return scored.select("id", is_low().alias("is_low"), "low_score")
