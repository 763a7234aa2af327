"""Find recurring topics in low-rated reviews with latent Dirichlet allocation (LDA).

Every word of every low-rated review is used. There is no stop word list, since reviews can be in
any language. Instead, words are weighted so that neither very common nor one-off words dominate a
topic. Each topic is labelled with the words that distinguish it from other low-rated reviews.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcart.functions.text import words
from cabcart.models.topic_model import TopicModel
from cabcart.operators.sizing import spread
from cabcart.plans.sales import LOW_RATING
from cabcart.sources.tables import read_tables
from cabcart.workspace import ScratchDir, materialize


@dataclass(frozen=True)
class TopicSettings:
    """Topic model settings. ``topics`` is the maximum number of topics.

    Words are hashed into ``word_slots`` features. A word that appears in ``recurrence`` reviews
    gets half its full weight. Topics whose word vectors have a cosine similarity of at least
    ``same_subject`` are merged. A label omits words whose distinctiveness is below ``label_share``
    times that of its top word.
    """

    topics: int = 12
    words_shown: int = 8
    word_slots: int = 1 << 15
    recurrence: float = 2.0
    same_subject: float = 0.6
    label_share: float = 0.1
    iterations: int = 20
    seed: int = 0


def complaint_topics(
    reviews: DataFrame, products: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Count low-rated reviews by product category and topic, labelled with its ``top_words``.

    Each low-rated review counts once, in the ``review_count`` of its main topic, or of the null
    topic if it has no words. ``weight`` is that count's share of the category. Reviews of unknown
    products fall under the null category.
    """
    low_reviews = reviews.filter(F.col("rating") <= LOW_RATING).select(
        "id", "product_id", "body"
    )
    low_reviews = (
        spread(low_reviews, "id")
        .withColumn("words", F.array_distinct(words("body")))
        .drop("body")
    )
    with ScratchDir(reviews.sparkSession, "complaints") as scratch:
        review_topics = scratch.save(
            _with_main_topic(scratch.save(low_reviews), settings)
        )
        topic_words = review_topics.select("topic", F.explode("words").alias("word"))
        topic_words = scratch.save(
            topic_words.groupBy("topic", "word").agg(F.count("*").alias("uses"))
        )
        topic_sizes = dict(
            review_topics.dropna(subset="topic").groupBy("topic").count().collect()
        )
        topic_map = _merge_similar_topics(
            topic_words, sum(topic_sizes.values()), settings
        )

        merged_topic = F.get(F.lit(topic_map), "topic").alias("topic")
        counts = (
            review_topics.groupBy(F.col("product_id").alias("id"), merged_topic)
            .count()
            .join(products.select("id", "category"), "id", "left")
            .groupBy("category", "topic")
            .agg(F.sum("count").alias("review_count"))
        )
        weight = F.col("review_count") / F.sum("review_count").over(
            Window.partitionBy("category")
        )
        result = counts.join(
            _build_topic_labels(topic_words, topic_sizes, topic_map, settings),
            "topic",
            "left",
        ).select(
            "category", "topic", "top_words", "review_count", weight.alias("weight")
        )
        return materialize(result, "complaint-topics")


def _with_main_topic(reviews: DataFrame, settings: TopicSettings) -> DataFrame:
    nonempty_reviews = reviews.filter(F.size("words") > 0)
    empty_reviews = reviews.filter(F.size("words") == 0).withColumn(
        "topic", F.lit(None).cast("int")
    )
    if nonempty_reviews.isEmpty():
        return empty_reviews

    hashing_tf = HashingTF(
        numFeatures=settings.word_slots, inputCol="words", outputCol="present"
    )
    # Training draws random numbers per row, so a fixed row order makes it reproducible.
    hashed = hashing_tf.transform(
        spread(nonempty_reviews, "id").sortWithinPartitions("id")
    )
    idf_model = IDF(inputCol="present").fit(hashed)
    doc_freq = (idf_model.numDocs + 1) / np.exp(idf_model.idf.toArray()) - 1
    idf = np.log((idf_model.numDocs + 1) / np.maximum(doc_freq, 1))
    weights = idf * doc_freq / (doc_freq + settings.recurrence)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="features"
    )
    vectors = scaler.transform(hashed)
    model = TopicModel.fit(
        vectors,
        settings.word_slots,
        settings.topics,
        settings.iterations,
        settings.seed,
    )
    return empty_reviews.union(vectors.select(*reviews.columns, model.main_topic()))


def _total_word_count() -> Column:
    return F.sum("uses").over(Window.partitionBy("word"))


def _merge_similar_topics(
    topic_words: DataFrame, num_reviews: int, settings: TopicSettings
) -> list[int]:
    """Map each topic to the lowest id in its group of similar topics.

    Fitting too many topics would otherwise split one kind of complaint across several.
    """
    weighted = topic_words.select(
        "word", "topic", F.col("uses") * F.log((num_reviews + 1) / _total_word_count())
    )
    dot_products = (
        weighted.toDF("word", "one", "x")
        .join(weighted.toDF("word", "other", "y"), "word")
        .groupBy("one", "other")
        .agg(F.sum(F.col("x") * F.col("y")))
    )
    gram_matrix = {(i, j): dot for i, j, dot in dot_products.collect()}
    topic_map = list(range(settings.topics))
    for (i, j), dot in sorted(gram_matrix.items()):
        can_merge = i < j and topic_map[i] == i and topic_map[j] == j
        if (
            can_merge
            and dot**2
            >= settings.same_subject**2 * gram_matrix[i, i] * gram_matrix[j, j]
        ):
            topic_map[j] = i
    return topic_map


def _build_topic_labels(
    topic_words: DataFrame,
    topic_sizes: dict[int, int],
    topic_map: list[int],
    settings: TopicSettings,
) -> DataFrame:
    """Label each merged topic with its top words, ranked by ``uses * log(uses / expected)``."""
    topic_shares = [0.0] * settings.topics
    for topic, size in topic_sizes.items():
        topic_shares[topic_map[topic]] += size / (sum(topic_sizes.values()) + 1)
    expected = _total_word_count() * F.get(F.lit(topic_shares), "topic")
    rank_window = Window.partitionBy("topic").orderBy(F.desc("distinctiveness"), "word")
    top_score = F.first("distinctiveness").over(rank_window)
    ranked_words = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    return (
        topic_words.groupBy(F.get(F.lit(topic_map), "topic").alias("topic"), "word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("distinctiveness", F.col("uses") * F.log(F.col("uses") / expected))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= settings.words_shown)
        .withColumn(
            "is_shown", F.col("distinctiveness") >= settings.label_share * top_score
        )
        .filter(F.col("is_shown") | (F.col("place") == 1))
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("top_words"))
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews and products and return the complaint topics per product category."""
    return complaint_topics(*read_tables(spark, data_dir, "reviews", "products"))
