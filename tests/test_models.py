"""Evaluate the models on holdout data and on synthetic data with known patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from cabcart.models import (
    complaint_topics,
    review_ratings,
    tips,
    trip_anomalies,
    zone_rhythms,
)
from cabcart.models.demand_forecast import WEEK, forecast_week, zone_demand_forecast
from cabcart.models.recommendations import (
    RecommenderSettings,
    product_recommendations,
    recommend,
)
from cabcart.sinks.versioned import read_published
from cabcart.sources.tables import read_table
from tests.comparison import assert_same_rows, query
from tests.inspection import work_done
from tests.samples import MONDAY

CARD_TIPS_SQL = """
    SELECT tip_amount FROM yellow_trips
    WHERE payment_type = 1 AND tip_amount >= 0 AND fare_amount > 0
        AND isfinite(tip_amount) AND isfinite(fare_amount)
"""


def test_tip_model_outperforms_median_baseline(spark, data_dir):
    train_tips = query(
        data_dir, f"{CARD_TIPS_SQL} AND tpep_pickup_datetime < '2025-03-01'"
    )
    holdout_tips = query(
        data_dir, f"{CARD_TIPS_SQL} AND tpep_pickup_datetime >= '2025-03-01'"
    )
    median_tip = median(tip for (tip,) in train_tips)
    predictions = tips.tip_amount_model(spark, data_dir).collect()
    assert_same_rows([(row.tip_amount,) for row in predictions], holdout_tips)
    mae = mean(abs(row.predicted_tip - row.tip_amount) for row in predictions)
    assert mae < 0.7 * mean(abs(median_tip - tip) for (tip,) in holdout_tips)


def test_saved_tip_model_scores_all_trips_without_labels(spark, rough_dir, tmp_path):
    trips = read_table(spark, rough_dir, "yellow_trips")
    tips.fit_tip_model(tips.filter_card_trips(trips), str(tmp_path))
    scored = tips.predict_tips(
        trips.drop("tip_amount", "total_amount"), str(tmp_path)
    ).collect()
    assert len(scored) == trips.count()
    assert all(0 <= row.predicted_tip < math.inf for row in scored)


def test_high_tip_rates_are_not_clipped_or_filtered(trips, tmp_path):
    high_rate = {"fare": 10.0, "tip": 30.0}
    rare_trip = {"fare": 100.0, "tip": 100.0}
    trips_df = trips(*[high_rate] * 200, *[rare_trip] * 20).withColumn(
        "rate_code", F.lit(1)
    )
    tips.fit_tip_model(trips_df, str(tmp_path))
    scored_df = tips.predict_tips(trips_df, str(tmp_path)).select(
        "fare_amount", "predicted_tip"
    )
    assert dict(scored_df.collect()) == pytest.approx({10: 30, 100: 200}, rel=0.002)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    sql = "SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) FROM yellow_trips"
    demand = Counter(query(data_dir, sql))
    rows = zone_demand_forecast(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 260 * 168
    assert all(
        row.actual_trips == demand[row[:2]] and row.forecast >= 0 for row in rows
    )

    actual, forecast = numpy.array([row[2:] for row in rows]).T
    last_week = numpy.array(
        [demand[zone, hour - timedelta(weeks=1)] for zone, hour, *_ in rows]
    )
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert ((forecast - actual) ** 2).sum() < 0.6 * ((last_week - actual) ** 2).sum()


def test_forecast_is_robust_to_single_spike(frame, trips):
    start = MONDAY.replace(hour=0)
    pickups = [start + timedelta(hours=hour) for hour in range(8 * 168)]
    zones = frame("locationid long", [(10,), (11,)])
    forecast_df = forecast_week(
        trips(*pickups, *[MONDAY] * 2000), zones, start, start + 8 * WEEK
    )
    ranges_df = forecast_df.groupBy("locationid").agg(
        F.min("forecast"), F.max("forecast")
    )
    with_history, without_history = sorted(ranges_df.collect())
    assert 0.99 < with_history[1] < with_history[2] < 2
    assert without_history == (11, 0, 0)


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    counts = defaultdict(lambda: numpy.zeros(24))
    sql = "SELECT pulocationid, hour(tpep_pickup_datetime) FROM yellow_trips"
    for zone, hour in query(data_dir, sql):
        if zone is not None and hour is not None:
            counts[zone][hour] += 1
    trips = read_table(spark, data_dir, "yellow_trips")
    rows = zone_rhythms.cluster_zones(trips, str(tmp_path)).collect()
    assert {row[:2] for row in rows} == {
        (zone, hours.sum()) for zone, hours in counts.items()
    }

    profiles = numpy.array([counts[row.pulocationid] / row.trip_count for row in rows])
    clusters = numpy.array([row.cluster for row in rows])
    centroids = numpy.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    published = sorted(read_published(spark, str(tmp_path)).collect())
    assert numpy.allclose([row.mean_profile for row in published], centroids)
    distances = numpy.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert numpy.allclose([row.distance for row in rows], distances.min(axis=1))
    assert_same_rows(
        zone_rhythms.cluster_zones(trips.repartition(3), str(tmp_path)), rows
    )


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(trips, tmp_path, profiles):
    hours = [*range(profiles), *[0] * 40]
    rows = [
        {"zone": zone, "pickup": MONDAY + timedelta(hours=h)}
        for zone, h in enumerate(hours)
    ]
    zones = zone_rhythms.cluster_zones(trips(*rows), str(tmp_path)).collect()
    assert {(zone.cluster, zone.distance) for zone in zones} == {
        (n, 0) for n in range(profiles)
    }


def test_low_rating_classifier_has_high_holdout_auc(spark, data_dir):
    scored = review_ratings.low_rating_classifier(spark, data_dir).collect()
    train_filter = "rating BETWEEN 1 AND 5 AND created_at < '2024-07-01'"
    holdout_ids = query(
        data_dir, f"SELECT id FROM reviews WHERE ({train_filter}) IS NOT TRUE"
    )
    assert_same_rows([(row.id,) for row in scored], holdout_ids)
    positive_class_scores = numpy.array([row.low_score for row in scored if row.is_low])
    negative_class_scores = numpy.array(
        [row.low_score for row in scored if row.is_low is False]
    )
    area_under_roc = (positive_class_scores[:, None] > negative_class_scores).mean()
    assert area_under_roc > 0.9


def test_single_class_model_scores_any_review_body(frame, tmp_path):
    model_path = str(tmp_path / "model")
    low_rated_df = frame("body string, rating int", [("bad lid", 1)] * 5)
    review_ratings.fit_low_rating_model(low_rated_df, model_path)
    reviews = frame("body string", zip(["Bad lid", "BAD LID", "", None]))
    scores = [
        row.low_score
        for row in review_ratings.score_reviews(reviews, model_path).collect()
    ]
    assert 1 > scores[0] == scores[1] > scores[2] == scores[3] > 0


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    orders_sql = """
        SELECT user_id, product_id, created_at < '2025-01-01' FROM shop_orders
        WHERE user_id IN (SELECT id FROM shop_users) AND product_id IN (SELECT id FROM products)
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in query(
        data_dir, f"{orders_sql} AND created_at IS NOT NULL"
    ):
        (train if is_train else holdout)[user].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations_by_user = defaultdict(list)
    for row in sorted(product_recommendations(spark, data_dir).collect()):
        recommendations_by_user[row.user_id].append(row)
    assert recommendations_by_user.keys() == train.keys()

    hits = baseline_hits = 0
    for user, rows in recommendations_by_user.items():
        _, ranks, products, scores = map(list, zip(*rows, strict=True))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(products) - train[user]) == 10
        baseline_items = [
            product for product in best_sellers if product not in train[user]
        ]
        hits += len(holdout[user] & set(products))
        baseline_hits += len(holdout[user] & set(baseline_items[:10]))
    assert hits > 1.3 * baseline_hits


@pytest.mark.parametrize("changes", [{}, {"shelf_items": 300}])
def test_niche_user_recommendations_match_brute_force_top_k(
    frame, monkeypatch, changes
):
    # Synthetic purchases: each user buys within one of 150 niches of 30 products.
    rng = random.Random(0)
    factor_maps = []
    original_fit = ALS.fit
    baskets = [
        [user % 150 * 30 + n for n in rng.sample(range(30), 8)] for user in range(1500)
    ]

    def fit_and_capture_factors(als, interactions):
        model = original_fit(als, interactions)
        for key, index_col, factors in (
            ("basket", "user_no", model.userFactors),
            ("item", "item_no", model.itemFactors),
        ):
            df = (
                interactions.selectExpr(key, f"{index_col} AS id")
                .distinct()
                .join(factors, "id")
            )
            factor_maps.append(dict(sorted(df.select(key, "features").collect())))
        return model

    monkeypatch.setattr(ALS, "fit", fit_and_capture_factors)
    purchases = [(user, item) for user, items in enumerate(baskets) for item in items]
    result = recommend(
        frame("basket long, item long", purchases), RecommenderSettings(**changes)
    )
    _, _, products, scores = numpy.array(sorted(result.collect())).T.reshape(
        4, len(baskets), 10
    )

    user_factors, item_factors = (
        numpy.array(list(factors.values())) for factors in factor_maps
    )
    ids = list(factor_maps[1])
    buyer_counts = Counter(item for _, item in purchases)
    all_scores = user_factors @ item_factors.T + [
        buyer_counts[item] / len(baskets) for item in ids
    ]
    numpy.put_along_axis(
        all_scores, numpy.searchsorted(ids, baskets), -numpy.inf, axis=1
    )
    top_scores = -numpy.sort(-all_scores)[:, :10]
    selected_scores = numpy.take_along_axis(
        all_scores, numpy.searchsorted(ids, products), axis=1
    )
    recall = float(numpy.mean(selected_scores >= top_scores[:, -1:] - 1e-9))
    assert recall == 1
    assert numpy.allclose([scores, selected_scores], top_scores, rtol=0, atol=1e-9)
    assert all(len(set(row)) == 10 for row in products)


def test_more_item_blocks_do_not_increase_shuffle_volume(spark, frame):
    # Synthetic purchases are uniformly random, so score bounds prune few item blocks.
    rng = random.Random(0)
    shuffle_counts = []
    results = []
    rows = [(user, item) for user in range(500) for item in rng.sample(range(600), 5)]
    for block_size in (600, 10):
        settings = RecommenderSettings(shelf_items=block_size)
        with work_done(spark) as metrics:
            recommendations = recommend(frame("basket long, item long", rows), settings)
        shuffle_counts.append(metrics["shuffled"])
        results.append(sorted(recommendations.drop("score").collect()))
    assert results[0] == results[1] and len(results[0]) == 5000
    assert shuffle_counts[1] < 1.05 * shuffle_counts[0]


def test_recommends_all_unpurchased_items_when_fewer_than_k_remain(frame):
    purchases = (
        [(1, item) for item in range(30)] + [(2, item) for item in range(27)] + [(3, 0)]
    )
    result = recommend(frame("basket long, item long", purchases)).collect()
    assert Counter(row.user_id for row in result) == {2: 3, 3: 10}
    assert {row.product_id for row in result if row.user_id == 2} == {27, 28, 29}


def test_all_users_get_recommendations_with_skewed_basket_sizes(spark):
    items = spark.range(100_020).select(F.col("id").alias("item"))
    wholesale = items.filter("item < 100000").withColumn(
        "basket", F.explode(F.lit([-1, -2, -3]))
    )
    retail = items.filter("item >= 99000").withColumn(
        "basket", F.col("item") % 500 + 2**40
    )
    result = recommend(wholesale.union(retail)).collect()
    assert set(Counter(row.user_id for row in result).items()) == {
        (user, 10) for user in [-1, -2, -3, *range(2**40, 2**40 + 500)]
    }
    assert all(row.product_id >= 100_000 for row in result if row.user_id < 0)


def test_topic_model_recovers_known_topics_per_category(frame):
    # Synthetic reviews: each category has its own complaint terms and shares the same filler text.
    topic_words = {
        "kettles": ["leak", "lid", "rust", "steam", "boil", "spout"],
        "lamps": ["bulb", "dim", "cord", "shade", "hum", "glare"],
    }
    rng = random.Random(1)
    categories = list(topic_words)
    reviews = [
        (
            n,
            n % 2,
            1,
            "it is bad " + " ".join(rng.sample(topic_words[categories[n % 2]], 4)),
        )
        for n in range(300)
    ]
    reviews += [(300, 0, 5, "splendid"), (301, 0, 5, "splendid"), (302, 0, 1, None)]
    topics = complaint_topics.complaint_topics(
        frame("id long, product_id long, rating int, body string", reviews),
        frame("id long, category string", enumerate(categories)),
    ).collect()
    for category, expected_words in topic_words.items():
        category_topics = [row for row in topics if row.category == category]
        dominant_topic = max(category_topics, key=lambda row: row.weight)
        assert set(dominant_topic.top_words.split()) == set(expected_words)
        assert dominant_topic.review_count == 150
        assert sum(row.weight for row in category_topics) == pytest.approx(1)
    assert [row[:4] for row in topics if row.topic is None] == [
        ("kettles", None, None, 1)
    ]


def test_topic_counts_include_all_low_rated_reviews(spark, rough_dir):
    topics = complaint_topics.review_complaint_topics(spark, rough_dir).collect()
    [(low_rated_count,)] = query(
        rough_dir, "SELECT count(*) FROM reviews WHERE rating <= 3"
    )
    assert sum(row.review_count for row in topics) == low_rated_count
    assert all(row.top_words for row in topics if row.topic is not None)


def test_injected_meter_anomalies_score_highest(trips):
    rng = random.Random(1)

    def make_trip(zone, miles, **fields):
        miles *= rng.uniform(0.9, 1.1)
        dropoff = MONDAY + timedelta(minutes=4 * miles * rng.uniform(0.8, 1.2))
        return {
            "zone": zone,
            "distance": miles,
            "fare": 3 + 4 * miles,
            "dropoff": dropoff,
        } | fields

    normal = [
        make_trip(zone, mi)
        for zone, mi in [(1, 2), (2, 20), (None, 5)]
        for _ in range(200)
    ]
    normal.append(make_trip(1, 2, fare=-11.0, tip=-1.0, total=-12.0))
    # The first outlier's fare would be normal on the long route.
    outliers = [
        make_trip(1, 2, fare=83.0),
        make_trip(1, 2, tip=400.0),
        make_trip(2, 20, dropoff=MONDAY),
    ]
    null_trip = dict.fromkeys(["pickup", "fare", "tip", "distance"]) | {"vendor": 3}
    outliers = [row | {"vendor": 2} for row in outliers]
    scored_df = trip_anomalies.score_trips(trips(*normal, *outliers, null_trip))

    ranges_df = scored_df.groupBy("vendorid").agg(
        F.min("anomaly_score"), F.max("anomaly_score")
    )
    normal_range, outlier_range, null_range = sorted(ranges_df.collect())
    assert normal_range[2] < 3 and outlier_range[1] > 6 and null_range[2] is None
    assert scored_df.filter("tip_amount = 400").first().main_factor == "tip"


def test_tip_anomalies_are_scored_per_payment_type(trips):
    rng = random.Random(2)

    def make_trip(zone, is_card, **fields):
        fare = rng.uniform(5, 20)
        tip = fare * rng.choice([0, 0.15, 0.2, 0.3, 0.5]) * is_card
        defaults = {
            "payment": 1 if is_card else 2,
            "fare": fare,
            "tip": tip,
            "distance": fare / 4,
        }
        return {"zone": zone} | defaults | fields

    # Payments are almost all cash in zone 0 and almost all card in zone 9.
    normal = [make_trip(n % 10, rng.random() < 0.01 + n % 10 / 10) for n in range(3000)]
    outliers = [make_trip(n % 10, n % 3 > 0, tip=400.0) for n in range(40)]
    flagged_df = trip_anomalies.score_trips(trips(*normal, *outliers)).filter(
        "anomaly_score > 6"
    )
    assert_same_rows(
        flagged_df.select("tip_amount", "main_factor"), [(400.0, "tip")] * 40
    )
