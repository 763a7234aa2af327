"""Check that jobs avoid redundant joins and excess shuffling when broadcast joins are disabled."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.jobs.order_marts import order_facts
from cabcart.plans import sales
from cabcart.plans.trip_sample import sample_trips
from cabcart.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows
from tests.inspection import work_done
from tests.samples import MONDAY
from tests.test_operators import largest_task_share

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_order_facts_detects_hot_keys_without_joining(spark, data_dir):
    tables = read_tables(spark, data_dir, "shop_orders", "products", "shop_users")
    with work_done(spark) as metrics:
        order_facts(*tables)
    assert metrics["shuffled"] < 20


def test_frequent_pairs_plan_is_evaluated_once(spark, data_dir, monkeypatch):
    original_fn = sales.frequent_pairs
    evaluations = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_calls(_baskets):
        evaluations.add(1)
        return True

    monkeypatch.setattr(
        sales,
        "frequent_pairs",
        lambda *args: original_fn(*args).filter(count_calls("baskets")),
    )
    pairs = sales.bought_together(
        *read_tables(spark, data_dir, "shop_orders", "products")
    )
    assert len(pairs.collect()) == evaluations.value > 0


def test_sampling_does_not_shuffle_or_materialize_all_trips(spark, trips, tmp_path):
    copies = trips(MONDAY).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    copies.withColumn("tip_amount", F.col("copy") / 100).write.parquet(
        f"{tmp_path}/many.parquet"
    )
    with work_done(spark) as metrics:
        sample = sample_trips(read_table(spark, str(tmp_path), "many")).collect()
    assert (
        len(sample) == 2000 and metrics["shuffled"] < 15_000 and metrics["wrote"] == 1
    )


def test_as_of_join_handles_timestamp_skew_and_uses_only_prior_reviews(
    spark, frame, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    minute = timedelta(minutes=1)
    reviews = frame(
        "id long, product_id long, created_at timestamp_ntz, rating int",
        [(1, 7, MONDAY - minute, 2), (2, 7, MONDAY, 4), (3, 7, MONDAY + 2 * minute, 5)],
    )
    created_at = F.when(F.col("id") > 0, wallclock.timestamp_literal(MONDAY))
    created_at = created_at.otherwise(wallclock.timestamp_literal(MONDAY + minute))
    orders = spark.range(20_000).withColumns(
        {"product_id": F.lit(7), "created_at": created_at}
    )
    as_of_df = sales.standing_when_ordered(orders, reviews)
    counts_df = as_of_df.groupBy("review_count", "mean_rating", "latest_rating").count()
    assert_same_rows(counts_df, [(1, 2.0, 2, 19_999), (2, 3.0, 4, 1)])
    assert largest_task_share(as_of_df) < 0.55
