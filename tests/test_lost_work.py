"""Tests that results are unchanged when Spark recomputes them, as it does after executor loss."""

import pytest

from cabcart.jobs.order_marts import order_facts
from cabcart.plans.sales import bought_together, standing_when_ordered
from cabcart.plans.shop_quality import product_groups
from cabcart.plans.trip_sample import sample_trips
from cabcart.sources.tables import read_tables
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks; return whether the latest shuffle lost output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    latest_shuffle_id = max(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )
    had_output = tracker.getNumAvailableOutputs(latest_shuffle_id) > 0
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return had_output and tracker.getNumAvailableOutputs(latest_shuffle_id) == 0


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (order_facts, ["shop_orders", "products", "shop_users"]),
        (bought_together, ["shop_orders", "products"]),
        (standing_when_ordered, ["shop_orders", "reviews"]),
        (product_groups, ["products"]),
        (sample_trips, ["yellow_trips"]),
    ],
)
def test_salted_and_iterative_results_can_be_recomputed(
    spark, rough_dir, no_broadcast, report, tables
):
    result_df = report(*read_tables(spark, rough_dir, *tables))
    original_rows = result_df.collect()
    assert original_rows and simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), original_rows)
