"""Order marts: a denormalized fact table and distinct-buyer sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.nulls import all_not_null
from cabcart.operators.joins import lookup_join
from cabcart.sinks.versioned import publish
from cabcart.sources.tables import read_tables
from cabcart.workspace import new_scratch_path

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_SKETCH_BITS = 14


def order_facts(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per order, enriched with product and user attributes where available."""
    product_dim = products.selectExpr(
        "id AS product_id", "title", "category", "vendor", "true AS product_known"
    )
    user_dim = users.selectExpr(
        "id AS user_id", "state", "source", "true AS user_known"
    )
    facts = orders.select(
        F.col("id").alias("order_id"),
        wallclock.month_start("created_at").alias("order_month"),
        "product_id",
        "user_id",
        "quantity",
        "discount",
        "total",
    )
    # Join the narrower user dimension first so that product titles are shuffled only once.
    with_user = lookup_join(facts, user_dim, "user_id", "left")
    enriched_df = lookup_join(
        with_user, product_dim, "product_id", "left", skewed_like=facts
    )
    match_flags = ["product_known", "user_known"]
    attributes = ["title", "category", "vendor", "state", "source"]
    return enriched_df.select(*facts.columns, *attributes, *match_flags).fillna(
        False, match_flags
    )


def store_order_facts(
    orders: DataFrame, products: DataFrame, users: DataFrame, target: str
) -> DataFrame:
    """Overwrite ``target`` with the ``order_facts`` output and return the stored table."""
    return publish(order_facts(orders, products, users), target)


def store_buyer_sketches(
    orders: DataFrame, products: DataFrame, target: str
) -> DataFrame:
    """Write the order count and a HyperLogLog sketch of buyers for each category and month."""
    month = wallclock.month_start("created_at").alias("month")
    valid_orders = orders.filter(all_not_null("user_id", "created_at")).select(
        "product_id", "user_id", month
    )
    categories = products.select(F.col("id").alias("product_id"), "category")
    sketches = (
        lookup_join(valid_orders, categories, "product_id")
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return publish(sketches, target)


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category from the sketches, by month and for ``all`` months."""
    periods = F.explode(F.array(wallclock.month_label("month"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("category", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def order_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized order fact table used by downstream marts."""
    tables = read_tables(spark, data_dir, "shop_orders", "products", "shop_users")
    return store_order_facts(*tables, new_scratch_path(spark, "order-facts"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly buyer sketches and use them to estimate distinct buyers per category."""
    tables = read_tables(spark, data_dir, "shop_orders", "products")
    return estimate_distinct_buyers(
        store_buyer_sketches(*tables, new_scratch_path(spark, "buyer-sketches"))
    )
