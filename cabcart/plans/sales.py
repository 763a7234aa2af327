"""Product sales reports: scorecards, trends, ratings at order time and market basket analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.nulls import all_not_null
from cabcart.functions.numbers import hash_bucket, sum_or_zero
from cabcart.operators.baskets import frequent_pairs
from cabcart.operators.joins import find_hot_keys, lookup_join
from cabcart.operators.ranking import top_counts_with_ties
from cabcart.operators.running import running_totals
from cabcart.session import shuffle_partitions
from cabcart.sources.tables import read_tables
from cabcart.workspace import ScratchDir, materialize

LOW_RATING = 3


def build_scorecard(
    products: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute order and review metrics for every product, aggregating each side before joining."""
    order_stats = orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("buyer_count"),
        F.count("discount").alias("discount_count"),
        sum_or_zero("total").alias("total_sales"),
    )
    review_stats = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        F.count_if(F.col("rating") <= LOW_RATING).alias("low_review_count"),
        F.avg("rating").alias("mean_rating"),
    )
    return (
        products.select(F.col("id").alias("product_id"), "title")
        .join(order_stats, "product_id", "left")
        .join(review_stats, "product_id", "left")
        .fillna(0, [*order_stats.columns[1:], "review_count", "low_review_count"])
    )


def monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly sales per category, with previous-month and year-to-date totals."""
    month = wallclock.month_start("created_at").alias("order_month")
    monthly_totals = (
        _sales_per_product(orders, products, month)
        .groupBy("category", "order_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    month_window = Window.partitionBy("category").orderBy(
        wallclock.month_number("order_month")
    )
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    return monthly_totals.withColumn(
        "previous_sales", F.sum("total_sales").over(month_window.rangeBetween(-1, -1))
    ).withColumn("year_to_date", F.sum("total_sales").over(ytd_window))


def yearly_best_sellers(
    orders: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by order count per category and year, including ties."""
    yearly = _sales_per_product(
        orders, products, F.year("created_at").alias("order_year")
    ).select("order_year", "product_id", "category", "title", "order_count")
    keys = ["category", "order_year"]
    return top_counts_with_ties(yearly, keys, "order_count", "product_rank", top_n)


def _sales_per_product(
    orders: DataFrame, products: DataFrame, period: Column
) -> DataFrame:
    return (
        orders.filter(all_not_null("created_at"))
        .groupBy("product_id", period)
        .agg(
            F.count("*").alias("order_count"), sum_or_zero("total").alias("total_sales")
        )
        .join(
            products.select(F.col("id").alias("product_id"), "category", "title"),
            "product_id",
        )
    )


def standing_when_ordered(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the count, mean and latest of a product's ratings strictly before each order.

    This as-of join avoids pairing orders with reviews by unioning both into one timeline per
    product, scanned in parallel daily blocks. Orders at hot timestamps are salted into own blocks.
    """
    ratings = (
        reviews.filter(all_not_null("product_id", "created_at", "rating"))
        .groupBy("product_id", "created_at")
        .agg(
            F.count("*").alias("ratings"),
            F.sum("rating").alias("points"),
            F.max_by("rating", "id").alias("rating"),
        )
    )
    order_events = orders.select(
        F.col("id").alias("order_id"), "product_id", "created_at"
    )
    timeline = ratings.unionByName(order_events, allowMissingColumns=True)
    is_review = F.col("ratings").isNotNull()
    running_stats = running_totals(
        timeline,
        ["product_id"],
        block=_timeline_block(orders, is_review),
        order=["created_at", is_review],
        sums={
            "review_count": F.zeroifnull("ratings"),
            "points_so_far": F.zeroifnull("points"),
        },
        maxima={"latest": F.when(is_review, F.struct("created_at", "rating"))},
    )
    return running_stats.filter(~is_review).select(
        "order_id",
        "product_id",
        "review_count",
        F.try_divide("points_so_far", "review_count").alias("mean_rating"),
        F.col("latest.rating").alias("latest_rating"),
    )


def _timeline_block(orders: DataFrame, is_review: Column) -> Column:
    """Build a daily block key, split at hot timestamps. Salt hot and null ones; nulls go first."""
    ts = F.col("created_at")
    hot_literals = [
        wallclock.timestamp_literal(hot_ts)
        for hot_ts in find_hot_keys(orders, ts)
        if hot_ts
    ]
    hot_times = F.array(*hot_literals).cast("array<timestamp_ntz>")
    preceding = F.filter(
        hot_times, lambda hot_ts: (hot_ts < ts) | ((hot_ts == ts) & is_review)
    )
    needs_salt = ts.isNull() | (F.array_contains(hot_times, ts) & ~is_review)
    salt = F.when(
        needs_salt, hash_bucket(shuffle_partitions(orders.sparkSession), "order_id")
    )
    return F.struct(wallclock.date_of("created_at"), F.size(preceding), salt)


def distinct_purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct pairs of a user (``basket``) and a known product they bought (``item``)."""
    purchases = orders.selectExpr("user_id AS basket", "product_id AS item")
    purchases = purchases.filter(all_not_null("basket", "item"))
    product_ids = products.selectExpr("id AS item")
    return lookup_join(
        purchases.distinct(), product_ids, "item", "semi", skewed_like=purchases
    )


def bought_together(
    orders: DataFrame, products: DataFrame, min_users: int = 3
) -> DataFrame:
    """Return the product pairs with at least ``min_users`` buyers in common, and their lift."""
    with ScratchDir(orders.sparkSession, "baskets") as scratch:
        purchases = scratch.save(distinct_purchases(orders, products))
        buyer_counts = scratch.save(purchases.groupBy("item").count())
        total_buyers = purchases.agg(F.count_distinct("basket")).scalar()
        pairs = frequent_pairs(purchases, min_users, scratch)
        pairs = pairs.toDF("product_a", "product_b", "both_users")
        for key, count_col in (("product_a", "users_a"), ("product_b", "users_b")):
            # Products with many buyers appear in many pairs, so estimate key skew from purchases.
            items = purchases.select(F.col("item").alias(key))
            pairs = lookup_join(
                pairs, buyer_counts.toDF(key, count_col), key, skewed_like=items
            )
        lift = (F.col("both_users") / F.col("users_a")) * (
            total_buyers / F.col("users_b")
        )
        return materialize(pairs.withColumn("lift", lift), "bought-together")


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order, buyer, sales and review metrics for every product."""
    return build_scorecard(
        *read_tables(spark, data_dir, "products", "shop_orders", "reviews")
    )


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per category."""
    return monthly_sales(*read_tables(spark, data_dir, "shop_orders", "products"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five best-selling products per category and year, including ties."""
    return yearly_best_sellers(*read_tables(spark, data_dir, "shop_orders", "products"))


def rating_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product rating statistics as of each order's timestamp."""
    return standing_when_ordered(
        *read_tables(spark, data_dir, "shop_orders", "reviews")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product pairs with at least three buyers in common."""
    return bought_together(*read_tables(spark, data_dir, "shop_orders", "products"))
