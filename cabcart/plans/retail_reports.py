"""The shop's eleven standard reports.

Nulls sort as the largest value, as in a relational database. Orders are always pre-aggregated by
product before joining to products, so even a best seller contributes only one row to the join.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions.wallclock import DATE_PATTERN
from cabcart.operators.joins import lookup_join
from cabcart.operators.repeat import expand_chunks, split_into_chunks
from cabcart.operators.running import number_rows
from cabcart.operators.sizing import num_heavy_tasks
from cabcart.sinks.versioned import publish
from cabcart.sources.tables import read_table, read_tables
from cabcart.workspace import new_scratch_path

log = logging.getLogger(__name__)

# A SQL string rather than a Column, because it is stored in a catalog view definition.
BIRTH_DATE = (
    f"CASE WHEN trim(birth_date) RLIKE r'\\A{DATE_PATTERN}\\z' "
    "THEN try_cast(trim(birth_date) AS date) END"
)


def count_orders(orders: DataFrame) -> DataFrame:
    """Count the orders."""
    return orders.agg(F.count("id").alias("order_count"))


def sum_sales(orders: DataFrame) -> DataFrame:
    """Sum all order totals, including refunds."""
    return orders.agg(F.sum("total").alias("total_sales"))


def most_discounted(
    products: DataFrame, orders: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by orders with a non-null discount, breaking ties by lowest ID."""
    return (
        _sold_products(products, orders, F.count("discount").alias("discount_count"))
        .select(F.col("id").alias("product_id"), "title", "discount_count")
        .orderBy(F.desc("discount_count"), "product_id")
        .limit(top_n)
    )


def sales_by_category(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return total sales and order counts per category, sorted by sales descending."""
    return category_totals(products, orders).orderBy(F.desc_nulls_first("total_sales"))


def category_totals(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return total sales and order counts per category, unsorted."""
    product_sales = _sold_products(
        products,
        orders,
        F.sum("total").alias("total_sales"),
        F.count("*").alias("order_count"),
    )
    return combine_category_totals(product_sales)


def combine_category_totals(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into overall ``category_totals``."""
    return parts.groupBy("category").agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("order_count").alias("order_count"),
    )


def count_high_rated_orders(
    products: DataFrame, orders: DataFrame, min_rating: float = 4
) -> DataFrame:
    """Count orders per sold product rated at least ``min_rating``, highest rating first."""
    high_rated = products.filter(F.col("rating") >= min_rating)
    return (
        _sold_products(high_rated, orders, F.count("*").alias("order_count"))
        .select("id", "title", "order_count", "rating")
        .orderBy(F.desc("rating"))
    )


def low_reviews_per_order(
    reviews: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    category: str = "Doohickey",
    max_rating: int = 3,
) -> DataFrame:
    """Return a category's low-rated reviews, once per order of the product, newest first.

    Reviews are joined only to per-product order counts and sorted before being replicated, which
    avoids a many-to-many join of reviews and orders and a shuffle of the expanded rows.
    """
    in_category = products.filter(F.col("category") == category)
    order_counts = _sold_products(
        in_category, orders, F.count("*").alias("orders")
    ).select(
        F.col("id").alias("product_id"),
        F.col("category").alias("product_category"),
        "orders",
    )
    low_reviews = reviews.filter(F.col("rating") <= max_rating)
    low_reviews = low_reviews.select("id", "product_id", "created_at", "body", "rating")
    chunks = split_into_chunks(
        lookup_join(low_reviews, order_counts, "product_id"), "orders"
    )
    sort_keys = [F.desc_nulls_first("created_at"), "id", "first_copy"]
    partitioned = chunks.repartitionByRange(num_heavy_tasks(orders), *sort_keys)
    expanded = expand_chunks(partitioned.sortWithinPartitions(*sort_keys), "orders")
    return expanded.select("created_at", "body", "rating", "product_category")


def count_sources(users: DataFrame) -> DataFrame:
    """Return the exact distinct count of user acquisition channels."""
    return users.agg(F.count_distinct("source").alias("distinct_source"))


def count_emails_containing(users: DataFrame, text: str = "gmail.com") -> DataFrame:
    """Count the users whose email contains ``text`` (case-sensitive)."""
    return users.filter(F.col("email").contains(text)).agg(
        F.count("*").alias("total_user_gmail")
    )


def filter_by_price_range(
    products: DataFrame, low: float = 30, high: float = 50
) -> DataFrame:
    """Return the products within an inclusive price range, oldest first."""
    return (
        products.filter(F.col("price").between(low, high))
        .select("id", "title", "price", "created_at")
        .orderBy(F.asc_nulls_last("created_at"))
    )


def born_after(users: DataFrame, year: int = 1997) -> DataFrame:
    """Return the users with a valid birth date after ``year``."""
    parsed = users.select(
        "name", "email", "address", F.expr(BIRTH_DATE).alias("birth_date")
    )
    return parsed.filter(F.year("birth_date") > year)


def born_after_query(users_table: str, year: int) -> str:
    """Build the SQL equivalent of ``born_after`` for a persistent view over a catalog table."""
    return (
        f"SELECT name, email, address, {BIRTH_DATE} AS birth_date "
        f"FROM {users_table} WHERE year({BIRTH_DATE}) > {year:d}"
    )


def born_after_view(year: int) -> str:
    """Return the view name under which ``born_after`` is published."""
    return f"users_born_after_{year:d}"


def find_invalid_birth_dates(users: DataFrame) -> DataFrame:
    """Return the users that ``born_after`` excludes because their birth date cannot be parsed."""
    is_invalid = F.col("birth_date").isNotNull() & F.expr(BIRTH_DATE).isNull()
    return users.filter(is_invalid).select("id", "birth_date")


def publish_born_after(
    users: DataFrame, reject_path: str, year: int = 1997
) -> DataFrame:
    """Create or replace the ``born_after`` temporary view and return its rows.

    Users with invalid birth dates are written to ``reject_path``, with a warning if there are any.
    """
    view = born_after_view(year)
    born_after(users, year).createOrReplaceTempView(view)
    if count := publish(find_invalid_birth_dates(users), reject_path).count():
        log.warning(
            "%s omits %d users with unreadable birth dates: %s",
            view,
            count,
            reject_path,
        )
    return users.sparkSession.table(view)


def find_duplicate_titles(products: DataFrame) -> DataFrame:
    """Return products with duplicate titles, numbered per title. Null titles compare as equal."""
    product_details = products.select("id", "created_at", "title", "category", "vendor")
    return (
        number_rows(product_details, ["title"], unique="id", min_size=2)
        .withColumn("row_num", F.col("row_num").cast("int"))
        .withColumnRenamed("group_size", "title_count")
    )


def _sold_products(
    products: DataFrame, orders: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Join products to their order aggregates, dropping products without orders."""
    return products.join(
        orders.groupBy(F.col("product_id").alias("id")).agg(*agg_exprs), "id"
    )


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all shop orders."""
    return count_orders(read_table(spark, data_dir, "shop_orders"))


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the totals of all shop orders."""
    return sum_sales(read_table(spark, data_dir, "shop_orders"))


def top_discounted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten products with the most discounted orders."""
    return most_discounted(*read_tables(spark, data_dir, "products", "shop_orders"))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total sales and order counts per product category."""
    return sales_by_category(*read_tables(spark, data_dir, "products", "shop_orders"))


def high_rated_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts for products rated 4 or higher."""
    return count_high_rated_orders(
        *read_tables(spark, data_dir, "products", "shop_orders")
    )


def low_rated_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Doohickey reviews rated 3 or lower, once per order of the product."""
    tables = read_tables(spark, data_dir, "reviews", "shop_orders", "products")
    return low_reviews_per_order(*tables)


def distinct_user_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct user acquisition channels."""
    return count_sources(read_table(spark, data_dir, "shop_users"))


def email_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with gmail.com in their email."""
    return count_emails_containing(read_table(spark, data_dir, "shop_users"))


def products_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products priced from 30 to 50 inclusive."""
    return filter_by_price_range(read_table(spark, data_dir, "products"))


def users_born_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of users born in 1998 or later."""
    users = read_table(spark, data_dir, "shop_users")
    return publish_born_after(users, new_scratch_path(spark, "unreadable-birth-dates"))


def unreadable_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users excluded from age-based reports until their birth date is corrected."""
    return find_invalid_birth_dates(read_table(spark, data_dir, "shop_users"))


def duplicate_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with duplicate titles."""
    return find_duplicate_titles(read_table(spark, data_dir, "products"))
