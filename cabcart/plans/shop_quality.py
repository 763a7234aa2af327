"""Data quality checks for shop tables: orphan foreign keys, key violations and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions.nulls import all_not_null
from cabcart.functions.numbers import nan_to_null
from cabcart.functions.text import dedup_key
from cabcart.operators.components import find_connected_components
from cabcart.operators.joins import lookup_join
from cabcart.operators.typos import find_single_edit_pairs
from cabcart.schemas import PRODUCTS, REVIEWS, TableSchema
from cabcart.sources.dumps import (
    parse_keyed_statements,
    parse_statements,
    get_rejected_statements,
)
from cabcart.sources.tables import read_table, read_tables


def find_orphan_keys(
    df: DataFrame, fk_col: str, parent_df: DataFrame, relation: str
) -> DataFrame:
    """Return the values of ``fk_col``, including null, that match no ``id`` in ``parent_df``."""
    key_counts = df.groupBy(F.col(fk_col).alias("missing_id")).agg(
        F.count("*").alias("row_count"), F.min("id").alias("first_row_id")
    )
    orphans = key_counts.join(
        parent_df.select(F.col("id").alias("missing_id")), "missing_id", "anti"
    )
    return orphans.select(F.lit(relation).alias("relation"), "*")


def find_dump_key_violations(
    lines: DataFrame, table: TableSchema, existing: DataFrame
) -> DataFrame:
    """Return ids in a dump's well-formed statements that are null, duplicated or already stored."""
    id_counts = (
        parse_statements(lines, table)
        .filter(F.col("problem").isNull())
        .groupBy("id")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    return (
        id_counts.join(
            existing.select("id", F.lit(True).alias("already_stored")), "id", "left"
        )
        .fillna(False, "already_stored")
        .filter(
            F.col("id").isNull() | (F.col("line_count") > 1) | F.col("already_stored")
        )
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return orders that differ only by id, with the amount by which they overstate sales."""
    non_id_cols = [name for name in orders.columns if name != "id"]
    return (
        orders.groupBy(*non_id_cols)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("overstated", F.col("total") * (F.col("copies") - 1))
        .select(
            "first_id", "user_id", "product_id", "created_at", "copies", "overstated"
        )
    )


def find_unbalanced_orders(orders: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return orders whose total differs from subtotal + tax - discount by more than ``tolerance``.

    The default tolerance allows for rounding to cents. A null discount is treated as zero. Orders
    missing any other amount cannot be checked and are not reported.
    """
    expected_total = (
        F.col("subtotal") + F.col("tax") - F.coalesce("discount", F.lit(0.0))
    )
    differences = orders.select(
        "id",
        "created_at",
        "total",
        expected_total.alias("expected_total"),
        nan_to_null(F.col("total") - expected_total).alias("difference"),
    )
    return differences.filter(F.abs("difference") > tolerance)


def find_similar_titles(products: DataFrame) -> DataFrame:
    """Return pairs of titles with an edit distance of one, and the product count of each title."""
    titles = (
        products.groupBy(dedup_key("title").alias("text"))
        .agg(F.min("id").alias("id"), F.count("*").alias("products"))
        .filter(all_not_null("text"))
    )
    return find_single_edit_pairs(titles).select(
        F.col("a.text").alias("title_a"),
        F.col("b.text").alias("title_b"),
        F.col("a.products").alias("count_a"),
        F.col("b.products").alias("count_b"),
    )


def product_groups(products: DataFrame) -> DataFrame:
    """Return each product's duplicate group id and size, linking products by title or barcode."""
    duplicates = find_connected_components(
        products, [dedup_key("title"), dedup_key("ean")]
    )
    group_sizes = duplicates.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = products.join(duplicates, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id")
    )
    with_sizes = lookup_join(members, group_sizes, "group_id", "left").fillna(
        1, "group_size"
    )
    return with_sizes.select("id", "group_id", "group_size")


def find_duplicate_accounts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts that share an email, or a name and birth date, and count their orders."""
    email = dedup_key("email")
    birth_date = F.trim("birth_date")
    email_key = F.when(email.contains("@"), email)
    # The date has a fixed length, so concatenated keys cannot collide.
    is_date = birth_date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    person_key = F.when(is_date, F.concat(birth_date, dedup_key("name")))

    duplicates = find_connected_components(users, [email_key, person_key])
    accounts = duplicates.union(
        duplicates.select(F.col("group_id").alias("id"), "group_id").distinct()
    )
    order_counts = orders.groupBy(F.col("user_id").alias("id")).count()
    return (
        accounts.join(users.select("id", "created_at"), "id")
        .join(order_counts, "id", "left")
        .groupBy(F.col("group_id").alias("person_id"))
        .agg(
            F.count("*").alias("account_count"),
            F.min("created_at").alias("first_signup"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("order_count"),
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and reviews that inner joins would drop, per missing product or user id."""
    orders, reviews, products, users = read_tables(
        spark, data_dir, "shop_orders", "reviews", "products", "shop_users"
    )
    return (
        find_orphan_keys(orders, "product_id", products, "order_product")
        .union(find_orphan_keys(orders, "user_id", users, "order_user"))
        .union(find_orphan_keys(reviews, "product_id", products, "review_product"))
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products and reviews in the dump that would violate a primary key constraint."""
    lines, products, reviews = read_tables(
        spark, data_dir, "dump_lines", "products", "reviews"
    )
    product_violations = find_dump_key_violations(lines, PRODUCTS, products)
    return product_violations.union(find_dump_key_violations(lines, REVIEWS, reviews))


def rejected_dump_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dump load and report the rejected statements with their reasons."""
    lines = read_table(spark, data_dir, "dump_lines")
    rejected_products = get_rejected_statements(
        parse_keyed_statements(lines, PRODUCTS), PRODUCTS
    )
    rejected_reviews = get_rejected_statements(
        parse_keyed_statements(lines, REVIEWS), REVIEWS
    )
    return rejected_products.union(rejected_reviews).drop("dump_file")


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders entered under different ids."""
    return find_duplicate_orders(read_table(spark, data_dir, "shop_orders"))


def unbalanced_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose amounts do not reconcile, which distorts the sales reports."""
    return find_unbalanced_orders(read_table(spark, data_dir, "shop_orders"))


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report near-duplicate product titles that likely differ only by a typo."""
    return find_similar_titles(read_table(spark, data_dir, "products"))


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of the same product."""
    return product_groups(read_table(spark, data_dir, "products"))


def duplicate_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users who have more than one account."""
    return find_duplicate_accounts(
        *read_tables(spark, data_dir, "shop_users", "shop_orders")
    )
