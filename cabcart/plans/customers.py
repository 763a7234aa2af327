"""Customer reports: email domains and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.nulls import all_not_null
from cabcart.functions.text import dedup_key
from cabcart.operators.joins import null_safe_join
from cabcart.sources.tables import read_table, read_tables


def email_domains(users: DataFrame) -> DataFrame:
    """Count users and distinct addresses per domain (the text after the last ``@``, or null)."""
    address_counts = users.groupBy(dedup_key("email").alias("address")).count()
    suffix = F.nullif(F.substring_index("address", "@", -1), F.lit(""))
    domain = F.when(F.col("address").contains("@"), suffix).alias("domain")
    return address_counts.groupBy(domain).agg(
        F.sum("count").alias("user_count"), F.count("address").alias("address_count")
    )


def cohort_activity(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the users who order in each month since signup, per channel and signup month.

    Orders are pre-aggregated by user and month. This reduces high-volume users to a few rows in
    the join, and makes the row count equal to the distinct user count.
    """
    cohort_keys = ["source", "cohort_month"]
    user_cohorts = users.filter(all_not_null("created_at")).select(
        F.col("id").alias("user_id"),
        "source",
        wallclock.month_start("created_at").alias("cohort_month"),
    )
    user_months = (
        orders.filter(all_not_null("created_at"))
        .groupBy("user_id", wallclock.month_number("created_at").alias("month"))
        .count()
    )
    activity = (
        user_months.join(user_cohorts, "user_id")
        .withColumn(
            "months_since", F.col("month") - wallclock.month_number("cohort_month")
        )
        .filter(F.col("months_since") >= 0)
        .groupBy(*cohort_keys, "months_since")
        .agg(F.count("*").alias("active_users"), F.sum("count").alias("order_count"))
    )
    cohort_sizes = user_cohorts.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_size")
    )
    return null_safe_join(activity, cohort_sizes, cohort_keys).select(
        *cohort_keys,
        "months_since",
        "cohort_size",
        "active_users",
        "order_count",
        (F.col("active_users") / F.col("cohort_size")).alias("active_share"),
    )


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per email domain."""
    return email_domains(read_table(spark, data_dir, "shop_users"))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by signup month and channel."""
    return cohort_activity(*read_tables(spark, data_dir, "shop_users", "shop_orders"))
