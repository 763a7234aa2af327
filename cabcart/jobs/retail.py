"""Load the shop tables and write the standard retail reports."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.operators.keys import require_primary_key
from cabcart.plans import retail_reports as reports
from cabcart.schemas import ORDERS, PRODUCTS, REVIEWS, SHOP_TABLES, USERS
from cabcart.session import run_concurrently
from cabcart.sinks.shop import ShopDatabase
from cabcart.sinks.versioned import publish
from cabcart.sources.tables import read_table
from cabcart.workspace import new_scratch_path


@dataclass(frozen=True)
class ReportSettings:
    """Thresholds and filter values for the standard reports."""

    top_discounted: int = 10
    min_product_rating: float = 4.0
    review_category: str = "Doohickey"
    max_review_rating: int = 3
    email_text: str = "gmail.com"
    min_price: float = 30.0
    max_price: float = 50.0
    born_after: int = 1997


def overwrite_shop_tables(shop: ShopDatabase, sources: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables. Nothing is written if any source has a null or duplicate id."""
    run_concurrently(
        shop.spark, lambda name: require_primary_key(sources[name], name), sources
    )
    run_concurrently(
        shop.spark,
        lambda name: shop.insert(SHOP_TABLES[name], sources[name], overwrite=True),
        sources,
    )


def read_shop_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four source tables from ``data_dir``, keyed by shop table name."""
    return {
        name: read_table(spark, data_dir, table.long_name)
        for name, table in SHOP_TABLES.items()
    }


def store_reports(
    shop: ShopDatabase, output_dir: str, settings: ReportSettings = ReportSettings()
) -> dict[str, DataFrame]:
    """Run the eleven reports concurrently, overwrite their tables, and return them by name.

    Also creates a view in the shop database of the users born after ``settings.born_after``.
    """
    products, users, orders, reviews = map(
        shop.read, (PRODUCTS, USERS, ORDERS, REVIEWS)
    )
    view = shop.qualified(reports.born_after_view(settings.born_after))
    query = reports.born_after_query(shop.qualified(USERS.name), settings.born_after)
    shop.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    report_dfs = {
        "order_count": reports.count_orders(orders),
        "total_sales": reports.sum_sales(orders),
        "top_discounted_products": reports.most_discounted(
            products, orders, settings.top_discounted
        ),
        "category_sales": reports.sales_by_category(products, orders),
        "high_rated_product_orders": reports.count_high_rated_orders(
            products, orders, settings.min_product_rating
        ),
        "low_rated_category_reviews": reports.low_reviews_per_order(
            reviews,
            orders,
            products,
            settings.review_category,
            settings.max_review_rating,
        ),
        "distinct_user_sources": reports.count_sources(users),
        "email_match_count": reports.count_emails_containing(
            users, settings.email_text
        ),
        "products_in_price_range": reports.filter_by_price_range(
            products, settings.min_price, settings.max_price
        ),
        "users_born_after": reports.publish_born_after(
            users, f"{output_dir}/unreadable_birth_dates", settings.born_after
        ),
        "duplicate_product_titles": reports.find_duplicate_titles(products),
    }
    stored_reports = run_concurrently(
        shop.spark,
        lambda name: publish(report_dfs[name], f"{output_dir}/{name}"),
        report_dfs,
    )
    return dict(zip(report_dfs, stored_reports, strict=True))


def row_counts(stored_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each stored ``report``."""
    counts = (
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in stored_reports.items()
    )
    return reduce(DataFrame.union, counts)


def retail_report_job(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Load the four shop tables, write all reports, and return each report's row count."""
    shop = ShopDatabase.in_workspace(spark)
    overwrite_shop_tables(shop, read_shop_sources(spark, data_dir))
    return row_counts(store_reports(shop, new_scratch_path(spark, "reports"), settings))
