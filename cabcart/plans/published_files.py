"""Catalog the files linked from listing pages and reconcile them with delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.families import YELLOW, Family
from cabcart.functions.text import file_month, taxi_type
from cabcart.sources.listings import extract_file_links
from cabcart.sources.tables import read_table, read_tables


def month_links(pages: DataFrame, family: Family, month: str) -> DataFrame:
    """Extract file links for a family and month, numbered from 1 per page, without a shuffle."""
    links = F.posexplode(extract_file_links("html", family.name, month)).alias(
        "index", "href"
    )
    link_no = (F.col("index") + 1).alias("link_no")
    return pages.select("listing_id", links).select("listing_id", link_no, "href")


def file_catalog(pages: DataFrame) -> DataFrame:
    """List each linked Parquet file with its family, month, page count and first/last seen time."""
    return (
        pages.select(
            "fetched_at",
            F.explode(F.array_distinct(extract_file_links("html"))).alias("href"),
        )
        .groupBy("href")
        .agg(
            taxi_type("href").alias("taxi_type"),
            file_month("href").alias("file_month"),
            F.count("*").alias("page_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def file_inventory(pages: DataFrame, yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Count rows and listing pages per delivered file. A page count of 0 means it was withdrawn."""
    source_urls = yellow.select("source_url").union(green.select("source_url"))
    delivered = source_urls.groupBy("source_url").agg(F.count("*").alias("row_count"))
    catalog = file_catalog(pages).withColumnRenamed("href", "source_url")
    return delivered.join(catalog, "source_url", "left").select(
        "source_url",
        taxi_type("source_url").alias("taxi_type"),
        file_month("source_url").alias("file_month"),
        "row_count",
        F.coalesce("page_count", F.lit(0)).alias("page_count"),
        "last_seen",
    )


def link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links to yellow taxi files for January 2025."""
    return month_links(read_table(spark, data_dir, "listing_pages"), YELLOW, "2025-01")


def trip_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all Parquet files linked from the listing pages."""
    return file_catalog(read_table(spark, data_dir, "listing_pages"))


def delivered_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all delivered trip files and whether the publisher lists them."""
    tables = read_tables(
        spark, data_dir, "listing_pages", "yellow_trips", "green_trips"
    )
    return file_inventory(*tables)
