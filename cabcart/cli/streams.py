"""Streaming commands that incrementally update a table as files arrive."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cabcart.cli.declare import FAMILY, TABLE, Commands, option
from cabcart.cli.explore import read_path
from cabcart.families import FAMILIES
from cabcart.streaming import shop, trips
from cabcart.streaming.batches import StreamConfig, read_parquet_stream

commands = Commands()

STREAM_OPTIONS = (
    option("--inbox", "folder in which Parquet files arrive"),
    option("--schema", "the arriving files' columns, as Spark DDL"),
    TABLE,
    option("--checkpoint", "shared folder for the stream's progress"),
    option(
        "--every", "keep polling at this interval, such as '1 minute'", default=None
    ),
    option(
        "--partitions",
        "tasks per shuffle; a few suit a small result",
        type=int,
        default=None,
    ),
)
TRACKERS = {
    "tip-stats": trips.track_tip_stats,
    "top-payment-types": trips.track_top_payment_types,
    "zone-hours": trips.track_zone_hours,
    "distinct-trips": trips.deduplicate,
    "sessions": shop.track_sessions,
}


def _read_input_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, StreamConfig]:
    stream_df = read_parquet_stream(
        spark, args.inbox, args.schema, partitions=args.partitions
    )
    return stream_df, StreamConfig(args.checkpoint, args.every)


@commands.add(
    *STREAM_OPTIONS,
    FAMILY,
    option("--quarantine", "folder for rows without a usable pickup"),
)
def stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Ingest trip files as they arrive, with exactly-once semantics."""
    raw_df, config = _read_input_stream(spark, args)
    query = trips.ingest(
        raw_df, FAMILIES[args.family], args.table, args.quarantine, config
    )
    query.awaitTermination()


@commands.add(
    option("result", "what the table is to hold", choices=TRACKERS), *STREAM_OPTIONS
)
def track(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a result table from a stream of trips or orders."""
    stream_df, config = _read_input_stream(spark, args)
    TRACKERS[args.result](stream_df, args.table, config).awaitTermination()


@commands.add(*STREAM_OPTIONS, option("--products", "Parquet table of the products"))
def track_sales(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update sales per category from a stream of orders."""
    orders_df, config = _read_input_stream(spark, args)
    products_df = read_path(spark, args.products)
    shop.track_category_sales(
        orders_df, products_df, args.table, config
    ).awaitTermination()


@commands.add(
    *STREAM_OPTIONS,
    option("--rejects", "folder for the statements that cannot be used"),
    option(
        "--seed",
        "Parquet table of the reviews that a new table starts with",
        default=None,
    ),
)
def track_reviews(spark: SparkSession, args: Namespace) -> None:
    """Upsert reviews from a stream of SQL dump lines."""
    lines_df, config = _read_input_stream(spark, args)
    if args.seed:
        shop.seed_reviews(read_path(spark, args.seed), args.table)
    shop.upsert_reviews(lines_df, args.table, args.rejects, config).awaitTermination()
