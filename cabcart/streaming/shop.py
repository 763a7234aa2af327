"""Streaming jobs for orders and dump lines. Each takes a streaming DataFrame and starts a query."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcart.functions import wallclock
from cabcart.operators.sessions import merge_sessions, order_sessions
from cabcart.plans.retail_reports import category_totals, combine_category_totals
from cabcart.schemas import REVIEWS
from cabcart.sinks.keyed import KeyedTable
from cabcart.sinks.versioned import VersionedTable
from cabcart.sources.dumps import parse_keyed_statements, get_rejected_statements
from cabcart.streaming.batches import (
    MicroBatch,
    StreamConfig,
    for_each_batch,
    merge_batches,
)
from cabcart.workspace import ScratchDir

SESSION_GAP = timedelta(minutes=30)

# Lead with the day so that files are sorted by it and a micro-batch can skip irrelevant days.
_SESSION_KEY = ("last_day", "user_id", "session_start", "session_end")


def track_category_sales(
    orders: DataFrame, products: DataFrame, target: str, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally maintain a table of sales and order totals per category."""
    return merge_batches(
        orders.select("product_id", "total"),
        lambda batch_df: category_totals(products, batch_df),
        combine_category_totals,
        target,
        schedule,
    )


def track_sessions(
    orders: DataFrame, target: str, schedule: StreamConfig, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain a table of shopping sessions, including open ones.

    Each micro-batch writes only new or extended sessions, plus tombstones for those they replace.
    """

    def with_last_day(sessions: DataFrame) -> DataFrame:
        return sessions.withColumn("last_day", wallclock.date_of("session_end"))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = KeyedTable(batch_df.sparkSession, target, _SESSION_KEY)
        if not batch.is_due(table):
            return
        if not table.exists:
            table.upsert(
                with_last_day(order_sessions(batch_df, gap)), marks=batch.marks
            )
            return
        with ScratchDir(batch_df.sparkSession, "batch") as scratch:
            incoming = scratch.save(with_last_day(order_sessions(batch_df, gap)))
            mergeable = scratch.save(
                table.current(lambda df: _find_mergeable_sessions(df, incoming, gap))
            )
            merged = with_last_day(merge_sessions(mergeable.unionByName(incoming), gap))
            table.upsert(merged, removed=mergeable, marks=batch.marks)

    return for_each_batch(
        orders.select("user_id", "created_at", "total"), process_batch, schedule
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the current sessions from a table maintained by ``track_sessions``."""
    return KeyedTable(spark, target).current().drop("last_day")


def _find_mergeable_sessions(
    existing: DataFrame, incoming: DataFrame, gap: timedelta
) -> DataFrame:
    """Return existing sessions that may merge with incoming ones, pruning days too old to match."""
    user_bounds = incoming.groupBy("user_id").agg(
        (F.min("session_start") - gap).alias("earliest"),
        (F.max("session_end") + gap).alias("latest"),
    )
    (first_day,) = incoming.agg(
        (F.min("session_start") - gap).cast("date").cast("string")
    ).first()
    return (
        existing.filter(F.col("last_day") >= F.lit(first_day).cast("date"))
        .join(user_bounds, "user_id")
        .filter("session_end >= earliest AND session_start <= latest")
        .select(*existing.columns)
    )


def seed_reviews(reviews: DataFrame, target: str) -> None:
    """Create the table maintained by ``upsert_reviews`` if it does not exist."""
    table = _open_review_table(reviews.sparkSession, target)
    if not table.exists:
        table.upsert(
            reviews.select(
                *REVIEWS.columns, F.lit(None).cast("bigint").alias("line_id")
            )
        )


def upsert_reviews(
    lines: DataFrame, target: str, rejects_path: str, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert reviews from dump lines, keeping the row with the highest ``line_id`` per id.

    Rows retain their source ``line_id``, so stale or replayed lines have no effect.
    Each micro-batch writes its own rows without reading existing ones.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch_df.sparkSession
        table = _open_review_table(spark, target)
        rejects_table = VersionedTable(spark, rejects_path)
        with ScratchDir(spark, "batch") as scratch:
            statements = scratch.save(batch_df)
            if batch.is_due(rejects_table):
                rejects_table.append(
                    get_rejected_statements(statements, REVIEWS), batch.marks
                )
            if batch.is_due(table):
                accepted = statements.filter(F.col("problem").isNull())
                table.upsert(
                    accepted.select(*REVIEWS.columns, "line_id"), marks=batch.marks
                )

    return for_each_batch(
        parse_keyed_statements(lines, REVIEWS), process_batch, schedule
    )


def read_reviews(spark: SparkSession, target: str) -> DataFrame:
    """Read the current reviews from a table maintained by ``upsert_reviews``."""
    return _open_review_table(spark, target).current().select(*REVIEWS.columns)


def _open_review_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, target, key=["id"], precedence=["line_id"])
