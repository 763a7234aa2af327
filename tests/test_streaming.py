"""Tests for streaming jobs across restarts, late-arriving rows and replayed micro-batches."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cabcart.cli.explore import read_path
from cabcart.families import YELLOW
from cabcart.sinks.versioned import VersionedTable
from cabcart.streaming import shop as shop_streams
from cabcart.streaming import trips as trip_streams
from cabcart.streaming.batches import StreamConfig, read_parquet_stream
from tests.comparison import assert_same_rows
from tests.samples import MONDAY, SUNDAY

NAN = float("nan")
ORDER_SCHEMA = "user_id long, product_id long, created_at timestamp_ntz, total double"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def feed(spark, tmp_path, target, monkeypatch):
    """Return a function that appends input rows, runs a query to completion and reads its target.

    The first attempt always fails right after a table commit, so the restart replays that batch.
    """
    input_dir = str(tmp_path / "inbox")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    original_commit = VersionedTable.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    def run_with_restart(start_query, df):
        df.write.mode("append").parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, df.schema)
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(VersionedTable, "commit", commit_then_fail)
            start_query(stream_df, target, config).awaitTermination()
        start_query(stream_df, target, config).awaitTermination()
        return read_path(spark, target)

    return run_with_restart


def test_ingest_stores_or_quarantines_each_row_exactly_once(
    spark, trips, feed, tmp_path
):
    quarantine_path = str(tmp_path / "quarantine")

    def start_query(stream_df, target, config):
        return trip_streams.ingest(stream_df, YELLOW, target, quarantine_path, config)

    feed(start_query, trips(SUNDAY, SUNDAY, None))
    assert_same_rows(
        feed(start_query, trips(MONDAY, None)).select("run_id"), [(7,), (7,), (1,)]
    )
    assert VersionedTable(spark, quarantine_path).read().count() == 2


def test_new_query_is_not_treated_as_replay(spark, trips, target, tmp_path):
    df = trips(MONDAY)
    df.write.parquet(str(tmp_path / "inbox"))
    for name in ("one", "other"):
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema)
        query = trip_streams.track_zone_hours(
            stream_df, target, StreamConfig(str(tmp_path / name))
        )
        query.awaitTermination()
    table = VersionedTable(spark, target)
    assert table.read().first().trip_count == 2
    assert table.marks[f"stream {query.id}"] == 0


def test_processing_time_trigger_picks_up_new_files(spark, trips, target, tmp_path):
    input_dir = str(tmp_path / "inbox")
    df = trips(MONDAY)
    df.write.parquet(input_dir)
    config = StreamConfig(str(tmp_path / "checkpoint"), every="100 milliseconds")
    stream_df = read_parquet_stream(spark, input_dir, df.schema, partitions=2)
    query = trip_streams.track_tip_stats(stream_df, target, config)
    try:
        query.processAllAvailable()
        df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert VersionedTable(spark, target).read().first().tip_count == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2


def test_tip_stats_update_after_each_batch(trips, feed):
    track = trip_streams.track_tip_stats
    assert_same_rows(
        feed(track, trips({"tip": 3.0}, {"tip": NAN})), [(1, 1, 3.0, 3.0, 3.0)]
    )
    assert_same_rows(feed(track, trips({"tip": 0.0}, None)), [(1, 2, 3.0, 3.0, 0.0)])


def test_payment_type_is_removed_when_no_longer_top_ranked(trips, feed):
    track = trip_streams.track_top_payment_types
    unknown = {"payment": None}
    assert_same_rows(
        feed(track, trips({"payment": 1}, unknown)), [(1, 1, 1, 1), (1, None, 1, 1)]
    )
    assert_same_rows(feed(track, trips(unknown)), [(1, None, 2, 1)])


def test_late_trip_is_counted_after_future_dated_trip(trips, feed):
    future = datetime(2049, 1, 1)
    feed(trip_streams.track_zone_hours, trips(MONDAY, {"pickup": future, "tip": -1.0}))
    hourly_df = feed(
        trip_streams.track_zone_hours, trips(MONDAY + timedelta(minutes=59))
    )
    assert_same_rows(
        hourly_df.drop("month"), [(10, MONDAY, 2, 2.0), (10, future, 1, 0.0)]
    )


def test_deduplicates_trips_across_restarts(trips, feed):
    trip = {"tip": NAN, "vendor": None}
    feed(trip_streams.deduplicate, trips(trip, trip, {"tip": 0.0}, None))
    df = feed(
        trip_streams.deduplicate, trips(trip | {"url": "resent"}, {"tip": -0.0}, SUNDAY)
    )
    assert_same_rows(
        df.select("vendorid", "tip_amount"), [(None, NAN), (1, 0.0), (1, 1.0)]
    )


def test_category_sales_preserve_null_and_nan(frame, feed):
    products_df = frame("id long, category string", [(1, "a"), (2, None), (3, "c")])

    def start_query(stream_df, target, config):
        return shop_streams.track_category_sales(stream_df, products_df, target, config)

    feed(
        start_query,
        frame(ORDER_SCHEMA, [(1, 1, None, 2.0), (1, 2, None, None), (1, 3, None, NAN)]),
    )
    sales_df = feed(
        start_query,
        frame(ORDER_SCHEMA, [(1, 1, None, 3.0), (1, 3, None, 1.0), (1, 9, None, 1.0)]),
    )
    assert_same_rows(sales_df, [("a", 5.0, 2), (None, None, 1), ("c", NAN, 2)])


def test_late_order_merges_sessions_across_month_boundary(frame, feed):
    midpoint = datetime(2025, 1, 31, 23, 50)
    gap = shop_streams.SESSION_GAP
    orders = [
        (1, 1, midpoint - gap, 1.0),
        (1, 1, midpoint + gap, NAN),
        (2, 1, midpoint + gap, 5.0),
    ]
    assert feed(shop_streams.track_sessions, frame(ORDER_SCHEMA, orders)).count() == 3
    late_df = frame(ORDER_SCHEMA, [(1, 1, midpoint, 2.0), (None, 1, midpoint, 1.0)])
    assert_same_rows(
        feed(shop_streams.track_sessions, late_df).drop("last_day"),
        [
            (1, midpoint - gap, midpoint + gap, 3, 3.0),
            (2, midpoint + gap, midpoint + gap, 1, 5.0),
        ],
    )


def test_late_order_rewrites_only_affected_session(spark, frame, feed, target):
    orders = [
        (user, 1, MONDAY + timedelta(days=day), 1.0)
        for user in range(99)
        for day in (0, 9)
    ]
    feed(shop_streams.track_sessions, frame(ORDER_SCHEMA, orders))
    late_df = frame(ORDER_SCHEMA, [(5, 1, MONDAY - timedelta(minutes=1), 1.0)])
    assert feed(shop_streams.track_sessions, late_df).count() == len(orders)
    assert VersionedTable(spark, target).read(["changed"]).count() == 2


def test_upsert_keeps_highest_line_id_in_any_arrival_order(
    spark, frame, feed, target, tmp_path
):
    rejects_path = str(tmp_path / "rejects")
    schema = "id long, created_at timestamp_ntz, reviewer string, product_id long, rating int"
    seed_rows = [(id_, None, None, None, 1, "seeded") for id_ in (1, 2)]
    shop_streams.seed_reviews(frame(f"{schema}, body string", seed_rows), target)

    def start_query(stream_df, target, config):
        return shop_streams.upsert_reviews(stream_df, target, rejects_path, config)

    def make_dump_lines(rows):
        statements = [
            f"INSERT INTO reviews(id,rating) VALUES ({text});" for text in rows.values()
        ]
        return frame(
            "line_id long, line_text string", zip(rows, statements, strict=True)
        )

    feed(start_query, make_dump_lines({20: "1,5", 21: "900000,3", 22: "2,'bad'"}))
    feed(start_query, make_dump_lines({10: "1,2", 30: "900000,4"}))
    reviews_df = shop_streams.read_reviews(spark, target).select("id", "rating", "body")
    assert_same_rows(reviews_df, [(1, 5, None), (2, 1, "seeded"), (900000, 4, None)])
    assert VersionedTable(spark, rejects_path).read().select("line_id").collect() == [
        (22,)
    ]
