"""Tests for TripTable appends, partition overwrites, compaction and lookups."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabcart.errors import BatchRejected
from cabcart.families import YELLOW
from cabcart.functions import wallclock
from cabcart.jobs.trip_lookups import trips_from_service_zone
from cabcart.operators.cleaning import clean_trips, to_storage_types
from cabcart.sinks.trip_table import Layout, TripTable
from tests.comparison import assert_same_rows
from tests.inspection import count_scanned_rows, work_done
from tests.samples import MONDAY, SUNDAY, TUESDAY, WEDNESDAY, WEEK

LARGE_ROW_COUNT = 1_000_000


@pytest.fixture
def batch(trips):
    return lambda *rows: clean_trips(trips(*rows), YELLOW)


@pytest.fixture
def table(spark, batch, tmp_path):
    table = TripTable(spark, str(tmp_path), YELLOW)
    table.append(batch(*WEEK))
    return table


def count_rows_per_run(table):
    stored_df = TripTable(table.spark, table.path, YELLOW).read()
    return [
        count
        for _, count in stored_df.groupBy("run_id").count().orderBy("run_id").collect()
    ]


def create_large_table(spark, path, layout):
    """Load a million unsorted trips spanning two weeks and return the raw DataFrame and table."""
    offset_seconds = F.pmod(F.xxhash64("id"), 14 * 86400)
    raw_df = spark.range(LARGE_ROW_COUNT).select(
        (
            wallclock.timestamp_literal(MONDAY)
            + F.expr("INTERVAL 1 SECOND") * offset_seconds
        ).alias(YELLOW.pickup),
        (F.col("id") % 5).alias("payment_type"),
        (F.col("id") % 251).alias("pulocationid"),
    )
    table = TripTable(spark, str(path), YELLOW, layout)
    table.append(clean_trips(raw_df, YELLOW))
    return raw_df, table


def test_casts_columns_to_four_storage_types(frame):
    source_df = frame(
        "a tinyint, `b.c` long, d float, e float, f boolean, g date, h decimal(3,1), "
        "i timestamp_ntz",
        [
            (
                1,
                2**62 + 1,
                0.5,
                float("nan"),
                True,
                date(2025, 1, 2),
                Decimal("1.5"),
                MONDAY,
            )
        ],
    )
    cast_df = to_storage_types(source_df)
    assert cast_df.collect() == [
        (1, 2**62 + 1, 0.5, None, "true", "2025-01-02", "1.5", MONDAY)
    ]
    assert {dtype for _, dtype in cast_df.dtypes} == {
        "bigint",
        "double",
        "string",
        "timestamp_ntz",
    }
    assert to_storage_types(cast_df).collect() == cast_df.collect()


def test_append_matches_columns_by_name(table, batch):
    df = batch({"pickup": MONDAY, "vendor": 9}).drop("tip_amount")
    df = df.withColumn("total_amount", F.lit(3))
    table.append(
        df.select(*[F.col(name).alias(name.upper()) for name in df.columns[::-1]])
    )
    monday_df = table.read([1]).select("vendorid", "tip_amount", "total_amount")
    assert_same_rows(monday_df, [(1, 1.0, 10.0), (9, None, 3.0)])


def test_append_casts_integral_doubles_to_integers(table, batch):
    df = batch({"tip": 7.0}, {"tip": float("nan")})
    table.append(df.withColumn("vendorid", F.col("tip_amount")))
    assert_same_rows(table.read([1]).select("vendorid"), [(1,), (7,), (None,)])


def test_registered_table_reflects_only_committed_data(spark, table, batch):
    table.register("registered_trips")
    table.stage(batch(MONDAY))
    reopened = TripTable(spark, table.path, YELLOW)
    reopened.append(batch(MONDAY, TUESDAY))
    reopened.replace_run(2, batch({"pickup": TUESDAY, "vendor": 5}))
    assert_same_rows(spark.table("registered_trips"), reopened.read().collect())
    assert (
        count_scanned_rows(spark.sql("SELECT * FROM registered_trips WHERE run_id = 1"))
        == 2
    )


def test_appending_empty_batch_is_noop(table, batch):
    table.append(batch())
    assert table.version == 1


@pytest.mark.parametrize(
    ("spoil", "reason"),
    [
        (lambda df: df.withColumn("colour", F.lit("red")), "no column colour"),
        (lambda df: df.select("*", F.lit(1).alias("VENDORID")), "only in case"),
        (lambda df: df.withColumn("tip_amount", F.lit("none")), "stored as double"),
        (lambda df: df.drop(YELLOW.pickup), "pickup column"),
        (lambda df: df.withColumn("vendorid", F.col("run_id") / 2), "cannot hold 0.5"),
        (lambda df: df.drop("run_id"), "no run_id"),
        (lambda df: df.replace(2, 9, "run_id"), "such as 9"),
        (lambda df: df.replace(2, 3, "run_id"), "such as 3"),
        (lambda df: df.replace(2, None, "run_id"), "such as None"),
    ],
)
def test_invalid_batch_is_rejected_atomically(table, batch, spoil, reason):
    with pytest.raises(BatchRejected, match=reason):
        table.append(spoil(batch(MONDAY, TUESDAY)))
    assert count_rows_per_run(table) == [1] * 7


def test_replace_run_leaves_other_partitions_unchanged(table, batch):
    table.append(batch(*WEEK))
    other_files = sorted(table.read([1, 2, 4, 5, 6, 7]).inputFiles())
    for _ in range(2):
        table.replace_run(3, batch(WEDNESDAY))
    assert count_rows_per_run(table) == [2, 2, 1, 2, 2, 2, 2]
    assert sorted(table.read([1, 2, 4, 5, 6, 7]).inputFiles()) == other_files


def test_failed_replace_run_preserves_existing_data(table, batch):
    with pytest.raises(BatchRejected):
        table.replace_run(8, batch())
    with pytest.raises(BatchRejected):
        table.replace_run(3, batch(WEDNESDAY, MONDAY))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_run(
            3, table.read([3]).withColumn("tip_amount", F.expr("1 / (vendorid - 1)"))
        )
    assert count_rows_per_run(table) == [1] * 7


def test_read_weekday_prunes_partitions(table):
    sunday_df = table.read_weekday(6)
    assert [row[YELLOW.pickup] for row in sunday_df.collect()] == [SUNDAY]
    assert all("run_id=7" in file for file in sunday_df.inputFiles())
    with pytest.raises(ValueError, match="0 to 6"):
        table.read_weekday(7)


@pytest.mark.parametrize(
    ("days", "expected"), [(-1, 0), (0, 0), (1, 1), (1.001, 2), (400, 7)]
)
def test_time_range_includes_start_and_excludes_end(table, days, expected):
    assert table.read_pickups(MONDAY, MONDAY + timedelta(days=days)).count() == expected


def test_time_lookup_skips_most_rows_in_partition(spark, tmp_path):
    raw_df, table = create_large_table(spark, tmp_path, Layout.BY_TIME)
    start = datetime(2025, 1, 8, 3, 0, 30)
    end = datetime(2025, 1, 8, 5)
    result_df = table.read_pickups(start, end)
    pickup = F.col(YELLOW.pickup)
    in_range = (pickup >= wallclock.timestamp_literal(start)) & (
        pickup < wallclock.timestamp_literal(end)
    )
    assert result_df.count() == raw_df.filter(in_range).count()
    assert count_scanned_rows(result_df) < 0.7 * LARGE_ROW_COUNT / 7

    table.compact(target_bytes=100_000)
    assert (
        count_scanned_rows(table.read_pickups(start, end)) < 0.25 * LARGE_ROW_COUNT / 7
    )


def test_zone_lookup_skips_most_rows_in_table(spark, frame, tmp_path):
    raw_df, table = create_large_table(spark, tmp_path, Layout.BY_ZONE)
    zones_df = frame(
        "locationid long, zone_name string, service_zone string",
        [(7, "Field", "Airport"), (8, "Square", "Core")],
    )
    result_df = trips_from_service_zone(table, zones_df, "Airport", payment_type=4)
    assert (
        result_df.count()
        == raw_df.filter("payment_type = 4 AND pulocationid = 7").count()
    )
    assert count_scanned_rows(result_df) < LARGE_ROW_COUNT / 10
    assert TripTable(spark, table.path, YELLOW).layout is Layout.BY_ZONE


def test_compaction_preserves_rows_and_reduces_file_count(table, batch, monkeypatch):
    table.append(batch(*WEEK, MONDAY))
    expected = table.read().collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TripTable, "commit", lambda *args, **kwargs: 1 / 0)
        table.compact()
    assert count_rows_per_run(table) == [3, 2, 2, 2, 2, 2, 2]

    table.compact()
    assert_same_rows(table.read(), expected)
    assert [stats.files for stats in table.file_stats().collect()] == [1] * 7


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_sorts_large_files_in_chunks(spark, batch, tmp_path, files):
    table = TripTable(spark, str(tmp_path), YELLOW)
    row_count = 1_200_000
    offset = F.make_dt_interval(
        (F.col("id") % 40 * 7).cast("int"), secs=F.col("id") % 601
    )
    monday_df = spark.range(row_count).crossJoin(F.broadcast(batch(MONDAY)))
    overrides = {
        YELLOW.pickup: F.col(YELLOW.pickup) + offset,
        "tip_amount": F.col("id") / 100,
    }
    table.append(monday_df.withColumns(overrides).drop("id"))
    checksum_exprs = F.count("*"), F.bit_xor(F.xxhash64(*table.read().columns))
    expected_checksum = table.read().agg(*checksum_exprs).first()

    with work_done(spark) as metrics:
        table.compact(table.file_stats().first().bytes // files + 1)
    assert metrics["received"] <= 500_000
    assert table.file_stats().first().files == files
    assert table.read().agg(*checksum_exprs).first() == expected_checksum
    result_df = table.read_pickups(MONDAY, MONDAY + timedelta(hours=1))
    assert (
        result_df.count() == row_count / 40
        and count_scanned_rows(result_df) < row_count / 20
    )
