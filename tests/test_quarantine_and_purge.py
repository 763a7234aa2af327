"""Test quarantine, replay and purge on loaded tables. All trips and HTML pages are synthetic."""

from datetime import datetime

import pytest

from cabcart.families import GREEN, YELLOW
from cabcart.jobs.mart_export import export_marts
from cabcart.jobs.trip_ingest import load_trips
from cabcart.jobs.trip_purge import purge_and_export, purge_withdrawn
from cabcart.jobs.trip_quarantine import (
    ReplayReport,
    load_with_quarantine,
    read_quarantine,
    replay_quarantine,
)
from cabcart.sinks.trip_table import TripTable
from tests.comparison import assert_same_rows
from tests.samples import MONDAY, SUNDAY, TUESDAY, WEDNESDAY

US_TIMESTAMP_FORMATS = ["MM/dd/yyyy HH:mm"]
RECOVERABLE_TIMESTAMPS = ["01/31/2025 08:05", "01/31/2025 08:05", " 03/09/2025 02:30 "]
UNRECOVERABLE_TIMESTAMPS = [
    None,
    "",
    "1/31/2025 8:05",
    "02/30/2025 08:05",
    "01/31/2025 24:00",
    "01/31/2025 08:05:09",
    "01/31/0000 08:05",
    "01/31/+12025 08:05",
]


@pytest.fixture
def green(frame):
    schema = (
        "Lpep_Pickup_Datetime string, VendorID int, payment_type int, tip_amount float,"
        " source_url string"
    )
    return lambda pickups, url="a": frame(
        schema, [(pickup, 1, 1, 2.0, url) for pickup in pickups]
    )


@pytest.fixture
def reopened(spark, tmp_path):
    return lambda family, name="trips": TripTable(spark, str(tmp_path / name), family)


@pytest.fixture
def pages(frame):
    return lambda *html_pages: frame("html string", zip(html_pages))


def inject_commit_failure(table: TripTable) -> TripTable:
    def fail_commit(*_args, **_kwargs):
        raise InterruptedError

    table.commit = fail_commit
    return table


def test_replay_matches_single_load_with_all_formats(green, reopened):
    raw_df = green(
        ["2025-01-06 12:00:00", *RECOVERABLE_TIMESTAMPS, *UNRECOVERABLE_TIMESTAMPS]
    )
    assert (
        load_with_quarantine(raw_df, reopened(GREEN), clock=lambda: MONDAY).rows_invalid
        == 11
    )
    assert replay_quarantine(
        reopened(GREEN), US_TIMESTAMP_FORMATS, lambda: SUNDAY
    ) == ReplayReport(3, 8)
    assert replay_quarantine(reopened(GREEN), US_TIMESTAMP_FORMATS) == ReplayReport(
        0, 8
    )

    table = reopened(GREEN)
    baseline = reopened(GREEN, "at once")
    load_with_quarantine(raw_df, baseline, US_TIMESTAMP_FORMATS, lambda: MONDAY)
    assert table.version == 2
    assert_same_rows(
        table.read().drop("load_time"), baseline.read().drop("load_time").collect()
    )
    assert_same_rows(
        table.read().groupBy("load_time").count(), [(MONDAY, 1), (SUNDAY, 3)]
    )
    assert_same_rows(
        table.read([7]).select(GREEN.pickup), [(datetime(2025, 3, 9, 2, 30),)]
    )
    assert_same_rows(
        read_quarantine(table),
        [(pickup, 1, 1, 2.0, "a", MONDAY) for pickup in UNRECOVERABLE_TIMESTAMPS],
    )


def test_interrupted_load_or_replay_does_not_lose_or_duplicate_rows(green, reopened):
    load_with_quarantine(green(RECOVERABLE_TIMESTAMPS), reopened(GREEN))
    with pytest.raises(InterruptedError):
        load_with_quarantine(green(["junk"]), inject_commit_failure(reopened(GREEN)))
    load_with_quarantine(green(["junk"]).drop("tip_amount"), reopened(GREEN))
    with pytest.raises(InterruptedError):
        replay_quarantine(inject_commit_failure(reopened(GREEN)), US_TIMESTAMP_FORMATS)
    assert replay_quarantine(reopened(GREEN), US_TIMESTAMP_FORMATS) == ReplayReport(
        3, 1
    )
    assert reopened(GREEN).read().count() == 3


def test_overwriting_table_resets_quarantine(green, reopened):
    load_with_quarantine(green(RECOVERABLE_TIMESTAMPS), reopened(GREEN))
    load_trips(green(["2025-01-06 12:00:00"]), reopened(GREEN), replace=True)
    assert replay_quarantine(reopened(GREEN), US_TIMESTAMP_FORMATS) == ReplayReport(
        0, 0
    )


def test_mart_export_accepts_additional_timestamp_formats(green, tmp_path):
    marts = export_marts(
        green([*RECOVERABLE_TIMESTAMPS, *UNRECOVERABLE_TIMESTAMPS]),
        str(tmp_path),
        US_TIMESTAMP_FORMATS,
    )
    assert marts["vendor_tip_stats"].first().tip_count == 3


def test_purge_rewrites_only_partially_withdrawn_partitions(
    trips, pages, reopened, tmp_path
):
    days = {
        "kept?a&b": [MONDAY, MONDAY, TUESDAY],
        "gone": [TUESDAY, WEDNESDAY],
        None: [TUESDAY],
    }
    raw_df = trips(*({"url": url, "pickup": day} for url in days for day in days[url]))
    load_trips(raw_df, before := reopened(YELLOW))
    export_marts(before.read(), export_dir := str(tmp_path / "marts"))
    listing = pages(
        None,
        '<a href="kept?a&amp;b"><!-- <a href="gone"> --><a href="GONE"><a href="gone ">',
    )
    with pytest.raises(InterruptedError):
        purge_withdrawn(listing, inject_commit_failure(reopened(YELLOW)))

    purge_report = purge_and_export(listing, reopened(YELLOW), export_dir)
    assert_same_rows(
        purge_report, [("kept?a&b", False, 3), ("gone", True, 2), (None, False, 1)]
    )
    after = reopened(YELLOW)
    assert_same_rows(
        after.read(), before.read().filter("NOT source_url <=> 'gone'").collect()
    )
    assert after.content.only([1, 3]) == before.content.only([1])
    (part_file,) = (tmp_path / "marts" / "vendor_tip_stats").glob("*.csv")
    assert part_file.read_text().splitlines()[1] == "1,4,4.0,1.0,1.0"

    assert purge_withdrawn(listing, after).filter("withdrawn").isEmpty()
    assert reopened(YELLOW).version == 2


def test_replay_does_not_restore_rows_from_purged_files(green, pages, reopened):
    raw_df = green(RECOVERABLE_TIMESTAMPS, "kept").union(
        green(RECOVERABLE_TIMESTAMPS, "gone")
    )
    load_with_quarantine(raw_df, reopened(GREEN))
    purge_withdrawn(pages("<a href=kept>"), reopened(GREEN))
    replay_quarantine(reopened(GREEN), US_TIMESTAMP_FORMATS)
    assert_same_rows(reopened(GREEN).read().select("source_url"), [("kept",)] * 3)
