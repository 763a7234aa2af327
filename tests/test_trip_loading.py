"""Tests for trip ingestion, from listing pages and downloaded files to tables and mart exports."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cabcart.errors import BatchRejected, CountMismatch, NoInputFound
from cabcart.families import GREEN, YELLOW
from cabcart.functions.text import path_month
from cabcart.jobs.daily_tips import merge_delivery, read_daily_tips
from cabcart.jobs.incremental_load import load_new_files, read_ledger
from cabcart.jobs.mart_export import export_marts, ingest_and_export
from cabcart.jobs.trip_backfill import audit_loads, load_by_month
from cabcart.jobs.trip_ingest import (
    LoadReport,
    commit_pending_runs,
    committed_runs,
    ingest_month,
    load_trips,
)
from cabcart.jobs.trip_screening import validate_trips, validate_pickups
from cabcart.sinks.csv_export import export_csv
from cabcart.sinks.trip_table import TripTable
from cabcart.sinks.versioned import VersionedTable, read_published
from cabcart.sources.deliveries import (
    DeliveredTable,
    LandingFolder,
    landing_path,
    open_delivery,
    read_trip_files,
)
from tests.comparison import assert_same_rows
from tests.inspection import work_done
from tests.samples import MONDAY, SUNDAY, TUESDAY, WEEK

FIRST_URL = "https://cabs.example/yellow_2025-01_1.parquet"
SECOND_URL = (
    f"https://cabs.example/{'è' * 300}/get?v=2&file=yellow 2025-01_[2]%41+é.parquet"
)
UNLISTED_URL = "https://mirror.example/yellow_2025-01_1.parquet"


@pytest.fixture
def pages(frame):
    links = [
        FIRST_URL,
        FIRST_URL,
        SECOND_URL.replace("&", "&amp;"),
        "/never/yellow_2025-01.parquet",
    ]
    return frame("html string", [(f'<a href="{link}">',) for link in links] + [(None,)])


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing zone")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table")


def expect(landing, url):
    return LandingFolder(SparkSession.active(), landing).expect(url)


def land_corrupt_file(landing, url):
    folder = Path(expect(landing, url))
    folder.mkdir(parents=True)
    # Simulate a corrupt download with invalid Parquet bytes.
    (folder / "download.parquet").write_bytes(b"this is no Parquet file")


def ingest(spark, pages, landing, target, **options):
    return ingest_month(
        pages, open_delivery(spark, landing), YELLOW, "2025-01", target, **options
    )


def test_reads_each_linked_file_once_with_its_own_schema(
    spark, trips, pages, landing, target
):
    trips(MONDAY, MONDAY, None).write.parquet(expect(landing, FIRST_URL))
    schema_drift_df = trips({"pickup": SUNDAY, "tip": float("nan")}).withColumns(
        {
            "VendorID": F.lit(2).cast("long"),
            YELLOW.pickup: F.col(YELLOW.pickup).cast("string"),
            "Airport_fee": F.lit(1.5),
        }
    )
    schema_drift_df.write.parquet(expect(landing, SECOND_URL))
    land_corrupt_file(landing, UNLISTED_URL)

    timestamps = [datetime(2025, 3, 9, 2, 10), datetime(2025, 3, 9, 2, 20)]
    report = ingest(spark, pages, landing, target, clock=iter(timestamps).__next__)

    assert report == LoadReport(rows_invalid=1, rows_per_run={1: 2, 7: 1})
    stored_df = TripTable(spark, target, YELLOW).read()
    assert stored_df.columns == [name.lower() for name in stored_df.columns]
    assert_same_rows(
        stored_df.select(
            "source_url", "vendorid", "tip_amount", "airport_fee", "run_id"
        ),
        [
            (FIRST_URL, 1, 1.0, None, 1),
            (FIRST_URL, 1, 1.0, None, 1),
            (SECOND_URL, 2, None, 1.5, 7),
        ],
    )
    assert_same_rows(
        stored_df.select("extraction_time", "load_time").distinct(), [timestamps]
    )


def test_corrupt_file_aborts_load_and_export(spark, trips, pages, landing, tmp_path):
    trips(MONDAY).write.parquet(expect(landing, FIRST_URL))
    land_corrupt_file(landing, SECOND_URL)
    output_dirs = [tmp_path / "table", tmp_path / "exports"]
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        delivery = open_delivery(spark, landing)
        ingest_and_export(pages, delivery, YELLOW, "2025-01", *map(str, output_dirs))
    assert not any(output_dir.exists() for output_dir in output_dirs)


def test_file_missing_pickup_column_aborts_load(spark, trips, pages, landing, target):
    trips(MONDAY).write.parquet(expect(landing, FIRST_URL))
    trips(MONDAY).drop(YELLOW.pickup).write.parquet(expect(landing, SECOND_URL))
    with pytest.raises(BatchRejected, match="pickup column"):
        ingest(spark, pages, landing, target)


def test_row_count_mismatch_prevents_commit(spark, trips, target, monkeypatch):
    original_stage = TripTable.stage
    monkeypatch.setattr(
        TripTable, "stage", lambda table, df: original_stage(table, df.limit(1))
    )
    with pytest.raises(CountMismatch):
        load_trips(trips(MONDAY, MONDAY), TripTable(spark, target, YELLOW))
    assert not TripTable(spark, target, YELLOW).exists


def test_restart_commits_each_run_exactly_once(spark, trips, target):
    raw_df = trips(*WEEK[1:], None)
    interrupted_load = commit_pending_runs(raw_df, TripTable(spark, target, YELLOW))
    assert [next(interrupted_load) for _ in range(3)] == [1, 2, 3]
    partial_df = TripTable(spark, target, YELLOW).read()
    assert_same_rows(partial_df.select("run_id"), [(2,), (3,)])

    assert list(commit_pending_runs(raw_df, TripTable(spark, target, YELLOW))) == [
        4,
        5,
        6,
        7,
    ]
    table = TripTable(spark, target, YELLOW)
    assert list(commit_pending_runs(raw_df, table)) == []
    assert list(committed_runs(table).values()) == [1, 1, 1, 2, 2, 2, 2]
    assert table.read().count() == 6
    assert sorted(table.read([2, 3]).inputFiles()) == sorted(partial_df.inputFiles())


def test_failed_run_preserves_previously_committed_runs(spark, trips, target, tmp_path):
    trips(*WEEK).write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    # Inject a fault into Thursday's rows.
    fault_expr = F.when(
        F.weekday(YELLOW.pickup) == 3, F.raise_error("unreadable")
    ).otherwise(1.0)
    with pytest.raises(Exception, match="unreadable"):
        faulty_df = raw_df.withColumn("tip_amount", fault_expr)
        list(commit_pending_runs(faulty_df, TripTable(spark, target, YELLOW)))
    table = TripTable(spark, target, YELLOW)
    committed_files = table.read().inputFiles()
    assert list(commit_pending_runs(raw_df, table)) == [4, 5, 6, 7]
    assert sorted(table.read([1, 2, 3]).inputFiles()) == sorted(committed_files)
    assert table.read().count() == 7


def test_rerun_or_unknown_month_leaves_export_unchanged(trips, pages, target, tmp_path):
    def export(month):
        delivery = DeliveredTable(trips({"url": FIRST_URL}))
        folder = str(tmp_path / "exports")
        return ingest_and_export(pages, delivery, YELLOW, month, target, folder)[
            "vendor_tip_stats"
        ]

    initial_rows = export("2025-01").collect()
    rerun_df = export("2025-01")
    with pytest.raises(NoInputFound):
        export("2031-01")
    assert rerun_df.collect() == initial_rows == [(1, 1, 1.0, 1.0, 1.0)]


def test_failed_export_preserves_previous_export(spark, target):
    previous_df = export_csv(spark.range(3), target)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_csv(spark.range(3).selectExpr("1 div id AS id"), target, replace=True)
    assert_same_rows(previous_df, [(0,), (1,), (2,)])


def test_source_url_identifies_files_by_full_path(spark, trips, tmp_path):
    paths = [str(tmp_path / "yellow" / f"mirror{i}" / "2025-01") for i in range(12)]
    for path in paths:
        trips(MONDAY).write.parquet(path)
    with work_done(spark) as metrics:
        (family, df), *other_families = read_trip_files(spark, paths).items()
    assert family == YELLOW and not other_families and metrics["jobs"] == 1
    assert_same_rows(df.select("source_url"), [(f"file:{path}",) for path in paths])


def test_files_are_routed_by_family_and_month(spark, trips, tmp_path, target):
    green_df = trips(TUESDAY).withColumnRenamed(YELLOW.pickup, GREEN.pickup)
    files = {
        "yellow_2025-01_a": trips(MONDAY),
        "yellow_2025-01_b": trips(SUNDAY),
        "yellow_2025-02": trips(None),
        "yellow_backlog": trips(MONDAY),
        "green_2025-01": green_df,
    }
    for name, df in files.items():
        df.write.parquet(str(tmp_path / name))
    trips_by_family = read_trip_files(spark, [str(tmp_path / name) for name in files])
    for family in (YELLOW, GREEN, GREEN):
        load_by_month(trips_by_family[family], family, target, month_of=path_month)

    families = {"yellow": YELLOW, "green": GREEN}
    row_counts = {
        path.name: TripTable(spark, str(path), families[path.name.split("_")[0]])
        .read()
        .count()
        for path in Path(target).iterdir()
    }
    assert row_counts == {"yellow_2025_01": 2, "yellow_undated": 1, "green_2025_01": 2}


def test_audit_saves_results_and_raises_on_duplicate_load(
    spark, trips, target, tmp_path
):
    raw_df = trips(MONDAY, None)
    table = TripTable(spark, target, YELLOW)
    for _ in range(2):
        load_trips(raw_df, table)
    with pytest.raises(CountMismatch, match="rows_read=1, rows_loaded=2"):
        audit_loads([(raw_df, table)], str(tmp_path / "audit"))
    assert read_published(spark, str(tmp_path / "audit")).count() == 8


def test_incremental_load_ingests_each_file_once(
    spark, trips, landing, target, monkeypatch
):
    def run_load():
        return load_new_files(
            open_delivery(spark, landing), TripTable(spark, target, YELLOW)
        )

    trips(MONDAY, None).write.parquet(expect(landing, FIRST_URL))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TripTable, "commit", lambda *args, **kwargs: 1 / 0)
        run_load()
    assert run_load() == 1

    for part_file in Path(landing_path(landing, FIRST_URL)).glob("part-*"):
        part_file.write_bytes(b"made unreadable, to prove that it is not opened again")
    trips(None).write.parquet(expect(landing, SECOND_URL))
    trips().write.parquet(expect(landing, UNLISTED_URL))
    assert [run_load(), run_load()] == [2, 0]

    table = TripTable(spark, target, YELLOW)
    expected = [
        (FIRST_URL, 1, 2, 1, 1),
        (SECOND_URL, 2, 1, 1, 0),
        (UNLISTED_URL, 2, 0, 0, 0),
    ]
    assert_same_rows(read_ledger(table), expected)
    assert table.read().count() == 1


def test_invalid_pickups_are_quarantined_with_all_columns(spark, frame, target):
    # Synthetic pickup strings: one valid, one unparseable and one null.
    rows = [("f", "2025-01-06 12:00:00", 1), ("f", "soon", 2), ("f", None, 3)]
    validate_pickups(
        frame(f"source_url string, {GREEN.pickup} string, n int", rows), GREEN, target
    )
    expected = [(*rows[1], "unreadable"), (*rows[2], "missing")]
    assert_same_rows(read_published(spark, target), expected)


def test_invalid_trip_is_quarantined_once_with_all_violations(spark, trips, target):
    raw_df = trips(
        {"dropoff": TUESDAY}, {"dropoff": MONDAY, "tip": float("nan"), "vendor": None}
    )
    validate_trips(raw_df, target)
    quarantined_df = (
        VersionedTable(spark, target).read(["quarantined"]).select("broken_rules")
    )
    assert quarantined_df.collect() == [(["bad_duration", "bad_tip", "no_key"],)]
    assert VersionedTable(spark, target).read(["passed"]).count() == 1


def test_exports_include_headers_and_overwrite_previous_output(trips, target):
    export_marts(trips({"vendor": 5}), target)
    export_marts(trips({"pickup": SUNDAY}, {"vendor": None, "tip": 12345678.5}), target)
    lines_by_mart = {
        folder.name: "".join(
            part.read_text() for part in sorted(folder.glob("*.csv"))
        ).split()
        for folder in Path(target).glob("[!_]*")
    }
    assert lines_by_mart.pop("vendor_tip_stats") == [
        "vendorid,tip_count,sum_of_tips,max,min",
        ",1,12345678.5,12345678.5,12345678.5",
        "1,1,1.0,1.0,1.0",
    ]
    assert {
        name: (lines[0], sorted(lines[1:])) for name, lines in lines_by_mart.items()
    } == {
        "vendor_top_payment_type": (
            "vendorid,payment_type,total_trips,rn",
            [",1,1,1", "1,1,1,1"],
        ),
        "weekday_quietest_hour": (
            "day_of_week,pickup_hour,trip_count,rank_per_count",
            ["0,12,1,1", "1,12,1,1"],
        ),
    }


def test_csv_round_trip_preserves_values(frame, target):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (' a,"b"\\\n ', 0.1 + 0.2, timestamp),
        ("", 1e300, None),
        (None, 2e7, MONDAY),
    ]
    rows += [("é", float("inf"), None), ("x", -1e-9, None)]
    exported_df = export_csv(frame("a string, b double, c timestamp_ntz", rows), target)
    assert set(exported_df.collect()) == set(rows)


def test_merge_delivery_is_idempotent_and_applies_late_data(spark, trips, target):
    february = datetime(2025, 2, 1)
    assert merge_delivery(trips({"tip": 2.0}, {"tip": -1.0}), "one", target)
    late_df = trips({"tip": 0.0}, february)
    assert [merge_delivery(late_df, "two", target) for _ in range(2)] == [True, False]
    assert_same_rows(
        read_daily_tips(spark, target),
        [(MONDAY.date(), 1, 2, 2.0, 2.0, 0.0), (february.date(), 1, 1, 1.0, 1.0, 1.0)],
    )
