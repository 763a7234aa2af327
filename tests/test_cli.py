"""Tests for the CLI, run in-process using the test Spark session."""

import json
from pathlib import Path

import pytest

from cabcart.cli import COMMANDS, main
from cabcart.cli.explore import read_path
from cabcart.errors import CountMismatch
from cabcart.sources.tables import read_table
from cabcart.sqlfiles import load_sql
from tests.comparison import assert_matches_sql, query


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Run a CLI command, expanding the DATA and TMP placeholders to directory paths."""

    def execute(command_line, *extra_args):
        placeholders = {"DATA": tiny_dir, "TMP": str(tmp_path)}
        arg_parts = [arg.partition("/") for arg in command_line.split()]
        main(
            [placeholders.get(head, head) + sep + rest for head, sep, rest in arg_parts]
            + list(extra_args)
        )

    return execute


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_path(spark, str(tmp_path / name))


@pytest.fixture
def run_stream(spark, run, stored, tiny_dir, tmp_path):
    """Write a sample table to the inbox, run a streaming command, and read its output table."""

    def execute(command_line, table_name):
        source_df = read_table(spark, tiny_dir, table_name)
        source_df.write.parquet(str(tmp_path / "inbox"))
        path_args = "--inbox TMP/inbox --table TMP/live --checkpoint TMP/progress"
        run(f"{command_line} {path_args} --schema", source_df.schema.toDDL())
        return stored("live")

    return execute


def read_csv_lines(csv_dir: Path):
    return [
        line
        for part in sorted(csv_dir.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("command", [command.name for command in COMMANDS])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: cabcart {command}" in capsys.readouterr().out


def test_lists_and_runs_entry_points(run, tiny_dir, tmp_path, capsys):
    run("list")
    assert "vendor_tip_stats" in capsys.readouterr().out
    run("run order_count --data DATA --csv TMP/count")
    [(order_count,)] = query(tiny_dir, load_sql("order_count"))
    assert read_csv_lines(tmp_path / "count") == ["order_count", str(order_count)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("run order_count --data DATA --csv TMP")
    with pytest.raises(SystemExit):
        run("run no_such_report --data DATA")


def test_monthly_pipeline_runs_end_to_end(run, tiny_dir, tmp_path):
    source_args = (
        "--pages DATA/listing_pages.parquet --delivery DATA/yellow_trips.parquet"
    )
    run(f"ingest {source_args} --month 2025-01 --table TMP/trips")
    run("repair-run --source TMP/trips --table TMP/trips --run 3")
    run("compact --table TMP/trips")
    run("export-marts --source TMP/trips --output TMP/marts")
    assert read_csv_lines(tmp_path / "marts" / "vendor_tip_stats")[0].startswith(
        "vendorid,tip_count"
    )

    count_sql = (
        "SELECT count(*) FROM trips LEFT JOIN taxi_zones ON locationid = pulocationid"
    )
    run(
        "sql --views-from DATA --csv TMP/count --view",
        f"trips={tmp_path}/trips",
        count_sql,
    )
    expected = query(tiny_dir, load_sql("trips_of_listed_files"))
    assert read_csv_lines(tmp_path / "count")[1] == str(len(expected))
    with pytest.raises(CountMismatch):
        run(
            "audit --source DATA/yellow_trips.parquet --table TMP/trips --output TMP/audit"
        )


def test_track_reviews_includes_ids_from_seed_and_dump(run_stream, tiny_dir):
    command_line = "track-reviews --seed DATA/reviews.parquet --rejects TMP/rejects"
    ids_sql = (
        f"SELECT id FROM reviews UNION SELECT id FROM ({load_sql('dumped_reviews')})"
    )
    assert_matches_sql(
        run_stream(command_line, "dump_lines").select("id"), tiny_dir, ids_sql
    )


def test_time_format_option_applies_to_loads_and_reports(spark, frame, run, tmp_path):
    schema = "lpep_pickup_datetime string, vendorid long, payment_type long, tip_amount double"
    raw_df = frame(
        schema, [("01/31/2025 08:05", 1, 1, 2.0), ("2025-01-31 09:00:00", 1, 1, 1.0)]
    )
    raw_df.write.parquet(str(tmp_path / "raw"))
    source_args = ["--source", f"{tmp_path}/raw"]
    table_args = ["--table", f"{tmp_path}/trips"]
    us_format_args = ["--time-format", "MM/dd/yyyy HH:mm"]
    main(
        [*us_format_args, "export-marts", *source_args, "--output", f"{tmp_path}/both"]
    )
    run("export-marts --source TMP/raw --output TMP/iso")
    assert (
        read_csv_lines(tmp_path / "both" / "vendor_tip_stats")[1] == "1,2,3.0,2.0,1.0"
    )
    assert read_csv_lines(tmp_path / "iso" / "vendor_tip_stats")[1] == "1,1,1.0,1.0,1.0"

    main(
        [
            *us_format_args,
            "load-runs",
            *source_args,
            *table_args,
            "--family",
            "green",
            "--name",
            "first",
        ]
    )
    run("register --family green --table TMP/trips --name green_by_command")
    assert spark.table("green_by_command").count() == 2


def test_trips_are_quarantined_replayed_and_purged(
    run, stored, tiny_dir, tmp_path, capsys
):
    sql = f"SELECT outcome, count(*) FROM ({load_sql('quarantine_replay')}) GROUP BY outcome"
    counts = dict(query(tiny_dir, sql))
    table_args = "--family green --table TMP/trips"
    run(f"load --source DATA/green_trips.parquet {table_args}")
    assert f"{counts['loaded']} rows loaded" in capsys.readouterr().out
    path_args = ["--table", f"{tmp_path}/trips", "--output", f"{tmp_path}/marts"]
    main(
        ["--time-format", "MM/dd/yyyy HH:mm", "replay", "--family", "green", *path_args]
    )
    assert (
        f"{counts['recovered']} rows recovered, {counts['quarantined']} "
        in capsys.readouterr().out
    )

    run(f"purge --pages DATA/listing_pages.parquet {table_args} --output TMP/marts")
    purged_count = sum(
        int(line.split()[-3]) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        stored("trips").count() == counts["loaded"] + counts["recovered"] - purged_count
    )


def test_restored_shop_is_queryable_with_sql(run, tmp_path, capsys):
    (tmp_path / "shop.sql").write_text(
        "INSERT INTO orders (id, total) VALUES (1, 2.5);"
    )
    run("restore-shop TMP/shop.sql --shop restored --shop-folder TMP/shop")
    assert "orders: 1 statements loaded, 0 rejected" in capsys.readouterr().out
    run("sql --csv TMP/answer", "SELECT total FROM restored.orders")
    assert read_csv_lines(tmp_path / "answer") == ["total", "2.5"]
