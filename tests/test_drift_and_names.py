"""Tests for schema drift and catalog registration. All invalid data is synthetic."""

from pathlib import Path

import pytest

from cabcart.errors import BatchRejected, CatalogNameConflict, UnreadableFile
from cabcart.families import YELLOW
from cabcart.jobs.trip_ingest import load_files, load_named_trips, load_trips
from cabcart.sinks.trip_table import TripTable
from cabcart.sources.deliveries import LandingFolder
from tests.comparison import assert_same_rows
from tests.inspection import count_scanned_rows
from tests.samples import MONDAY, TUESDAY


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def land(frame, landing):
    def write_landing_file(url, ddl, *rows):
        df = frame(
            f"{YELLOW.pickup} timestamp_ntz, {ddl}", [(TUESDAY, *row) for row in rows]
        )
        df.write.parquet(landing.expect(url))

    return write_landing_file


@pytest.fixture
def table(spark, trips, tmp_path):
    trip_table = TripTable(spark, str(tmp_path / "the trips"), YELLOW)
    load_trips(trips(MONDAY), trip_table)
    return trip_table


def test_casts_each_file_to_table_schema_independently(land, landing, table):
    double_unsafe_int = 2**53 + 1
    schema = table.content.schema
    land(
        "a",
        "VendorID double, Tip_amount int",
        (2.0, 3),
        (float("nan"), None),
        (None, 4),
    )
    land("b", "vendorid long", (double_unsafe_int,))
    load_files(landing, landing.files(), table)
    assert table.content.schema == schema
    assert_same_rows(
        table.read([2]).select("source_url", "vendorid", "tip_amount"),
        [
            ("a", 2, 3.0),
            ("a", None, None),
            ("a", None, 4.0),
            ("b", double_unsafe_int, None),
        ],
    )


@pytest.mark.parametrize(
    ("column", "kind", "value"),
    [
        ("vendorid", "double", 1.5),
        ("vendorid", "double", 2.0**63),
        ("vendorid", "double", float("-inf")),
        ("tip_amount", "long", 2**53 + 1),
    ],
)
def test_lossy_cast_error_includes_column_name(
    land, landing, table, column, kind, value
):
    land("sound", "vendorid long", (1,))
    land("unfit", f"{column} {kind}", (value,))
    with pytest.raises(BatchRejected, match=f"{column} is stored as"):
        load_files(landing, landing.files(), table)
    assert table.version == 1


@pytest.mark.parametrize("content", [b"", b"PAR1, then cut off"])
def test_corrupt_file_error_includes_source_url(land, landing, table, setting, content):
    setting("spark.sql.files.ignoreCorruptFiles", "true")
    land("sound", "vendorid long", (1,))
    file_dir = Path(landing.expect("https://cabs.example/cut.parquet"))
    file_dir.mkdir()
    (file_dir / "trips.parquet").write_bytes(content)
    with pytest.raises(UnreadableFile, match="https://cabs.example/cut.parquet"):
        load_files(landing, landing.files(), table)
    assert table.version == 1


def test_another_session_reads_only_committed_rows(spark, trips, table):
    def fail_before_commit(written_df):
        assert written_df.count() == 1
        raise InterruptedError

    reader_session = spark.newSession()
    load_named_trips(trips(TUESDAY), table, "named_trips")
    with pytest.raises(InterruptedError):
        load_named_trips(
            trips(TUESDAY), table, "named_trips", inspect=fail_before_commit
        )
    assert reader_session.table("named_trips").count() == 2
    load_named_trips(trips(TUESDAY), table, "named_trips")
    assert reader_session.table("named_trips").count() == 3
    assert (
        count_scanned_rows(
            reader_session.sql("SELECT * FROM named_trips WHERE run_id = 2")
        )
        == 2
    )


def test_registered_table_reflects_overwrite_with_fewer_columns(spark, trips, table):
    table.register("reshaped_trips")
    load_trips(trips(TUESDAY).drop("tip_amount"), table, replace=True)
    assert spark.table("reshaped_trips").collect() == table.read().collect()


def test_load_rejects_conflicting_catalog_name(spark, trips, table, tmp_path):
    table.register("first_trips")
    spark.sql("CREATE VIEW hand_made AS SELECT 1 AS one")
    other_table = TripTable(spark, str(tmp_path / "other"), YELLOW)
    for name in ("first_trips", "hand_made"):
        with pytest.raises(CatalogNameConflict, match=name):
            load_named_trips(trips(MONDAY, TUESDAY), other_table, name)
        assert spark.table(name).count() == 1
    assert not other_table.exists
