"""Synthetic test data: hand-written trips and sample tables with dirty values and hot keys."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow
from pyarrow import parquet

from tests.comparison import TABLES

# Noon on each day of one week, Monday first.
WEEK = [datetime(2025, 1, day, 12) for day in range(6, 13)]
MONDAY, TUESDAY, WEDNESDAY, *_, SUNDAY = WEEK

TRIP_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, payment_type long, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, source_url string"
)
DEFAULT_TRIP = {
    "vendor": 1,
    "pickup": MONDAY,
    "dropoff": None,
    "zone": 10,
    "to_zone": 20,
    "payment": 1,
    "distance": 2.0,
    "fare": 9.0,
    "tip": 1.0,
    "total": 10.0,
    "url": "https://cabs.example/yellow_2025-01.parquet",
}

_NON_NULL_COLUMNS = {
    "id",
    "source_url",
    "locationid",
    "listing_id",
    "url",
    "fetched_at",
    "line_id",
    "dump_file",
    "line_text",
}
_HOT_KEYS = {"product_id": 3, "user_id": 2, "pulocationid": 7, "title": "Gift Voucher"}

# New York DST transitions: the first time is nonexistent (gap), the second is ambiguous (overlap).
_DST_TIMESTAMPS = [datetime(2025, 3, 9, 2, 30), datetime(2024, 11, 3, 1, 30, 0, 123456)]


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, adding nulls, NaN, DST times, duplicate trips and hot keys (1/3 of rows)."""
    rng = random.Random(7)
    for name in TABLES:
        table = parquet.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            {
                field.name: _inject_dirty_value(row[field.name], field, rng)
                for field in table.schema
            }
            for row in table.to_pylist()
        ]
        if name.endswith("_trips"):
            rows += rng.sample(rows, len(rows) // 10) + [table.to_pylist()[0]] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        dirty_table = pyarrow.Table.from_pylist(rows, table.schema)
        parquet.write_table(dirty_table, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in TABLES:
        schema = parquet.read_schema(f"{source_dir}/{name}.parquet")
        parquet.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def _inject_dirty_value(value, field: pyarrow.Field, rng: random.Random):
    random_draw = rng.random()
    if field.name in _NON_NULL_COLUMNS:
        return value
    if random_draw < 0.05:
        return None
    if random_draw < 0.07 and pyarrow.types.is_floating(field.type):
        return rng.choice([float("nan"), -0.0, -1.5])
    if random_draw < 0.07 and pyarrow.types.is_timestamp(field.type):
        return rng.choice(_DST_TIMESTAMPS)
    return _HOT_KEYS.get(field.name, value) if random_draw > 2 / 3 else value
